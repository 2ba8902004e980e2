"""Accruals and entitlements equal reports and shares worked out month by month."""

import calendar
import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from vigencia.period import Period
from vigencia.plans import report
from vigencia.plans.accruals import operator_accruals, operator_entitlement_audit
from vigencia.plans.facts import fact_gap_months
from vigencia.tables import SCHEMAS, read_tables


@pytest.fixture(scope="module")
def tables(spark):
    return {n: df.cache() for n, df in read_tables(spark, data_dir("odd")).items()}


def credited(rep):
    return {r.operador_id: r.q or 0 for r in rep.groupBy("operador_id").agg(F.sum("pobdc_qt").alias("q")).collect()}


def test_accruals_are_reports_over_the_last_known_facts(spark, tables):
    got = defaultdict(dict)
    for r in operator_accruals(tables).collect():
        got[r.period_start][r.operador_id] = (r.booked_qt, r.accrued_qt)
    gaps = defaultdict(set)
    for r in fact_gap_months(tables["population"], tables["contract_services"]).collect():
        gaps[r.month_start].add(r.uftrg_id)
    facts = defaultdict(lambda: defaultdict(list))
    for r in tables["population"].where("uftrg_id is not null and desde_dt is not null and versi_id is not null").collect():
        facts[r.uftrg_id][r.desde_dt].append(r)
    busiest = sorted(got, key=lambda m: -len(got[m]))[:2]
    assert busiest
    for month in busiest:
        rows = []
        for service in gaps[month]:
            if days := [d for d in facts[service] if d < month]:
                known = facts[service][max(days)]
                top = max(r.versi_id for r in known)
                end = month.replace(day=calendar.monthrange(month.year, month.month)[1])
                rows += [(*r[:4], month, end, r.carga_ts) for r in known if r.versi_id == top]
        estimates = spark.createDataFrame(rows, SCHEMAS["population"])
        accrued = credited(report.allocation_report(report.with_population(tables, estimates), Period.of(month)))
        booked = credited(report.allocation_report(tables, Period.of(month)))
        assert got[month] == {o: (booked.get(o, 0), q) for o, q in accrued.items()}


def test_entitlements_count_each_fact_once_and_share_it_by_valid_assignments(tables):
    month = dt.date(2017, 7, 1)
    all_rows = operator_entitlement_audit(tables).cache()
    got = {r.operador_id: (r.reported_qt, r.due_qt, r.excess_qt) for r in all_rows.where(F.col("period_start") == month).collect()}
    facts = {(r.uftrg_id, r.desde_dt, r.ufuga_id, r.pobin_qt) for r in report.connected_facts(tables, Period.of(month)).collect()}
    assignments, members = set(tables["assignments"].collect()), set(tables["venture_members"].collect())
    part = lambda q: Decimal(1) if q is None else q / 100
    due = defaultdict(Decimal)
    for _, day, contract, amount in facts:
        due[0] += amount or 0
        for a in assignments:
            if a.ufuga_id != contract or a.desde_dt is None or a.desde_dt > day or (a.hasta_dt and a.hasta_dt < day):
                continue
            takers = [(a.operador_id, Decimal(1))] if a.operador_id is not None else [
                (m.operador_id, part(m.porcentaje_qt)) for m in members if m.ute_id == a.ute_id and a.ute_id is not None
            ]
            for operator, share in takers:
                due[operator or 0] += (amount or 0) * part(a.porcentaje_qt) * share
                due[0] -= (amount or 0) * part(a.porcentaje_qt) * share
    reported = credited(report.allocation_report(tables, Period.of(month)))
    want = {o: (reported.get(o, 0), due[o], reported.get(o, 0) - due[o]) for o in {*reported, *due} if reported.get(o) or due[o]}
    assert len(want) > 1 and got == want
    assert all_rows.groupBy("period_start", "operador_id").count().where("count > 1").count() == 0
