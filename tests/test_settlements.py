"""Closings and reconciliations equal whole reports computed one by one."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from vigencia.period import Period
from vigencia.plans import report
from vigencia.plans.settlements import operator_settlements, sql_job_reconciliation
from vigencia.tables import read_tables


@pytest.fixture(scope="module")
def tables(spark):
    return {n: df.cache() for n, df in read_tables(spark, data_dir("odd")).items()}


def credited(rep):
    rows = rep.groupBy("operador_id").agg(F.coalesce(F.sum("pobdc_qt"), F.lit(0)).alias("q")).collect()
    return {r.operador_id: r.q for r in rows}


def test_settled_is_the_report_as_known_at_each_closing(tables):
    got = operator_settlements(tables).cache()
    assert got.where("previous_qt + adjustment_qt <> settled_qt or adjustment_qt = 0").count() == 0
    month = dt.date(2017, 7, 1)
    rows = got.where(F.col("period_start") == month).collect()
    for closing, next_month in ((dt.date(2017, 8, 1), dt.date(2017, 9, 1)), (dt.date(2018, 1, 1), dt.date(2018, 2, 1))):
        known = tables["population"].where(F.col("carga_ts") < F.lit(dt.datetime.combine(next_month, dt.time())))
        want = credited(report.allocation_report(report.with_population(tables, known), Period.of(month)))
        last = {}
        for r in sorted((r for r in rows if r.closing <= closing), key=lambda r: r.closing):
            assert last.get(r.operador_id, 0) == r.previous_qt  # each closing goes on from the one before
            last[r.operador_id] = r.settled_qt
        assert want and {o: q for o, q in last.items() if q} == {o: q for o, q in want.items() if q}


@pytest.mark.parametrize("day", [dt.date(2016, 3, 1), dt.date(2019, 2, 1)])
def test_reconciliation_leads_from_one_profile_to_the_other(tables, day):
    period, first = Period.of(day), tables["population"].where(F.col("desde_dt") == day)
    sql = credited(report.allocation_report(tables, period))
    days = credited(report.allocation_report(report.with_population(tables, first), period))
    versions = credited(report.allocate_merged(report.allocated_rows(tables, report.Scope(period, day=day), latest=False)))
    job = credited(report.allocation_report_merged(tables, day))
    step = lambda o, a, b: a.get(o, 0) - b.get(o, 0)
    want = {o: (sql.get(o, 0), step(o, days, sql), step(o, versions, days), step(o, job, versions), job.get(o, 0)) for o in {*sql, *versions, *job}}
    got = sql_job_reconciliation(tables).where(F.col("period_start") == day).collect()
    assert want and {r.operador_id: tuple(r)[2:] for r in got} == want
