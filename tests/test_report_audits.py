"""Jobs that explain or watch the report, on the smallest rows that connect."""

import datetime as dt
from decimal import Decimal

from test_report_cases import base_rows, frames

from vigencia.plans import audits, facts, relations, report

D = dt.date
JULY = D(2017, 7, 1), D(2017, 7, 31)


def fact(version, measure, load, service=70):
    return service, version, measure, measure, *JULY, dt.datetime(*load)


def test_restatements_show_in_the_difference(spark):
    rows = base_rows() | {"population": [fact(1, Decimal(1000), (2017, 8, 1)), fact(2, Decimal(1200), (2018, 1, 1))]}
    t = frames(spark, rows)
    assert [r["pobdc_qt"] for r in report.report_as_of_load(t).collect()] == [1000]
    assert [tuple(r)[-3:] for r in report.report_restatement_diff(t).collect()] == [(1000, 1200, 200)]
    unknown = rows | {"population": [fact(1, None, (2017, 8, 1)), fact(2, None, (2018, 1, 1))]}
    assert report.report_restatement_diff(frames(spark, unknown)).count() == 0


def test_expired_assignments_and_siblings(spark):
    rows = base_rows()
    old = (5, None, Decimal(50), "S", D(2016, 1, 1), D(2016, 12, 31))
    rows["assignments"] = [(50, *old), (50, *old), (51, *old), (50, 6, *old[1:]), (50, *old[:-1], None)]
    rows["venture_members"] = [(5, 9, Decimal(100))]
    rows["contracts"] += [(51, 20, "40", D(2017, 7, 31), None), (52, 20, "40", D(2017, 8, 1), None), (53, 20, "41", D(2017, 1, 1), None)]
    t = frames(spark, rows)
    assert [tuple(r) for r in audits.expired_assignments_in_use(t).collect()] == [(50, *old)]
    assert [tuple(r)[-2:] for r in audits.sibling_contract_multiplicity(t).collect()] == [(50, 2)]
    assert [tuple(r)[-2:] for r in relations.fact_municipality_typology(t).collect()] == [("30", "URB")]


def test_interval_anomalies(spark):
    rows = base_rows()
    rows["coverage"] = [(1, "a", D(2017, 1, 1), None), (1, "b", D(2018, 1, 1), None), (2, "a", None, None), (3, "a", D(2018, 1, 1), D(2017, 1, 1))]
    got = {r[0]: tuple(r)[1:] for r in relations.interval_anomalies(frames(spark, rows)).collect()}
    assert got["coverage"] == (4, 1, 1, 1) and got["contracts"] == (1, 0, 0, 0)


def test_heavy_services_and_quantiles(spark):
    rows = base_rows()
    rows["population"] = [fact(1, Decimal(i % 10 + 1), (2017, 8, 1), service) for service, n in ((1, 150), (2, 49), (3, 1)) for i in range(n)]
    rows["population"] += [(None, *rows["population"][0][1:])]
    population = frames(spark, rows)["population"]
    assert {tuple(r) for r in facts.heavy_contract_services(population).collect()} == {(1, 150, 0.75), (2, 49, 0.245)}
    ten = population.where("uftrg_id = 1")
    assert [tuple(r)[1:] for r in facts.approx_population_quantiles(ten).collect()] == [(150, 5.0, 9.0)]
