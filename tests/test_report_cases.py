"""Hand-derived cases for the period report, one behaviour each.

The base case has one fact reaching every dimension once and no shares, so the
report holds one row with the fact's measures at full weight. Each case
changes one thing and states the resulting rows.
"""

import datetime as dt
from decimal import Decimal

import pytest

from vigencia.plans import report
from vigencia.tables import SCHEMAS

D = dt.date
OPEN = (D(2017, 1, 1), None)
LOAD = dt.datetime(2017, 8, 1)


def base_rows():
    return {
        "population": [(70, 1, Decimal(1000), Decimal(2000), D(2017, 7, 1), D(2017, 7, 31), LOAD)],
        "contract_services": [(70, 50, 60, *OPEN)],
        "contracts": [(50, 20, "40", *OPEN)],
        "contract_periods": [(50, D(2017, 7, 1))],
        "managed_activities": [(20, 10, "UG1", "UA1", 1, "01", *OPEN)],
        "coverage": [(20, "30", *OPEN)],
        "municipal_services": [(60, "30", "0113", 2, *OPEN)],
        "municipalities": [("30", "Villa", "URB", *OPEN)],
        "billing_types": [("30", "B1", *OPEN)],
        "providers": [("40", "Acme", None, None)],
        "assignments": [],
        "venture_members": [],
    }


def frames(spark, rows):
    return {n: spark.createDataFrame(rows[n], SCHEMAS[n]) for n in SCHEMAS}


BASE = (D(2017, 7, 1), "UA1", 1, "UG1", "30", "40", "0113", "URB", "B1", 2, "Acme", 0)


def row(pobdc, pobgc, op=0, pct=None, ute=0, pct_ute=None, flag=None, desde=D(2017, 7, 1), head=BASE):
    h = (desde,) + head[1:11]
    return h + (op, Decimal(pobdc), Decimal(pobgc), pct, ute, pct_ute, flag)


def as_tuples(df):
    out = []
    for r in df.collect():
        v = list(r)
        v[12] = Decimal(v[12]).normalize() if v[12] is not None else None
        v[13] = Decimal(v[13]).normalize() if v[13] is not None else None
        out.append(tuple(v))
    return sorted(out, key=repr)


def expect(rows):
    out = []
    for r in rows:
        v = list(r)
        v[12], v[13] = Decimal(v[12]).normalize(), Decimal(v[13]).normalize()
        out.append(tuple(v))
    return sorted(out, key=repr)


def ventures(rows, op=None):
    rows["assignments"] = [(50, 7, op, Decimal(50), "N", *OPEN)]
    rows["venture_members"] = [(7, 101, Decimal(60)), (7, 102, Decimal(40))]


def case(name):
    rows = base_rows()
    if name == "venture_members_split":
        ventures(rows)
    elif name == "direct_assignment_lost":
        rows["assignments"] = [(50, None, 900, Decimal(80), "S", *OPEN)]
    elif name == "operator_and_venture":
        ventures(rows, op=900)
    elif name == "restated_version":
        rows["population"].append((70, 2, Decimal(1100), Decimal(2200), D(2017, 7, 1), D(2017, 7, 31), LOAD))
    elif name == "tied_top_versions":
        rows["population"].append((70, 1, Decimal(10), Decimal(20), D(2017, 7, 1), D(2017, 7, 31), LOAD))
    elif name == "mid_month_fact":
        rows["population"].append((70, 1, Decimal(5), Decimal(6), D(2017, 7, 16), D(2017, 7, 31), LOAD))
        rows["contract_periods"].append((50, D(2017, 7, 16)))
    elif name == "sibling_contract":
        rows["contracts"].append((51, 20, "40", *OPEN))
    elif name == "billing_and_process_defaults":
        rows["billing_types"] = [("30", "B1", D(2017, 1, 1), D(2017, 6, 30))]
        rows["municipal_services"] = [(60, "30", "0113", None, *OPEN)]
    elif name == "activity_ends_on_first_day":
        rows["managed_activities"] = [(20, 10, "UG1", "UA1", 1, "01", D(2017, 1, 1), D(2017, 7, 1))]
    elif name == "activity_ended_before":
        rows["managed_activities"] = [(20, 10, "UG1", "UA1", 1, "01", D(2017, 1, 1), D(2017, 6, 30))]
    elif name == "service_not_covering_fact":
        rows["contract_services"] = [(70, 50, 60, D(2017, 1, 1), D(2017, 7, 15))]
    elif name == "open_fact":
        rows["population"] = [(70, 1, Decimal(1000), Decimal(2000), D(2017, 7, 1), None, LOAD)]
    elif name == "repeated_period_registration":
        rows["contract_periods"].append((50, D(2017, 7, 1)))
    elif name == "expired_assignment":
        ventures(rows)
        rows["assignments"] = [(50, 7, None, Decimal(50), "N", D(2017, 1, 1), D(2017, 1, 31))]
    elif name == "expired_contract_alone":
        rows["contracts"] = [(50, 20, "40", D(2017, 1, 1), D(2017, 6, 30))]
    elif name == "expired_contract_with_sibling":
        rows["contracts"] = [(50, 20, "40", D(2017, 1, 1), D(2017, 6, 30)), (51, 20, "40", *OPEN)]
    elif name == "inverted_activity_starting_in_period":
        rows["managed_activities"] = [(20, 10, "UG1", "UA1", 1, "01", D(2017, 7, 15), D(2017, 6, 1))]
    elif name == "non_collection_activity":
        rows["managed_activities"] = [(20, 10, "UG1", "UA1", 3, "01", *OPEN)]
    elif name == "no_facts":
        rows["population"] = []
    return rows


VENTURE_ROWS = [
    row("300", "600", op=101, pct=Decimal("60.0000"), ute=7, pct_ute=Decimal("50.0000"), flag="N"),
    row("200", "400", op=102, pct=Decimal("40.0000"), ute=7, pct_ute=Decimal("50.0000"), flag="N"),
]

DETAIL = {
    "base": [row(1000, 2000)],
    "venture_members_split": VENTURE_ROWS,
    "direct_assignment_lost": [row(1000, 2000)],
    "operator_and_venture": [
        row("300", "600", op=900, pct=Decimal("50.0000"), ute=7, pct_ute=Decimal("50.0000"), flag="N"),
        row("200", "400", op=900, pct=Decimal("50.0000"), ute=7, pct_ute=Decimal("50.0000"), flag="N"),
    ],
    "restated_version": [row(1100, 2200)],
    "tied_top_versions": [row(1000, 2000), row(10, 20)],
    "mid_month_fact": [row(1000, 2000), row(5, 6, desde=D(2017, 7, 16))],
    "sibling_contract": [row(2000, 4000)],
    "billing_and_process_defaults": [row(1000, 2000, head=BASE[:8] + ("URB", 0) + BASE[10:])],
    "activity_ends_on_first_day": [row(1000, 2000)],
    "activity_ended_before": [],
    "service_not_covering_fact": [],
    "open_fact": [],
    "repeated_period_registration": [row(2000, 4000)],
    "expired_assignment": VENTURE_ROWS,
    "expired_contract_alone": [],
    "expired_contract_with_sibling": [row(1000, 2000)],
    "inverted_activity_starting_in_period": [row(1000, 2000)],
    "non_collection_activity": [],
    "no_facts": [],
}

MERGED_DIFFERS = {
    "operator_and_venture": [row("500", "1000", op=900, pct=Decimal("50.0000"), ute=7, pct_ute=Decimal("50.0000"), flag="N")],
    "restated_version": [row(2100, 4200)],
    "tied_top_versions": [row(1010, 2020)],
    "mid_month_fact": [row(1000, 2000)],
}


@pytest.mark.parametrize("name", sorted(DETAIL))
def test_detail_report(spark, name):
    t = frames(spark, case(name))
    assert as_tuples(report.allocation_report(t)) == expect(DETAIL[name])


@pytest.mark.parametrize("name", sorted(DETAIL))
def test_merged_report(spark, name):
    t = frames(spark, case(name))
    want = MERGED_DIFFERS.get(name, DETAIL[name])
    assert as_tuples(report.allocation_report_merged(t)) == expect(want)


def test_monthly_report_matches_single_period(spark):
    rows = case("mid_month_fact")
    rows["population"].append((70, 1, Decimal(7), Decimal(8), D(2017, 8, 1), D(2017, 8, 31), LOAD))
    rows["contract_periods"].append((50, D(2017, 8, 1)))
    t = frames(spark, rows)
    monthly = report.monthly_report(t).where("period_start = date'2017-07-01'").drop("period_start")
    assert as_tuples(monthly) == as_tuples(report.allocation_report(t))
    aug = report.monthly_report(t).where("period_start = date'2017-08-01'").drop("period_start")
    from vigencia.period import Period

    assert as_tuples(aug) == as_tuples(report.allocation_report(t, Period.of("2017-08-01")))
