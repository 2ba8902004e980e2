"""Small hand-made rows for jobs that are short but easy to get wrong."""

import datetime as dt
from collections import Counter
from decimal import Decimal
from itertools import combinations

import pytest

from conftest import data_dir
from test_report_cases import base_rows, frames
from vigencia.period import Period
from vigencia.plans import report
from vigencia.plans.audits import assignment_overlaps
from vigencia.plans.models import canonical_name, provider_name_clusters
from vigencia.plans.quality import provider_name_normalize
from vigencia.tables import SCHEMAS, read_table

D = dt.date


def test_report_over_several_months_keeps_every_month_and_its_top_version(spark):
    rows = base_rows()
    fact = lambda version, amount, day, end: (70, version, Decimal(amount), Decimal(1), day, end, None)
    rows["population"] = [
        fact(1, 10, D(2017, 1, 1), D(2017, 1, 31)), fact(2, 20, D(2017, 1, 1), D(2017, 1, 31)),
        fact(1, 30, D(2017, 12, 31), D(2017, 12, 31)), fact(1, 40, D(2018, 1, 1), D(2018, 1, 31)),
    ]
    rows["contract_periods"] = [(50, D(2017, 1, 1)), (50, D(2017, 12, 31)), (50, D(2018, 1, 1))]
    # Active in part of the year only, which is enough for every fact of the year.
    rows["managed_activities"] = [(20, 10, "UG1", "UA1", 1, "01", D(2017, 6, 1), D(2017, 6, 30))]
    got = report.allocation_report(frames(spark, rows), Period(D(2017, 1, 1), D(2017, 12, 31))).collect()
    assert sorted((r.desde_dt, r.pobdc_qt) for r in got) == [(D(2017, 1, 1), 20), (D(2017, 12, 31), 30)]


def test_drill_down_takes_rows_that_meet_all_of_any_filter(spark):
    rows = [("UA1", "G1", "0113", "30"), ("UA1", "G1", None, "30"), ("UA2", "G2", "0113", "30"), (None, "G3", "0113", "31")]
    rep = spark.createDataFrame(rows, "unadm_id string, unges_id string, tprec_id string, elmun_id string")
    found = lambda *filters: sorted(r.unges_id for r in report.drill_down(rep, filters).collect())
    assert found({"unadm_id": "UA1", "tprec_id": "0113"}, {"unges_id": "G3"}) == ["G1", "G3"]
    assert found({"tprec_id": "0113"}) == ["G1", "G2", "G3"] and found() == []
    with pytest.raises(ValueError):
        report.drill_down(rep, [{"prove_nm": "x"}])


def test_merged_report_is_sorted_as_text_with_unknowns_first(spark):
    rows = [("B", 1, "G", "1"), ("A", 10, "G", "1"), ("A", 2, "G", "1"), ("A", 2, None, "9"), (None, 3, "G", "1"), ("A", 2, "G", None)]
    rep = spark.createDataFrame(rows, "unadm_id string, activ_id int, unges_id string, elmun_id string").repartition(3)
    want = [(None, 3, "G", "1"), ("A", 10, "G", "1"), ("A", 2, None, "9"), ("A", 2, "G", None), ("A", 2, "G", "1"), ("B", 1, "G", "1")]
    assert [tuple(r) for r in report.sort_report(rep).collect()] == want


def test_overlapping_assignments_are_counted_in_pairs(spark):
    spans = {
        1: [(D(2017, 1, 1), D(2017, 1, 31)), (D(2017, 1, 31), None), (D(2017, 2, 1), D(2017, 2, 1))],
        2: [(D(2017, 1, 1), D(2017, 1, 31)), (D(2017, 2, 1), None)],
        3: [(D(2017, 1, 1), None)] * 3,
        4: [(D(2017, 1, 1), None), (D(2017, 3, 1), D(2017, 2, 1)), (None, None)],
    }
    rows = [(k, None, 5, None, None, *s) for k, own in spans.items() for s in own]
    got = assignment_overlaps(spark.createDataFrame(rows, SCHEMAS["assignments"])).collect()
    assert {tuple(r) for r in got} == {(1, 3, 2), (3, 3, 3)}


def test_names_compare_without_case_spacing_or_composition(spark):
    names = ["  Cañón\t S.L. ", "CAÑÓN s.l.", "Canon S.L.", "", None]
    got = provider_name_normalize(spark.createDataFrame([(str(i), n, None, None) for i, n in enumerate(names)], SCHEMAS["providers"]))
    assert [r.norm_nm for r in got.orderBy("prove_id").collect()] == ["cañón s.l.", "cañón s.l.", "canon s.l.", "", None]


def test_name_clusters_equal_comparing_all_pairs(spark):
    providers = read_table(spark, data_dir("odd"), "providers")
    got = provider_name_clusters(providers).collect()
    grams = {}
    for r in got:
        name = canonical_name(r.prove_nm)
        assert r.canon == name
        if name:
            s = name.replace(" ", "")
            grams[name] = {s[i : i + 3] for i in range(max(len(s) - 2, 1))}
    cluster = {n: n for n in grams}

    def top(n):
        while cluster[n] != n:
            n = cluster[n]
        return n

    for a, b in combinations(sorted(grams), 2):
        if 5 * len(grams[a] & grams[b]) >= 4 * len(grams[a] | grams[b]):
            low, high = sorted((top(a), top(b)))
            cluster[high] = low
    sizes = Counter(map(top, grams))
    assert len(sizes) > 1 and all((r.cluster_id, r.cluster_size) == (top(r.canon), sizes[top(r.canon)]) for r in got if r.canon)
