"""Fact jobs: laws and brute-force checks on small rows the tests build.

Rows include NULL keys, versions and measures, ties on the top version,
exact repeats, inverted and open periods.
"""

import datetime as dt
from collections import Counter
from decimal import Decimal

from vigencia.plans import facts
from vigencia.tables import SCHEMAS

D = dt.date
TS = dt.datetime


def pop(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["population"])


ROWS = [
    (1, 1, Decimal(10), Decimal(20), D(2017, 7, 1), D(2017, 7, 31), TS(2017, 8, 1)),
    (1, 2, Decimal(11), Decimal(21), D(2017, 7, 1), D(2017, 7, 31), TS(2018, 1, 1)),
    (1, 2, Decimal(12), Decimal(22), D(2017, 7, 1), D(2017, 7, 31), TS(2018, 1, 2)),
    (1, 2, Decimal(12), Decimal(22), D(2017, 7, 1), D(2017, 7, 31), TS(2018, 1, 2)),
    (1, None, Decimal(99), Decimal(99), D(2017, 7, 1), D(2017, 7, 31), TS(2017, 8, 1)),
    (2, 1, None, Decimal(5), D(2017, 7, 16), None, None),
    (None, 9, Decimal(1), Decimal(1), D(2017, 7, 1), D(2017, 7, 31), TS(2017, 8, 1)),
    (3, 1, Decimal(-4), Decimal(4), D(2017, 8, 1), D(2017, 7, 1), TS(2017, 9, 1)),
]


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_current_population_laws(spark):
    p = pop(spark, ROWS)
    cur = facts.current_population(p)
    got = bag(cur)
    assert got == Counter([ROWS[1], ROWS[2], ROWS[3], ROWS[5], ROWS[7]])
    assert bag(facts.current_population(cur)) == got
    assert not (got - bag(p))


def test_version_flags(spark):
    got = sorted((r["versi_id"] is None, r["versi_id"]) for r in facts.version_flags(pop(spark, ROWS)).collect())
    # The maximum over rows with a key is 2; the NULL-key row's 9 is ignored.
    assert [v for _, v in got] == [0, 0, 0, 0, 1, 1, 1, None]


def test_quarantine_reasons_in_order(spark):
    services = spark.createDataFrame([(1, 10, 100, D(2017, 1, 1), None)], SCHEMAS["contract_services"])
    got = Counter(r["reason"] for r in facts.classify_facts(pop(spark, ROWS), services).collect())
    assert got == Counter({None: 4, "null_version": 1, "null_measure": 1, "null_key": 1, "negative_measure": 1})


def test_restatement_audit(spark):
    got = {r["uftrg_id"]: tuple(r)[2:] for r in facts.restatement_audit(pop(spark, ROWS)).collect()}
    assert got[1] == (5, 2, 1, 2, TS(2017, 8, 1), TS(2018, 1, 2), 3)
    assert got[2] == (1, 1, 1, 1, None, None, 1)


def test_late_restatements(spark):
    got = sorted((r["uftrg_id"], r["lag_days"]) for r in facts.late_restatements(pop(spark, ROWS)).collect())
    assert got == [(1, 154), (1, 155), (1, 155)]


def test_forecast_matches_least_squares(spark):
    import numpy as np

    rows = []
    values = {0: 100, 1: 104, 3: 111, 4: 117, 7: 125, 9: 133, 11: 140}
    for m, v in values.items():
        d = D(2021 + (6 + m) // 12, (6 + m) % 12 + 1, 1)
        rows.append((5, 1, Decimal(v), Decimal(v), d, d, TS(2022, 7, 1)))
    got = facts.population_forecast(pop(spark, rows)).collect()[0]
    t = np.array(list(values)), np.array(list(values.values()), dtype=float)
    b, a = np.polyfit(t[0], t[1], 1)
    assert got["n_months"] == 7
    assert abs(got["slope"] - b) < 1e-9 and abs(got["forecast"] - (a + 12 * b)) < 1e-9


def test_anomalies_match_median_rule(spark):
    rows = []
    for m, v in enumerate([10, 11, 10, 12, 11, 10, 90, 11]):
        d = D(2019, m + 1, 1)
        rows.append((7, 1, Decimal(v), Decimal(v), d, d, TS(2020, 1, 1)))
    got = [(r["month_start"], round(r["score"], 6)) for r in facts.population_anomalies(pop(spark, rows)).collect()]
    # median 11 (mean of 11 and 11), deviations 1,0,1,1,0,1,79,0 -> MAD 1; only 90 is beyond 5 MADs
    assert got == [(D(2019, 7, 1), 79.0)]


def test_forecast_follows_the_line_of_the_current_values(spark):
    window = [D(2021, m, 1) for m in range(7, 13)] + [D(2022, m, 1) for m in range(1, 7)]
    rows = [(1, 2, Decimal(100 + 10 * i), Decimal(0), d, None, None) for i, d in enumerate(window)]
    rows += [(1, 1, Decimal(9999), Decimal(0), d, None, None) for d in window]  # replaced versions
    rows += [(1, 9, Decimal(5000), Decimal(0), d, None, None) for d in (D(2021, 6, 30), D(2022, 7, 1))]  # outside
    rows += [(2, 1, Decimal(7), Decimal(0), d, None, None) for d in window[:5]]  # too few months
    (got,) = facts.population_forecast(pop(spark, rows)).collect()
    assert (got["uftrg_id"], got["n_months"]) == (1, 12)
    assert abs(got["slope"] - 10) < 1e-6 and abs(got["forecast"] - 220) < 1e-6
