"""Interval operators against exhaustive pairwise checks on small random rows.

Rows include NULL starts and ends, inverted intervals and exact repeats.
"""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from vigencia.functions.temporal import overlaps
from vigencia.operators.intervals import bucketed_interval_join, coalesce_spans, overlap_pair_counts

BASE = dt.date(2017, 1, 1)
SCHEMA = "k bigint, desde_dt date, hasta_dt date"


def random_rows(seed, n=120, keys=6):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        k = rnd.randrange(keys) if rnd.random() > 0.05 else None
        f = BASE + dt.timedelta(days=rnd.randrange(400)) if rnd.random() > 0.05 else None
        r = rnd.random()
        if r < 0.2:
            t = None
        elif r < 0.3 and f is not None:
            t = f - dt.timedelta(days=rnd.randrange(1, 30))
        else:
            t = (f or BASE) + dt.timedelta(days=rnd.randrange(0, 90))
        rows.append((k, f, t))
    rows += rows[:10]
    return rows


def well(r):
    return r[0] is not None and r[1] is not None and (r[2] is None or r[2] >= r[1])


def share_day(a, b):
    return (a[2] is None or a[2] >= b[1]) and (b[2] is None or b[2] >= a[1])


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_overlap_pair_counts(spark, seed):
    rows = random_rows(seed)
    got = {r["k"]: (r["n_rows"], r["overlap_pairs"])
           for r in overlap_pair_counts(spark.createDataFrame(rows, SCHEMA), ["k"]).collect()}
    good = [r for r in rows if well(r)]
    want = {}
    for k in {r[0] for r in good}:
        rs = [r for r in good if r[0] == k]
        pairs = sum(share_day(rs[i], rs[j]) for i in range(len(rs)) for j in range(i + 1, len(rs)))
        want[k] = (len(rs), pairs)
    assert got == want


def days_of(r, horizon):
    d, end = r[1], r[2] or horizon
    while d <= end:
        yield d
        d += dt.timedelta(days=1)


@pytest.mark.parametrize("seed", [4, 5])
def test_coalesce_spans_cover_the_same_days(spark, seed):
    rows = random_rows(seed)
    spans = coalesce_spans(spark.createDataFrame(rows, SCHEMA), ["k"]).collect()
    horizon = BASE + dt.timedelta(days=2000)
    by_key = defaultdict(list)
    for s in spans:
        by_key[s["k"]].append((s["span_from"], s["span_to"]))
    for k, ss in by_key.items():
        ss.sort()
        for (f1, t1), (f2, t2) in zip(ss, ss[1:]):
            assert t1 is not None and (f2 - t1).days > 1, "spans of a key must neither overlap nor touch"
        want = set()
        for r in rows:
            if well(r) and r[0] == k:
                want.update(days_of(r, horizon))
        got = set()
        for f, t in ss:
            got.update(days_of((k, f, t), horizon))
        assert got == want
    assert set(by_key) == {r[0] for r in rows if well(r)}


@pytest.mark.parametrize("seed", [6, 7])
def test_bucketed_join_equals_plain_join(spark, seed):
    left = [(i, f, t) for i, (_, f, t) in enumerate(random_rows(seed, 80))]
    right = [(i, f, t) for i, (_, f, t) in enumerate(random_rows(seed + 100, 80))]
    a = spark.createDataFrame(left, "a bigint, a_from date, a_to date")
    b = spark.createDataFrame(right, "b bigint, b_from date, b_to date")
    cond = overlaps("a_from", "a_to", "b_from", "b_to")
    got = Counter(
        (r["a"], r["b"]) for r in bucketed_interval_join(a, b, ("a_from", "a_to"), ("b_from", "b_to"), cond).collect()
    )
    want = Counter((r["a"], r["b"]) for r in a.join(b, cond).collect())
    assert got == want
