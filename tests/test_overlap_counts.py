"""Counting overlaps by running totals equals comparing every pair."""

import datetime as dt
import random
from collections import Counter

from vigencia.operators.intervals import count_overlapping


def test_equals_all_pairs(spark):
    rng = random.Random(5)
    day = lambda: dt.date(2020, 1, 1) + dt.timedelta(rng.randrange(40))
    maybe = lambda v: None if rng.random() < 0.1 else v
    intervals = [(maybe(rng.choice("ab")), maybe(1), maybe(day()), maybe(day()), rng.randrange(1, 4)) for _ in range(300)]
    spans = list({(maybe(rng.choice("abc")), maybe(1), day(), day()) for _ in range(200)})
    got = count_overlapping(
        spark.createDataFrame(intervals, "k string, g int, uf_from date, uf_to date, n long"),
        spark.createDataFrame(spans, "k string, g int, desde_dt date, hasta_dt date"), ["k", "g"], "n", "total",
    )
    want = Counter()
    for k, g, a, b in spans:
        for k2, g2, f, t, n in intervals:
            if None not in (k, g, f) and (k, g) == (k2, g2) and f <= b and (t or a) >= a:
                want[k, g, a, b] += n
    assert {tuple(r)[:4]: r.total for r in got.collect()} == want
