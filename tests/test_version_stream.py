"""Current facts from keyed state, over made-up loads and across restarts."""

import datetime as dt
from decimal import Decimal

import pandas as pd
import pytest
from vigencia.streaming.versions import _follow

JULY, END = dt.date(2017, 7, 1), dt.date(2017, 7, 31)


def fact(service, version, amount, day=JULY):
    loaded = dt.datetime(2017, 8, 1, 1, 2, 3, 456789)
    return (service, version, amount and Decimal(amount), None, day, END, loaded)


def test_one_call_follows_many_keys():
    class State:
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    state = State()
    chunk = lambda *rows: pd.DataFrame(rows, columns=["fact", "versi_id", "row"])
    follow = lambda *chunks: sorted(tuple(r) for df in _follow((0,), iter(chunks), state) for r in df.itertuples(index=False))
    assert follow(chunk(("a", 1, "a1"), ("b", 5, "b5")), chunk(("a", 2, "a2"))) == [("a2", 1), ("b5", 1)]
    assert follow(chunk(("a", 3, "a3"), ("b", 4, "b4"))) == [("a2", -1), ("a3", 1)]
    assert follow(chunk(("a", 1, "a1"), ("b", 5, "b5"))) == []
