"""Validity across tables against loops over single days, on small random rows."""

import datetime as dt
import random

import pytest

from vigencia.plans.cover import LINK_CODES, service_cover_outlook, service_link_history
from vigencia.tables import SCHEMAS

START, DAYS = dt.date(2020, 1, 1), 40
TODAY = START + dt.timedelta(15)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    day = lambda: START + dt.timedelta(rng.randrange(DAYS))

    def dated(n, *choices):
        out = [tuple(rng.choice(c) for c in choices) + (rng.choice([None, *[day() for _ in range(9)]]), rng.choice([None, *[day() for _ in range(4)]])) for _ in range(n)]
        return out + out[:3]

    ids = [None, 1, 2, 3]
    return {
        "municipal_services": dated(14, ids, ["m1", "m2", None], ["0113", None], [7]),
        "contract_services": dated(40, ids, ids, ids), "contracts": dated(14, ids, ids, ["p1", "p2", None, "unknown"]),
        "managed_activities": dated(30, ids, [1], ["UG1", None], ["UA1"], [1, 2, 3], ["01", "01", None]),
        "coverage": dated(30, ids, ["m1", "m2", None]),
        "municipalities": [(m, "name", t, f, to) for m, t, f, to in dated(12, ["m1", "m2", None], ["URB", None])],
        "providers": [("p1", "a", None, None), ("p1", "b", None, None), ("p2", None, None, None)],
        "population": [
            (rng.choice(ids), rng.choice([None, 1, 2]), None, rng.choice([None, 10, 20]), rng.choice([None, day()]), None, None) for _ in range(60)
        ],
    }


@pytest.fixture(scope="module")
def tables(spark, rows):
    from decimal import Decimal

    exact = lambda v: Decimal(v) if isinstance(v, int) and not isinstance(v, bool) else v
    population = [(u, v, p, exact(q), *rest) for u, v, p, q, *rest in rows["population"]]
    return {n: spark.createDataFrame(population if n == "population" else own, SCHEMAS[n]) for n, own in rows.items()}


def on(day, row):
    frm, to = row[-2:]
    return frm is not None and frm <= day and (to is None or to >= day)


def runs(days):
    """Unbroken runs of covered days; the last day looked at stands for "never ends"."""
    out = []
    for day in sorted(days):
        if out and day == out[-1][1] + dt.timedelta(1):
            out[-1][1] = day
        else:
            out.append([day, day])
    end = START + dt.timedelta(DAYS)
    return [(a, None if b == end else b) for a, b in out]


def test_outlook_equals_a_loop_over_days(tables, rows):
    cover = {}
    for n in range(DAYS + 1):
        day = START + dt.timedelta(n)
        for r in (r for r in rows["municipal_services"] if on(day, r)):
            for s in (s for s in rows["contract_services"] if on(day, s) and s[2] is not None and s[2] == r[0]):
                for c in (c for c in rows["contracts"] if on(day, c) and c[0] is not None and c[0] == s[1]):
                    cover.setdefault(r[1:3], {}).setdefault(day, set()).add((c[0], s[0]))
    want = {}
    for pair, days in cover.items():
        if TODAY in days:
            own = runs(days)
            at = next(i for i, (a, b) in enumerate(own) if a <= TODAY and (b is None or b >= TODAY))
            people = []
            for service in {u for _, u in days[TODAY]} - {None}:
                known = [(p[4], p[1], p[3]) for p in rows["population"] if p[0] == service and p[1] is not None and p[4] is not None and p[4] <= TODAY]
                people += [q for d, v, q in known if (d, v) == max(k[:2] for k in known) and q is not None]
            want[pair] = (own[at][1], own[at + 1][0] if at + 1 < len(own) else None, len({c for c, _ in days[TODAY]}), sum(people) if people else None)
    assert want and {tuple(r)[:2]: tuple(r)[2:] for r in service_cover_outlook(tables, TODAY).collect()} == want


def test_link_history_equals_a_loop_over_days(tables, rows):
    held = {}
    for n in range(DAYS + 1):
        day = START + dt.timedelta(n)
        now = {name: {r for r in own if on(day, r)} for name, own in rows.items() if name not in ("providers", "population")}
        for u, f, m, *_ in now["contract_services"]:
            for f2, g, p, *_ in now["contracts"]:
                if None in (u, f, m, g) or f2 != f or p not in ("p1", "p2"):
                    continue
                for g2, _, unges, unadm, activ, community, *_ in now["managed_activities"]:
                    if g2 != g or activ not in (1, 2) or community is None:
                        continue
                    for m2, place, kind, *_ in now["municipal_services"]:
                        if m2 == m and place and any(c[:2] == (g, place) for c in now["coverage"]):
                            for e, _, spell, *_ in now["municipalities"]:
                                if e == place:
                                    held.setdefault((u, f, p, unadm, activ, unges, place, kind, spell), set()).add(day)
    want = sorted(((*codes, *run) for codes, days in held.items() for run in runs(days)), key=str)
    got = service_link_history(tables)
    assert want and got.columns == [*LINK_CODES, "valid_from", "valid_to"] and sorted(map(tuple, got.collect()), key=str) == want
