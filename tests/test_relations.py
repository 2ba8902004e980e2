"""Relation and model jobs against plain loops over small rows.

The rows, made up for the tests, include inverted, open and missing intervals,
repeats and NULL measures.
"""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

from vigencia.plans import facts, models, quality, relations
from vigencia.tables import SCHEMAS

D = dt.date


def tables(spark, **rows):
    return {name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in SCHEMAS.items()}


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_facts_that_overlap_contracts(spark):
    rng = random.Random(5)
    day = lambda: rng.choice([None, *[D(2020, 1, 1) + dt.timedelta(rng.randrange(60)) for _ in range(7)]])
    measure = lambda: rng.choice([None, Decimal(rng.randrange(-5, 50))])
    pop = [(1, 1, measure(), None, day(), day(), None) for _ in range(120)]
    contracts = [(i, i % 3, rng.choice(["P1", "P2", None]), day(), day()) for i in range(60)]
    contracts += [(99, 0, "P2", D(2021, 1, 1), D(2021, 2, 1)), contracts[0]]
    providers = [("P1", "one", None, None), ("P2", "two", None, None), ("P3", "three", None, None)]
    activities = [(0, "U0", "A", 1, "01", None, None), (1, "U1", "A", 1, "01", None, None), (1, "U1b", "A", 1, "01", None, None)]
    want = Counter()
    for prove, name, *_ in providers:
        own = [c for c in contracts if c[2] == prove]
        for c in own:
            met = [p[2] for p in pop if None not in (c[3], p[4], p[5]) and c[3] <= p[5] and (c[4] or p[4]) >= p[4]]
            known = [q for q in met if q is not None]
            for unit in [a[1] for a in activities if a[0] == c[1]] or [None]:
                want[prove, name, c[0], unit, len(met), sum(known) if known else None] += 1
        if not own:
            want[prove, name, None, None, 0, None] += 1
    t = tables(spark, population=pop, contracts=contracts, providers=providers, managed_activities=[
        dict(zip(("ugact_id", "unges_id", "unadm_id", "activ_id", "comau_id", "desde_dt", "hasta_dt"), a)) for a in activities
    ])
    assert bag(relations.provider_contract_overlap(t)) == want


def test_later_restatements_do_not_change_features(spark):
    def row(start, version, load):
        return 1, version, Decimal(1), Decimal(1), start, start, dt.datetime(*load)

    early = [row(D(2020, 1, 1), 1, (2020, 2, 1)), row(D(2020, 1, 1), 2, (2020, 2, 20)), row(D(2020, 2, 1), 1, (2020, 3, 1)), row(D(2020, 3, 1), 1, (2020, 4, 1))]
    later = [row(D(2020, 2, 1), 2, (2021, 1, 1)), row(D(2020, 3, 1), 2, (2021, 1, 1))]
    columns = ["desde_dt", "prior_keys", "prior_rate", "load_lag", "month", "mid_month"]
    known = bag(models.fact_features(tables(spark, population=early)).select(columns))
    assert known == bag(models.fact_features(tables(spark, population=early + later)).select(columns))
    assert {k[0]: k[1:3] for k in known} == {D(2020, 1, 1): (0, 0), D(2020, 2, 1): (1, 1), D(2020, 3, 1): (2, 0.5)}


def test_scores_come_from_features_computed_once(spark):
    rows = [
        (k, v, Decimal(1), Decimal(1), D(y, 1, 1), D(y, 1, 31), dt.datetime(y, 2, v))
        for k in range(8) for y in (2018, 2019, 2021) for v in range(1, 2 + k % 2)
    ]
    scored = models.restatement_risk_model(tables(spark, population=rows))
    assert scored.inputFiles()  # the kept features; the tables themselves have no files
    assert bag(scored.select("uftrg_id", "desde_dt", "restated")) == Counter((k, D(2021, 1, 1), k % 2) for k in range(8))


def test_repeated_dimension_rows_leave_one_row_a_fact(spark):
    towns = [("M", "n", kind, None, None) for kind in ("RUR", "URB", None)] * 2
    t = tables(
        spark, population=[(1, 1, Decimal(1), Decimal(1), D(2020, 1, 1), D(2020, 1, 31), dt.datetime(2020, 2, 1))], municipalities=towns,
        municipal_services=[(5, "M", "02", 0, None, None), (5, "M", "01", 0, None, None), (5, "X", "09", 0, None, None)], contract_services=[(1, 1, 5, None, None)] * 2,
    )
    assert bag(models.fact_features(t).select("uftrg_id", "tprec_id", "tpent_id")) == Counter([(1, "02", "URB")])


def test_municipality_spells(spark):
    a, b, c = ("M", "n", "URB", D(2017, 1, 1), None), ("M", "n", "RUR", D(2017, 6, 1), D(2017, 7, 1)), ("M", "n", "MET", D(2016, 1, 1), D(2016, 12, 31))
    inverted = ("M", "n", "TUR", D(2018, 1, 1), D(2017, 1, 1))
    got = bag(relations.municipality_spell_overlaps(tables(spark, municipalities=[a, a, b, c, inverted])["municipalities"]))
    whole, part = (a[3], a[4], a[2]), (b[3], b[4], b[2])
    assert got == Counter({("M", *whole, *whole): 1, ("M", *whole, *part): 2})


def test_services_that_no_activity_covers(spark):
    since = (D(2017, 1, 1), None)
    t = tables(
        spark, contract_services=[(1, 10, 100, *since), (2, 10, 101, *since), (3, None, 101, *since), (4, 10, 101, D(2018, 1, 1), None)],
        contracts=[(10, 7, "P", *since)], coverage=[(7, "M1", *since), (7, "M2", D(2016, 1, 1), D(2017, 6, 30))],
        municipal_services=[(100, "M1", "0113", None, *since), (101, "M2", "0113", None, *since)],
    )
    assert bag(relations.uncovered_services(t)) == Counter({(2, 10, 7, "M2"): 1})


def test_contract_lifecycle_and_gaps(spark):
    pop = [(1, 1, Decimal(5), None, D(2022, m, 1), None, None) for m in (3, 5)] + [(1, 2, Decimal(7), None, D(2022, 5, 1), None, None)]
    t = tables(
        spark, population=pop, contracts=[(10, 7, "P", None, None), (11, 7, "P", None, None), (10, 8, "P", None, None)],
        contract_services=[(1, 10, 100, D(2022, 2, 10), None), (1, 10, 100, D(2022, 4, 1), D(2022, 3, 1))],
    )
    assert bag(relations.contract_lifecycle(t)) == Counter({(10, D(2022, 3, 1), D(2022, 5, 1), 2, Decimal(12)): 1, (11, None, None, 0, None): 1})
    assert bag(facts.fact_gap_months(t["population"], t["contract_services"])) == Counter((1, D(2022, m, 1)) for m in (2, 4, 6))


def test_profiles_and_code_variants(spark):
    t = tables(
        spark, coverage=[(3, "M", None, None), (3, "M", D(2017, 1, 1), None), (2, None, None, None), (2, "", None, None), (None, "M", None, None)],
        billing_types=[("M", " b1", None, None), ("M", "B1", None, None), ("M", " b1", None, None)],
    )
    nulls = {tuple(r)[:2]: tuple(r)[2:] for r in quality.null_profile(t).collect()}
    assert nulls["coverage", "elmun_id"] == (5, 1) and nulls["coverage", "desde_dt"] == (5, 4) and nulls["contracts", "ufuga_id"] == (0, 0)
    keys = {r[0]: tuple(r)[1:] for r in quality.key_profile(t).collect()}
    assert keys["coverage"] == (5, 1, 2, 2, "2")
    assert bag(quality.code_variants(t)) == Counter({("billing_types.tpgfa_id", " b1", "B1", 2): 1})
    months = {r[0]: tuple(r)[1:] for r in quality.active_contracts_by_month(tables(spark, contracts=[
        (1, 1, "P", D(2016, 1, 1), D(2016, 2, 1)), (1, 1, "P", D(2016, 1, 15), None), (2, 1, "P", D(2016, 3, 9), D(2016, 1, 1)),
    ])).collect()}
    assert len(months) == 90 and [months[D(2016, m, 1)][0] for m in (1, 2, 3, 4)] == [1, 1, 2, 1] and months[D(2015, 12, 1)] == (0, 0, 0)


def test_names_that_disagree(spark):
    t = tables(
        spark, providers=[("1", "Acme  SA", None, None), ("1", "acme sa", None, None), ("2", "ACME SA ", None, None), ("2", "Other", None, None)],
        municipalities=[("M", "Peñá", None, None, None), ("M", "peñá ", None, None, None), ("N", "x", None, None, None), ("N", "y", None, None, None)],
    )
    assert bag(quality.provider_name_conflicts(t["providers"])) == Counter({("id", "2", 2): 1, ("name", "acme sa", 2): 1})
    assert bag(quality.municipality_name_conflicts(t["municipalities"])) == Counter({("N", 2, 2): 1})


def test_first_link_that_fails(spark):
    since, names = (D(2017, 1, 1), None), relations.LINKS
    lacks = lambda link: [i for i in range(len(names) + 1) if names[i:i + 1] != (link,)]  # the last fact lacks none
    activity = lambda i: {"ugact_id": i, "activ_id": 1, "comau_id": "01", "desde_dt": since[0], "hasta_dt": None}
    t = tables(
        spark, population=[(i, 1, None, None, D(2017, 7, 1), None if i == 0 else D(2017, 7, 31), None) for i in range(len(names) + 1)],
        contract_services=[(i, i, i, *since) for i in lacks("service")],
        contracts=[(i, i, f"P{i}", D(2018, 1, 1) if names[i:i + 1] == ("sibling",) else since[0], None) for i in lacks("contract")],
        contract_periods=[(i, D(2017, 7, 1)) for i in lacks("period_registered")],
        managed_activities=[activity(i) for i in lacks("activity")],
        municipal_services=[(i, f"M{i}", "0113", None, *since) for i in lacks("municipal_service")],
        municipalities=[(f"M{i}", "n", "URB", *since) for i in lacks("typology")],
        coverage=[(i, f"M{i}", *since) for i in lacks("coverage")],
        providers=[(f"P{i}", "n", None, None) for i in lacks("provider")],
    )
    assert {r["uftrg_id"]: r["failed_link"] for r in relations.unconnected_facts(t).collect()} == dict(enumerate(names))
