"""Validity relations across tables: gaps, overlaps and broken links.

These jobs explain why facts drop out of the report or count twice. Whether a
fact connects depends only on its key and interval, so link tests run on the
distinct fact keys and only the final answer is joined back to the fact rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigencia.functions.temporal import active_in, covers, overlaps, share_a_day
from vigencia.operators.intervals import bucketed_interval_join, overlap_pair_counts, well_formed
from vigencia.operators.versions import latest_version
from vigencia.period import JULY_2017, Period
from vigencia.plans import report
from vigencia.tables import Tables

INTERVAL_TABLES = (
    "population", "contract_services", "contracts", "managed_activities", "coverage",
    "municipal_services", "municipalities", "billing_types", "assignments",
)


def interval_anomalies(t: Tables) -> DataFrame:
    """Per dated table: missing starts, inverted intervals, keys with overlapping rows."""
    frames = []
    for name in INTERVAL_TABLES:
        df = t[name]
        key = df.columns[0]
        base = df.agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("desde_dt").isNull()).alias("null_start"),
            F.count_if(F.col("hasta_dt") < F.col("desde_dt")).alias("inverted"),
        )
        keys = overlap_pair_counts(df, [key]).agg(F.count_if(F.col("overlap_pairs") > 0).alias("overlapping_keys"))
        frames.append(base.join(F.broadcast(keys), on=F.lit(True)).select(
            F.lit(name).alias("table_name"),
            *[F.col(c).cast("bigint") for c in ("n_rows", "null_start", "inverted", "overlapping_keys")],
        ))
    return reduce(lambda a, b: a.unionByName(b), frames)


def _far() -> Column:
    """A date later than any real one, standing for an open end."""
    return F.lit("9999-12-31").cast("date")


def _spell_order(p: str):
    """Total order of distinct spells: start, end (NULL last), typology, name."""
    return F.struct(
        F.col(f"{p}desde_dt"), F.coalesce(F.col(f"{p}hasta_dt"), _far()), F.col(f"{p}hasta_dt").isNull(),
        F.col(f"{p}tpent_id").isNotNull(), F.coalesce(F.col(f"{p}tpent_id"), F.lit("")),
        F.col(f"{p}elmun_nm").isNotNull(), F.coalesce(F.col(f"{p}elmun_nm"), F.lit("")),
    )


def municipality_spell_overlaps(municipalities: DataFrame) -> DataFrame:
    """Unordered pairs of overlapping typology spells of one municipality.

    Identical rows are first counted, so copies pair among themselves
    arithmetically; distinct spells are paired through the month-bucketed
    interval join, which only compares spells alive in the month of the later
    start. Each pair row is then repeated by the product of the copies.
    """
    cols = ["elmun_id", "elmun_nm", "tpent_id", "desde_dt", "hasta_dt"]
    m = municipalities.where(F.col("elmun_id").isNotNull() & well_formed())
    d = m.groupBy(*cols).agg(F.count(F.lit(1)).alias("c"))
    out_cols = ["elmun_id", "desde_dt_1", "hasta_dt_1", "tpent_id_1", "desde_dt_2", "hasta_dt_2", "tpent_id_2"]

    same = d.where(F.col("c") >= 2).select(
        "elmun_id",
        F.col("desde_dt").alias("desde_dt_1"), F.col("hasta_dt").alias("hasta_dt_1"), F.col("tpent_id").alias("tpent_id_1"),
        F.col("desde_dt").alias("desde_dt_2"), F.col("hasta_dt").alias("hasta_dt_2"), F.col("tpent_id").alias("tpent_id_2"),
        F.floor(F.col("c") * (F.col("c") - 1) / 2).alias("_times"),
    )
    left = d.select("elmun_id", *[F.col(c).alias(f"a_{c}") for c in cols[1:]], F.col("c").alias("a_c"))
    right = d.select("elmun_id", *[F.col(c).alias(f"b_{c}") for c in cols[1:]], F.col("c").alias("b_c"))
    cond = share_a_day("a_desde_dt", "a_hasta_dt", "b_desde_dt", "b_hasta_dt") & (
        _spell_order("a_") < _spell_order("b_")
    )
    pairs = bucketed_interval_join(
        left, right, ("a_desde_dt", "a_hasta_dt"), ("b_desde_dt", "b_hasta_dt"), cond, on=["elmun_id"]
    ).select(
        "elmun_id",
        F.col("a_desde_dt").alias("desde_dt_1"), F.col("a_hasta_dt").alias("hasta_dt_1"), F.col("a_tpent_id").alias("tpent_id_1"),
        F.col("b_desde_dt").alias("desde_dt_2"), F.col("b_hasta_dt").alias("hasta_dt_2"), F.col("b_tpent_id").alias("tpent_id_2"),
        (F.col("a_c") * F.col("b_c")).alias("_times"),
    )
    both = same.unionByName(pairs)
    return both.withColumn("_i", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_times")))).select(*out_cols)


def uncovered_services(t: Tables, period: Period = JULY_2017) -> DataFrame:
    """Active services whose municipality the contract's activity does not cover."""
    s, e = period.start, period.end
    services = t["contract_services"].where(active_in("desde_dt", "hasta_dt", s, e)).select(
        "uftrg_id", "ufuga_id", "muntr_id"
    )
    contracts = t["contracts"].select("ufuga_id", "ugact_id")
    mservices = t["municipal_services"].where(active_in("desde_dt", "hasta_dt", s, e)).select("muntr_id", "elmun_id")
    x = services.join(contracts, "ufuga_id").join(mservices, "muntr_id").select(
        "uftrg_id", "ufuga_id", "ugact_id", "elmun_id"
    ).distinct()
    cov = t["coverage"].where(active_in("desde_dt", "hasta_dt", s, e)).select("ugact_id", "elmun_id")
    return x.join(cov, on=["ugact_id", "elmun_id"], how="left_anti").select("uftrg_id", "ufuga_id", "ugact_id", "elmun_id")


LINKS = (
    "open_end", "service", "contract", "period_registered", "activity",
    "municipal_service", "typology", "coverage", "provider", "sibling",
)


_FACT = ("uftrg_id", "desde_dt", "hasta_dt")


def _follow(x: DataFrame, link: DataFrame, on: list[str], passed: int, keep: tuple[str, ...] = (), residual: Column | None = None) -> DataFrame:
    """Joins ``link`` to the rows that have passed ``passed`` links; the others stay as they are.

    Only ``keep`` goes on, and only in rows that met the link, so those that stop
    early fold into one row a fact.
    """
    going = F.col("_passed") == passed
    x = report._join(x, link.withColumn("_met", F.lit(True)), on, "left", going if residual is None else going & residual)
    met = F.col("_met").isNotNull()
    return x.select(
        *_FACT, F.when(met, F.lit(passed + 1)).otherwise(F.col("_passed")).alias("_passed"), *[F.when(met, F.col(c)).alias(c) for c in keep]
    ).distinct()


def unconnected_facts(t: Tables, period: Period = JULY_2017) -> DataFrame:
    """Current facts of the period missing from the report, with the first failing link.

    One chain of left joins over the distinct fact keys counts how many links each
    combination passes; the furthest one of each key decides.
    """
    s, e = period.start, period.end
    active = active_in("desde_dt", "hasta_dt", s, e)
    cur = latest_version(t["population"].where(F.col("desde_dt").between(F.lit(s), F.lit(e))))
    x = cur.select(*_FACT, F.col("hasta_dt").isNotNull().cast("int").alias("_passed")).distinct()

    services = t["contract_services"].where(active).select(
        "uftrg_id", "ufuga_id", "muntr_id", F.col("desde_dt").alias("t_from"), F.col("hasta_dt").alias("t_to")
    )
    x = _follow(x, services, ["uftrg_id"], 1, ("ufuga_id", "muntr_id"), covers("t_from", "t_to", "desde_dt", "hasta_dt"))
    contracts = t["contracts"].where("ugact_id is not null").select("ufuga_id", F.col("ufuga_id").alias("contract"), "ugact_id", "unfac_id").distinct()
    x = _follow(x, contracts, ["ufuga_id"], 2, ("contract", "muntr_id", "ugact_id", "unfac_id"))
    periods = t["contract_periods"].select(F.col("ufuga_id").alias("contract"), "desde_dt").distinct()
    x = _follow(x, periods, ["contract", "desde_dt"], 3, ("muntr_id", "ugact_id", "unfac_id"))
    activities = t["managed_activities"].where(
        active & F.col("activ_id").isin(*report.COLLECTION_ACTIVITIES) & F.col("comau_id").isNotNull()
    ).select("ugact_id").distinct()
    x = _follow(x, activities, ["ugact_id"], 4, ("muntr_id", "ugact_id", "unfac_id"))
    places = t["municipal_services"].where(active).select("muntr_id", "elmun_id").distinct()
    x = _follow(x, places, ["muntr_id"], 5, ("elmun_id", "ugact_id", "unfac_id"))
    spells = t["municipalities"].select("elmun_id", F.col("desde_dt").alias("s_from"), F.col("hasta_dt").alias("s_to"))
    x = _follow(x, spells, ["elmun_id"], 6, ("elmun_id", "ugact_id", "unfac_id"), covers("s_from", "s_to", "desde_dt", "hasta_dt"))
    coverage = t["coverage"].where(active).select("ugact_id", "elmun_id").distinct()
    x = _follow(x, coverage, ["ugact_id", "elmun_id"], 7, ("ugact_id", "unfac_id"))
    providers = t["providers"].select(F.col("prove_id").alias("unfac_id")).distinct()
    x = _follow(x, providers, ["unfac_id"], 8, ("ugact_id", "unfac_id"))
    siblings = report._sibling_counts(x.where("_passed = 9"), t["contracts"]).drop("n_uf")
    x = _follow(x, siblings, ["ugact_id", "unfac_id", "desde_dt", "hasta_dt"], 9)

    failed = x.groupBy(*_FACT).agg(F.max("_passed").alias("_passed")).where(F.col("_passed") < len(LINKS)).select(
        *[F.col(c).alias(f"_k_{c}") for c in _FACT], F.get(F.array(*map(F.lit, LINKS)), F.col("_passed")).alias("failed_link")
    )
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in _FACT])
    return cur.join(failed, same).select("uftrg_id", "desde_dt", "versi_id", "failed_link")


def contract_lifecycle(t: Tables) -> DataFrame:
    """Per contract: first and last month with facts on its services, months with facts, inhabitants."""
    cur = latest_version(t["population"])
    per_month = cur.groupBy("uftrg_id", F.trunc("desde_dt", "month").alias("m")).agg(F.sum("pobin_qt").alias("q"))
    links = t["contract_services"].where(F.col("uftrg_id").isNotNull() & F.col("ufuga_id").isNotNull()).select(
        "uftrg_id", "ufuga_id"
    ).distinct()
    x = per_month.join(links, "uftrg_id").groupBy("ufuga_id").agg(
        F.min("m").alias("first_month"), F.max("m").alias("last_month"),
        F.count_distinct("m").alias("n_months"), F.sum("q").alias("total_pobin"),
    )
    contracts = t["contracts"].where(F.col("ufuga_id").isNotNull()).select("ufuga_id").distinct()
    out = contracts.join(x, "ufuga_id", "left")
    return out.select(
        "ufuga_id", "first_month", "last_month",
        F.coalesce(F.col("n_months"), F.lit(0)).cast("bigint").alias("n_months"),
        F.col("total_pobin").cast("decimal(38,4)").alias("total_pobin"),
    )


def fact_municipality_typology(t: Tables) -> DataFrame:
    """Each fact with the typology spells covering its whole period, through its services.

    The chain is resolved once per distinct fact interval, then joined to the
    fact rows.
    """
    pop = t["population"].where(F.col("hasta_dt").isNotNull())
    keys = pop.select("uftrg_id", "desde_dt", "hasta_dt").distinct()
    svc = t["contract_services"].select("uftrg_id", "muntr_id")
    ms = t["municipal_services"].select("muntr_id", "elmun_id")
    mu = t["municipalities"].select(
        "elmun_id", "tpent_id", F.col("desde_dt").alias("s_from"), F.col("hasta_dt").alias("s_to")
    )
    chain = keys.join(svc, "uftrg_id").join(ms, "muntr_id")
    chain = report._join(chain, mu, ["elmun_id"], residual=covers("s_from", "s_to", "desde_dt", "hasta_dt"))
    chain = chain.select("uftrg_id", "desde_dt", "hasta_dt", "elmun_id", "tpent_id")
    return pop.join(chain, ["uftrg_id", "desde_dt", "hasta_dt"]).select(
        "uftrg_id", "versi_id", "desde_dt", "hasta_dt", "elmun_id", "tpent_id"
    )


_TOTALS = ("n", "known", "q")


def _sums() -> list[Column]:
    return [F.sum(c).cast("decimal(38,4)" if c == "q" else "bigint").alias(c) for c in _TOTALS]


def _since(facts: DataFrame, date: str, days: DataFrame) -> DataFrame:
    """For each of ``days``: totals of the facts whose ``date`` is that day or later.

    The window sorts one row a day.
    """
    asked = days.select("day", *[F.lit(0).cast(facts.schema[c].dataType).alias(c) for c in _TOTALS])
    daily = facts.select(F.col(date).alias("day"), *_TOTALS).unionByName(asked).groupBy("day").agg(*_sums())
    later = Window.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("day", *[F.sum(c).over(later).alias(c) for c in _TOTALS])


def _facts_in_time(spans: DataFrame, facts: DataFrame) -> DataFrame:
    """Per interval (c_from, c_to): totals of the facts that overlap it, if there are any.

    Facts that end on its first day or later overlap it, unless they start after
    its last day; both are read off running totals per day. That holds only where
    neither interval is inverted, so the few inverted ones are compared one by one.
    """
    inverted_span = F.coalesce(F.col("c_to") < F.col("c_from"), F.lit(False))
    inverted_fact = F.col("p_to") < F.col("p_from")
    straight, usual = spans.where(~inverted_span), facts.where(~inverted_fact)
    after = F.date_add("c_to", 1)
    ended = _since(usual, "p_to", straight.select(F.col("c_from").alias("day")))
    begun = _since(usual, "p_from", straight.where("c_to is not null").select(after.alias("day")))
    begun = begun.select(F.col("day").alias("b_day"), *[F.col(c).alias(f"b_{c}") for c in _TOTALS])
    counted = straight.join(ended, F.col("c_from") == F.col("day")).join(begun, after == F.col("b_day"), "left").select(
        "c_from", "c_to", *[(F.col(c) - F.coalesce(F.col(f"b_{c}"), F.lit(0).cast(ended.schema[c].dataType))).alias(c) for c in _TOTALS]
    )
    pairs = [
        bucketed_interval_join(left, right, ("c_from", "c_to"), ("p_from", "p_to"), overlaps("c_from", "c_to", "p_from", "p_to"))
        .select("c_from", "c_to", *_TOTALS)
        for left, right in ((spans.where(inverted_span), facts), (straight, facts.where(inverted_fact)))
    ]
    return reduce(DataFrame.unionByName, [counted, *pairs]).groupBy("c_from", "c_to").agg(*_sums())


def provider_contract_overlap(t: Tables) -> DataFrame:
    """Every provider with its contracts and the facts overlapping each contract in time.

    No key links facts to contracts, so facts are first added up per distinct
    interval. The totals for each distinct contract interval then come from
    running totals per day and are joined back to the contract rows.
    """
    pop = t["population"].where(F.col("desde_dt").isNotNull() & F.col("hasta_dt").isNotNull())
    facts = pop.groupBy(F.col("desde_dt").alias("p_from"), F.col("hasta_dt").alias("p_to")).agg(
        F.count(F.lit(1)).alias("n"), F.count("pobin_qt").alias("known"),
        F.coalesce(F.sum("pobin_qt"), F.lit(0)).cast("decimal(38,4)").alias("q"),
    )
    contracts = t["contracts"]
    spans = contracts.where(F.col("desde_dt").isNotNull()).select(
        F.col("desde_dt").alias("c_from"), F.col("hasta_dt").alias("c_to")
    ).distinct()
    c = contracts.select("ufuga_id", "ugact_id", "unfac_id", "desde_dt", "hasta_dt")
    c = c.join(
        _facts_in_time(spans, facts), (F.col("desde_dt") == F.col("c_from")) & F.col("hasta_dt").eqNullSafe(F.col("c_to")), "left"
    ).drop("c_from", "c_to")
    acts = t["managed_activities"].select(F.col("ugact_id").alias("_g"), "unges_id")
    c = c.join(acts, F.col("ugact_id") == F.col("_g"), "left").drop("_g")
    prov = t["providers"].select("prove_id", "prove_nm")
    out = prov.join(c, F.col("prove_id") == F.col("unfac_id"), "left")
    return out.select(
        "prove_id", "prove_nm", "ufuga_id", "unges_id",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_facts"),
        F.when(F.col("known") > 0, F.col("q")).alias("total_pobin"),
    )
