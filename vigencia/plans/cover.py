"""Validity across several dated tables: rows joined by key hold only on the days that all of them share."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigencia.operators.intervals import coalesce_spans
from vigencia.plans.report import COLLECTION_ACTIVITIES
from vigencia.tables import Tables

#: The day on which the warehouse extract was taken.
EXTRACT_DAY = dt.date(2022, 6, 24)


def _while_valid(x: DataFrame | None, dim: DataFrame, on: list[str], *columns: str) -> DataFrame:
    """Joins ``dim`` on keys and narrows ``v_from`` to ``v_to`` (NULL: open) to the days valid on both sides; none, no row."""
    valid = dim.where(F.col("desde_dt").isNotNull() & (F.col("hasta_dt").isNull() | (F.col("hasta_dt") >= F.col("desde_dt"))))
    dim = valid.select(*on, *columns, F.col("desde_dt").alias("d_from"), F.col("hasta_dt").alias("d_to")).distinct()
    if x is None:
        return dim.withColumnsRenamed({"d_from": "v_from", "d_to": "v_to"})
    x = x.join(dim, on).withColumn("v_from", F.greatest("v_from", "d_from")).withColumn("v_to", F.least("v_to", "d_to"))
    return x.where(F.col("v_to").isNull() | (F.col("v_from") <= F.col("v_to"))).drop("d_from", "d_to")


def _latest_served(population: DataFrame, day: dt.date) -> DataFrame:
    """Population served by each contract service at its latest fact start up to ``day``, highest version, repeated rows added."""
    known = population.where(F.col("desde_dt") <= F.lit(day)).where("uftrg_id is not null and versi_id is not null")
    per_version = known.groupBy("uftrg_id", "desde_dt", "versi_id").agg(F.sum("pobla_qt").alias("q"))
    return per_version.groupBy("uftrg_id").agg(F.max_by("q", F.struct("desde_dt", "versi_id")).alias("q"))


def service_cover_outlook(t: Tables, day: dt.date = EXTRACT_DAY) -> DataFrame:
    """Until when each municipality and collection type covered on ``day`` stays covered without a gap.

    A pair is covered while a municipal service, a contract service and its contract are
    valid together. ``covered_until`` ends the unbroken run around ``day``, whichever
    contracts make it up, and is NULL if it never ends; ``resumes_on`` is the first covered
    day after it. ``n_contracts`` cover the pair on ``day``, and ``pobla_qt`` people are
    served by their services. NULL codes form pairs of their own; repeated rows change
    nothing. Rows that end before ``day`` are left out at the scans.
    """
    ahead = lambda table: t[table].where(F.col("hasta_dt").isNull() | (F.col("hasta_dt") >= F.lit(day)))
    x = _while_valid(None, ahead("municipal_services"), ["muntr_id"], "elmun_id", "tprec_id")
    x = _while_valid(x, ahead("contract_services"), ["muntr_id"], "uftrg_id", "ufuga_id")
    x = _while_valid(x, ahead("contracts"), ["ufuga_id"]).withColumn("pair", F.struct("elmun_id", "tprec_id"))

    spans = coalesce_spans(x, ["pair"], "v_from", "v_to")
    around = F.col("span_from") <= F.lit(day)  # all spans end on the day or later
    runs = spans.groupBy("pair").agg(
        F.count_if(around).alias("covered"), F.max(F.when(around, F.col("span_to"))).alias("covered_until"),
        F.min(F.when(~around, F.col("span_from"))).alias("resumes_on"),
    ).where("covered > 0")
    today = x.where(F.col("v_from") <= F.lit(day)).select("pair", "ufuga_id", "uftrg_id").distinct()
    contracts = today.groupBy("pair").agg(F.count_distinct("ufuga_id").alias("n_contracts"))
    people = today.select("pair", "uftrg_id").distinct().join(_latest_served(t["population"], day), "uftrg_id").groupBy("pair").agg(
        F.sum("q").cast("decimal(38,4)").alias("pobla_qt")
    )
    return runs.join(contracts, "pair").join(people, "pair", "left").select(
        "pair.elmun_id", "pair.tprec_id", "covered_until", "resumes_on", "n_contracts", "pobla_qt"
    )


LINK_CODES = ("uftrg_id", "ufuga_id", "unfac_id", "unadm_id", "activ_id", "unges_id", "elmun_id", "tprec_id", "tpent_id")


def service_link_history(t: Tables) -> DataFrame:
    """To which contract, provider, administrative unit and municipality each contract service belonged, and when.

    A link holds on the days on which its contract service, contract, collection activity
    (with a community), municipal service, municipality spell and coverage are all valid.
    Days are merged per set of codes into unbroken runs, ``valid_to`` NULL if one never
    ends, so rows of equal codes neither overlap nor touch. Repeated rows change nothing.
    """
    collection: Column = F.col("activ_id").isin(*COLLECTION_ACTIVITIES) & F.col("comau_id").isNotNull()
    named = t["providers"].select(F.col("prove_id").alias("unfac_id")).distinct()
    x = _while_valid(None, t["contract_services"].where("uftrg_id is not null"), ["ufuga_id"], "uftrg_id", "muntr_id")
    x = _while_valid(x, t["contracts"].join(named, "unfac_id", "left_semi"), ["ufuga_id"], "ugact_id", "unfac_id")
    x = _while_valid(x, t["managed_activities"].where(collection), ["ugact_id"], "unadm_id", "activ_id", "unges_id")
    x = _while_valid(x, t["municipal_services"], ["muntr_id"], "elmun_id", "tprec_id")
    x = _while_valid(x, t["coverage"], ["ugact_id", "elmun_id"])
    x = _while_valid(x, t["municipalities"], ["elmun_id"], "tpent_id")
    spans = coalesce_spans(x.withColumn("codes", F.struct(*LINK_CODES)), ["codes"], "v_from", "v_to")
    return spans.select("codes.*", F.col("span_from").alias("valid_from"), F.col("span_to").alias("valid_to"))
