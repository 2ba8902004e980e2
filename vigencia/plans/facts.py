"""Jobs over the population fact table alone: versions, loads, quality, trends.

Every aggregate here groups by the contract service and period start or by
month, and is written as a two-level aggregate where a count of distinct keys
is needed, so a hot contract service is combined map-side instead of being
sent whole to one task.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigencia.operators.versions import distinct_rows, flag_global_max_version, latest_version
from vigencia.period import DATA_SPAN, Period

POPULATION_COLUMNS = ("uftrg_id", "versi_id", "pobin_qt", "pobla_qt", "desde_dt", "hasta_dt", "carga_ts")
TOTAL = "decimal(38,4)"


def current_population(population: DataFrame) -> DataFrame:
    """Rows carrying the top version of their (uftrg_id, desde_dt); ties stay."""
    return latest_version(population).select(*POPULATION_COLUMNS)


def version_flags(population: DataFrame) -> DataFrame:
    """Every row, its version replaced by 1/0: equal to the table-wide maximum."""
    return flag_global_max_version(population).select(*POPULATION_COLUMNS)


def population_dedup(population: DataFrame) -> DataFrame:
    """One row per distinct row; rows differing only in load time all stay."""
    return distinct_rows(population.select(*POPULATION_COLUMNS))


# --- Validation on load ------------------------------------------------------

QUARANTINE_REASONS = (
    "null_key", "null_version", "null_measure", "negative_measure",
    "open_period", "inverted_period", "unknown_service",
)


def quarantine_reason(known_service: Column) -> Column:
    """The first failing check of a fact row, or NULL for a clean row."""
    zero = F.lit(Decimal(0))
    checks = [
        (F.col("uftrg_id").isNull() | F.col("desde_dt").isNull(), "null_key"),
        (F.col("versi_id").isNull(), "null_version"),
        (F.col("pobin_qt").isNull() | F.col("pobla_qt").isNull(), "null_measure"),
        ((F.col("pobin_qt") < zero) | (F.col("pobla_qt") < zero), "negative_measure"),
        (F.col("hasta_dt").isNull(), "open_period"),
        (F.col("hasta_dt") < F.col("desde_dt"), "inverted_period"),
        (~known_service, "unknown_service"),
    ]
    expr = None
    for cond, reason in checks:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def classify_facts(population: DataFrame, contract_services: DataFrame) -> DataFrame:
    """Every fact row once, with the reason it is unfit for reporting (or NULL).

    Known service ids are the distinct ids of contract_services, a table much
    smaller than the facts; the left join keeps every fact row.
    """
    known = contract_services.where(F.col("uftrg_id").isNotNull()).select("uftrg_id").distinct()
    known = known.withColumn("_known", F.lit(True))
    j = population.join(known, on="uftrg_id", how="left")
    return j.select(*POPULATION_COLUMNS, quarantine_reason(F.col("_known").isNotNull()).alias("reason"))


def write_quarantine(classified: DataFrame, out_path: str, mode: str = "errorifexists") -> DataFrame:
    """Write clean rows and quarantined rows as two tables in one pass.

    The output is one folder partitioned by ``target``: ``target=validated``
    holds clean rows, ``target=quarantine`` rows with a reason. Returns the
    row count per reason read back from the written tables.
    """
    tagged = classified.withColumn(
        "target", F.when(F.col("reason").isNull(), F.lit("validated")).otherwise(F.lit("quarantine"))
    )
    tagged.write.mode(mode).partitionBy("target").parquet(out_path)
    spark = classified.sparkSession
    written = spark.read.parquet(out_path)
    return written.groupBy("target", "reason").agg(F.count(F.lit(1)).alias("n_rows"))


def read_quarantine(spark, out_path: str) -> DataFrame:
    """Both written tables as one DataFrame of classified rows."""
    return spark.read.parquet(out_path).select(*POPULATION_COLUMNS, "reason")


# --- Restatements and loads --------------------------------------------------

def restatement_audit(population: DataFrame) -> DataFrame:
    """Per (uftrg_id, desde_dt): rows, versions, version range, load range, top-version rows."""
    base = population.where(F.col("uftrg_id").isNotNull() & F.col("desde_dt").isNotNull())
    per_v = base.groupBy("uftrg_id", "desde_dt", "versi_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("carga_ts").alias("lo"), F.max("carga_ts").alias("hi")
    )
    g = per_v.groupBy("uftrg_id", "desde_dt").agg(
        F.sum("n").alias("n_rows"),
        F.count("versi_id").alias("n_versions"),
        F.min("versi_id").alias("min_version"),
        F.max("versi_id").alias("max_version"),
        F.min("lo").alias("first_load"),
        F.max("hi").alias("last_load"),
        F.max_by("n", "versi_id").alias("top_rows"),
    )
    return g.select(
        "uftrg_id", "desde_dt", "n_rows", "n_versions", "min_version", "max_version",
        "first_load", "last_load",
        F.when(F.col("max_version").isNull(), F.lit(0).cast("bigint")).otherwise(F.col("top_rows")).alias("top_rows"),
    )


def late_restatements(population: DataFrame, lag_days: int = 90) -> DataFrame:
    """Rows loaded more than ``lag_days`` after their period ended."""
    lag = F.datediff(F.to_date("carga_ts"), F.col("hasta_dt"))
    return population.where(
        F.col("hasta_dt").isNotNull() & F.col("carga_ts").isNotNull() & (lag > F.lit(lag_days))
    ).select("uftrg_id", "desde_dt", "hasta_dt", "versi_id", "carga_ts", lag.cast("int").alias("lag_days"))


def monthly_totals(current: DataFrame) -> DataFrame:
    """Per month of ``desde_dt``: facts, rows and measure sums of current rows."""
    per_fact = current.where(F.col("desde_dt").isNotNull()).groupBy("uftrg_id", "desde_dt").agg(
        F.count(F.lit(1)).alias("n"), F.sum("pobin_qt").alias("pi"), F.sum("pobla_qt").alias("pl")
    )
    return per_fact.groupBy(F.trunc("desde_dt", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("n_facts"),
        F.sum("n").alias("n_rows"),
        F.sum("pi").cast(TOTAL).alias("total_pobin"),
        F.sum("pl").cast(TOTAL).alias("total_pobla"),
    )


def population_by_month(population: DataFrame) -> DataFrame:
    return monthly_totals(current_population(population))


# --- Coverage of facts over time ---------------------------------------------

def month_starts(frm: Column, to: Column) -> Column:
    """Array of first days of the months from ``frm``'s month to ``to``'s month."""
    return F.sequence(F.trunc(frm, "month"), F.trunc(to, "month"), F.expr("INTERVAL 1 MONTH"))


def fact_gap_months(population: DataFrame, contract_services: DataFrame, span: Period = DATA_SPAN) -> DataFrame:
    """Months a contract service was valid in but reported no fact.

    Each valid service row is expanded to the months of the span it overlaps;
    the expansion is bounded by the span's length, not by the data.
    """
    lo, hi = F.lit(span.start), F.lit(span.end)
    s = contract_services.where(
        F.col("uftrg_id").isNotNull() & F.col("desde_dt").isNotNull()
        & (F.col("hasta_dt").isNull() | (F.col("hasta_dt") >= F.col("desde_dt")))
        & (F.col("desde_dt") <= hi) & (F.col("hasta_dt").isNull() | (F.col("hasta_dt") >= lo))
    )
    first = F.greatest(F.col("desde_dt"), lo)
    last = F.least(F.coalesce(F.col("hasta_dt"), hi), hi)
    expected = s.select("uftrg_id", F.explode(month_starts(first, last)).alias("month_start")).distinct()
    seen = population.where(F.col("uftrg_id").isNotNull() & F.col("desde_dt").isNotNull()).select(
        "uftrg_id", F.trunc("desde_dt", "month").alias("month_start")
    ).distinct()
    return expected.join(seen, on=["uftrg_id", "month_start"], how="left_anti")


# --- Statistics ----------------------------------------------------------------

def approx_population_quantiles(population: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of current inhabitants per month.

    ``percentile_approx`` keeps a mergeable sketch per partition, so no month
    is gathered into one task; with the default accuracy the rank error is at
    most ``n / accuracy``.
    """
    cur = current_population(population).where(F.col("pobin_qt").isNotNull())
    g = cur.groupBy(F.trunc("desde_dt", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.percentile_approx(F.col("pobin_qt").cast("double"), [0.5, 0.9], accuracy).alias("q"),
    )
    return g.select("month_start", "n_rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def heavy_contract_services(population: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Contract services holding at least ``min_share`` of the fact rows.

    Counts are exact (a partial-aggregated count per id); the total is a
    one-row aggregate broadcast to the per-id counts.
    """
    rows = population.where(F.col("uftrg_id").isNotNull())
    per_id = rows.groupBy("uftrg_id").agg(F.count(F.lit(1)).alias("est_rows"))
    total = rows.agg(F.count(F.lit(1)).alias("_n"))
    j = per_id.join(F.broadcast(total), how="inner", on=F.lit(True))
    return j.where(F.col("est_rows") >= F.col("_n") * F.lit(min_share)).select(
        "uftrg_id", "est_rows", (F.col("est_rows") / F.col("_n")).alias("est_share")
    )


def monthly_values(current: DataFrame) -> DataFrame:
    """Sum of inhabitants per contract service and month of period start."""
    return current.where(F.col("pobin_qt").isNotNull() & F.col("uftrg_id").isNotNull()).groupBy(
        "uftrg_id", F.trunc("desde_dt", "month").alias("month_start")
    ).agg(F.sum("pobin_qt").cast(TOTAL).alias("value"))


def population_anomalies(population: DataFrame, threshold: float = 5.0, min_months: int = 6) -> DataFrame:
    """Months whose value lies more than ``threshold`` MADs from the service's median.

    A service has at most one value per calendar month, so the exact medians
    are taken over groups bounded by the number of months.
    """
    v = monthly_values(current_population(population))
    stats = v.groupBy("uftrg_id").agg(
        F.count(F.lit(1)).alias("n"), F.median(F.col("value").cast("double")).alias("med")
    ).where(F.col("n") >= min_months)
    dev = v.join(stats, "uftrg_id").withColumn("dev", F.abs(F.col("value").cast("double") - F.col("med")))
    mad = dev.groupBy("uftrg_id").agg(F.median("dev").alias("mad"))
    out = dev.join(mad, "uftrg_id").where((F.col("mad") > 0) & (F.col("dev") > F.lit(threshold) * F.col("mad")))
    return out.select(
        "uftrg_id", "month_start", "value", "med",
        ((F.col("value").cast("double") - F.col("med")) / F.col("mad")).alias("score"),
    )


FORECAST_WINDOW = Period(dt.date(2021, 7, 1), dt.date(2022, 6, 30))


def population_forecast(population: DataFrame, window: Period = FORECAST_WINDOW, min_months: int = 6) -> DataFrame:
    """Next month's inhabitants from a least-squares line over the window's months.

    The fit needs only five sums per service, so it is a plain aggregate. Versions
    are compared within one start day, so days outside the window are left out first.
    """
    recent = population.where(F.col("desde_dt").between(F.lit(window.start), F.last_day(F.lit(window.end))))
    v = monthly_values(current_population(recent)).where(
        F.col("month_start").between(F.lit(window.start), F.lit(window.end))
    )
    t = F.months_between(F.col("month_start"), F.lit(window.start)).cast("double")
    y = F.col("value").cast("double")
    s = v.groupBy("uftrg_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(t).alias("st"), F.sum(y).alias("sy"),
        F.sum(t * t).alias("stt"), F.sum(t * y).alias("sty"),
    ).where(F.col("n") >= min_months)
    n = F.col("n").cast("double")
    slope = (n * F.col("sty") - F.col("st") * F.col("sy")) / (n * F.col("stt") - F.col("st") * F.col("st"))
    s = s.withColumn("slope", slope)
    intercept = (F.col("sy") - F.col("slope") * F.col("st")) / n
    horizon = float(len(window.months()))
    return s.select(
        "uftrg_id", F.col("n").cast("int").alias("n_months"), "slope",
        (intercept + F.lit(horizon) * F.col("slope")).alias("forecast"),
    )
