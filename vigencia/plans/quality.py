"""Load checks and profiles across the twelve tables.

Each profile is one aggregate per table (a single scan), and the per-table
results are unioned; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt
import unicodedata
from collections.abc import Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from vigencia.functions.temporal import active_in
from vigencia.period import JULY_2017, Period
from vigencia.tables import DATED_TABLES, TABLE_NAMES, Tables


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_profile(t: Tables) -> DataFrame:
    """NULL count of every column of every table, with the table's row count."""
    frames = []
    for name in TABLE_NAMES:
        df = t[name]
        cols = df.columns
        agg = df.agg(
            F.count(F.lit(1)).alias("n_rows"),
            *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
        )
        pairs = ", ".join(f"'{c.lower()}', _n{i}" for i, c in enumerate(cols))
        frames.append(agg.select(
            F.lit(name).alias("table_name"), "n_rows",
            F.expr(f"stack({len(cols)}, {pairs}) AS (column_name, n_null)"),
        ).select("table_name", "column_name", "n_rows", F.col("n_null").cast("bigint")))
    return _union(frames)


def key_profile(t: Tables) -> DataFrame:
    """The first column of each table as a key: rows, NULLs, distinct values, heaviest value.

    Counts per value are a partial aggregate; ties on the heaviest count go to
    the smallest value in the column's own order.
    """
    frames = []
    for name in TABLE_NAMES:
        df = t[name]
        k = df.columns[0]
        per = df.groupBy(F.col(k).alias("v")).agg(F.count(F.lit(1)).alias("c"))
        nn = F.col("v").isNotNull()
        agg = per.agg(
            F.sum("c").alias("n_rows"),
            F.coalesce(F.sum(F.when(~nn, F.col("c"))), F.lit(0)).alias("n_null"),
            F.count("v").alias("n_distinct"),
            F.max(F.when(nn, F.col("c"))).alias("max_rows"),
            F.min_by(F.col("v"), F.when(nn, F.struct((-F.col("c")).alias("neg"), F.col("v").alias("v")))).alias("top"),
        )
        frames.append(agg.select(
            F.lit(name).alias("table_name"),
            F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
            F.col("n_null").cast("bigint").alias("n_null"),
            F.col("n_distinct").cast("bigint").alias("n_distinct"),
            F.col("max_rows").cast("bigint").alias("max_rows"),
            F.col("top").cast("string").alias("top_value"),
        ))
    return _union(frames)


def duplicate_rows(t: Tables) -> DataFrame:
    """Exact repeated rows per table: rows, distinct rows, repeats and the most copies."""
    frames = []
    for name in TABLE_NAMES:
        df = t[name]
        per = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("c"))
        agg = per.agg(
            F.coalesce(F.sum("c"), F.lit(0)).alias("n_rows"),
            F.count(F.lit(1)).alias("n_distinct"),
            F.coalesce(F.max("c"), F.lit(0)).alias("max_copies"),
        )
        frames.append(agg.select(
            F.lit(name).alias("table_name"),
            F.col("n_rows").cast("bigint").alias("n_rows"),
            F.col("n_distinct").cast("bigint").alias("n_distinct"),
            (F.col("n_rows") - F.col("n_distinct")).cast("bigint").alias("repeated_rows"),
            F.col("max_copies").cast("bigint").alias("max_copies"),
        ))
    return _union(frames)


# child table, child column, parent table, parent column
REFERENCES = (
    ("population", "uftrg_id", "contract_services", "uftrg_id"),
    ("contract_services", "ufuga_id", "contracts", "ufuga_id"),
    ("contract_services", "muntr_id", "municipal_services", "muntr_id"),
    ("contract_periods", "ufuga_id", "contracts", "ufuga_id"),
    ("contracts", "ugact_id", "managed_activities", "ugact_id"),
    ("contracts", "unfac_id", "providers", "prove_id"),
    ("coverage", "ugact_id", "managed_activities", "ugact_id"),
    ("coverage", "elmun_id", "municipalities", "elmun_id"),
    ("municipal_services", "elmun_id", "municipalities", "elmun_id"),
    ("billing_types", "elmun_id", "municipalities", "elmun_id"),
    ("assignments", "ufuga_id", "contracts", "ufuga_id"),
    ("assignments", "ute_id", "venture_members", "ute_id"),
)


def reference_name(child: str, col: str, parent: str) -> str:
    return f"{child}.{col}>{parent}"


def referential_integrity(t: Tables) -> DataFrame:
    """Per reference: child rows, NULL keys, and non-NULL keys with no parent.

    The parent side is reduced to its distinct keys and joined with a
    null-aware left join, so each child row is tested exactly once.
    """
    frames = []
    for child, col, parent, pcol in REFERENCES:
        keys = t[parent].where(F.col(pcol).isNotNull()).select(F.col(pcol).alias("_k")).distinct()
        keys = keys.withColumn("_found", F.lit(True))
        c = t[child].select(F.col(col).alias("_k"))
        j = c.join(keys, on="_k", how="left")
        agg = j.agg(
            F.count(F.lit(1)).alias("child_rows"),
            F.count_if(F.col("_k").isNull()).alias("null_keys"),
            F.count_if(F.col("_k").isNotNull() & F.col("_found").isNull()).alias("orphans"),
        )
        frames.append(agg.select(
            F.lit(reference_name(child, col, parent)).alias("reference"),
            F.col("child_rows").cast("bigint"), F.col("null_keys").cast("bigint"),
            F.col("orphans").cast("bigint"),
        ))
    return _union(frames)


ACTIVE_KEYS = (
    ("contract_services", ("uftrg_id",)),
    ("contracts", ("ufuga_id",)),
    ("managed_activities", ("ugact_id",)),
    ("coverage", ("ugact_id", "elmun_id")),
    ("municipal_services", ("muntr_id",)),
    ("municipalities", ("elmun_id",)),
    ("billing_types", ("elmun_id",)),
)


def multiple_active_keys(t: Tables, period: Period = JULY_2017) -> DataFrame:
    """Dimension keys with two or more rows active in the period."""
    frames = []
    for name, keys in ACTIVE_KEYS:
        df = t[name].where(active_in("desde_dt", "hasta_dt", period.start, period.end))
        df = df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
        g = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("active_rows")).where(F.col("active_rows") >= 2)
        frames.append(g.select(
            F.lit(name).alias("table_name"),
            F.concat_ws("|", *[F.col(k).cast("string") for k in keys]).alias("key_value"),
            F.col("active_rows").cast("bigint"),
        ))
    return _union(frames)


CODE_COLUMNS = (
    ("municipalities", "tpent_id"),
    ("billing_types", "tpgfa_id"),
    ("municipal_services", "tprec_id"),
    ("assignments", "mediospp_sn"),
)


def clean_code(c: Column) -> Column:
    """A code trimmed of surrounding white space (Unicode-aware) and upper-cased."""
    return F.upper(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def code_variants(t: Tables) -> DataFrame:
    """Raw code values that differ from their clean form only by case or spaces."""
    frames = []
    for name, col in CODE_COLUMNS:
        g = t[name].where(F.col(col).isNotNull()).groupBy(F.col(col).alias("raw_value")).agg(
            F.count(F.lit(1)).alias("n_rows")
        )
        g = g.withColumn("clean_value", clean_code(F.col("raw_value"))).where(
            F.col("raw_value") != F.col("clean_value")
        )
        frames.append(g.select(
            F.lit(f"{name}.{col}").alias("column_name"), "raw_value", "clean_value",
            F.col("n_rows").cast("bigint"),
        ))
    return _union(frames)


# --- Name normal forms -----------------------------------------------------------

def normalize_text(s: str | None) -> str | None:
    """NFC, lower case, trimmed, inner white-space runs collapsed to one space."""
    if s is None:
        return None
    s = unicodedata.normalize("NFC", unicodedata.normalize("NFC", s).lower())
    return " ".join(s.split())


@F.pandas_udf(StringType())
def normalize_name(names: pd.Series) -> pd.Series:
    """Comparable form of a name, vectorized over an Arrow batch."""
    return names.map(normalize_text, na_action="ignore")


def provider_name_normalize(providers: DataFrame) -> DataFrame:
    return providers.select("prove_id", "prove_nm", normalize_name(F.col("prove_nm")).alias("norm_nm"))


def provider_name_conflicts(providers: DataFrame) -> DataFrame:
    """Ids with several normalized names, and normalized names shared by several ids."""
    p = provider_name_normalize(providers).where(F.col("prove_id").isNotNull() & F.col("prove_nm").isNotNull())
    pairs = p.select("prove_id", "norm_nm").distinct()
    by_id = pairs.groupBy("prove_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select(
        F.lit("id").alias("kind"), F.col("prove_id").alias("value"), F.col("n").cast("bigint")
    )
    by_name = pairs.groupBy("norm_nm").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select(
        F.lit("name").alias("kind"), F.col("norm_nm").alias("value"), F.col("n").cast("bigint")
    )
    return by_id.unionByName(by_name)


def municipality_name_conflicts(municipalities: DataFrame) -> DataFrame:
    """Municipalities whose rows disagree on the normalized name."""
    m = municipalities.where(F.col("elmun_id").isNotNull() & F.col("elmun_nm").isNotNull()).select(
        "elmun_id", "elmun_nm", normalize_name(F.col("elmun_nm")).alias("norm")
    )
    raw = m.select("elmun_id", "elmun_nm", "norm").distinct()
    g = raw.groupBy("elmun_id").agg(
        F.count_distinct("norm").alias("n_names"), F.count(F.lit(1)).alias("raw_variants")
    )
    return g.where(F.col("n_names") > 1).select(
        "elmun_id", F.col("n_names").cast("bigint"), F.col("raw_variants").cast("bigint")
    )


# --- Validity -----------------------------------------------------------------------

PROFILED_TABLES = (
    "population", "contract_services", "contracts", "managed_activities", "coverage",
    "municipal_services", "municipalities", "billing_types", "assignments", "contract_periods",
)


def validity_profile(t: Tables, period: Period = JULY_2017) -> DataFrame:
    """Per dated table: rows starting in the period, before it, and rows with an end."""
    frames = []
    s, e = F.lit(period.start), F.lit(period.end)
    for name in PROFILED_TABLES:
        df = t[name]
        has_end = "hasta_dt" in df.columns
        agg = df.agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("desde_dt").between(s, e)).alias("starts_in"),
            F.count_if(F.col("desde_dt") < s).alias("starts_before"),
            (F.count_if(F.col("hasta_dt").isNotNull()) if has_end else F.lit(None)).alias("with_end"),
        )
        frames.append(agg.select(
            F.lit(name).alias("table_name"), F.col("n_rows").cast("bigint"),
            F.col("starts_in").cast("bigint"), F.col("starts_before").cast("bigint"),
            F.col("with_end").cast("bigint"),
        ))
    return _union(frames)


def period_activity_flags(contracts: DataFrame, period: Period = JULY_2017) -> DataFrame:
    """Every contract row with the three validity rules as strict booleans."""
    from vigencia.functions.temporal import active_strict, flag, starts_in

    s, e = period.start, period.end
    return contracts.select(
        "ufuga_id", "ugact_id", "unfac_id", "desde_dt", "hasta_dt",
        flag(starts_in("desde_dt", s, e)).alias("starts_in"),
        flag(active_in("desde_dt", "hasta_dt", s, e)).alias("active"),
        flag(active_strict("desde_dt", "hasta_dt", s, e)).alias("strict"),
    )


def provider_exemptions_active(providers: DataFrame, period: Period = JULY_2017) -> DataFrame:
    """Distinct provider rows whose exemption spell is active in the period."""
    act = active_in("exento_desde_dt", "exento_hasta_dt", period.start, period.end)
    return providers.where(act).select("prove_id", "prove_nm", "exento_desde_dt", "exento_hasta_dt").distinct()


def active_contracts_by_month(t: Tables, span: Period | None = None) -> DataFrame:
    """Distinct active contracts, services and activities for every month of the span.

    Each row is expanded to the months it is active in, which the activity
    rule makes the months from its start to its end (only its start month
    when inverted), clamped to the span.
    """
    from vigencia.period import DATA_SPAN
    from vigencia.plans.facts import month_starts

    span = span or DATA_SPAN
    lo, hi = F.lit(span.start), F.lit(span.end)
    spark = t["contracts"].sparkSession

    def active_months(df: DataFrame, key: str, name: str) -> DataFrame:
        d = df.where(F.col(key).isNotNull() & F.col("desde_dt").isNotNull())
        end = F.when(F.col("hasta_dt") < F.col("desde_dt"), F.col("desde_dt")).otherwise(
            F.coalesce(F.col("hasta_dt"), hi)
        )
        d = d.where((F.col("desde_dt") <= hi) & (end >= lo))
        first, last = F.greatest(F.col("desde_dt"), lo), F.least(end, hi)
        m = d.select(key, F.explode(month_starts(first, last)).alias("month_start")).distinct()
        return m.groupBy("month_start").agg(F.count(F.lit(1)).alias(name))

    months = spark.range(1).select(
        F.explode(month_starts(lo, hi)).alias("month_start")
    )
    out = months
    for table, key, name in (
        ("contracts", "ufuga_id", "active_contracts"),
        ("contract_services", "uftrg_id", "active_services"),
        ("managed_activities", "ugact_id", "active_activities"),
    ):
        out = out.join(active_months(t[table], key, name), "month_start", "left")
    return out.select(
        "month_start",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("active_contracts", "active_services", "active_activities")],
    )
