"""Copies of the warehouse tables that don't tell whom they concern.

Ids and names are replaced by numbers dealt in random order, so a copy holds nothing
that leads back to them, such as a hash that could be tried out. The same value gets
the same replacement in every table, so all joins, and with them every report, come
out as over the originals. The replacements are written to a folder of their own;
whoever keeps it can translate results back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from vigencia.operators.numbering import number_in_group
from vigencia.tables import SCHEMAS, Tables, read_tables

#: Columns that are replaced. Those with the same kind share their replacements.
KINDS: dict[str, str] = {c: c for c in (
    "uftrg_id", "ufuga_id", "ugact_id", "uaact_id", "muntr_id", "ute_id", "operador_id",
    "unadm_id", "unges_id", "elmun_id", "elmun_nm", "prove_id", "prove_nm",
)} | {"unfac_id": "prove_id"}

#: Columns in which 0 means that there is none; it stays.
ZERO_IS_NONE = ("ute_id", "operador_id")
LETTER = "X"  # replaced texts are this letter and a number


def _named(column: str) -> Column:
    """Whether a column's value is to be replaced."""
    return F.col(column).isNotNull() & (F.col(column) != 0 if column in ZERO_IS_NONE else F.lit(True))


def write_replacements(t: Tables, out: str) -> DataFrame:
    """Write and read back every value's replacement: ``kind``, ``value`` and ``number``.

    Numbers of a kind start at a power of ten above all its values (for texts: above
    those made of the letter and a number), so no replacement is 0 or an original, and
    the start gives away no value. Integer ids must be below 10 ** 18.
    """
    spark = next(iter(t.values())).sparkSession
    values = reduce(DataFrame.unionByName, [
        t[name].where(_named(c)).select(F.lit(kind).alias("kind"), F.col(c).cast("string").alias("value")).distinct()
        for name in SCHEMAS for c, kind in KINDS.items() if c in SCHEMAS[name].names
    ])
    # Random draws are written before use: a lost task would draw others.
    values.distinct().withColumn("draw", F.expr("uuid()")).write.parquet(f"{out}/draws")
    drawn = spark.read.parquet(f"{out}/draws")
    digits = F.regexp_extract("value", f"^(?:-|{LETTER})?([0-9]{{1,18}})$", 1)
    starts = drawn.groupBy("kind").agg(F.max(F.length(digits)).alias("width"))  # one row a kind
    numbered = number_in_group(drawn, "kind", F.col("draw"), "place").join(F.broadcast(starts), "kind")
    power = F.rpad(F.lit("1"), F.col("width") + 1, F.lit("0")).cast("bigint")
    numbered.select("kind", "value", (power + F.col("place")).alias("number")).write.parquet(f"{out}/numbers")
    return spark.read.parquet(f"{out}/numbers")


def replaced(df: DataFrame, replacements: DataFrame) -> DataFrame:
    """A table with its ids and names replaced; its other columns, rows and repeats stay."""
    out = df
    for field in df.schema:
        if field.name not in KINDS:
            continue
        number = F.col("number").cast("string")
        new = F.concat(F.lit(LETTER), number) if isinstance(field.dataType, StringType) else number.cast(field.dataType)
        own = replacements.where(F.col("kind") == KINDS[field.name]).select(F.col("value").cast(field.dataType).alias("_value"), new.alias("_new"))
        out = out.join(own, F.col(field.name) == F.col("_value"), "left").withColumn(field.name, F.coalesce("_new", field.name)).drop("_value", "_new")
    return out.select(*df.columns)


def write_shareable(spark: SparkSession, t: Tables, out: str, replacements: str) -> dict[str, DataFrame]:
    """Write a copy of all tables to ``out`` that can be given away, and read it back.

    ``replacements`` is the folder for the way back, which is not to be shared.
    """
    numbers = write_replacements(t, replacements)
    for name in SCHEMAS:
        replaced(t[name], numbers).write.parquet(f"{out.rstrip('/')}/{name}.parquet")
    return read_tables(spark, out)
