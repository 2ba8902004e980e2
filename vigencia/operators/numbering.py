"""Numbering rows without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, order: list[str], value: str, out: str, bits: int = 10) -> DataFrame:
    """Adds ``out``: the sum of ``value`` over all earlier rows.

    Rows are ordered by the columns ``order``, the first of which must be an
    evenly spread 64-bit hash: its range is cut into 2 ** ``bits`` parts that are
    summed on their own, and only the parts' totals meet in one place.
    """
    part = F.shiftright(F.col(order[0]), 64 - bits)
    parts = df.withColumn("_part", part)
    totals = parts.groupBy("_part").agg(F.sum(value).alias("_sum"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        parts.join(F.broadcast(starts), "_part")  # 2 ** bits rows at most
        .withColumn(out, F.col("_start") + F.coalesce(F.sum(value).over(within), F.lit(0)))
        .drop("_part", "_start")
    )


def number_in_group(df: DataFrame, group: str, key: Column, out: str, salts: int = 256) -> DataFrame:
    """Adds ``out``: 0, 1, 2 ... over the rows of each ``group``, without gaps.

    A group is cut into ``salts`` parts by the hash of ``key``; a part's rows are
    numbered on their own and moved on by the sizes of the group's earlier parts.
    Rows that tie on ``key`` are numbered in any order.
    """
    cut = df.withColumn("_key", key).withColumn("_salt", F.pmod(F.xxhash64("_key"), F.lit(salts)).cast("int"))
    sizes = cut.groupBy(group, "_salt").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        F.col(group).alias("_group"), F.col("_salt").alias("_part"), F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start")
    )
    own = Window.partitionBy(group, "_salt").orderBy("_key")
    return (
        cut.withColumn("_row", F.row_number().over(own) - 1)
        .join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_salt") == F.col("_part")))
        .withColumn(out, F.col("_start") + F.col("_row"))
        .drop("_key", "_salt", "_row", "_group", "_part", "_start")
    )
