"""Numbering rows in a sorted order that no single task sees whole."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigencia.llm.frames import parts, written


def number_in_order(df: DataFrame, *keys: Column | str, out: str) -> DataFrame:
    """``df`` with ``out``: 0, 1, 2 ... in the order of ``keys``, without gaps; rows that tie come in any order.

    Each task sorts one range of the keys; only the sizes of the ranges meet in one
    place. The sorted rows are written to the cluster's shared folder, so that a task
    that runs again can't number them differently.
    """
    ranges = df.repartitionByRange(parts(df.sparkSession), *keys).sortWithinPartitions(*keys)
    placed = written(ranges.withColumn("_at", F.monotonically_increasing_id()))  # the range's number, then the row's in 33 bits
    sizes = placed.groupBy(F.shiftright("_at", 33).alias("_range")).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    return (
        placed.join(F.broadcast(starts), F.shiftright("_at", 33) == F.col("_range"))  # one row a range
        .withColumn(out, F.col("_start") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)))
        .drop("_at", "_range", "_start")
    )
