"""Shards of nearly equal bytes that keep equal texts together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigencia.operators.numbering import number_in_group, running_total
from vigencia.session import use_shared_checkpoints

#: Capacities tried at once in a round of the search.
TRIES = 24


def smallest_capacity(groups: DataFrame, shards: int) -> tuple[int, list[int]]:
    """The smallest capacity that lets ``shards`` contiguous runs hold all groups, and where the runs start.

    ``groups`` has ``start`` and ``end``, the running totals of the ordered group
    sizes. A capacity is checked greedily: each shard takes groups as long as they
    fit. Several capacities between the known bounds are checked in one pass over
    the groups for each shard, and the bounds close in around the smallest that
    holds. Only these few numbers come back, however many groups there are.
    """
    total, largest = groups.agg(F.max("end"), F.max(F.col("end") - F.col("start"))).first()
    if total is None:
        return 0, [0]

    def cuts(capacities: list[int]) -> list[list[int]]:
        runs = [[0] for _ in capacities]
        for _ in range(shards - 1):
            reach = [run[-1] + c for run, c in zip(runs, capacities)]
            near = groups.where((F.col("end") > min(reach) - largest) & (F.col("end") <= max(reach)))
            ends = near.agg(*[F.max(F.when(F.col("end") <= r, F.col("end"))) for r in reach]).first()
            for run, end in zip(runs, ends):
                run.append(max(run[-1], end or 0))
        return runs

    low = max(largest, -(-total // shards))
    high = -(-total // shards) + largest  # always enough: no shard but the last ends a group's size short
    best = None
    while best is None or low < high:
        tried = sorted({low + (high - low) * k // TRIES for k in range(TRIES + 1)})
        for capacity, run in zip(tried, cuts(tried)):
            if total - run[-1] <= capacity:
                high, best = capacity, run
                break
            low = capacity + 1
    return high, best


def shard_documents(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``size``, ``text_crc32``, ``law``, ``shard``, ``slot`` and ``grown_shard``.

    A document's size is its text's UTF-8 bytes plus one. Equal texts form a group
    that is never split; groups are ordered by a hash of the text, and shards are
    contiguous runs of groups whose largest size is as small as possible. A null
    text counts as an empty one. ``slot`` numbers a shard's rows from 0 without
    gaps. The law is ``bytes``, under which one more shard moves documents between
    all shards, so ``grown_shard`` is null. A group larger than an even share makes
    its shard larger; with fewer groups than shards, some shards stay empty.
    """
    use_shared_checkpoints(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("_h")
    )
    order = ["_h", "text_crc32", "size"]
    groups = rows.groupBy(*order).agg(F.sum("size").alias("bytes"))
    groups = running_total(groups, order, "bytes", "start").withColumn("end", F.col("start") + F.col("bytes")).checkpoint()
    _, starts = smallest_capacity(groups, shards)
    shard = F.lit(0)
    for first in groups.where(F.col("start").isin(starts[1:])).select("start", *order).collect():  # one row a shard at most
        begins = F.struct(*[F.lit(first[c]).cast("long").alias(c) for c in order])
        times = starts[1:].count(first["start"])  # shards before it may be empty
        shard = shard + F.when(F.struct(*order) >= begins, times).otherwise(0)
    placed = rows.withColumn("shard", shard.cast("int"))
    return number_in_group(placed, "shard", F.struct(id_col, "_h"), "slot").select(
        id_col, "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
