"""Mixing sources to target weights by Poisson replication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigencia.llm.frames import broadcast_if_small


def _poisson_steps(mean: Column) -> Column:
    """The probabilities of at most 0, 1, 2 ... events, far enough that the rest is under any hashed number."""
    last = F.ceil(mean + 12 * F.sqrt(mean) + 30).cast("int")
    start = F.struct((-mean).alias("log"), F.exp(-mean).alias("sum"), F.array(F.exp(-mean)).alias("steps"))

    def add(state: Column, k: Column) -> Column:
        log = state["log"] + F.log(mean) - F.log(k.cast("double"))
        total = state["sum"] + F.exp(log)
        return F.struct(log.alias("log"), total.alias("sum"), F.concat(state["steps"], F.array(total)).alias("steps"))

    return F.when(mean > 0, F.aggregate(F.sequence(F.lit(1), last), start, add, lambda s: s["steps"])).otherwise(F.array(F.lit(1.0)))


def repetition_rates(
    docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = 0.5, size: float = 1.0, source_col: str = "source"
) -> DataFrame:
    """Per source: ``rate``, the mean number of copies of its documents.

    ``weights`` gives each source's share of the output; sources it doesn't name get
    none. Without it, shares follow the sources' row counts to the power
    ``temperature``. The output has ``size`` times as many rows as the input on
    average. Null is a source of its own, named by the empty string in ``weights``.
    """
    counts = docs.groupBy(source_col).agg(F.count(F.lit(1)).alias("n"))
    if weights is None:
        share = F.pow("n", F.lit(temperature))
    else:
        named = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else F.lit(None).cast("map<string,double>")
        share = F.coalesce(named[F.coalesce(source_col, F.lit(""))].cast("double"), F.lit(0.0))
    shares = counts.withColumn("share", share)
    total = shares.agg(F.sum("share").alias("all_shares"), F.sum("n").alias("all_rows"))
    rate = F.when(F.col("all_shares") > 0, F.col("share") / F.col("all_shares") * F.col("all_rows") * size / F.col("n")).otherwise(0.0)
    return shares.crossJoin(F.broadcast(total)).select(source_col, rate.alias("rate"))  # total is one row


def mix_sources(
    docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = 0.5, size: float = 1.0, seed: int = 0,
    id_col: str = "doc_id", source_col: str = "source", copy_col: str | None = "copy",
) -> DataFrame:
    """The rows of ``docs``, each as often as a Poisson number says, in a random global order.

    The number comes from inverting the Poisson distribution of the source's rate
    (see ``repetition_rates``) at a hash of the id and ``seed``: the same input and
    seed give the same copies and order. Rows that repeat an id get the same count.
    ``copy_col``, if given, numbers a row's copies from 0; a column of that name gives way. Ids may be null. Partition
    by partition, the output's rows are in the order of a hash of id and copy.
    """
    taken = {c.lower() for c in docs.columns}
    steps, copy, turn = (next(n for n in (f"{x}{'_' * i}" for i in range(1, 99)) if n not in taken) for x in ("steps", "copy", "turn"))
    rates = repetition_rates(docs, weights, temperature, size, source_col)
    rates = rates.select(F.col(source_col).alias(f"{steps}s"), _poisson_steps(F.col("rate")).alias(steps))
    chance = F.shiftrightunsigned(F.xxhash64(id_col, F.lit(seed)), 11) / F.lit(float(2**53))
    joined = docs.join(broadcast_if_small(rates, 100_000), F.col(source_col).eqNullSafe(F.col(f"{steps}s")))
    count = F.size(F.filter(steps, lambda p: p <= chance))
    copies = joined.withColumn(copy, F.explode(F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))))
    mixed = copies.withColumn(turn, F.xxhash64(id_col, copy, F.lit(seed + 1)))
    # A hash spreads evenly, so equal parts of its range hold equal numbers of rows without sampling.
    mixed = mixed.repartition(F.shiftright(turn, 48)).sortWithinPartitions(turn)
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() != (copy_col or "").lower()]
    return mixed.select(*kept, *([F.col(copy).alias(copy_col)] if copy_col else []))
