"""Operators over validity intervals of many rows.

None of these compares every pair of rows of a key. Counting overlaps and
merging spans are sweeps over start and end events, first aggregated per key
and day, so a window sorts distinct days rather than rows and a key holding a
large share of rows stays cheap. Joining two interval tables without a key is
done on month buckets: each interval is expanded to the months it touches and
a pair is kept only in the month of the later start, so every pair is produced
once and only pairs that share a month are ever compared.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _far() -> Column:
    """A date later than any real one, standing for an open end."""
    return F.lit("9999-12-31").cast("date")


def _not_null(keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def well_formed(frm: str = "desde_dt", to: str = "hasta_dt") -> Column:
    """A start is present and the interval is not inverted (NULL end is open)."""
    return F.col(frm).isNotNull() & (F.col(to).isNull() | (F.col(to) >= F.col(frm)))


def overlap_pair_counts(
    df: DataFrame, keys: Sequence[str], frm: str = "desde_dt", to: str = "hasta_dt"
) -> DataFrame:
    """Per key: rows considered and unordered pairs of rows sharing a day.

    Rows need a start and must not be inverted; a NULL end is open. Exact
    repeats form pairs. For each start day ``d`` with ``k`` starts, the pairs
    it closes are ``k*(k-1)/2`` among themselves plus ``k`` times the rows
    started before ``d`` and not ended before ``d``.
    """
    keys = list(keys)
    d = df.where(_not_null(keys) & well_formed(frm, to))
    starts = d.select(*keys, F.col(frm).alias("_d"), F.lit(1).alias("_s"), F.lit(0).alias("_e"))
    ends = d.where(F.col(to).isNotNull()).select(
        *keys, F.date_add(F.col(to), 1).alias("_d"), F.lit(0).alias("_s"), F.lit(1).alias("_e")
    )
    ev = starts.unionByName(ends).groupBy(*keys, "_d").agg(
        F.sum("_s").cast("bigint").alias("ns"), F.sum("_e").cast("bigint").alias("ne")
    )
    w = Window.partitionBy(*keys).orderBy("_d")
    before = F.coalesce(F.sum("ns").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ended = F.sum("ne").over(w.rowsBetween(Window.unboundedPreceding, 0))
    ev = ev.withColumn("_open", before - ended)
    pairs = F.col("ns") * (F.col("ns") - 1) / 2 + F.col("ns") * F.col("_open")
    return ev.groupBy(*keys).agg(
        F.sum("ns").cast("bigint").alias("n_rows"), F.sum(pairs).cast("bigint").alias("overlap_pairs")
    )


def coalesce_spans(
    df: DataFrame, keys: Sequence[str], frm: str = "desde_dt", to: str = "hasta_dt"
) -> DataFrame:
    """Maximal continuous spans per key: overlapping or adjacent intervals merge.

    Output ``span_from``, ``span_to`` (NULL when open). Rows are first reduced
    to the latest end per key and start day. Rows with a NULL key part are left
    out; where NULL is a value like any other, key by a struct of the columns.
    """
    keys = list(keys)
    d = df.where(_not_null(keys) & well_formed(frm, to))
    per_day = d.groupBy(*keys, F.col(frm).alias("_f")).agg(
        F.max(F.coalesce(F.col(to), _far())).alias("_t"), F.max(F.col(to).isNull()).alias("_open")
    )
    w = Window.partitionBy(*keys).orderBy("_f")
    prev_end = F.max("_t").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts_new = prev_end.isNull() | (F.datediff(F.col("_f"), prev_end) > 1)
    tagged = per_day.withColumn("_new", starts_new.cast("int"))
    tagged = tagged.withColumn("_span", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return tagged.groupBy(*keys, "_span").agg(
        F.min("_f").alias("span_from"), F.when(~F.max("_open"), F.max("_t")).alias("span_to")
    ).drop("_span")


def _bucket_months(frm: Column, to: Column, horizon: Column) -> Column:
    """Months from the start's month to the end's (clamped to ``horizon``);
    an inverted interval touches only its start month."""
    end = F.least(F.greatest(F.coalesce(to, horizon), frm), F.greatest(horizon, frm))
    return F.sequence(F.trunc(frm, "month"), F.trunc(end, "month"), F.expr("INTERVAL 1 MONTH"))


def bucketed_interval_join(
    left: DataFrame,
    right: DataFrame,
    left_interval: tuple[str, str],
    right_interval: tuple[str, str],
    condition: Column,
    on: Sequence[str] = (),
) -> DataFrame:
    """Inner join of rows whose intervals meet ``condition``, optionally also on keys.

    Both sides are expanded to month buckets (open ends clamped to the latest
    start of either side) and joined on key and month; a pair is kept only in
    the month of its later start, so it appears once. ``condition`` must imply
    that both intervals contain the later start day, or that one is inverted
    and the other contains both its ends, as the report's overlap test does.
    Rows without a start never match.
    """
    lf, lt = left_interval
    rf, rt = right_interval
    l = left.where(F.col(lf).isNotNull())
    r = right.where(F.col(rf).isNotNull())
    horizon = l.select(F.col(lf).alias("_h")).unionByName(r.select(F.col(rf).alias("_h"))).agg(
        F.max("_h").alias("_horizon")
    )
    l = l.join(F.broadcast(horizon), on=F.lit(True)).withColumn(
        "_bl", F.explode(_bucket_months(F.col(lf), F.col(lt), F.col("_horizon")))
    ).drop("_horizon")
    r = r.join(F.broadcast(horizon), on=F.lit(True)).withColumn(
        "_br", F.explode(_bucket_months(F.col(rf), F.col(rt), F.col("_horizon")))
    ).drop("_horizon")
    later = F.trunc(F.greatest(F.col(lf), F.col(rf)), "month")
    cond = (F.col("_bl") == F.col("_br")) & (F.col("_bl") == later) & condition
    for k in on:
        cond = cond & (F.col(f"_l_{k}") == F.col(f"_r_{k}"))
    l = l.select(*[F.col(c).alias(f"_l_{c}") if c in on else F.col(c) for c in l.columns])
    r = r.select(*[F.col(c).alias(f"_r_{c}") if c in on else F.col(c) for c in r.columns])
    j = l.join(r, cond, "inner")
    return j.select(
        *[F.col(f"_l_{k}").alias(k) for k in on],
        *[c for c in j.columns if c not in ("_bl", "_br") and not c.startswith(("_l_", "_r_"))],
    )


def count_overlapping(
    intervals: DataFrame, asked: DataFrame, keys: Sequence[str], rows: str, out: str,
    interval: tuple[str, str] = ("uf_from", "uf_to"), span: tuple[str, str] = ("desde_dt", "hasta_dt"),
) -> DataFrame:
    """``asked`` with ``out``: the sum of ``rows`` over the intervals of the same keys that overlap each span; none, no row.

    What overlaps a span has begun by its last day and has not ended before its
    first: two running totals over the key's days. No pairs are made, so the work
    grows with intervals plus spans. That holds where neither is inverted; only
    pairs with an inverted side are compared one by one. ``asked`` must hold its
    keys and span alone, distinct and without null dates. Rows with a null key
    match nothing, an interval without a start neither; without an end it is open.
    """
    keys, (f, t), (sf, st) = list(keys), interval, span
    known = intervals.where(_not_null(keys) & F.col(f).isNotNull())
    asked = asked.where(_not_null(keys))
    inverted = F.coalesce(F.col(t) < F.col(f), F.lit(False))
    zero = F.lit(0).cast("bigint")

    # Each span asks for what has begun on its last day and what has ended on its first.
    events = known.where(~inverted).select(*keys, F.explode(F.array(
        F.struct(F.col(f).alias("_day"), F.col(rows).alias("_begun"), zero.alias("_ended")),
        F.struct(F.date_add(t, 1).alias("_day"), zero.alias("_begun"), F.col(rows).alias("_ended")),
    )).alias("_e")).select(*keys, "_e.*").where(F.col("_day").isNotNull())
    # An inverted span asks for nothing here. It drops out as an empty list and the dates
    # travel in a struct: filters on them would be carried to the source of ``asked``, and
    # Spark uses one shuffle for several readers only if they ask for the same rows.
    def look(day: str, sign: int) -> Column:
        return F.struct(F.col(day).alias("_day"), F.struct(sf, st, F.lit(sign).alias("sign")).alias("_look"))

    looks = asked.select(*keys, F.explode(F.when(F.col(sf) <= F.col(st), F.array(look(st, 1), look(sf, -1)))).alias("_e")).select(*keys, "_e.*")
    so_far = Window.partitionBy(*keys).orderBy("_day")  # with all rows of the day itself
    total = F.when(F.col("_look.sign") > 0, F.sum("_begun").over(so_far)).otherwise(-F.sum("_ended").over(so_far))
    counted = events.unionByName(looks, allowMissingColumns=True).withColumn(out, total).where(F.col("_look").isNotNull())

    # Inverted intervals meet all spans, the others only inverted spans.
    kinds = F.when(F.col(sf) > F.col(st), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))
    pairs = asked.withColumn("_inverted", F.explode(kinds)).join(known.select(*keys, f, t, rows, inverted.alias("_inverted")), [*keys, "_inverted"])
    pairs = pairs.where((F.col(f) <= F.col(st)) & (F.coalesce(F.col(t), F.col(sf)) >= F.col(sf))).withColumn(out, F.col(rows))
    names = [*keys, sf, st]
    both = counted.select(*keys, f"_look.{sf}", f"_look.{st}", out).unionByName(pairs.select(*names, out))
    return both.groupBy(*names).agg(F.sum(out).alias(out)).where(F.col(out) > 0)
