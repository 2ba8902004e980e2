"""Choosing the documents that look most like a target, by importance resampling.

Word runs fall into a fixed number of buckets. What a bucket adds to a document's
weight is the logarithm of how much likelier it is in the target than in the corpus;
these gains are one array of numbers, which scores whole batches of texts at once.
Random noise of the Gumbel kind on the weights turns "the highest scores" into a draw
without replacement, in proportion to importance. The last score drawn is found by
quickselect over all tasks, so only the documents drawn are ever sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vigencia.llm.frames import slices, written
from vigencia.llm.ordering import number_in_order
from vigencia.llm.words import coded_words, plain_words, sums_by_text

#: Random keys that a round of the search compares all rows with.
PIVOTS = 15


def _buckets(texts: pa.Array, buckets: int, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1, 2 ... ``longest`` words: each run's bucket, and where each text's runs start."""
    words, codes, starts = coded_words(plain_words(texts))
    for n in range(1, longest + 1):
        if n == 1:
            runs, which, bounds = words, codes, starts
        else:
            text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
            first = np.flatnonzero(text[: len(text) - n + 1] == text[n - 1 :])  # runs that stay in their text
            coded = pc.binary_join_element_wise(*(words.take(pa.array(codes[first + k])) for k in range(n)), " ").dictionary_encode()
            runs, which = coded.dictionary, coded.indices.to_numpy(zero_copy_only=False)
            bounds = np.searchsorted(first, starts)
        crc = np.fromiter((zlib.crc32(run) for run in runs.cast(pa.binary()).to_pylist()), np.int64, len(runs))
        yield (crc % buckets)[which], bounds


def bucket_counts(texts: DataFrame, text_col: str = "text", buckets: int = 10_000, longest: int = 1) -> np.ndarray:
    """How many runs of up to ``longest`` words all texts have in each bucket; one number a bucket reaches the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in slices(batches):
            for found, _ in _buckets(batch["text"], buckets, longest):
                total += np.bincount(found, minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "runs"])

    rows = texts.select(F.col(text_col).alias("text")).mapInArrow(count, "bucket long, runs long")
    out = np.zeros(buckets, np.int64)
    for bucket, runs in rows.groupBy("bucket").agg(F.sum("runs")).collect():
        out[bucket] = runs
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of each bucket's share in the target over that in the corpus, both smoothed by one run a bucket."""
    s_all, t_all, n = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array([
        math.floor(1000 * math.log((t + 1) * (s_all + n) / ((s + 1) * (t_all + n)))) for s, t in zip(corpus.tolist(), target.tolist())
    ], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, longest: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's id, ``n_words``, ``n_features`` (its runs) and ``weight``: the sum of their gains."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)  # one number a bucket

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            features, weight, words = 0, 0, None
            for found, starts in _buckets(batch["text"], len(shared.value), longest):
                features = features + np.diff(starts)
                words = features if words is None else words
                weight = weight + sums_by_text(shared.value[found], starts).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], *(pa.array(c, pa.int64()) for c in (words, features, weight))], ["id", "n_words", "n_features", "weight"]
            )

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(score, f"id {kind}, n_words long, n_features long, weight long").withColumnRenamed("id", id_col)


def gumbel_noise(id_col: str, seed: int) -> Column:
    """Thousandths of a Gumbel-distributed number that the seed and the id settle."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def _literal(row: Row, kind: StructType) -> Column:
    return F.struct(*(F.lit(row[f.name]).cast(f.dataType).alias(f.name) for f in kind))


def kth_key(rows: DataFrame, key: str, k: int) -> Row:
    """The ``k``-th smallest value (from 1) of the struct column ``key``, by quickselect over all tasks.

    Each round takes random keys of the range left as pivots, counts exactly how many
    rows lie before, at and after each, and goes on with the only range that can hold
    the k-th. A round reads the keys once and returns a few numbers; it leaves about a
    fifteenth of the range. ``rows`` must hold ``k`` rows and come from a written table.
    """
    before, turn, left, kind = 0, 0, rows.select(key), rows.schema[key].dataType
    while True:
        drawn = left.orderBy(F.xxhash64(key, F.lit(turn)), key).limit(PIVOTS)
        pivots = [r[0] for r in drawn.distinct().orderBy(key).collect()]
        tests = [(F.col(key) >= p).cast("int") + (F.col(key) > p).cast("int") for p in (_literal(p, kind) for p in pivots)]
        place = sum(tests[1:], tests[0])  # even between two pivots, odd at one
        sizes = dict(left.groupBy(place.alias("place")).count().collect())
        at = 0
        while before + sizes.get(at, 0) < k:
            before, at = before + sizes.get(at, 0), at + 1
        if at % 2:
            return pivots[at // 2]
        left, turn = left.where(place == at), turn + 1


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, buckets: int = 10_000, longest: int = 1,
    seed: int = 2024, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Draws ``percent`` of the documents of ``min_words`` words or more that look most like ``target``'s texts.

    Returns for every document its id, ``n_features``, ``weight``, ``score`` and ``rank``:
    1, 2, 3 ... from the highest score, ties to the smaller id (a null id is the largest),
    null where not drawn. Words are runs of ASCII letters and digits and of all characters
    beyond ASCII, A-Z in lower case. A null text is empty: without words it weighs 0.
    Documents with equal ids and texts tie, and as many are drawn as there is room for.
    Both tables' texts are read whole, ``docs`` twice.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, buckets, longest), bucket_counts(target, text_col, buckets, longest))
    weighed = weigh(docs, gains, longest, id_col, text_col)
    score = F.col("weight") + gumbel_noise(id_col, seed)
    key = F.struct((-score).alias("score"), F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"))
    scored = written(weighed.withColumn("score", score).withColumn("_key", F.when(F.col("n_words") >= min_words, key)))
    out = [id_col, "n_features", "weight", "score"]
    wanted = scored.where("_key is not null").count() * percent // 100
    unranked = F.lit(None).cast("long").alias("rank")
    if not wanted:
        return scored.select(*out, unranked)
    last = _literal(kth_key(scored.where("_key is not null"), "_key", wanted), scored.schema["_key"].dataType)
    won = F.coalesce(F.col("_key") <= last, F.lit(False))
    ranked = number_in_order(scored.where(won), "_key", out="_place")
    rank = F.when(F.col("_place") < wanted, F.col("_place") + 1)  # rows that tie at the end may be one too many
    return ranked.select(*out, rank.alias("rank")).unionByName(scored.where(~won).select(*out, unranked))
