"""Quality of a text by supervised subword embeddings.

A word counts as itself and as its character n-grams; each is hashed to one of a
fixed number of learned vectors. Pairs of neighbouring words count where both are
the same, whichever word it is, as one more vector. A text is the average of its vectors, and a
softmax over that average gives the chance of each label. Vectors and softmax are
trained together by stochastic gradient descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigencia.llm.frames import by_slices, slices
from vigencia.llm.words import coded_words, gram_hashes, ragged, sums_by_text

GRAMS = (3, 4)


def _word_features(words: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all features of all words, and where each word's begin (one more than words)."""
    points, place = ragged(words)
    hashes = gram_hashes(points, max(GRAMS))
    starts = np.append(np.flatnonzero(place == 0), len(points))
    word = np.cumsum(place == 0) - 1
    whole = np.zeros(len(words), np.uint64)
    with np.errstate(over="ignore"):
        if len(words):
            whole = np.add.reduceat(hashes[0] * (2 * place.astype(np.uint64) + np.uint64(1)), starts[:-1]) * np.uint64(0xD6E8FEB86659FD93)
    values, owners = [whole], [np.arange(len(words))]
    for k in GRAMS:
        at = place >= k - 1
        values.append(hashes[k - 1][at])
        owners.append(word[at])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    spread = np.concatenate(values)
    spread = (spread ^ (spread >> np.uint64(29))) % np.uint64(buckets)
    return spread[order].astype(np.int64), np.searchsorted(owner[order], np.arange(len(words) + 1))


def _repeats(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per text, how many words equal the word before them."""
    same = np.concatenate(([False], codes[1:] == codes[:-1])) if len(codes) else np.zeros(0, bool)
    same[starts[:-1][starts[:-1] < len(codes)]] = False
    return sums_by_text(same, starts)


def text_features(texts: pa.Array, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per text, the distinct buckets of its features and how often each occurs; ``buckets`` itself stands for repeats."""
    words, codes, starts = coded_words(texts)
    features, at = _word_features(words, buckets)
    for a, b, again in zip(starts[:-1], starts[1:], _repeats(codes, starts)):
        times = np.bincount(codes[a:b], minlength=1)
        own = np.flatnonzero(times)
        sizes = at[own + 1] - at[own] if b > a else np.zeros(0, np.int64)
        if not len(sizes):
            yield np.zeros(0, np.int64), np.zeros(0)
            continue
        places = np.repeat(at[own] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        ids, inverse = np.unique(features[places], return_inverse=True)
        yield np.append(ids, buckets), np.append(np.bincount(inverse, np.repeat(times[own], sizes)), again)


@dataclass
class QualityModel:
    """``logits`` has each bucket's share in the log odds of label 1: its vector times the softmax weights."""

    logits: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, buckets: int, size: int = 8, steps: int = 24_000, rate: float = 1.0, seed: int = 0
    ) -> QualityModel:
        """From each text's feature counts and its label, 0 or 1, in ``steps`` texts taken in random order."""
        random = np.random.default_rng(seed)
        vectors = random.uniform(-1 / size, 1 / size, (buckets + 1, size))
        weights, bias = np.zeros((size, 2)), np.zeros(2)
        turns = np.concatenate([random.permutation(len(rows)) for _ in range(-(-steps // len(rows)))])[:steps]
        for done, i in enumerate(turns):
            ids, counts = rows[i]
            step = rate * (1 - done / steps)
            share = counts / max(counts.sum(), 1)
            mean = share @ vectors[ids] if len(ids) else np.zeros(size)
            odds = np.exp((z := mean @ weights + bias) - z.max())
            wrong = odds / odds.sum()
            wrong[labels[i]] -= 1
            back = weights @ wrong
            weights -= step * np.outer(mean, wrong)
            bias -= step * 0.1 * wrong
            # A feature's vector moves by its share of the text, scaled so that frequent and rare ones learn alike.
            vectors[ids] -= step * np.sqrt(share)[:, None] * back
        return cls(vectors @ (weights[:, 1] - weights[:, 0]), float(bias[1] - bias[0]))

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Per text, the chance of label 1."""
        words, codes, starts = coded_words(texts)
        features, at = _word_features(words, len(self.logits) - 1)
        sums = sums_by_text(self.logits[features], at)
        again = _repeats(codes, starts)
        total = sums_by_text(sums[codes], starts) + again * self.logits[-1]
        count = sums_by_text(np.diff(at)[codes], starts) + again
        return 1 / (1 + np.exp(-(total / np.maximum(count, 1) + self.bias)))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, learn: Column, rows: int = 4000, buckets: int = 2**16,
    id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
) -> QualityModel:
    """A model from about ``rows`` labelled documents for which ``learn``, a test of the id, holds.

    Which ones follows from a hash of the id; with fewer labels, all are taken,
    and without any every text scores 0.5.
    Their hashed feature counts, at most ``buckets`` a document, come together in
    one task, which trains the model; the driver gets only one number a bucket.
    """
    known = labels.where(learn & F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    n = known.count()
    chance = F.shiftrightunsigned(F.xxhash64("id", F.lit("quality")), 11) / F.lit(float(2**53))
    sample = F.broadcast(known.where(chance < F.lit(rows / n if n > rows else 2.0)))  # about `rows` rows

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 500):
            found = list(text_features(batch["text"], buckets))
            yield pa.RecordBatch.from_arrays([
                batch["id"], batch["label"], pa.array([x.astype(np.int32).tobytes() for x, _ in found], pa.binary()),
                pa.array([x.astype(np.float32).tobytes() for _, x in found], pa.binary()),
            ], ["id", "label", "ids", "counts"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(sample, "id")
    schema = f"id {texts.schema['id'].dataType.simpleString()}, label int, ids binary, counts binary"
    counted = texts.select("id", "label", "text").mapInArrow(count, schema)

    def train(sample: pa.Table) -> pa.Table:
        labelled = []
        for batch in sample.to_batches():  # the counts are used where they stand, not copied
            features = zip(_views(batch["ids"], np.int32), _views(batch["counts"], np.float32))
            labelled += zip(batch["id"].to_pylist(), batch["label"].to_pylist(), features)
        labelled.sort(key=lambda row: row[0])
        model = QualityModel.fit([x for _, _, x in labelled], np.array([y for _, y, _ in labelled]), buckets)
        return pa.table({"logits": pa.array([model.logits.tobytes()], pa.binary()), "bias": [model.bias]})

    trained = counted.groupBy().applyInArrow(train, "logits binary, bias double").first()
    if trained is None:
        return QualityModel(np.zeros(buckets + 1), 0.0)
    return QualityModel(np.frombuffer(trained["logits"]), trained["bias"])


def _views(column: pa.Array, kind: type) -> Iterator[np.ndarray]:
    """Each binary value as an array of numbers over the column's own memory."""
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1]
    for a, b in zip(at[:-1], at[1:]):
        yield np.frombuffer(data, kind, (b - a) // np.dtype(kind).itemsize, a) if b > a else np.zeros(0, kind)


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.3, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score`` and ``predicted`` in place of its text.

    ``score`` is the chance, 0 to 1, that a text is good; ``predicted`` is 1 from
    ``threshold`` on. Null and empty texts get the score of the bias alone. Columns
    of the input with those names give way.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one number a bucket
    keep = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("score", "predicted") and c != text_col]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(shared.value.scores(batch["text"]), pa.float64())], ["row", "score"])

    rows = docs.select(F.struct(*keep).alias("row"), F.col(text_col).alias("text"))
    scored = rows.mapInArrow(judge, f"row {rows.schema['row'].dataType.simpleString()}, score double")
    return scored.select("row.*", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, model: QualityModel, threshold: float = 0.3, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose score reaches ``threshold``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.where(by_slices(lambda texts: shared.value.scores(texts) >= threshold)(text_col))
