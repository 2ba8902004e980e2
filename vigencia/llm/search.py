"""Exact BM25 search with block-max pruning.

Every few thousand documents form a shard with its own inverted index. Words that
many of a shard's documents have are kept as a table with each block's highest
score. For a query, the rare words' postings are summed first; a document goes on
only if that sum, plus the most that its block has for the common words, can reach
the scores already found. The shards' best are then merged. Weights come from the
statistics of all documents, so scores don't depend on the shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigencia.llm.frames import slices
from vigencia.llm.words import coded_words
from vigencia.session import use_shared_checkpoints

#: Documents of a shard and of a block in it, and query words sent to the shards at once.
SHARD, BLOCK, QUERY_WORDS = 4000, 32, 4_000_000
_SLACK = 1e-3  # scores nearer than this to the last place are compared exactly


def term_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sorted word hashes; per (word, text) in that order: word, text and occurrences."""
    words, codes, starts = coded_words(pc.ascii_lower(texts.cast(pa.string())))
    if not len(codes):
        none = np.zeros(0, np.int64)
        return none, none, none, none
    terms, place = np.unique(pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False).view(np.int64), return_inverse=True)
    owner = np.repeat(np.arange(len(texts)), np.diff(starts))
    pair, times = np.unique(place[codes] * len(texts) + owner, return_counts=True)
    return terms, pair // len(texts), pair % len(texts), times


class ShardIndex:
    """Inverted index of one shard; impacts are BM25 scores before the word's weight."""

    def __init__(self, texts: pa.Array, average: float, k1: float, b: float):
        self.size = len(texts)
        self.terms, term, doc, times = term_counts(texts)
        length = np.bincount(doc, times, self.size)
        impact = times * (k1 + 1) / (times + k1 * (1 - b + b * length[doc] / average))
        self.starts = np.searchsorted(term, np.arange(len(self.terms) + 1))
        common = np.diff(self.starts) * 20 > self.size
        self.column = np.where(common, np.cumsum(common) - 1, -1)
        self.docs, self.impacts = doc, impact
        self.table = np.zeros((self.size, common.sum()))
        at = common[term] if len(term) else np.zeros(0, bool)
        self.table[doc[at], self.column[term[at]]] = impact[at]
        self.highest = np.maximum.reduceat(self.table, np.arange(0, self.size, BLOCK), axis=0)

    def find(self, terms: np.ndarray, weights: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Documents whose score is above ``least``, and their scores."""
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        known = self.terms[at] == terms
        at, weights = at[known], weights[known]
        column = self.column[at]
        rare, common = column < 0, column >= 0
        first, size = self.starts[at[rare]], self.starts[at[rare] + 1] - self.starts[at[rare]]
        posting = np.repeat(first - (np.cumsum(size) - size), size) + np.arange(size.sum())
        score = np.bincount(self.docs[posting], self.impacts[posting] * np.repeat(weights[rare], size), self.size)
        most = self.highest[:, column[common]] @ weights[common]
        able = np.flatnonzero(score + np.repeat(most, BLOCK)[: self.size] > least)
        total = score[able] + self.table[np.ix_(able, column[common])] @ weights[common]
        keep = total > least
        return able[keep], total[keep]


def search(
    docs: DataFrame, is_query: Column, k: int = 10, k1: float = 1.2, b: float = 0.75, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The ``k`` best documents for each row of ``docs`` that ``is_query`` picks: ``query_id``, ``rank``, id and ``score``.

    Each distinct lower-cased word of the whole text counts once in a query. A query
    finds itself too. Scores are rounded to four places; equal ones are ordered by
    id. Documents that share no word with the query, null texts among them, aren't
    found. Rows without an id are neither queries nor found, and of rows that repeat
    an id each counts by itself.
    """
    spark = docs.sparkSession
    use_shared_checkpoints(spark)
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), is_query.alias("asks"))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, SHARD):
            terms, term, _, times = term_counts(batch["text"])
            columns = [terms, np.bincount(term, minlength=len(terms)), np.bincount(term, times, len(terms)).astype(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["term", "df", "n"])

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, SHARD):
            terms, term, doc, _ = term_counts(batch["text"])
            yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(doc)), pa.array(terms[term], pa.int64())], ["query_id", "term"])

    stats = rows.select("text").mapInArrow(frequencies, "term long, df long, n long").groupBy("term").agg(F.sum("df").alias("df"), F.sum("n").alias("n"))
    stats = stats.checkpoint()
    n = rows.count()
    average = (stats.agg(F.sum("n")).first()[0] or 0) / max(n, 1) or 1.0
    weight = F.log(1 + (n - F.col("df") + 0.5) / (F.col("df") + 0.5))
    asked = rows.where("asks").select("id", "text").mapInArrow(words, "query_id long, term long").distinct()
    asked = asked.join(stats, "term").select("query_id", "term", weight.alias("weight")).checkpoint()
    blocks = max(1, -(-asked.count() // QUERY_WORDS))

    def shard_best(block: int) -> DataFrame:
        part = asked.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block).toArrow().sort_by([("query_id", "ascending"), ("term", "ascending")])
        ids, starts = np.unique(part["query_id"].to_numpy(), return_index=True)
        shared = spark.sparkContext.broadcast(  # about QUERY_WORDS words
            (ids, np.append(starts, len(part)), part["term"].to_numpy(), part["weight"].to_numpy())
        )

        def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, starts, terms, weights = shared.value
            scores, found = np.zeros((len(ids), k)), np.zeros((len(ids), k), np.int64)
            for batch in slices(batches, SHARD):
                index, names = ShardIndex(batch["text"], average, k1, b), batch["id"].to_numpy()
                for q in range(len(ids) if len(index.terms) else 0):
                    own = slice(starts[q], starts[q + 1])
                    at, score = index.find(terms[own], weights[own], max(scores[q, -1] - _SLACK, 0))
                    if len(at):
                        score, name = np.append(scores[q], score.round(4)), np.append(found[q], names[at])
                        order = np.lexsort((name, -score))[:k]
                        scores[q], found[q] = score[order], name[order]
            q, place = np.nonzero(scores)
            yield pa.RecordBatch.from_arrays([pa.array(ids[q]), pa.array(found[q, place]), pa.array(scores[q, place])], ["query_id", "id", "score"])

        return rows.select("id", "text").mapInArrow(best, "query_id long, id long, score double")

    merged = reduce(DataFrame.unionByName, [shard_best(i) for i in range(blocks)])
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")
