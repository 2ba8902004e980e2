"""How far the sources of each language are apart in their use of words.

A term's price in a group (a source within a language) follows from how often the
group has it: its count level. So the distance of two groups needs no look at single
terms, only their joint table: how many terms are at level a in one group and at level b
in the other. Terms are dealt into blocks; in each, one-hot columns for (group, level)
are multiplied by their transpose, which yields the joint tables of all pairs of groups
at once. Blocks hold terms of like frequency, which share few levels. The products count
terms and the prices are whole numbers, so all sums are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigencia.llm.frames import slices, written
from vigencia.llm.words import coded_words, plain_words

#: Terms in a block, on average, and one-hot columns in a factor of a product.
BLOCK_TERMS, BLOCK_COLUMNS = 512, 2048


def _portions(batch: pa.RecordBatch, most: int = 1 << 24) -> Iterator[pa.RecordBatch]:
    """The batch cut where its texts take more than so many bytes, down to single rows."""
    half = batch.num_rows // 2
    if half and batch["text"].nbytes > most:
        yield from _portions(batch.slice(0, half), most)
        yield from _portions(batch.slice(half), most)
    else:
        yield batch


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row a language and term: in each source how often the term occurs, under -1 how many documents have it."""
    for batch in slices(batches, 10_000):
        for part in _portions(batch):
            words, codes, starts = coded_words(plain_words(part["text"], digits=False))
            if not len(codes):
                continue
            doc = np.repeat(np.arange(part.num_rows), np.diff(starts))
            pairs, times = np.unique(codes.astype(np.int64) * part.num_rows + doc, return_counts=True)  # sorted by term
            term, doc = np.divmod(pairs, part.num_rows)
            lang, source = (part[c].to_numpy().astype(np.int64)[doc] for c in ("lang", "source"))
            order = np.lexsort((source, lang, term))
            term, lang, source, times = term[order], lang[order], source[order], times[order]
            new = np.ones(len(term), bool)
            new[1:] = (term[1:] != term[:-1]) | (lang[1:] != lang[:-1])
            cell = np.flatnonzero(new | np.r_[True, source[1:] != source[:-1]])
            row = np.flatnonzero(new)
            docs = np.diff(np.r_[row, len(term)])
            first = np.searchsorted(cell, row)  # each row's first cell; its count of documents goes before that
            ends = pa.array(np.r_[first + np.arange(len(row)), len(cell) + len(row)].astype(np.int32))
            yield pa.RecordBatch.from_arrays([
                pa.array(lang[row], pa.int32()), words.take(pa.array(term[row])),
                pa.ListArray.from_arrays(ends, pa.array(np.insert(source[cell], first, -1), pa.int32())),
                pa.ListArray.from_arrays(ends, pa.array(np.insert(np.add.reduceat(times, cell), first, docs), pa.int64())),
            ], ["lang", "term", "sources", "times"])


def _pair_distances(block: pd.DataFrame) -> pd.DataFrame:
    """Summed price gaps of each pair of sources over one block's terms, from the joint tables of their levels.

    Rows without a term give each source's price for terms that it lacks.
    """
    absent = block[block.term.isna()].sort_values("source")
    known = block[block.term.notna()]
    sources = absent.source.to_numpy()
    term = pd.factorize(known.term)[0]
    prices = np.tile(absent.price.to_numpy(), (term.max(initial=-1) + 1, 1))
    prices[term, np.searchsorted(sources, known.source)] = known.price
    levels = [np.unique(column, return_inverse=True) for column in prices.T]

    factors, at = [], 0  # runs of sources that have up to BLOCK_COLUMNS levels, or one source
    while at < len(sources):
        to = at + 1
        while to < len(sources) and sum(len(v) for v, _ in levels[at : to + 1]) <= BLOCK_COLUMNS:
            to += 1
        factors.append((at, to))
        at = to

    def one_hot(at: int, to: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes = [len(v) for v, _ in levels[at:to]]
        starts = np.cumsum([0, *sizes[:-1]])
        columns = np.zeros((len(prices), sum(sizes)), np.float32)
        for start, (_, level) in zip(starts, levels[at:to]):
            columns[np.arange(len(prices)), start + level] = 1
        return columns, np.concatenate([v for v, _ in levels[at:to]]), starts

    total = np.zeros((len(sources), len(sources)), np.int64)
    for i, left in enumerate(factors if len(prices) else []):
        x, own, own_starts = one_hot(*left)
        for right in factors[i:]:
            y, other, other_starts = one_hot(*right)
            joint = (x.T @ y).astype(np.int64)  # how many terms are at both levels: whole numbers up to the block's terms
            gaps = joint * np.abs(own[:, None] - other)
            total[slice(*left), slice(*right)] = np.add.reduceat(np.add.reduceat(gaps, other_starts, 1), own_starts, 0)
    a, b = np.triu_indices(len(sources), 1)
    return pd.DataFrame({"lang": block.lang.iloc[0], "a": sources[a], "b": sources[b], "value": total[a, b]})


def source_divergence(
    docs: DataFrame, min_docs: int = 30, smoothing: int = 5, top: int = 50,
    text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
) -> DataFrame:
    """For each source of each language, all others by distance and the terms it uses more than its language does.

    Terms are runs of letters (A-Z in lower case, and all characters beyond ASCII) that
    ``min_docs`` documents of the language have. A term's price in a group is its smoothed
    share of the group's terms in thousand-millionths, rounded down, plus one. Returns
    ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. In the part ``pair`` the
    item is another source and the value the sum of price gaps over all terms; in the part
    ``term`` it is a term and how far its price lies above the language's, the ``top`` first.
    Ties go by item. Null texts, languages and sources count as empty ones; a group without
    terms has all prices of absent terms, and a language without terms distances of 0.
    """
    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang_col, "_lang"), (source_col, "_source"), (text_col, "text"))))
    number = lambda window: (F.dense_rank().over(window) - 1).cast("int")
    # One row a source of a language; as every pair of them is returned, they are few.
    groups = written(rows.select("_lang", "_source").distinct().select(
        "_lang", "_source", number(Window.orderBy("_lang")).alias("lang"), number(Window.partitionBy("_lang").orderBy("_source")).alias("source")
    ))
    counts = (
        rows.join(groups, ["_lang", "_source"]).select("lang", "source", "text")
        .mapInArrow(_count_terms, "lang int, term string, sources array<int>, times array<long>")
        .repartition("lang", "term")
        .select("lang", "term", F.explode(F.arrays_zip("sources", "times")).alias("c"))
        .groupBy("lang", "term", F.col("c.sources").alias("source")).agg(F.sum("c.times").alias("n"))
    )
    each_term = Window.partitionBy("lang", "term")  # one row a source
    kept = written(
        counts.withColumn("docs", F.max(F.when(F.col("source") < 0, F.col("n"))).over(each_term))
        .withColumn("in_lang", F.sum(F.when(F.col("source") >= 0, F.col("n"))).over(each_term))
        .where((F.col("docs") >= min_docs) & (F.col("source") >= 0)).drop("docs")
    )

    terms = kept.select("lang", "term", "in_lang").distinct()
    of_lang = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("in_lang").alias("lang_size"))
    sizes = kept.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    none = F.lit(0).cast("long")
    groups = written(groups.join(of_lang, "lang", "left").join(sizes, ["lang", "source"], "left").fillna(0, ["terms", "lang_size", "size"]))

    def price(n: Column, size: str) -> Column:
        share = F.call_function("div", F.lit(1_000_000_000).cast("decimal(10,0)") * (n + smoothing).cast("decimal(19,0)"), (F.col(size) + smoothing * F.col("terms")).cast("decimal(20,0)"))
        return share + 1

    priced = kept.join(groups, ["lang", "source"]).withColumn("price", price(F.col("n"), "size"))
    above = priced.withColumn("value", F.col("price") - price(F.col("in_lang"), "lang_size")).where("value > 0")
    by_value = lambda item: F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), item))
    top_terms = above.withColumn("rank", by_value("term")).where(F.col("rank") <= top)

    # Blocks of terms whose counts have equally many binary digits.
    digits = F.length(F.bin("in_lang"))
    per_class = terms.groupBy("lang", digits.alias("digits")).agg(F.ceil(F.count(F.lit(1)) / BLOCK_TERMS).alias("blocks"))
    blocked = priced.withColumn("digits", digits).join(per_class, ["lang", "digits"]).select(
        "lang", "digits", F.pmod(F.xxhash64("term"), F.col("blocks")).alias("block"), "term", "source", "price"
    )
    blocks = per_class.select("lang", "digits", F.explode(F.sequence(none, F.col("blocks") - 1)).alias("block"))
    blocks = blocks.unionByName(groups.select("lang", F.lit(0).alias("digits"), none.alias("block")).distinct())  # also for languages without terms
    absent = groups.where("terms > 0").withColumn("price", price(none, "size")).unionByName(groups.where("terms = 0").withColumn("price", none + 1))
    absent = absent.join(blocks, "lang").select("lang", "digits", "block", F.lit(None).cast("string").alias("term"), "source", "price")
    gaps = blocked.unionByName(absent).groupBy("lang", "digits", "block").applyInPandas(_pair_distances, "lang int, a int, b int, value long")
    both = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("other")), F.struct(F.col("b").alias("source"), F.col("a").alias("other"))))
    pairs = gaps.groupBy("lang", "a", "b").agg(F.sum("value").alias("value")).select("lang", "value", both.alias("p")).select("lang", "value", "p.*")
    names = groups.select("lang", F.col("source").alias("other"), F.col("_source").alias("item"))
    pairs = pairs.join(names, ["lang", "other"]).join(groups.select("lang", "source", "_lang", "_source"), ["lang", "source"]).withColumn("rank", by_value("item"))

    part = lambda df, name, item: df.select(
        F.col("_lang").alias("lang"), F.col("_source").alias("source"), F.lit(name).alias("part"), F.col(item).alias("item"), "value", "rank"
    )
    return part(pairs, "pair", "item").unionByName(part(top_terms, "term", "term"))
