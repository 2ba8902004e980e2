"""Shards, fingerprints, mixing, packing and search on small made-up texts."""

import hashlib
import math
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from conftest import data_dir
from corpus_pipeline import packed_sequences
from vigencia.llm.fingerprints import fingerprint_edits, fingerprints, likeness
from vigencia.llm.mixing import mix_sources
from vigencia.llm.packing import cut_into_pieces, pack_pieces, plan_sequences
from vigencia.llm.queries import vocabulary
from vigencia.llm.search import search
from vigencia.llm.sharding import shard_documents

ROWS = [
    (1, "The cat sat on the mat. " * 40, "a"), (2, None, "a"), (3, "", None), (5, "Überall Straße 12,5 €\n\n  <|endoftext|>", "b"),
    (6, "x", "b"), (6, "x", "b"), (7, "the cat", "a"), (8, "word " * 5000, "a"), (9, "a cat and the dog " * 3, None),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, 0) for r in ROWS], "doc_id long, text string, source string, size int")


def test_shards_have_the_smallest_possible_capacity(spark):
    sizes = [5, 1, 9, 30, 2, 2, 7, 11, 4, 3, 8, 6] * 3
    docs = spark.createDataFrame([(i, f"{i:03}" + "x" * n) for i, n in enumerate(sizes)] + [(99, "000" + "x" * 5)], "doc_id long, text string")
    got = shard_documents(docs, 4).toPandas()
    assert got.text_crc32.tolist() and got[got.doc_id.isin([0, 99])].shard.nunique() == 1  # equal texts stay together
    for _, own in got.groupby("shard"):
        assert sorted(own.slot) == list(range(len(own)))
    order = docs.select("doc_id", "text", F.xxhash64("text").alias("h")).groupBy("h").agg(F.sum(F.length("text") + 1).alias("n")).orderBy("h").toPandas().n.tolist()

    def fits(capacity):
        shards, room = 1, capacity
        for n in order:
            if n > capacity:
                return False
            if n > room:
                shards, room = shards + 1, capacity
            room -= n
        return shards <= 4

    assert got.groupby("shard")["size"].sum().max() <= next(c for c in range(1, 10_000) if fits(c))


def test_odd_rows_are_sharded(docs):
    got = {(r.doc_id, r.size, r.text_crc32) for r in shard_documents(docs, 8).collect()}
    assert got == {(i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, _ in ROWS}
    assert shard_documents(docs.limit(0), 8).count() == 0


def test_likeness_is_generalised_jaccard():
    a, b = "x " * 8 + "y y z " + "q w e r t", "x " * 4 + "y z z u " + "q w e r t"
    x, y = Counter(a.split()), Counter(b.split())
    prints = fingerprints([a, b, "", " "], 4000)
    assert abs(likeness(prints[0], prints[1]) - sum((x & y).values()) / sum((x | y).values())) < 0.04
    assert likeness(prints[2], prints[3]) == 1 and likeness(prints[0], prints[2]) == 0


def test_edited_texts(docs):
    got = fingerprint_edits(docs).collect()
    texts = [t or "" for _, t, _ in ROWS]
    edited = [t[: len(t) - len(t) // 4] + n[: len(t) // 4] for t, n in zip(texts, texts[1:] + texts[:1])]
    assert sorted((r.doc_id, r.n_chars, r.edited_sha256) for r in got) == sorted(
        (i, len(t), hashlib.sha256(e.encode()).hexdigest()) for (i, _, _), t, e in zip(ROWS, texts, edited)
    )
    assert all(0 <= v <= 1 for r in got for v in (r.near_edited, r.near_next))
    assert fingerprint_edits(docs.limit(0)).count() == 0


def test_mix_follows_weights(spark, docs):
    many = spark.range(9000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 6000, "big").when(F.col("id") < 8000, "mid").alias("source"))
    got = mix_sources(many, {"big": 1, "mid": 2, "": 1}, size=2.0)
    shares = {r.source: r["count"] / 18_000 for r in got.groupBy("source").count().collect()}
    assert all(abs(shares[s] - w) < 0.02 for s, w in (("big", 0.25), ("mid", 0.5), (None, 0.25)))
    four = got.where("source = 'mid'").groupBy("doc_id").count().where("count = 4").count()
    assert abs(four / 2000 - math.exp(-4.5) * 4.5**4 / 24) < 0.04  # Poisson with mean 4.5
    assert Counter(mix_sources(docs).collect()) == Counter(mix_sources(docs.repartition(3)).collect())
    assert mix_sources(docs, copy_col=None).columns == docs.columns
    assert mix_sources(docs.limit(0)).count() == 0


def test_packing_round_trip(docs):
    pieces = cut_into_pieces(docs, vocabulary(), with_ids=True)
    got = pack_pieces(pieces).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    whole = Counter()
    for (doc, text, _), n in Counter(ROWS).items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        first = len(ids) % 1024 or 1024
        cuts = [0, *range(first, len(ids) + 1, 1024)]
        for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
            whole[doc, k, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes()), tuple(ids[a:b])] += n
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32, tuple(r.ids)) for r in got.itertuples()) == whole
    for _, own in got.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum().tolist()[:-1]] and own.length.sum() <= 1024
    assert pack_pieces(pieces.limit(0)).count() == 0


def test_training_sequences_hold_their_tokens(spark, docs):
    got = packed_sequences(spark, docs, "").toPandas().sort_values(["sequence_id", "offset"])
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    want = Counter(i for _, text, _ in ROWS for i in [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
    assert Counter(i for ids in got.ids for i in ids) == want
    for _, own in got.groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.ids.map(len).cumsum().tolist()[:-1]] and own.ids.map(len).sum() <= 1024


def test_plans_need_few_sequences():
    rng = np.random.default_rng(1)
    for n in (1, 7, 60, 5000):
        lengths = np.minimum(1024, rng.lognormal(5.5, 1, n).astype(int) + 1)
        counts = np.bincount(lengths, minlength=1025)
        plan = plan_sequences(counts, 1024)
        used = Counter()
        for times, fill in plan:
            assert sum(fill) <= 1024
            for length in fill:
                used[length] += times
        assert used == Counter(lengths.tolist())
        assert sum(t for t, _ in plan) <= max(-(-lengths.sum() // 1024), (lengths > 512).sum()) * 1.02 + 1


def fewest_sequences(lengths, room):
    """The fewest sequences for a few pieces, over all orders of filling them."""
    best = [(0, room)]  # by set of pieces: sequences, and tokens in the last one
    for pieces in range(1, 1 << len(lengths)):
        ways = []
        for i, n in enumerate(lengths):
            if pieces >> i & 1:
                used, last = best[pieces ^ 1 << i]
                ways.append((used, last + n) if last + n <= room else (used + 1, n))
        best.append(min(ways))
    return best[-1][0]


def test_small_plans_are_optimal():
    rng = np.random.default_rng(5)
    for _ in range(80):
        lengths = rng.integers(1, rng.integers(6, 22), rng.integers(1, 11)).tolist()
        plan = plan_sequences(np.bincount(lengths, minlength=21), 20)
        assert sum(times for times, _ in plan) == fewest_sequences(lengths, 20), lengths


def test_plan_of_sequences_cut_in_three_comes_close_to_them():
    rng = np.random.default_rng(1)
    first, second = rng.integers(200, 500, (2, 8000))
    third = 1024 - first - second
    kept = np.flatnonzero((third >= 200) & (third < 500))[:3000]
    counts = np.bincount(np.concatenate([first[kept], second[kept], third[kept]]), minlength=1025)
    assert len(kept) == 3000 and sum(times for times, _ in plan_sequences(counts, 1024)) <= 3060


def test_search_equals_scoring_everything(spark, docs):
    tables = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").select("doc_id", "text")
    rows = tables.unionByName(docs.select(F.col("doc_id") + 10_000, "text").toDF("doc_id", "text"))
    got = search(rows, F.col("doc_id") % 50 == 0).toPandas()
    data = rows.toPandas()
    words = [Counter("".join(c.lower() if c.isascii() else c for c in t or "").split()) for t in data.text]
    n, df, size = len(words), Counter(w for c in words for w in c), [sum(c.values()) for c in words]
    mean = sum(size) / n
    for q in np.flatnonzero(data.doc_id % 50 == 0):
        scores = []
        for j, own in enumerate(words):
            score = sum(
                math.log(1 + (n - df[w] + 0.5) / (df[w] + 0.5)) * own[w] * 2.2 / (own[w] + 1.2 * (0.25 + 0.75 * size[j] / mean))
                for w in words[q] if w in own
            )
            scores.append((-round(score, 4), data.doc_id[j]))
        want = [s for s in sorted(scores)[:10] if s[0] < 0]
        mine = got[got.query_id == data.doc_id[q]].sort_values("rank")
        assert np.allclose(mine.score, [-s for s, _ in want], atol=2e-4)
        assert mine.doc_id.tolist()[:3] == [d for _, d in want][:3]
    assert search(docs.limit(0), F.lit(True)).count() == 0
