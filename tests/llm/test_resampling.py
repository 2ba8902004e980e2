"""Importance resampling against a plain version on small made-up texts."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from vigencia.llm.ordering import number_in_order
from vigencia.llm.resampling import kth_key, resample
from vigencia.llm.words import plain_words

TARGET = ["the cat sat on a mat", "A CAT, and the dog!", None]
TEXTS = {1: "The cat sat on the mat " * 5, 2: None, 3: "", 4: "Überall 12,5 €\x00x " * 9, 5: "a dog " * 3000, 6: "x", 7: "the cat", 9: "mat " * 4}


def runs(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected(rows, target, percent, min_words, buckets, longest):
    count = lambda texts: Counter(zlib.crc32(r.encode()) % buckets for t in texts for r in runs(t, longest)[1])
    s, t = count(text for _, text in rows), count(target)
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)]
    out, able = [], []
    for doc, text in rows:
        words, own = runs(text, longest)
        weight = sum(gain[zlib.crc32(r.encode()) % buckets] for r in own)
        h = int(hashlib.sha256(f"2024:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        out.append([doc, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
        able += [out[-1]] if len(words) >= min_words else []
    drawn = sorted(able, key=lambda r: (-r[3], r[0] is None, r[0]))[: len(able) * percent // 100]
    for rank, row in enumerate(drawn, 1):
        row[4] = rank
    return Counter(map(tuple, out))


@pytest.mark.parametrize("longest, percent", [(1, 50), (3, 80), (1, 1)])
def test_draws_equal_a_plain_version(spark, longest, percent):
    rows = [*TEXTS.items(), (None, "no id but the cat"), (6, "x"), *((n, f"cat {n} " * (n % 7)) for n in range(20, 90)), (1, TEXTS[1])]
    docs = spark.createDataFrame([(*r, 0, "k") for r in rows], "doc_id long, text string, rank int, _key string")
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    got = resample(docs, target, percent, min_words=2, buckets=97, longest=longest)
    assert Counter(map(tuple, got.collect())) == expected(rows, TARGET, percent, 2, 97, longest)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert resample(docs.limit(0), docs).count() == 0
    assert resample(docs, docs.limit(0), 100, min_words=1).first()["rank"] == 1


def test_quickselect_and_numbering_with_ties(spark, scratch):
    spark.range(5000).select(F.struct((F.col("id") * 7919 % 311).alias("v")).alias("k")).repartition(7).write.parquet(f"{scratch}/keys")
    rows = spark.read.parquet(f"{scratch}/keys")
    values = sorted(i * 7919 % 311 for i in range(5000))
    assert [kth_key(rows, "k", k).v for k in (1, 17, 2500, 5000)] == [values[k - 1] for k in (1, 17, 2500, 5000)]
    placed = sorted((r.place, r.k.v) for r in number_in_order(rows, "k", out="place").collect())
    assert placed == list(enumerate(values))


def test_plain_words_keep_their_places():
    texts = pa.array(["skipped", None, "Ab-1é\n", ""]).slice(1)
    assert plain_words(texts).to_pylist() == ["", "ab 1é ", ""] and plain_words(texts, digits=False)[1].as_py() == "ab  é "
    assert plain_words(pa.array([], pa.string())).to_pylist() == []
