"""Near copies against all pairs, on made-up texts with odd rows."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from pyspark.sql import functions as F

from vigencia.llm.jaccard_join import _candidates, _set_id, drop_near_duplicates, jaccard_groups
from vigencia.llm.shingles import shingle_sets
from vigencia.llm.signature_tree import linked_groups


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups(sets, percent=75):
    """The first position that links reach from each."""
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


def texts():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    passage = [word() for _ in range(40)]  # quoted by many
    out = [None, "", " \n\t", "One", "one", "one two", "ONE  two\n", "É x", "é x"]
    for _ in range(12):
        base = [word() for _ in range(rng.randrange(6, 160))] + passage * rng.randrange(2)
        for _ in range(rng.randrange(1, 6)):
            copy = [word() if rng.random() < rng.choice((0, 0.01, 0.04)) else w for w in base]
            out.append(" ".join(copy[rng.randrange(3) :]))
    return out + [" ".join(passage), "word " * 30_000]


def test_groups_equal_all_pairs(spark):
    rows = [(i, t, 1) for i, t in enumerate(texts())]
    sets = [shingles(t) for _, t, _ in rows]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_shingles int").repartition(3)
    want = {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, groups(sets)))}
    for block in (1000, 2):  # small blocks make groups span several
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_groups(docs, block=block).collect()}
        assert got == want
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({g for _, g in want.values()})


def test_chains_of_quotes_make_no_large_group(spark):
    """Made-up texts that each share a third with the next one; only the last is copied."""
    rng = random.Random(8)
    passages = [" ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(100)) for _ in range(121)]
    chain = [" ".join([passages[i], passages[i + 1], passages[(i + 60) % 121][::-1]]) for i in range(120)]
    chain.append(chain[-1] + " more words")
    sets = [(_set_id(s), len(s)) for s in shingle_sets(pa.array(chain))]
    rows = spark.createDataFrame([(i, n, t) for (i, n), t in zip(sets, chain)], "set_id long, n long, text string")
    found = _candidates(rows.select("text"), rows.select("set_id", "n", F.xxhash64("text").alias("text_id")), 5, 75, 20).collect()
    sizes = Counter(r.candidates for r in found)
    assert max(sizes.values()) <= 20
    assert len({r.candidates for r in found if r.set_id in (sets[-1][0], sets[-2][0])}) == 1


def test_other_thresholds_equal_all_pairs(spark):
    sets = [shingles(t) for t in texts()]
    docs = spark.createDataFrame(list(enumerate(texts())), "doc_id long, text string")
    for percent in (60, 71, 90):
        got = {r.doc_id: r.component_id for r in jaccard_groups(docs, percent=percent, block=5).collect()}
        assert got == dict(enumerate(groups(sets, percent)))


def test_repeated_rows_null_ids_and_no_rows(spark):
    same = "a b c d e f g h"
    rows = [(3, same), (3, same), (None, same), (3, "else"), (None, "alone"), (4, None), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id, r.n_shingles, r.component_id) for r in jaccard_groups(docs).collect()), key=str)
    assert got == sorted([(3, 4, 3), (3, 4, 3), (None, 4, 3), (3, 1, 3), (None, 1, None), (4, 0, 4), (4, 0, 4)], key=str)
    kept = sorted((tuple(r) for r in drop_near_duplicates(docs).collect()), key=str)
    assert kept == sorted([(3, same), (3, "else"), (None, "alone"), (4, None), (4, None)], key=str)
    assert jaccard_groups(docs.limit(0)).count() == 0


def test_tree_finds_every_link():
    rng = np.random.default_rng(2)
    for _ in range(10):
        bases = [rng.integers(0, 2**63, n).astype(np.uint64) for n in (3, 40, 300, 6000)]
        sets = []
        for _ in range(80):
            base = bases[rng.integers(4)]
            new = rng.integers(0, 2**63, int(len(base) * rng.random() * 0.2)).astype(np.uint64)
            sets.append(np.unique(np.concatenate([base[: 1], base[rng.random(len(base)) > rng.random() * 0.3], new])))
        assert linked_groups(sets).tolist() == groups([set(s.tolist()) for s in sets])
