"""Source divergence against a plain version on small made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from vigencia.llm import divergence
from vigencia.llm.divergence import source_divergence


def expected(rows, min_docs, k, top):
    counts, having = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(words)
        having[lang or ""].update(set(words))
    out = Counter()
    for lang in {lang for lang, _ in counts}:
        kept = [w for w, n in having[lang].items() if n >= min_docs]
        sources = [s for own, s in counts if own == lang]

        def prices(n):
            size = sum(n[w] for w in kept) + k * len(kept)
            return {w: 1 + 10**9 * (n[w] + k) // size for w in kept}

        whole = prices(sum((counts[lang, s] for s in sources), Counter()))
        own = {s: prices(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = [(-sum(abs(own[s][w] - own[o][w]) for w in kept), o.encode(), o) for o in sources if o != s]
            terms = [(whole[w] - own[s][w], w.encode(), w) for w in kept if counts[lang, s][w] and own[s][w] > whole[w]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out.update((lang, s, part, item, -value, rank) for rank, (value, _, item) in enumerate(items, 1))
    return out


def test_equals_a_plain_version(spark):
    rng = random.Random(3)
    words = ["The", "the", "cat", "Ärger", "ärger", "é", "12", "a-b", "x\ty", "\U0001f600", "_", "zu"]
    rows = [
        (rng.choice(["en", "de", None, ""]), rng.choice(["a", "b", "B", None, "ü"]), " ".join(rng.choices(words, range(1, 13), k=rng.randrange(40))))
        for _ in range(300)
    ]
    rows += [("fr", "a", "seul"), ("fr", "b", None), ("fr", "c", ""), ("en", "long", "the cat " * 20_000), *rows[:9]]  # no term of fr is common
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, source string, text string, term int, _lang string")
    assert Counter(map(tuple, source_divergence(docs, 20, top=3).collect())) == expected(rows, 20, 5, 3)
    assert source_divergence(docs.limit(0)).count() == 0


@pytest.mark.parametrize("columns", [1, 7, 2048])
def test_products_may_be_cut_anywhere(columns, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_COLUMNS", columns)
    prices = np.random.default_rng(1).integers(1, 9, (40, 6))
    prices[:, 4] = 3  # a source without any of the terms
    block = pd.DataFrame([(0, None, s, 3) for s in range(6)] + [(0, f"t{t}", s, p) for t, row in enumerate(prices) for s, p in enumerate(row) if p != 3], columns=["lang", "term", "source", "price"])
    got = divergence._pair_distances(block)
    assert len(got) == 15 and all(r.value == np.abs(prices[:, r.a] - prices[:, r.b]).sum() for r in got.itertuples())
