"""Word shingles of whole texts as sorted 64-bit hashes.

Words are runs of characters other than ASCII white space, with A-Z lower-cased.
A text's set holds its distinct shingles of `size` consecutive words; a text
with fewer words gives its whole word sequence as one shingle; a text without
words, or a null, gives the empty set. Shingles are compared by 64-bit hash.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from vigencia.llm.words import coded_words

_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit value (an invertible finaliser)."""
    h = h.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        h ^= h >> np.uint64(shift)
        h *= np.uint64(factor)
    return h ^ (h >> np.uint64(31))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in order, and where each text's words start (one more than texts)."""
    known, codes, starts = coded_words(pc.ascii_lower(texts.cast(pa.string())))
    if not len(known):
        return np.zeros(0, np.uint64), starts
    return pd.util.hash_array(known.to_numpy(zero_copy_only=False), categorize=False)[codes], starts


def shingle_sets(texts: pa.Array, size: int = 5) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text."""
    words, starts = word_hashes(texts)
    out = []
    with np.errstate(over="ignore"):
        full = np.zeros(max(0, len(words) - size + 1), np.uint64)
        for k in range(size):
            full = full * _STEP + words[k : k + len(full)]
        full = mix(full)
        for a, b in zip(starts[:-1], starts[1:]):
            if b - a >= size:
                out.append(np.unique(full[a : b - size + 1]))
            elif b > a:
                short = np.uint64(b - a)
                for w in words[a:b]:
                    short = short * _STEP + w
                out.append(mix(np.array([short])))
            else:
                out.append(np.zeros(0, np.uint64))
    return out
