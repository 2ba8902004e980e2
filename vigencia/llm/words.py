"""Words of a batch of texts, each distinct word held once."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_STEP = np.uint64(0x9E3779B97F4A7C15)


def coded_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words, the words of all texts in order as positions among them, and where each text's words start.

    Words are runs of characters other than ASCII white space; a null text has
    none. The starts have one entry more than the texts.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.string()), ""))
    offsets = lists.offsets.to_numpy()
    coded = lists.values.slice(offsets[0], offsets[-1] - offsets[0]).dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    blank = pc.index(coded.dictionary, "").as_py()  # stands around leading and trailing white space
    real = codes != blank
    starts = np.concatenate(([0], np.cumsum(real)))[offsets - offsets[0]]
    return coded.dictionary, codes[real], starts


def plain_words(texts: pa.Array, digits: bool = True) -> pa.Array:
    """The texts with A-Z in lower case and a space for all other ASCII characters but a-z and, if wanted, 0-9.

    Characters beyond ASCII stay. All texts are changed in one pass over their bytes,
    whose number stays; a null text becomes empty.
    """
    texts = pc.fill_null(texts.cast(pa.string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int32)
    own = bytes(memoryview(data)[offsets[0] : offsets[-1]]) if data else b""
    kept = string.ascii_lowercase + string.digits * digits
    table = bytes(c if c > 127 or chr(c) in kept else ord(chr(c).lower()) if 65 <= c <= 90 else 32 for c in range(256))
    return pa.StringArray.from_buffers(len(texts), pa.py_buffer((offsets - offsets[0]).astype(np.int32)), pa.py_buffer(own.translate(table)))


def sums_by_text(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The sum of the values (rows of them, or numbers) between each start and the next."""
    total = np.concatenate((np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)))
    return total[starts[1:]] - total[starts[:-1]]


def ragged(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all words, each between a space before and one after, and each one's place in its word."""
    joined = " " + "  ".join(words.to_pylist()) + " " if len(words) else ""
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64) + 2
    starts = np.cumsum(lengths) - lengths
    return points, np.arange(len(points)) - np.repeat(starts, lengths)


def gram_hashes(points: np.ndarray, order: int) -> list[np.ndarray]:
    """For each length from 1 to ``order``, the hash of the n-gram that ends at each character."""
    out, step = [], _STEP
    with np.errstate(over="ignore"):
        value = (points + np.uint64(1)) * _STEP
        out.append(value)
        for k in range(1, order):
            step = step * _STEP
            value = value.copy()
            value[k:] += (points[:-k] + np.uint64(1)) * step
            out.append(value)
    return out
