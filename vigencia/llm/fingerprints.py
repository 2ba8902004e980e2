"""Document fingerprints by consistent weighted sampling.

A document is a bag of lower-cased words weighted by how often they occur. For
each of many independent draws, every word gets gamma-distributed numbers from its
hash, which decide how its weight is rounded and which word wins; two documents
draw the same (word, rounded weight) with a chance equal to their generalised
Jaccard similarity, the sum of the smaller weights over the sum of the larger ones.
A fingerprint is a 16-bit hash of each draw.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigencia.llm.frames import parts
from vigencia.llm.shingles import mix
from vigencia.llm.words import coded_words

DRAWS = 64
#: Exponential numbers for 16-bit uniform ones.
_EXPONENTIAL = -np.log((np.arange(2**16, dtype=np.float32) + np.float32(0.5)) / np.float32(2**16))
_TEXTS = 1000  # texts fingerprinted at once


def fingerprints(texts: list[str], draws: int = DRAWS) -> np.ndarray:
    """A row of ``draws`` 16-bit numbers per text; all zero for a text without words."""
    out = np.zeros((len(texts), draws), np.uint16)
    words, codes, starts = coded_words(pc.ascii_lower(pa.array(texts, pa.string())))
    if not len(codes):
        return out
    owner = np.repeat(np.arange(len(texts)), np.diff(starts))
    pair, times = np.unique(owner * len(words) + codes, return_counts=True)
    owner, code = pair // len(words), pair % len(words)
    # Each distinct (word, count) is drawn for once, however many texts have it.
    weighted, place = np.unique(code * (times.max() + 1) + times, return_inverse=True)
    word, log_weight = weighted // (times.max() + 1), np.log((weighted % (times.max() + 1)).astype(np.float32))
    hashes = pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)
    first = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
    for draw in range(draws):
        with np.errstate(over="ignore"):
            a = mix(hashes + np.uint64(draw + 1) * np.uint64(0xA0761D6478BD642F))
            shift = ((a * np.uint64(0xE7037ED1A0B428DB)) >> np.uint64(48)).astype(np.float32) / np.float32(2**16)
        exponential = _EXPONENTIAL[a.view(np.uint16).reshape(-1, 4)]
        scale = exponential[:, 0] + exponential[:, 1]  # gamma(2, 1), as is the number behind rank
        rank = np.log(exponential[:, 2] + exponential[:, 3])
        level = np.floor(log_weight / scale[word] + shift[word])
        cost = rank[word] - scale[word] * (level - shift[word] + 1)
        # The float's bits, turned so that they sort as numbers, above 32 bits that name the draw.
        bits = cost.view(np.uint32)
        bits = np.where(bits >> 31, ~bits, bits | np.uint32(1 << 31)).astype(np.uint64)
        with np.errstate(over="ignore"):
            name = (a[word] + (level.astype(np.int64).astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
        won = np.minimum.reduceat((bits << np.uint64(32) | name)[place], first)
        out[owner[first], draw] = np.maximum(won & np.uint64(0xFFFF), 1)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of draws in which fingerprints agree, 0 to 1."""
    return (a == b).mean(axis=-1)


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", draws: int = DRAWS) -> DataFrame:
    """Fingerprints of all texts, and how they hold against an edit and an unrelated text.

    A document's edited text has its last quarter of code points replaced by as many
    from the start of the next document by ascending id (the first one follows the
    last), or all of it if shorter. Returned per row: the id, ``n_chars``,
    ``edited_sha256``, ``fingerprint`` and ``edited_fingerprint`` in hexadecimal,
    ``near_edited`` and ``near_next``, the likeness of the text's fingerprint to its
    edited text's and to the next document's. A null text is an empty one. Texts
    without words have the same fingerprint. Null ids come first; rows that repeat
    an id follow each other by text. Ids are whole numbers.

    Documents travel once, to ranges of ids, so that neighbours meet; the first of
    each range also goes to the range before it.
    """
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63)))
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), key.alias("at"), text.alias("text"))
    ranges = 4 * parts(docs.sparkSession)
    found = rows.agg(F.min("at"), F.percentile_approx("at", [k / ranges for k in range(1, ranges)], 20 * ranges)).first()
    firsts = sorted({found[0], *(found[1] or [])}) if found[0] is not None else [0]
    # Range starts in rows of about the root of their number: a range is found in two short steps.
    wide = max(1, int(len(firsts) ** 0.5))
    rows_of = [firsts[i : i + wide] for i in range(0, len(firsts), wide)]
    outer = F.size(F.filter(F.array(*[F.lit(r[0]) for r in rows_of]), lambda x: x <= F.col("at")))
    inner = F.element_at(F.array(*[F.array(*map(F.lit, r)) for r in rows_of]), outer)
    starts = (outer - 1) * wide + F.size(F.filter(inner, lambda x: x <= F.col("at"))) - 1
    placed = rows.withColumn("range", starts)
    before = F.pmod(F.col("range") - 1, F.lit(len(firsts)))
    begins = F.array_contains(inner, F.col("at"))
    here = F.struct("range", F.lit(False).alias("guest"))
    dealt = placed.withColumn("to", F.explode(F.when(begins, F.array(here, F.struct(before.alias("range"), F.lit(True).alias("guest")))).otherwise(F.array(here))))

    def compare(table: pa.Table) -> pa.Table:
        guests = table.filter(table["guest"]).sort_by([("at", "ascending"), ("text", "ascending")])
        own = table.filter(pc.invert(table["guest"])).sort_by([("at", "ascending"), ("text", "ascending")])
        texts = own["text"].to_pylist() + guests["text"].slice(0, 1).to_pylist()
        out = {k: [] for k in ("n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next")}
        for a in range(0, len(own), _TEXTS):
            some = texts[a : a + _TEXTS + 1]
            mine = some[:_TEXTS][: len(own) - a]
            edited = [x[: len(x) - len(x) // 4] + y[: len(x) // 4] for x, y in zip(mine, some[1:])]
            n = len(mine)
            prints = fingerprints(some + edited, draws)
            first, after, new = prints[:n], prints[1 : n + 1], prints[len(some) :]
            out["n_chars"] += map(len, mine)
            out["edited_sha256"] += [hashlib.sha256(x.encode()).hexdigest() for x in edited]
            out["fingerprint"] += [x.tobytes().hex() for x in first]
            out["edited_fingerprint"] += [x.tobytes().hex() for x in new]
            out["near_edited"] += likeness(first, new).tolist()
            out["near_next"] += likeness(first, after).tolist()
        kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        return pa.table([own["id"], *(pa.array(v, k) for v, k in zip(out.values(), kinds))], ["id", *out])

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    done = dealt.select("id", "at", "text", "to.range", "to.guest").groupBy("range").applyInArrow(compare, schema)
    return done.withColumnRenamed("id", id_col)
