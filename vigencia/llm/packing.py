"""Packing documents into as few token sequences of a fixed length as the search finds.

Only a document longer than a sequence is cut. What counts for packing is how many
pieces there are of each length, which is a short table however many documents
there are. The plan over it is made by bin completion: around the longest piece
left, fillings are listed that no other filling dominates, best fit first, and the
chosen one is repeated as often as the pieces last. The first plan is the incumbent;
the search then revisits choices at all depths and cuts off branches that can't beat
the incumbent by the waste they have so far. Spark counts the lengths, numbers the
pieces of each and gives them their places.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigencia.llm.frames import parts, slices, written
from vigencia.operators.numbering import number_in_group
from vigencia.session import use_shared_checkpoints

#: How byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def _encoder(ranks: str, special: tuple[tuple[str, int], ...] = ()):
    import tiktoken  # opened once in each worker

    table = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=table, special_tokens=dict(special))


def cut_into_pieces(
    docs: DataFrame, ranks: str, length: int = 1024, end: int = 2, with_ids: bool = False, id_col: str = "doc_id", text_col: str = "text",
    special: tuple[tuple[str, int], ...] = (),
) -> DataFrame:
    """Token pieces of all documents: id, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if asked for, ``ids``.

    ``ranks`` is the content of a byte-level vocabulary in rank format: a base64 token
    and its id a line. ``special`` names strings that are one token each, with their
    ids; without it, strings of special tokens are ordinary text. Each document ends
    with the id ``end``; a null text has no other. One longer than ``length`` is cut so
    that only its first piece may be shorter. ``ids_crc32`` is that of the ids as
    little-endian unsigned 32-bit numbers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # a vocabulary file

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(shared.value, special).encode_to_numpy
        for batch in slices(batches, 1000):
            row, piece, start, size, crc, out = [], [], [], [], [], []
            for i, text in enumerate(batch["text"].to_pylist()):
                ids = np.append(encode(text or "", allowed_special="all"), end).astype("<u4")
                first = len(ids) % length or length
                for k, to in enumerate(range(first, len(ids) + 1, length)):
                    at = max(0, to - length) if k else 0
                    data = ids[at:to].tobytes()
                    for column, value in zip((row, piece, start, size, crc), (i, k, at, to - at, zlib.crc32(data))):
                        column.append(value)
                    if with_ids:
                        out.append(ids[at:to].astype(np.int32))
            columns = [batch["id"].take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), *(pa.array(c, pa.int64()) for c in (start, size, crc))]
            names = ["id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns, names = [*columns, pa.array(out, pa.list_(pa.int32()))], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(columns, names)

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(cut, schema).withColumnRenamed("id", id_col)


def _exact_pairs(counts: np.ndarray, room: int) -> list[tuple[int, ...]]:
    """Two pieces that fill ``room``: the most frequent, the most alike and the least alike lengths."""
    longer = np.arange((room + 1) // 2, room)
    shorter = room - longer
    at = np.flatnonzero((counts[longer] > (longer == shorter)) & (counts[shorter] > 0))
    if not len(at):
        return []
    often = at[np.argmax((counts[longer] + counts[shorter])[at])]
    return [(int(longer[i]), int(shorter[i])) for i in dict.fromkeys((often, at[0], at[-1]))]


def _maximal(counts: np.ndarray, have: list[int], room: int, longest: int) -> Iterator[tuple[int, ...]]:
    """Fillings of ``room`` to which no piece up to their shortest can be added, longest pieces first."""
    fits = [n for n in have if n <= min(room, longest) and counts[n]]
    for n in fits:
        counts[n] -= 1
        try:
            for more in _maximal(counts, fits, room - n, n):
                yield (n, *more)
        finally:
            counts[n] += 1
    if not fits:
        yield ()


def _fillings(counts: np.ndarray, room: int, most: int) -> Iterator[tuple[int, ...]]:
    """Ways to fill ``room`` that no other way dominates, best fit first.

    A filling is dominated by one that has a longer piece in place of some of its
    own, so one piece that fills the room is the only way, and at equal waste fewer
    pieces come first. Exact pairs are found at once; of all others, the ``most``
    with the longest pieces are listed.
    """
    if counts[room]:
        yield (room,) if room else ()
        return
    pairs = _exact_pairs(counts, room)
    yield from pairs
    have = np.flatnonzero(counts[: room + 1])[::-1].tolist()
    rest = set(islice(_maximal(counts.copy(), have, room, room), most)) - set(pairs)
    yield from sorted(rest, key=lambda f: (room - sum(f), len(f), [-n for n in f]))


def _choice(left: np.ndarray, length: int, rank: int, most: int) -> tuple[int, tuple[int, ...]] | None:
    """The ``rank``-th (times, filling) around the longest piece left: each as often as pieces last, then each once."""
    top = int(np.flatnonzero(left)[-1])
    left[top] -= 1
    fills = list(islice(((top, *f) for f in _fillings(left, length - top, most)), rank + 1))
    left[top] += 1

    def lasting(fill: tuple[int, ...]) -> int:
        return min(int(left[n]) // fill.count(n) for n in set(fill))

    if rank < len(fills):
        return lasting(fills[rank]), fills[rank]
    once = [f for f in fills if lasting(f) > 1]
    return (1, once[rank - len(fills)]) if rank - len(fills) < len(once) else None


def plan_sequences(counts: np.ndarray, length: int, effort: int = 20_000, most: int = 64) -> list[tuple[int, tuple[int, ...]]]:
    """(times, lengths of the pieces) for all pieces; ``counts[n]`` pieces have length n.

    The first plan takes the best filling at every step. The search then goes back to
    steps at all depths, in turn to the last one and to one further up, and follows
    their next best fillings. ``effort`` bounds the fillings tried after the first plan.
    A plan is known to be optimal when it needs no more sequences than the total length
    or the pieces over half a sequence do.
    """
    total = int(counts @ np.arange(len(counts)))
    least = max(-(-total // length), int(counts[length // 2 + 1 :].sum()))
    best, fewest, turn = None, np.inf, 0
    open_steps = [(None, 0, total, 0)]  # plan so far, its sequences, tokens left, fillings tried
    while open_steps and effort > 0 and fewest > least:
        turn += 1
        up = turn * 0.6180339887 % 1 if turn % 2 else 1  # golden-ratio steps spread over all depths
        plan, used, rest, rank = open_steps.pop(min(int(up * len(open_steps)), len(open_steps) - 1))
        left, step = counts.astype(np.int64), plan
        while step is not None:
            step, (times, fill) = step
            for n in fill:
                left[n] -= times
        while used + -(-rest // length) < fewest:  # else its waste so far rules out a better plan
            if not rest:
                best, fewest = plan, used
                break
            chosen = _choice(left, length, rank, most)
            if chosen is None:
                break
            open_steps.append((plan, used, rest, rank + 1))
            times, fill = chosen
            for n in fill:
                left[n] -= times
            plan, used, rest, rank = (plan, chosen), used + times, rest - times * sum(fill), 0
            effort -= best is not None
    out = []
    while best is not None:
        best, step = best
        out.append(step)
    return out[::-1]


def pack_pieces(pieces: DataFrame, length: int = 1024, id_col: str = "doc_id") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place in the sequence, without gaps from 0.

    Equal rows take different places. The table is read twice; write it first if it
    is costly to make.
    """
    spark = pieces.sparkSession
    counts = np.zeros(length + 1, np.int64)
    for n, count in pieces.groupBy("length").count().collect():  # one row a length
        counts[n] = count
    rows, sequence, taken = [], 0, np.zeros(length + 1, np.int64)
    for times, fill in plan_sequences(counts, length):
        at = 0
        for n in sorted(set(fill), reverse=True):
            each = fill.count(n)
            rows.append((n, int(taken[n]), int(taken[n]) + times * each, sequence, each, at))
            taken[n] += times * each
            at += n * each
        sequence += times
    plan = spark.createDataFrame(rows, "_n long, _from long, _to long, _first long, _each long, _at long")
    numbered = number_in_group(pieces, "length", F.struct(id_col, "piece"), "_rank", max(256, 4 * parts(spark)))
    turn = F.col("_rank") - F.col("_from")
    placed = numbered.join(F.broadcast(plan), (F.col("length") == F.col("_n")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")))
    return placed.select(
        *pieces.columns, (F.col("_first") + F.floor(turn / F.col("_each"))).alias("sequence_id"),
        (F.col("_at") + turn % F.col("_each") * F.col("length")).alias("offset"),
    )


def pack_documents(
    docs: DataFrame, ranks: str, length: int = 1024, end: int = 2, with_ids: bool = False, id_col: str = "doc_id", text_col: str = "text",
    special: tuple[tuple[str, int], ...] = (),
) -> DataFrame:
    """Where every piece of every document goes, with its token ids if asked for: see ``cut_into_pieces`` and ``pack_pieces``."""
    use_shared_checkpoints(docs.sparkSession)
    pieces = cut_into_pieces(docs, ranks, length, end, with_ids, id_col, text_col, special)
    # Counting the lengths then doesn't read the ids, and they take less room.
    return pack_pieces(written(pieces) if with_ids else pieces.checkpoint(), length, id_col)
