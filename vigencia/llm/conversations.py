"""Chat formatting: conversations as token sequences that share their common beginnings.

Conversations that begin with the same turns form a prefix tree. Its tokens are laid out
depth first, each shared turn once, so every conversation adds only the turns that no
earlier one had. A token's position is its place in its conversation, and it may attend to
the earlier tokens of its own row and to the spans named in ``attends``: the turns above.

The trees are grown from digests and token counts of the turns, sorted over all tasks; the
texts themselves are shuffled once. A trainer can't attend across shards, so a tree that
reaches from one shard into the next begins there again with the turns above.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigencia.llm.frames import parts, written
from vigencia.llm.packing import SPLIT

START, END = "<|im_start|>", "<|im_end|>"
#: Bytes of a turn's digest.
DIGEST = 12
SPANS = "array<struct<from: long, to: long>>"


def escape(text: str) -> str:
    """The text without any ``<|``, as control strings begin: a backslash goes between, or one more where some stand there."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


@cache
def _encoder(ranks: str):
    import tiktoken  # opened once in each worker

    table = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
    free = max(table.values()) + 2  # the next one ends documents
    return tiktoken.Encoding("chat", pat_str=SPLIT, mergeable_ranks=table, special_tokens={START: free, END: free + 1})


@cache
def _frame(ranks: str, role: str) -> tuple[np.ndarray, np.ndarray]:
    """The tokens before and after the text of a turn of this role."""
    encoder = _encoder(ranks)
    name = escape(role).replace("\n", "<|n|>")
    framed = lambda mark, text: np.array([encoder.encode_single_token(mark), *encoder.encode_ordinary(text)], np.int32)
    return framed(START, name + "\n"), framed(END, "\n")


def _read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation."""
    found = re.findall(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", text, re.DOTALL)
    return [(unescape(role.replace("<|n|>", "\n")), unescape(own)) for role, own in found]


def _grow_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places of the turns that each conversation adds, from conversations in the order of their turns' digests.

    ``above`` holds, for each turn of the conversation before, the start of the row that holds it and its end.
    """
    shard, total, before, above, last = TaskContext.get().partitionId(), 0, b"", [], None
    names = ["conv", "known", "shard", "start", "length", "position", "attends", "lends"]

    def rows(found: list[dict]) -> pa.RecordBatch:
        kinds = [conv, pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())])), pa.bool_()]
        return pa.RecordBatch.from_arrays([pa.array([r[n] for r in found], k) for n, k in zip(names, kinds)], names)

    for batch in batches:
        conv, found = batch.schema.field("conv").type, []
        for own, path, sizes in zip(*(batch[c].to_pylist() for c in ("conv", "path", "sizes"))):
            most = min(len(path), len(before))
            known = next((i for i in range(0, most, DIGEST) if path[i : i + DIGEST] != before[i : i + DIGEST]), most) // DIGEST
            attends = {start: end for start, end in above[:known]}  # a row's turns follow each other
            above, start = above[:known], total
            for size in sizes[known:]:
                total += size
                above.append((start, total))
            if last:
                found.append(last | {"lends": known > last["known"]})
            last = {
                "conv": own, "known": known, "shard": shard, "start": start, "length": total - start, "position": sum(sizes[:known]),
                "attends": [{"from": a, "to": b} for a, b in attends.items()],
            }
            before = path
        yield rows(found)
    if last:
        yield rows([last | {"lends": False}])


def format_conversations(
    turns: DataFrame, ranks: str, learn: str = "assistant",
    id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """One row a conversation with the tokens it adds to its tree; those above are in other rows of its shard.

    Returns the id and ``shard``, ``start`` (the row's place among the shard's tokens), ``length``,
    ``position`` (of the first token; the others follow), ``attends`` (spans of the shard that all its
    tokens may attend to, in order, each from another row's start), ``lends`` (other rows attend to this
    one), ``ids`` and ``loss``: spans of ``ids`` to learn from, the texts of the role ``learn``.

    ``ranks`` is a byte-level vocabulary in rank format. Each turn is ``<|im_start|>role``, a new line,
    its text, ``<|im_end|>`` and a new line. Control strings inside texts and roles are escaped. Turns go
    by number, null first; those of one number in any fixed order, repeated ones each time. A null role or
    text is empty, and turns without an id form one conversation. A copy of another conversation adds no
    tokens. A conversation must fit in a task.
    """
    spark = turns.sparkSession
    shared = spark.sparkContext.broadcast(ranks)  # a vocabulary file
    filled = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    rows = turns.select(F.struct(F.col(id_col).alias("id")).alias("conv"), F.col(turn_col).alias("turn"), filled(role_col).alias("role"), filled(text_col).alias("text"))
    rows = rows.withColumn("digest", F.substring(F.unhex(F.md5(F.concat(F.length("role"), F.lit(":"), "role", "text"))), 1, DIGEST))

    @F.arrow_udf("int")
    def count(role: pa.Array, text: pa.Array) -> pa.Array:
        encode = _encoder(shared.value).encode_to_numpy
        return pa.array([
            sum(map(len, _frame(shared.value, r))) + len(encode(escape(t), disallowed_special=())) for r, t in zip(role.to_pylist(), text.to_pylist())
        ], pa.int32())

    listed = lambda *columns: F.array_sort(F.collect_list(F.struct("turn", "digest", *columns))).alias("turns")
    paths = rows.withColumn("size", count("role", "text")).groupBy("conv").agg(listed("size")).select(
        "conv", F.aggregate("turns", F.lit(b""), lambda path, t: F.concat(path, t["digest"])).alias("path"), F.col("turns.size").alias("sizes")
    )
    # Copies sort by id as well, so that a large group of them is spread over many tasks.
    sorted_paths = paths.repartitionByRange(parts(spark), "path", "conv").sortWithinPartitions("path", "conv")
    kind = rows.schema["conv"].dataType.simpleString()
    placed = written(sorted_paths.mapInArrow(
        _grow_trees, f"conv {kind}, known int, shard int, start long, length long, position long, attends {SPANS}, lends boolean"
    ))

    @F.arrow_udf("struct<ids: array<int>, loss: array<struct<from: int, to: int>>>")
    def tokens(added: pa.Array) -> pa.Array:
        encode = _encoder(shared.value).encode_to_numpy
        pieces, ends, spans, span_ends, total = [], [0], [], [0], 0
        for own in added.to_pylist():
            for turn in own:
                head, tail = _frame(shared.value, turn["role"])
                text = encode(escape(turn["text"]), disallowed_special=())
                pieces += head, text, tail
                if turn["role"] == learn:
                    spans.append((total + len(head) - ends[-1], total + len(head) + len(text) - ends[-1]))
                total += len(head) + len(text) + len(tail)
            ends.append(total)
            span_ends.append(len(spans))
        listed = lambda ends, values: pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
        ids = pa.array(np.concatenate([*pieces, ()]).astype(np.int32))
        loss = pa.StructArray.from_arrays([pa.array([s[k] for s in spans], pa.int32()) for k in (0, 1)], ["from", "to"])
        return pa.StructArray.from_arrays([listed(ends, ids), listed(span_ends, loss)], ["ids", "loss"])

    texts = rows.groupBy("conv").agg(listed("role", "text"))
    added = F.transform(F.slice("turns", F.col("known") + 1, F.size("turns")), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return texts.join(placed, "conv").withColumn("new", tokens(added)).select(
        F.col("conv.id").alias(id_col), "shard", "start", "length", "position", "attends", "lends", "new.ids", "new.loss"
    )


def whole_conversations(rows: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Each conversation's id with all its ``ids`` and ``loss`` spans, put together from the rows that hold them."""
    alone = rows.where(F.size("attends") == 0).select(id_col, "ids", "loss")
    joined = rows.where(F.size("attends") > 0).withColumn("_conv", F.struct(id_col))
    wanted = joined.select("_conv", "shard", F.posexplode("attends").alias("_at", "_span")).select(
        "_conv", "_at", "shard", F.col("_span.from").alias("start"), (F.col("_span.to") - F.col("_span.from")).cast("int").alias("_n")
    )
    lent = rows.where("lends and length > 0").select("shard", "start", "ids", "loss").join(wanted, ["shard", "start"])
    part = F.struct("_at", F.slice("ids", 1, F.col("_n")).alias("ids"), F.filter("loss", lambda s: s["to"] <= F.col("_n")).alias("loss"))
    above = lent.groupBy("_conv").agg(F.array_sort(F.collect_list(part)).alias("_above"))
    pieces = F.concat(F.col("_above"), F.array(F.struct(F.size("attends").alias("_at"), "ids", "loss")))

    def moved(done: Column, piece: Column) -> Column:
        by = F.size(done["ids"])
        spans = F.transform(piece["loss"], lambda s: F.struct((s["from"] + by).alias("from"), (s["to"] + by).alias("to")))
        return F.struct(F.concat(done["ids"], piece["ids"]).alias("ids"), F.concat(done["loss"], spans).alias("loss"))

    nothing = F.struct(F.array().cast("array<int>").alias("ids"), F.array().cast("array<struct<from: int, to: int>>").alias("loss"))
    put = joined.join(above, "_conv").select(id_col, F.aggregate(pieces, nothing, moved).alias("_all")).select(id_col, "_all.ids", "_all.loss")
    return alone.unionByName(put)


def conversation_digests(rows: DataFrame, ranks: str, id_col: str = "conv_id") -> DataFrame:
    """What formatted conversations say when read back from their tokens, to compare with their sources.

    Per conversation: ``n_turns``; ``turns_sha256`` over each turn's role, a new line, its text and a
    new line; ``loss_chars`` and ``loss_sha256`` of the texts to learn from, one after the other; and
    ``formatted_chars``, the length with all marks and escapes.
    """
    shared = rows.sparkSession.sparkContext.broadcast(ranks)  # a vocabulary file

    @F.arrow_udf("struct<n_turns: long, turns_sha256: string, loss_chars: long, loss_sha256: string, formatted_chars: long>")
    def read(ids: pa.Array, loss: pa.Array) -> pa.Array:
        decode, out = _encoder(shared.value).decode, []
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for own, spans in zip(ids, loss):
            own = own.values.to_numpy().tolist()
            text = decode(own)
            turns = _read_turns(text)
            learned = "".join(unescape(decode(own[s["from"] : s["to"]])) for s in spans.as_py())
            out.append((len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned), digest(learned), len(text)))
        names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        columns = zip(*out) if out else [[]] * len(names)
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return whole_conversations(rows, id_col).select(id_col, read("ids", "loss").alias("_r")).select(id_col, "_r.*")
