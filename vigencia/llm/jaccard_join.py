"""Groups of documents whose word shingles are alike, found exactly.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold; a group is what links reach. No link is lost and no group is listed
as pairs:

1. Equal sets count as one set.
2. Each two shingles that follow one another in the order of a set's hashes make a
   mark. Linked sets differ in so few shingles that many marks stay whole in both,
   while sets that only quote the same passage have few in common. The smallest
   marks of each set are dealt out, enough that two linked sets must share several.
   A mark that one set alone holds ends there, which settles most documents. Within
   a batch, a mark that several sets hold is known to be shared and does not travel
   to the other batches' copies.
3. Sets that share enough marks gather in candidate groups, each set in one. Those
   marks that most sets share are left out as far as the threshold allows, so a
   passage that many documents quote does not draw them together.
   A group that is still large is taken apart by all marks of its sets.
4. Signature trees find the exact links in each candidate group. A large group is
   cut into blocks, each with the group's first set; only sets that don't reach
   that one meet the other blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigencia.llm.frames import broadcast_if_small, parts, slices, written
from vigencia.llm.shingles import mix, shingle_sets
from vigencia.llm.signature_tree import linked_groups
from vigencia.operators.components import connected_components
from vigencia.operators.numbering import number_in_group
from vigencia.session import use_shared_checkpoints

#: Sets that one signature tree holds.
BLOCK = 1000


def _set_id(tokens: np.ndarray) -> int:
    """One 64-bit number for a set: equal for equal sets, and for others by chance only."""
    with np.errstate(over="ignore"):
        return int(mix(np.array([tokens.sum(dtype=np.uint64) ^ mix(tokens).sum(dtype=np.uint64)]))[0].astype(np.int64))


def _run(percent: int) -> int:
    """Shingles that make a mark: two, where that leaves all linked sets a common one."""
    return 2 if percent * percent > 5000 else 1


def _common_marks(n: int, percent: int) -> int:
    """Marks that a set of n shingles has in common with any set it links with, at least.

    Sets with c common shingles and d others have at least c - d - 1 common pairs of
    neighbours, since each other shingle parts one pair at most.
    """
    run = _run(percent)
    return -(-n * (percent - (run - 1) * (100 - percent)) // 100) - (run - 1)


def _dealt_in_common(n: int, percent: int) -> int:
    """Of the dealt-out marks of two linked sets with n shingles in the smaller one, so many are common."""
    return 1 + n * (100 - percent) // (100 * _run(percent))


def _marks(tokens: np.ndarray, percent: int, whole: bool) -> np.ndarray:
    """The marks of a set of sorted shingles: all, or those that are dealt out first."""
    n = len(tokens)
    if _run(percent) == 2:
        with np.errstate(over="ignore"):
            tokens = np.sort(mix(mix(tokens[:-1]) + tokens[1:]))
    return tokens if whole else tokens[: max(0, len(tokens) - _common_marks(n, percent) + _dealt_in_common(n, percent))]


def jaccard_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 75, block: int = BLOCK
) -> DataFrame:
    """Per row of ``docs``: its id, ``n_shingles`` and ``component_id``, the smallest id in its group.

    A null text, or one without words, has an empty set, links with nothing and is
    its own group. A row without an id takes the smallest id of its group, or null
    if none has one. Rows that repeat an id are each judged by their own text.
    Shingles and whole sets are told apart by 64-bit hashes.
    """
    rows = _grouped(docs, id_col, text_col, words, percent, block)
    first = rows.where("component is not null").groupBy("component").agg(F.min("id").alias("first"))
    return rows.join(first, "component", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("first", "id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 75, block: int = BLOCK
) -> DataFrame:
    """``docs`` with one row of each group: the one with the smallest id, then text hash.

    Rows without words stay, each as its own group. Rows without an id stay only if
    none of their group has one. Only the keys of what goes are joined to the texts.
    """
    text_id = F.xxhash64(F.col(text_col).cast("string"))
    taken = {c.lower() for c in docs.columns}
    own, text = (next(n for n in (f"{x}{'_' * i}" for i in range(1, 99)) if n not in taken) for x in ("id", "text"))
    rows = _grouped(docs, id_col, text_col, words, percent, block).where("component is not null")
    keys = rows.groupBy("component", "id", "text_id").agg(F.count(F.lit(1)).alias("rows"))
    first = keys.groupBy("component").agg(F.min(F.struct(F.col("id").isNull(), "id", "text_id")).alias("first"))
    keys = keys.join(first, "component").select(
        F.col("id").alias(own), F.col("text_id").alias(text), "rows", (F.struct(F.col("id").isNull(), "id", "text_id") == F.col("first")).alias("stays")
    ).where("rows > 1 or not stays").checkpoint()
    same = F.col(id_col).eqNullSafe(F.col(own)) & (text_id == F.col(text))
    once = docs.join(broadcast_if_small(keys.select(own, text)), same, "left_anti")
    repeated = docs.join(broadcast_if_small(keys.where("stays").select(own, text)), same)
    return once.unionByName(repeated.dropDuplicates([own, text]).drop(own, text))


def _grouped(docs: DataFrame, id_col: str, text_col: str, words: int, percent: int, block: int) -> DataFrame:
    """Per row: id, text_id, n and the component's label, null for an empty set."""
    spark = docs.sparkSession
    use_shared_checkpoints(spark)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(batch["text"], words)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["text_id"], pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64())],
                ["id", "text_id", "n", "set_id"],
            )

    id_type = texts.schema["id"].dataType.simpleString()
    known = texts.withColumn("text_id", F.xxhash64("text")).mapInArrow(
        describe, f"id {id_type}, text_id long, n long, set_id long"
    ).checkpoint()

    sets = known.where("n > 0").groupBy("set_id").agg(F.min("n").alias("n"), F.min("text_id").alias("text_id"))
    links = _links(texts, _candidates(texts, sets, words, percent, block), words, percent, block)
    reached = connected_components(links).select(F.col("node").alias("set_id"), "component")

    return known.join(reached, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))


def _candidates(texts: DataFrame, sets: DataFrame, words: int, percent: int, block: int) -> DataFrame:
    """``sets`` (set_id, n, text_id) that may link with others, each with its group of ``candidates``."""
    run, regions = _run(percent), parts(texts.sparkSession)
    smallest = F.ceil(F.col("n") * percent / 100)  # that a set of n links with
    least = 1 + F.floor(smallest * (100 - percent) / (100 * run))
    found = sets.join(_candidate_groups(_held_marks(texts, words, percent, regions), sets.select("set_id", least.alias("least"))), "set_id").checkpoint()

    # Chains of texts that are somewhat alike make groups that outgrow the tables. All marks of
    # their sets, of which linked ones share more, take such groups apart.
    sizes = found.groupBy("candidates").agg(F.count(F.lit(1)).alias("size"))
    large = found.join(sizes.where(F.col("size") > block), "candidates").select(*sets.columns).checkpoint()
    if large.isEmpty():
        return found
    own = texts.join(broadcast_if_small(large.select("text_id")), F.xxhash64("text") == F.col("text_id"), "left_semi")
    least = F.greatest(F.lit(1), F.ceil(F.col("n") * (percent - (run - 1) * (100 - percent)) / 100) - (run - 1))
    finer = _candidate_groups(_held_marks(own, words, percent, regions, whole=True), large.select("set_id", least.alias("least")))
    return found.join(large, "set_id", "left_anti").unionByName(large.join(finer, "set_id")).checkpoint()


def _held_marks(texts: DataFrame, words: int, percent: int, regions: int, whole: bool = False) -> DataFrame:
    """Rows (token, set_id) of the dealt-out marks that at least two sets hold."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            heads, owners, seen = [], [], set()
            for s in shingle_sets(batch["text"], words):
                if len(s) and (own := _set_id(s)) not in seen:
                    seen.add(own)
                    heads.append(_marks(s, percent, whole))
                    owners.append(own)
            if not heads:
                continue
            owner = np.repeat(np.arange(len(owners)), [len(h) for h in heads])
            spread = mix(np.concatenate(heads) + np.uint64(1))
            token = (spread % np.uint64(regions)).astype(np.int64) << 32 | (spread >> np.uint64(32)).astype(np.int64)
            order = np.argsort(token, kind="stable")
            token, owner = token[order], owner[order]
            new = np.concatenate(([True], token[1:] != token[:-1]))
            alone = new & np.concatenate((new[1:], [True]))
            to = np.searchsorted(token, np.arange(regions + 1) << 32)
            for home in range(regions):
                part = slice(to[home], to[home + 1])
                # One row stands for all of this batch's holders of a shared mark; they need no meeting, so any place will do.
                for state, place, some in ((1, home, alone), (0, home, new & ~alone), (2, (home + owners[0]) % regions, ~alone)):
                    if some[part].any():
                        yield _blob(place, home, state, token[part][some[part]], owner[part][some[part]], np.array(owners))

    def meet(table: pa.Table) -> pa.Table:
        tokens, holders, states = [], [], []
        for home, state, codes, owners, counts in zip(*(table[c].to_pylist() for c in ("home", "state", "codes", "owners", "counts"))):
            tokens.append(np.frombuffer(codes, np.uint32).astype(np.int64) | home << 32)
            holders.append(np.repeat(np.frombuffer(owners, np.int64), np.frombuffer(counts, np.uint32)))
            states.append(np.full(len(tokens[-1]), state, np.int8))
        token, owner, state = map(np.concatenate, (tokens, holders, states))
        settled = state == 2
        out_token, out_owner = [token[settled]], [owner[settled]]
        token, owner, alone = token[~settled], owner[~settled], state[~settled] == 1
        order = np.argsort(token, kind="stable")
        token, owner, alone = token[order], owner[order], alone[order]
        if len(token):
            start = np.flatnonzero(np.concatenate(([True], token[1:] != token[:-1])))
            size = np.diff(np.append(start, len(token)))
            first = np.repeat(owner[start], size)
            # Holders from several batches, and not one set that several batches hold.
            mixed = np.repeat(np.logical_or.reduceat((owner != first) | ~alone, start), size)
            out_token.append(token[mixed & alone])
            out_owner.append(owner[mixed & alone])
        return pa.table({"token": np.concatenate(out_token), "set_id": np.concatenate(out_owner)})

    dealt = texts.select("text").mapInArrow(deal, "region long, home long, state int, codes binary, owners binary, counts binary")
    return dealt.groupBy("region").applyInArrow(meet, "token long, set_id long")


def _blob(region: int, home: int, state: int, tokens: np.ndarray, owner: np.ndarray, owners: np.ndarray) -> pa.RecordBatch:
    """Marks of one region by owner. state: 1 one set of the batch holds each, 0 a row stands for several, 2 settled already."""
    order = np.argsort(owner, kind="stable")
    own, counts = np.unique(owner, return_counts=True)
    return pa.RecordBatch.from_pydict({
        "region": pa.array([region], pa.int64()), "home": pa.array([home], pa.int64()), "state": pa.array([state], pa.int32()),
        "codes": [tokens[order].astype(np.uint32).tobytes()], "owners": [owners[own].tobytes()], "counts": [counts.astype(np.uint32).tobytes()],
    })


def _candidate_groups(held: DataFrame, least: DataFrame) -> DataFrame:
    """(set_id, candidates): linked sets are in one group, and sets without possible links in none.

    ``least`` says how many marks a set has in common with any that it links with.

    Of a set's shared marks, those that most sets hold are dropped as long as they
    are fewer than what two linked sets must have in common; the rarest common one
    then stays with both, and sets that keep a mark in common are in one group.
    """
    held = written(held)
    able = held.groupBy("set_id").agg(F.count(F.lit(1)).alias("total")).join(least, "set_id").where("total >= least").select("set_id", "least").checkpoint()
    able_held = held.join(broadcast_if_small(able), "set_id")
    fame = able_held.groupBy("token").agg(F.count(F.lit(1)).alias("fame"), F.min("set_id").alias("low"), F.max("set_id").alias("high"))
    widest = Window.partitionBy("set_id").orderBy(F.desc("fame"), "token")
    kept = written(
        able_held.join(fame.where("low < high").select("token", "fame"), "token")
        .withColumn("place", F.row_number().over(widest)).where("place >= least").select("token", "set_id")
    )
    holders = kept.groupBy("token").agg(F.min("set_id").alias("b"))
    edges = kept.join(holders, "token").select(F.col("set_id").alias("a"), "b").distinct()
    return connected_components(edges).select(F.col("node").alias("set_id"), F.col("component").alias("candidates"))


def _links(texts: DataFrame, members: DataFrame, words: int, percent: int, block: int) -> DataFrame:
    """Edges (a, b) between set ids that connect exactly what links connect."""
    spark = texts.sparkSession
    spread = 4 * parts(spark)
    members = number_in_group(members, "candidates", F.col("set_id"), "place").withColumn("block", F.floor(F.col("place") / block)).checkpoint()
    sizes = members.groupBy("candidates").agg((F.max("block") + 1).alias("blocks"), F.count(F.lit(1)).alias("size")).where("size > 1")
    members = members.join(sizes, "candidates").select("text_id", "set_id", "candidates", "place", "block", "blocks").checkpoint()

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            _, first = np.unique(batch["text_id"].to_numpy(), return_index=True)
            batch = batch.take(pa.array(first))
            sets = shingle_sets(batch["text"], words)
            yield pa.RecordBatch.from_arrays([batch["text_id"], pa.array([s.tobytes() for s in sets], pa.binary())], ["text_id", "tokens"])

    def trees(table: pa.Table) -> pa.Table:
        """Links inside each (candidates, block), to the first set of the block that they reach."""
        rows = table.select(["candidates", "block", "set_id", "place", "tokens"]).to_pydict()
        groups: dict[tuple, dict] = {}
        for i, key in enumerate(zip(rows["candidates"], rows["block"])):
            groups.setdefault(key, {})[rows["set_id"][i]] = i  # copies in other partitions repeat a set
        a, b, first = [], [], []
        for own in groups.values():
            own = sorted(own.values(), key=lambda i: rows["place"][i])
            for i, at in zip(own, linked_groups([np.frombuffer(rows["tokens"][i], np.uint64) for i in own], percent)):
                a.append(rows["set_id"][i])
                b.append(rows["set_id"][own[at]])
                first.append(rows["place"][own[at]])
        return pa.table([pa.array(x, pa.int64()) for x in (a, b, first)], ["a", "b", "first"])

    def grow(places: DataFrame) -> DataFrame:
        """Trees over sets placed by rows (text_id, set_id, candidates, block, place)."""
        wanted = broadcast_if_small(places.select("text_id").distinct())
        sets = texts.select("text", F.xxhash64("text").alias("text_id")).join(wanted, "text_id", "left_semi").mapInArrow(tokens, "text_id long, tokens binary")
        by = F.pmod(F.xxhash64("candidates", "block"), F.lit(spread))
        placed = sets.join(broadcast_if_small(places), "text_id").withColumn("bucket", by)
        return placed.groupBy("bucket").applyInArrow(trees, "a long, b long, first long")

    columns = ["text_id", "set_id", "candidates", "block", "place"]
    pivots = members.where("place = 0 and blocks > 1").withColumn("block", F.explode(F.sequence(F.lit(1).cast("long"), F.col("blocks") - 1)))
    inside = grow(members.select(columns).unionByName(pivots.select(columns))).checkpoint()
    links = inside.select("a", "b")

    # Sets of large groups that don't reach the group's first set may link with sets of any block.
    large = members.where("blocks > 1")
    apart = large.join(inside.where("first > 0").select(F.col("a").alias("set_id")).distinct(), "set_id", "left_semi")
    apart = number_in_group(apart, "candidates", F.col("set_id"), "turn").withColumn("turn", F.floor(F.col("turn") / block)).checkpoint()
    if apart.isEmpty():
        return links
    turns = apart.groupBy("candidates").agg(F.max("turn").alias("turns"))
    everyone = large.join(turns, "candidates").withColumn("turn", F.explode(F.sequence(F.lit(0).cast("long"), "turns")))
    guests = apart.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    across = everyone.select(*columns, "turn").unionByName(guests.select(*columns, "turn")).distinct()
    across = across.withColumn("block", F.col("block") * F.lit(2**31) + F.col("turn"))
    return links.unionByName(grow(across.select(columns).checkpoint()).select("a", "b"))
