"""Current facts as a stream of signed changes, from state kept by key.

For each contract service and period start, Spark's state store holds the highest
version so far and the distinct rows that carry it. A task is called for a bucket of
many such keys at once, as a call for each would take longer than its work. A fact that makes
a row current adds it (``change`` 1); a restatement also takes away the rows that
it replaces (``change`` -1). Rows of an older version and repeats change nothing,
however late they arrive. The changes are appended to files, each batch exactly
once, so no row that was written before is read or written again.

A sum over changes therefore follows the current facts: ``current_rows`` adds them
up to the rows themselves, ``monthly_totals`` to inhabitants a month.

A bucket's input passes through its task in chunks; only the distinct rows tied on their
key's top version are held. Where those don't fit in memory, use
:class:`vigencia.streaming.facts.CurrentFacts`, which keeps them in a table.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import DataType, TimestampType

from vigencia.tables import SCHEMAS

KEYS = ("uftrg_id", "desde_dt")
FACT = SCHEMAS["population"]
STATE = ["fact", "versi_id", "row"]


def _as_text(name: str, kind: DataType) -> Column:
    """A value as text that ``_from_text`` turns back exactly, whatever the time zone."""
    return (F.unix_micros(name) if isinstance(kind, TimestampType) else F.col(name)).cast("string")


def _from_text(text: Column, kind: DataType) -> Column:
    return F.timestamp_micros(text.cast("bigint")) if isinstance(kind, TimestampType) else text.cast(kind)


def _follow(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The changes that new rows make to the current rows of one bucket of facts."""
    before = pd.DataFrame(json.loads(state.get[0]) if state.exists else {c: [] for c in STATE})
    current = before
    for chunk in chunks:
        current = pd.concat([current, chunk[STATE]] if len(current) else [chunk[STATE]]).drop_duplicates("row")
        current = current[current["versi_id"] == current.groupby("fact")["versi_id"].transform("max")]
    gone = before.loc[~before["row"].isin(current["row"]), "row"].tolist()
    new = current.loc[~current["row"].isin(before["row"]), "row"].tolist()
    if gone or new:
        state.update((json.dumps({c: current[c].tolist() for c in STATE}),))
        yield pd.DataFrame({"row": gone + new, "change": [-1] * len(gone) + [1] * len(new)})


def fact_changes(facts: DataFrame, buckets: int = 4096) -> DataFrame:
    """A stream of fact rows as changes to the current facts: their columns and ``change``, 1 or -1.

    Rows with a NULL key or version are dropped. ``buckets`` has to stay the same for
    as long as a stream goes on.
    """
    values = F.to_json(F.array(*[_as_text(f.name, f.dataType) for f in FACT]), {"ignoreNullFields": "false"})
    changes = (
        facts.dropna(subset=[*KEYS, "versi_id"])
        .select(F.pmod(F.xxhash64(*KEYS), F.lit(buckets)).alias("bucket"), F.concat_ws(" ", *KEYS).alias("fact"), "versi_id", values.alias("row"))
        .groupBy("bucket")
        .applyInPandasWithState(_follow, "row string, change int", "current string", "append", GroupStateTimeout.NoTimeout)
    )
    row = F.from_json("row", "array<string>")
    return changes.select(*[_from_text(row[i], f.dataType).alias(f.name) for i, f in enumerate(FACT)], "change")


def write_fact_changes(facts: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the changes of a stream of facts to Parquet files in ``out``.

    Started again with the same ``checkpoint``, it goes on after the last whole batch.
    """
    w = fact_changes(facts).writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def current_rows(changes: DataFrame) -> DataFrame:
    """The current facts that changes add up to, exact repeats once."""
    return changes.groupBy(*FACT.names).agg(F.sum("change").alias("_rows")).where("_rows > 0").drop("_rows")


def monthly_totals(changes: DataFrame) -> DataFrame:
    """Current facts and their inhabitants by month of period start, without rebuilding the facts."""
    sums = changes.groupBy(F.trunc("desde_dt", "month").alias("month_start")).agg(
        F.sum("change").alias("n_facts"),
        *[F.sum(F.col(c) * F.col("change")).cast("decimal(38,4)").alias(f"total_{c[:5]}") for c in ("pobin_qt", "pobla_qt")],
    )
    return sums.where("n_facts > 0")
