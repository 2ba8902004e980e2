"""Helpers shared by the text jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigencia.session import shared_dir

#: Rows up to which a table of a few numbers a row is sent to every executor.
BROADCAST_ROWS = 2_000_000


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One table of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def broadcast_if_small(df: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """Marks a narrow table for broadcast once its rows are counted and few; else leaves the join to Spark."""
    return F.broadcast(df) if df.count() <= most else df


def slices(batches: Iterator[pa.RecordBatch], rows: int = 800) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of so many rows, which bounds what a task holds at once.

    Python workers outlive their tasks, so memory that Arrow keeps for later is given back at the end.
    """
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
    pa.default_memory_pool().release_unused()


def by_slices(test: Callable[[pa.Array], np.ndarray], rows: int = 800) -> Callable[[str], Column]:
    """A test of a text column that looks at so many texts at once. Only texts reach Python, and only its answers come back."""
    @F.arrow_udf("boolean")
    def answer(texts: pa.Array) -> pa.Array:
        found = [test(texts.slice(at, rows)) for at in range(0, len(texts), rows)]
        pa.default_memory_pool().release_unused()
        return pa.array(np.concatenate([np.zeros(0, bool), *found]), pa.bool_())

    return answer


def parts(spark: SparkSession) -> int:
    """How many parts a shuffle of this session has."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def written(df: DataFrame) -> DataFrame:
    """``df`` as written to the cluster's shared folder: a checkpoint that takes less room for many narrow rows."""
    path = f"{shared_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
