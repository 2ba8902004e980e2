"""Change capture: what differs between two extracts of the same tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, TimestampType

from vigencia.tables import Tables


def row_changes(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Distinct rows that two tables with the same columns hold in different numbers.

    ``change`` is ``added`` where ``newer`` has more ``copies``, else ``removed``. Whole rows
    are compared, NULL equal to NULL. ``older`` without the removed copies and with the added
    ones is ``newer``. Each side is counted before the shuffle, so a row repeated any number
    of times costs one row a task.
    """
    sides = newer.withColumn("_n", F.lit(1)).unionByName(older.withColumn("_n", F.lit(-1)))
    counted = sides.groupBy(*newer.columns).agg(F.sum("_n").alias("_n")).where("_n <> 0")
    return counted.select(F.when(F.col("_n") > 0, "added").otherwise("removed").alias("change"), F.abs("_n").alias("copies"), *newer.columns)


def _as_text(field: StructField, zone: str) -> Column:
    if isinstance(field.dataType, TimestampType):
        return F.date_format(F.to_utc_timestamp(field.name, zone), "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return F.col(field.name).cast("string")


def write_changes(older: Tables, newer: Tables, out: str) -> dict[str, DataFrame]:
    """Writes each table's changes to ``<out>/<table>`` with the table's own column types, and reads them."""
    written = {}
    for name, table in newer.items():
        row_changes(older[name], table).write.parquet(f"{out}/{name}")
        written[name] = table.sparkSession.read.parquet(f"{out}/{name}")
    return written


def change_log(changes: Mapping[str, DataFrame]) -> DataFrame:
    """The changes of all tables as one: each row's values as text in column order, times in UTC, NULL as NULL."""
    def one(name: str, df: DataFrame) -> DataFrame:
        zone = df.sparkSession.conf.get("spark.sql.session.timeZone")
        values = F.array(*[_as_text(f, zone) for f in df.schema if f.name not in ("change", "copies")])
        return df.select(F.lit(name).alias("table_name"), "change", "copies", values.alias("row_values"))

    return reduce(DataFrame.unionByName, [one(name, df) for name, df in changes.items()])
