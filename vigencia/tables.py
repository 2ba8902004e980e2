"""The twelve warehouse tables: fixed column types and a reader.

Codes are strings because their leading zeros matter; ids are 64-bit integers;
measures are exact decimals. No key is assumed unique and every column may be
NULL, so nothing here de-duplicates or filters.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_ID, _INT, _STR, _DATE = LongType(), IntegerType(), StringType(), DateType()
MEASURE = DecimalType(18, 4)
PERCENT = DecimalType(7, 4)
WEIGHT = DecimalType(15, 12)
AMOUNT = DecimalType(38, 16)

_VALIDITY = [("desde_dt", _DATE), ("hasta_dt", _DATE)]


def _schema(cols: list[tuple[str, DataType]]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, StructType] = {
    "population": _schema([
        ("uftrg_id", _ID), ("versi_id", _INT), ("pobin_qt", MEASURE), ("pobla_qt", MEASURE),
        *_VALIDITY, ("carga_ts", TimestampType()),
    ]),
    "contract_services": _schema([("uftrg_id", _ID), ("ufuga_id", _ID), ("muntr_id", _ID), *_VALIDITY]),
    "contracts": _schema([("ufuga_id", _ID), ("ugact_id", _ID), ("unfac_id", _STR), *_VALIDITY]),
    "contract_periods": _schema([("ufuga_id", _ID), ("desde_dt", _DATE)]),
    "managed_activities": _schema([
        ("ugact_id", _ID), ("uaact_id", _ID), ("unges_id", _STR), ("unadm_id", _STR),
        ("activ_id", _INT), ("comau_id", _STR), *_VALIDITY,
    ]),
    "coverage": _schema([("ugact_id", _ID), ("elmun_id", _STR), *_VALIDITY]),
    "municipal_services": _schema([
        ("muntr_id", _ID), ("elmun_id", _STR), ("tprec_id", _STR), ("proce_id", _ID), *_VALIDITY,
    ]),
    "municipalities": _schema([("elmun_id", _STR), ("elmun_nm", _STR), ("tpent_id", _STR), *_VALIDITY]),
    "billing_types": _schema([("elmun_id", _STR), ("tpgfa_id", _STR), *_VALIDITY]),
    "providers": _schema([
        ("prove_id", _STR), ("prove_nm", _STR), ("exento_desde_dt", _DATE), ("exento_hasta_dt", _DATE),
    ]),
    "assignments": _schema([
        ("ufuga_id", _ID), ("ute_id", _ID), ("operador_id", _ID), ("porcentaje_qt", PERCENT),
        ("mediospp_sn", _STR), *_VALIDITY,
    ]),
    "venture_members": _schema([("ute_id", _ID), ("operador_id", _ID), ("porcentaje_qt", PERCENT)]),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# Tables carrying a desde_dt..hasta_dt validity interval.
DATED_TABLES: tuple[str, ...] = tuple(
    n for n, s in SCHEMAS.items() if "hasta_dt" in s.fieldNames()
)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the table's columns by name and cast them to the fixed types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table from ``<root>/<name>.parquet`` with the fixed schema."""
    return conform(spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet"), name)


def read_tables(spark: SparkSession, root: str, names: Iterable[str] = TABLE_NAMES) -> dict[str, DataFrame]:
    """Several tables by name; reading is lazy, so unused tables cost nothing."""
    return {n: read_table(spark, root, n) for n in names}


Tables = Mapping[str, DataFrame]
