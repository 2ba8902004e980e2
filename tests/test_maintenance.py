"""Load jobs and rows that carry no load time."""

import datetime as dt
import glob
from decimal import Decimal
from vigencia.queries import population_quarantine
from vigencia.session import shared_dir
from vigencia.tables import SCHEMAS

JUL, AUG, END = dt.date(2017, 7, 1), dt.date(2017, 8, 1), dt.date(2017, 12, 31)


def fact(service, version, start, loaded, q=1):
    return service, version, Decimal(q), Decimal(q), start, END, loaded


def test_quarantine_counts_its_reasons(spark, scratch):
    rows = [fact(1, 1, JUL, None), fact(9, 1, JUL, None), fact(1, None, JUL, None), fact(1, None, JUL, None)]
    spark.createDataFrame(rows, SCHEMAS["population"]).write.parquet(f"{scratch}/population.parquet")
    spark.createDataFrame([(1, 1, 1, JUL, None)], SCHEMAS["contract_services"]).write.parquet(f"{scratch}/contract_services.parquet")
    folder = shared_dir(spark).removeprefix("file:")
    before = set(glob.glob(f"{folder}/quarantine-*-reasons"))
    assert population_quarantine(spark, scratch).count() == 4
    (counts,) = set(glob.glob(f"{folder}/quarantine-*-reasons")) - before
    assert {(r.reason, r.n_rows) for r in spark.read.parquet(counts).collect()} == {(None, 1), ("unknown_service", 1), ("null_version", 2)}
