"""Reports over many months keep the dimension tables out of the driver's memory."""

from vigencia.plans import report
from vigencia.plans.accruals import valid_shares
from vigencia.tables import SCHEMAS, read_tables


def test_no_dimension_table_is_broadcast(spark, scratch, capsys):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([(None,) * len(schema)], schema).write.parquet(f"{scratch}/{name}.parquet")
    report.monthly_report(read_tables(spark, scratch)).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_sibling_contracts_reuse_the_shuffled_fact_keys(spark, scratch, capsys):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([(None,) * len(schema)], schema).write.parquet(f"{scratch}/{name}.parquet")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else reuse shows only after the run
    try:
        report.monthly_report(read_tables(spark, scratch)).explain()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    reused = [x for x in capsys.readouterr().out.splitlines() if "ReusedExchange" in x]
    assert any("versi_id" in x for x in reused) and any("ugact_id" in x and "hasta_dt" in x for x in reused)


def test_assignments_are_not_broadcast_to_find_valid_shares(spark, capsys):
    assignments, members = (spark.createDataFrame([], SCHEMAS[name]) for name in ("assignments", "venture_members"))
    days = spark.createDataFrame([], "ufuga_id long, desde_dt date")
    valid_shares(assignments, members, days).explain()
    assert "SortMergeJoin [ufuga_id" in capsys.readouterr().out
