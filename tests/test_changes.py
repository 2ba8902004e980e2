"""Changes between two extracts lead from one to the other, repeated rows included."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from vigencia.plans.changes import change_log, row_changes, write_changes

SCHEMA = "k long, name string, q decimal(18,4), day date, at timestamp"
DAY, AT = dt.date(2022, 5, 31), dt.datetime(2022, 5, 31, 23, 59, 59, 123456)
A, B, C, D = (1, "é", Decimal("1.5"), DAY, AT), (1, "é", None, None, None), (None,) * 5, (2, "", Decimal(0), DAY, None)


def test_changes_turn_the_older_extract_into_the_newer(spark):
    older, newer = [A, A, A, B, C, C], [A, B, C, C, C, D, D]
    got = row_changes(spark.createDataFrame(older, SCHEMA), spark.createDataFrame(newer, SCHEMA)).collect()
    now = Counter(older)
    for change, copies, *row in got:
        now[tuple(row)] += copies if change == "added" else -copies
    assert +now == Counter(newer) and len(got) == 3
    same = spark.createDataFrame(newer, SCHEMA)
    assert row_changes(same, same).count() == 0


def test_written_changes_keep_their_types_and_are_listed_as_text(spark, scratch):
    tables = lambda rows: {"a": spark.createDataFrame(rows, SCHEMA), "b": spark.createDataFrame([(1,)], "x int")}
    written = write_changes(tables([C]), tables([A, A]), f"{scratch}/changes")
    assert written["a"].drop("change", "copies").schema == tables([])["a"].schema and written["b"].count() == 0
    assert {(r.table_name, r.change, r.copies, tuple(r.row_values)) for r in change_log(written).collect()} == {
        ("a", "added", 2, ("1", "é", "1.5000", "2022-05-31", "2022-05-31 23:59:59.123456")), ("a", "removed", 1, (None,) * 5),
    }
