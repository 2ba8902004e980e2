"""Shareable copies: nothing of the originals is left, and reports come out the same."""

from collections import Counter

from conftest import data_dir
from vigencia.plans import report
from vigencia.sources.sharing import KINDS, LETTER, ZERO_IS_NONE, write_shareable
from vigencia.tables import read_tables


def test_copy_hides_every_id_and_keeps_the_report(spark, scratch):
    t = read_tables(spark, data_dir("odd"))
    copy = write_shareable(spark, t, f"{scratch}/copy", f"{scratch}/own")
    numbers = spark.read.parquet(f"{scratch}/own/numbers").collect()
    back = {(r.kind, r.number): r.value for r in numbers}
    assert len(back) == len(numbers) == len({(r.kind, r.value) for r in numbers})

    originals, shared = {}, {}
    for tables, found in ((t, originals), (copy, shared)):
        for df in tables.values():
            for c in set(df.columns) & set(KINDS):
                found.setdefault(KINDS[c], set()).update(r[0] for r in df.select(c).distinct().collect())
    for kind, values in shared.items():
        assert values & originals[kind] <= ({None, 0} if kind in ZERO_IS_NONE else {None}) and len(values) == len(originals[kind])

    def undone(df):
        """Rows with the replacements taken back."""
        def one(name, value):
            if name not in KINDS or value is None or value == 0:
                return value
            old = back[KINDS[name], int(str(value).removeprefix(LETTER))]
            return old if isinstance(value, str) else int(old)

        return Counter(tuple(one(c, v) for c, v in zip(df.columns, r)) for r in df.collect())

    for name in t:
        assert undone(copy[name]) == Counter(map(tuple, t[name].collect())), name
    want = Counter(map(tuple, report.allocation_report(t).collect()))
    assert want and undone(report.allocation_report(copy)) == want
