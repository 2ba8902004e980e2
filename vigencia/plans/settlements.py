"""What operators are credited, month by month: closings, corrections and reconciliations.

Each job reduces the facts to one row per contract service and interval that carries
all the figures it compares (closings, versions, profiles), and takes these rows through
the report's links once. No report is computed twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigencia.functions.temporal import utc_date
from vigencia.operators.allocation import operator_shares
from vigencia.period import JULY_2017
from vigencia.plans import report
from vigencia.tables import AMOUNT, Tables

_KEY = ["uftrg_id", "desde_dt", "hasta_dt"]


def _weighted_by_operator(rows: DataFrame, keys: Sequence[str], sums: dict[str, Column]) -> DataFrame:
    """Each of ``sums`` (inhabitants times copies) times the operator's weight, added up exactly; absent and NULL sums are 0."""
    keys = [*keys, "operador_id"]
    rows = rows.withColumn("operador_id", F.coalesce("operador_id", F.lit(0).cast("bigint")))
    per_w = rows.groupBy(*keys, "w").agg(*[F.sum(c).alias(name) for name, c in sums.items()])
    return per_w.groupBy(*keys).agg(*[
        F.coalesce(F.sum(report._weighted(F.col(name))), F.lit(0)).cast(AMOUNT).alias(name) for name in sums
    ])


def _copies(measure: str | Column, n: str | Column = "_n") -> Column:
    column = lambda c: F.col(c) if isinstance(c, str) else c
    return column(measure).cast("decimal(22,4)") * column(n).cast("decimal(16,0)")


def changes_by_closing(population: DataFrame) -> DataFrame:
    """Per contract service and interval, how its current inhabitants change from one monthly closing to the next.

    ``changes`` lists months with the inhabitants added in them. A row counts from the
    month it is loaded in until the first in which a higher version of the same service
    and start is there; one that arrives later than its successor never counts.
    """
    known = population.where(" and ".join(f"{c} is not null" for c in ("uftrg_id", "desde_dt", "versi_id", "carga_ts")))
    loads = known.groupBy(*_KEY, "versi_id", F.trunc(utc_date("carga_ts"), "month").alias("loaded")).agg(F.sum("pobin_qt").alias("q"))
    higher = Window.partitionBy("uftrg_id", "desde_dt").orderBy(F.desc("versi_id")).rowsBetween(Window.unboundedPreceding, -1)
    versions = loads.groupBy("uftrg_id", "desde_dt", "versi_id").agg(F.min("loaded").alias("first")).select(
        "uftrg_id", "desde_dt", "versi_id", F.min("first").over(higher).alias("replaced")
    )
    counted = loads.where(F.col("hasta_dt").isNotNull() & F.col("q").isNotNull()).join(versions, ["uftrg_id", "desde_dt", "versi_id"]).where(
        F.col("replaced").isNull() | (F.col("loaded") < F.col("replaced"))
    )
    signed = F.explode(F.array(
        F.struct(F.col("loaded").alias("closing"), "q"), F.struct(F.col("replaced").alias("closing"), (-F.col("q")).alias("q"))
    ))
    monthly = counted.select(*_KEY, signed.alias("c")).where("c.closing is not null").groupBy(*_KEY, "c.closing").agg(F.sum("c.q").alias("q"))
    return monthly.where("q <> 0").groupBy(*_KEY).agg(F.collect_list(F.struct("closing", "q")).alias("changes"))  # a row a month at most


def operator_settlements(t: Tables) -> DataFrame:
    """By how much each monthly closing corrects what operators were credited for earlier months.

    The closing of a month knows the fact rows loaded up to its last moment (UTC). One
    row per ``closing``, ``period_start`` and operator whose total differs from that of
    the month before, with the total then (``previous_qt``), now (``settled_qt``) and
    the difference. Rows without a load time never count. A month's adjustments add up
    to its latest total.
    """
    scope = report.every_month_scope()
    keys = scope.tag(changes_by_closing(t["population"]))
    links = report._attach_billing_and_shares(report._fact_links(keys, t, scope), t, scope)
    rows = links.select(F.col("ps").alias("period_start"), "operador_id", "w", "_n", F.explode("changes").alias("c")).select("*", "c.closing", "c.q")
    changed = _weighted_by_operator(rows, ["closing", "period_start"], {"adjustment_qt": _copies("q")}).where("adjustment_qt <> 0")
    so_far = Window.partitionBy("period_start", "operador_id").orderBy("closing")  # a row a closing
    settled = F.sum("adjustment_qt").over(so_far).cast(AMOUNT)
    return changed.withColumn("settled_qt", settled).select(
        "closing", "period_start", "operador_id", (F.col("settled_qt") - F.col("adjustment_qt")).cast(AMOUNT).alias("previous_qt"), "settled_qt", "adjustment_qt"
    )


def sql_job_reconciliation(t: Tables) -> DataFrame:
    """Why the merged profile credits other inhabitants than the detail profile, per month and operator.

    From ``sql_qt`` (detail) to ``job_qt`` (merged) in three steps: ``later_days_qt``, facts
    that start after the month's first day, which the merged profile leaves out;
    ``versions_qt``, superseded versions, which it adds; and ``activity_qt``, as it tests
    activity up to a fixed day or the first of the month instead of the month's end.

    Both profiles share the links: each knows from which day on all its parts are active,
    and so whether it holds in either profile's period.
    """
    scope = report.every_month_scope()
    pop = t["population"].where("uftrg_id is not null and desde_dt is not null")
    tops = pop.groupBy("uftrg_id", "desde_dt").agg(F.max("versi_id").alias("top"))
    latest = F.coalesce(F.col("versi_id") == F.col("top"), F.lit(False))
    keys = pop.where("hasta_dt is not null").join(tops, ["uftrg_id", "desde_dt"]).groupBy(*_KEY).agg(
        F.sum(F.when(latest, F.col("pobin_qt"))).alias("q_latest"), F.sum("pobin_qt").alias("q_all"), F.max(latest).alias("has_latest")
    )
    month_end, job_end = F.last_day("ps"), F.greatest("ps", F.lit(JULY_2017.end))
    keys = scope.tag(keys).withColumn("pe", F.greatest(month_end, job_end))
    x = report._fact_links(keys, t, scope, report.dimension_links(t, scope, within_month=False), keep=["a_from"])

    # Active billing rows multiply a link's facts; without any, they count once.
    billing = t["billing_types"].where("desde_dt is not null").select("elmun_id", F.col("desde_dt").alias("b_from"), F.greatest("desde_dt", "hasta_dt").alias("b_end"), F.col("hasta_dt").isNull().alias("b_open"))
    active = F.col("b_open") | (F.col("b_end") >= F.col("ps"))
    per_place = x.select("elmun_id", "ps").distinct().join(scope.joined(billing), "elmun_id").where(active).groupBy("elmun_id", "ps").agg(
        F.count_if(F.col("b_from") <= month_end).alias("b_month"), F.count_if(F.col("b_from") <= job_end).alias("b_job")
    )
    x = x.join(scope.joined(per_place), ["elmun_id", "ps"], "left")
    n = {
        name: F.when(F.col("a_from") <= end, F.col("_n") * F.greatest(F.lit(1), F.col(f"b_{name}"))).otherwise(0)
        for name, end in (("month", month_end), ("job", job_end))
    }
    x = x.withColumns({f"n_{name}": c for name, c in n.items()})
    first = F.col("desde_dt") == F.col("ps")
    x = x.where(((F.col("n_month") > 0) & (F.col("has_latest") | first)) | ((F.col("n_job") > 0) & first))
    x = report._join(x, scope.joined(operator_shares(t["venture_members"], scope.joined(t["assignments"]))), ["ufuga_id"], how="left").withColumnRenamed("ps", "period_start")
    first = F.col("desde_dt") == F.col("period_start")
    sums = _weighted_by_operator(x, ["period_start"], {
        "sql_qt": _copies("q_latest", "n_month"), "_days": _copies(F.when(first, F.col("q_latest")), "n_month"),
        "_versions": _copies(F.when(first, F.col("q_all")), "n_month"), "job_qt": _copies(F.when(first, F.col("q_all")), "n_job"),
    })
    step = lambda after, before, name: (F.col(after) - F.col(before)).cast(AMOUNT).alias(name)
    return sums.select(
        "period_start", "operador_id", "sql_qt", step("_days", "sql_qt", "later_days_qt"), step("_versions", "_days", "versions_qt"),
        step("job_qt", "_versions", "activity_qt"), "job_qt",
    )
