"""What operators are presumably still due, and what they would be due by valid shares alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigencia.functions.shares import percent_weight
from vigencia.operators.versions import latest_version
from vigencia.period import DATA_SPAN, Period
from vigencia.plans import report
from vigencia.plans.facts import fact_gap_months
from vigencia.tables import AMOUNT, Tables


def gap_estimates(population: DataFrame, contract_services: DataFrame, span: Period = DATA_SPAN) -> DataFrame:
    """One estimated fact for each month that a contract service has not reported.

    Its inhabitants are those of the service's current facts on their latest start
    before the month, added up. A service without earlier facts gets none. The search
    for that start runs over distinct days of a service, so the calendar bounds it.
    """
    gaps = fact_gap_months(population, contract_services, span)
    known = latest_version(population).groupBy("uftrg_id", "desde_dt").agg(
        F.sum("pobin_qt").alias("pobin_qt"), F.sum("pobla_qt").alias("pobla_qt")
    )
    measures = F.struct("pobin_qt", "pobla_qt")
    days = known.select("uftrg_id", F.col("desde_dt").alias("day"), measures.alias("known")).unionByName(
        gaps.select("uftrg_id", F.col("month_start").alias("day")), allowMissingColumns=True
    )  # a gap has no fact on its own first day, so no two rows of a service share one
    earlier = F.last("known", ignorenulls=True).over(Window.partitionBy("uftrg_id").orderBy("day"))
    filled = days.withColumn("last", earlier).where("known is null and last is not null")
    return filled.select("uftrg_id", "last.*", F.col("day").alias("desde_dt"), F.last_day("day").alias("hasta_dt"))


def operator_accruals(t: Tables, span: Period = DATA_SPAN) -> DataFrame:
    """Inhabitants each operator will presumably still be credited, by month without reports.

    ``accrued_qt`` comes from the period report over ``gap_estimates``, ``booked_qt``
    from the one over the facts. Both take one pass: a contract service has either
    facts or an estimate in a month, so they never meet, and each kind goes through
    the report in a measure of its own. A month and operator that no estimate reaches
    has no row.
    """
    none = F.lit(None).cast("decimal(18,4)")
    booked = t["population"].select("uftrg_id", "versi_id", "desde_dt", "hasta_dt", "pobin_qt", none.alias("pobla_qt"))
    estimates = gap_estimates(t["population"], t["contract_services"], span).select(
        "uftrg_id", F.lit(1).alias("versi_id"), "desde_dt", "hasta_dt", none.alias("pobin_qt"),
        F.coalesce("pobin_qt", F.lit(0)).alias("pobla_qt"),
    )
    facts = report.with_population(t, booked.unionByName(estimates))
    rows = report.allocated_rows(facts, report.months_scope(span)).select(
        F.trunc("desde_dt", "month").alias("period_start"), F.coalesce("operador_id", F.lit(0)).cast("bigint").alias("operador_id"),
        "w", "pobin_qt", "pobla_qt", "_n",
    )
    sums = report.sum_weighted(rows, ["period_start", "operador_id"]).where(F.col("pobgc_qt").isNotNull())
    return sums.select(
        "period_start", "operador_id", F.coalesce("pobdc_qt", F.lit(0)).cast(AMOUNT).alias("booked_qt"), F.col("pobgc_qt").alias("accrued_qt")
    )


def valid_shares(assignments: DataFrame, venture_members: DataFrame, days: DataFrame) -> DataFrame:
    """Who gets which part (``w``) of a contract on each of ``days`` (``ufuga_id``, ``desde_dt``), one row a share.

    Repeated rows count once. An assignment without an operator is split among its
    venture's members; NULL percentages count as 100.
    """
    given = assignments.select("ufuga_id", "ute_id", "operador_id", "porcentaje_qt", "mediospp_sn", F.col("desde_dt").alias("v_from"), F.col("hasta_dt").alias("v_to"))
    valid = (F.col("v_from") <= F.col("desde_dt")) & (F.col("v_to").isNull() | (F.col("v_to") >= F.col("desde_dt")))
    own = days.join(given.distinct().hint("merge"), "ufuga_id").where(valid)  # too large for the driver's memory
    direct = own.where("operador_id is not null").select("ufuga_id", "desde_dt", "operador_id", percent_weight(F.col("porcentaje_qt"), F.lit(None)).alias("w"))
    members = venture_members.select("ute_id", F.col("operador_id").alias("member"), F.col("porcentaje_qt").alias("part")).distinct()
    shared = own.where("operador_id is null").join(members, "ute_id").select(
        "ufuga_id", "desde_dt", F.col("member").alias("operador_id"), percent_weight(F.col("porcentaje_qt"), F.col("part")).alias("w")
    )
    return direct.unionByName(shared).withColumn("operador_id", F.coalesce("operador_id", F.lit(0)).cast("bigint"))


def operator_entitlement_audit(t: Tables) -> DataFrame:
    """Inhabitants credited to each operator a month against those due to it.

    ``reported_qt`` is what the period report credits. For ``due_qt`` every connected
    fact counts once, however many rows repeat it, and only assignments valid on its
    first day share it. Operator 0 holds what no one gets; that is negative where
    shares give out more than there is.
    """
    scope = report.every_month_scope()
    links = report._fact_links(report.current_fact_keys(t["population"], scope), t, scope)
    credits = report._attach_billing_and_shares(links, t, scope)
    month = F.trunc("desde_dt", "month").alias("period_start")
    rows = report._join_facts(t["population"], credits, scope, latest=True).select(
        month, F.coalesce("operador_id", F.lit(0)).cast("bigint").alias("operador_id"), "w", "pobin_qt", "pobla_qt", "_n"
    )
    credited = report.sum_weighted(rows, ["period_start", "operador_id"]).select("period_start", "operador_id", F.col("pobdc_qt").alias("reported_qt"))

    reached = links.select("uftrg_id", "desde_dt", "hasta_dt", "versi_id", "ufuga_id").distinct()
    once = report._join_facts(t["population"], reached, scope, latest=True).select("uftrg_id", "desde_dt", "ufuga_id", "pobin_qt").distinct()
    taken = once.groupBy("ufuga_id", "desde_dt").agg(F.sum("pobin_qt").alias("taken"))
    shares = valid_shares(t["assignments"], t["venture_members"], taken.select("ufuga_id", "desde_dt"))
    part = (F.col("taken").cast("decimal(22,4)") * F.col("w")).cast(AMOUNT)
    given = taken.join(shares, ["ufuga_id", "desde_dt"]).groupBy(month, "operador_id").agg(F.sum(part).cast(AMOUNT).alias("due_qt"))
    no_one = F.lit(0).cast("bigint").alias("operador_id")
    kept = given.select("period_start", no_one, (-F.col("due_qt")).alias("due_qt"))
    due = given.unionByName(kept).unionByName(taken.select(month, no_one, F.col("taken").cast(AMOUNT).alias("due_qt")))

    both = credited.unionByName(due, allowMissingColumns=True).groupBy("period_start", "operador_id").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast(AMOUNT).alias(c) for c in ("reported_qt", "due_qt")]
    )
    return both.where("reported_qt <> 0 or due_qt <> 0").withColumn("excess_qt", (F.col("reported_qt") - F.col("due_qt")).cast(AMOUNT))
