"""Audits of assignments, ventures and contracts that explain report totals.

The report creates or loses population where venture shares do not add up,
where assignments can never allocate, where expired assignments still
allocate, and where sibling contracts multiply facts. These jobs surface each
of those cases.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigencia.functions.temporal import overlaps
from vigencia.operators.allocation import operator_shares
from vigencia.operators.components import connected_components
from vigencia.operators.intervals import overlap_pair_counts
from vigencia.period import JULY_2017, Period
from vigencia.plans import report
from vigencia.tables import Tables


def venture_share_check(venture_members: DataFrame) -> DataFrame:
    """Ventures whose member shares (NULL counted as 100) do not sum to exactly 100."""
    hundred = F.lit(Decimal("100")).cast("decimal(7,4)")
    g = venture_members.where(F.col("ute_id").isNotNull()).groupBy("ute_id").agg(
        F.count(F.lit(1)).alias("n_members"),
        F.count_if(F.col("porcentaje_qt").isNull()).alias("null_shares"),
        F.sum(F.coalesce(F.col("porcentaje_qt"), hundred)).cast("decimal(17,4)").alias("share_sum"),
    )
    return g.where(F.col("share_sum") != F.lit(Decimal("100"))).select(
        "ute_id", F.col("n_members").cast("bigint"), F.col("null_shares").cast("bigint"), "share_sum"
    )


def _ventures_with_members(venture_members: DataFrame) -> DataFrame:
    return venture_members.where(F.col("ute_id").isNotNull()).select("ute_id").distinct()


def lost_assignments(assignments: DataFrame, venture_members: DataFrame) -> DataFrame:
    """Assignment rows that name no venture with members, so never allocate."""
    known = _ventures_with_members(venture_members).withColumn("_has_members", F.lit(True))
    j = assignments.join(known, on="ute_id", how="left")
    lost = j.where(F.col("ute_id").isNull() | F.col("_has_members").isNull())
    kind = (
        F.when(F.col("ute_id").isNull() & F.col("operador_id").isNotNull(), F.lit("direct"))
        .when(F.col("ute_id").isNull() & F.col("operador_id").isNull(), F.lit("empty"))
        .otherwise(F.lit("no_members"))
    )
    return lost.select(
        "ufuga_id", "ute_id", "operador_id", "porcentaje_qt", "desde_dt", "hasta_dt", kind.alias("kind")
    )


def expired_assignments_in_use(t: Tables, period: Period = JULY_2017) -> DataFrame:
    """Distinct assignments ended before the period that still allocate its facts.

    A connected fact exists for a contract whenever a link row exists for it,
    since links are built from the keys of existing facts; so the contracts in
    use are the distinct contracts of the link rows, without expanding facts.
    """
    scope = report.Scope(period)
    keys = report.current_fact_keys(t["population"], scope)
    in_use = report._fact_links(keys, t, scope).select("ufuga_id").distinct()
    a = t["assignments"].where(F.col("hasta_dt") < F.lit(period.start))
    a = a.join(_ventures_with_members(t["venture_members"]), on="ute_id", how="left_semi")
    a = a.join(in_use, on="ufuga_id", how="left_semi")
    return a.select(
        "ufuga_id", "ute_id", "operador_id", "porcentaje_qt", "mediospp_sn", "desde_dt", "hasta_dt"
    ).distinct()


def assignment_overlaps(assignments: DataFrame) -> DataFrame:
    """Contracts with pairs of assignment rows valid on a common day."""
    counts = overlap_pair_counts(assignments, ["ufuga_id"])
    return counts.where(F.col("overlap_pairs") > 0).select("ufuga_id", "n_rows", "overlap_pairs")


def operator_contract_weights(venture_members: DataFrame, assignments: DataFrame) -> DataFrame:
    """Per contract and operator: the number of share routes and their total weight."""
    s = operator_shares(venture_members, assignments).where(F.col("ufuga_id").isNotNull())
    return s.groupBy("ufuga_id", "operador_id").agg(
        F.count(F.lit(1)).alias("n_routes"), F.sum("w").cast("decimal(25,12)").alias("total_w")
    )


def sibling_contract_multiplicity(t: Tables, period: Period = JULY_2017) -> DataFrame:
    """For each current fact and contract reached through its service, the number
    of sibling contract rows (same activity and provider) overlapping the fact.

    Sibling counts are computed once per distinct (activity, provider, fact
    interval) and joined back, never per fact row.
    """
    pop = t["population"].where(F.col("desde_dt").between(F.lit(period.start), F.lit(period.end)))
    facts = report._fact_rows(pop, report.Scope(period), True).join(
        report.current_fact_keys(pop, report.Scope(period)),
        on=["uftrg_id", "desde_dt", "hasta_dt", "versi_id"], how="left_semi",
    )
    links = t["contract_services"].where(F.col("uftrg_id").isNotNull() & F.col("ufuga_id").isNotNull())
    links = links.select("uftrg_id", "ufuga_id").distinct()
    contracts = t["contracts"].select("ufuga_id", "ugact_id", "unfac_id")
    x = facts.join(links, "uftrg_id").join(contracts, "ufuga_id")
    counts = report._sibling_counts(x, t["contracts"]).withColumnRenamed("n_uf", "siblings")
    out = x.join(counts, on=["ugact_id", "unfac_id", "desde_dt", "hasta_dt"], how="left")
    return out.select(
        "uftrg_id", "desde_dt", "versi_id", "ufuga_id",
        F.coalesce(F.col("siblings"), F.lit(0)).cast("bigint").alias("siblings"),
    )


# --- Operator groups ---------------------------------------------------------------

def operator_groups(venture_members: DataFrame, assignments: DataFrame) -> DataFrame:
    """Operators linked through shared ventures, as connected components.

    The graph is bipartite, operator to venture, so members of a venture are
    linked through the venture node instead of pairwise. An assignment links
    its operator to its venture only when the venture has members.
    """
    member = venture_members.where(F.col("ute_id").isNotNull() & F.col("operador_id").isNotNull())
    with_members = member.select("ute_id").distinct()
    assigned = assignments.where(F.col("ute_id").isNotNull() & F.col("operador_id").isNotNull()).join(
        with_members, "ute_id", "left_semi"
    )

    def op(c):
        return F.struct(F.lit(0).alias("kind"), F.col(c).alias("id"))

    def ute(c):
        return F.struct(F.lit(1).alias("kind"), F.col(c).alias("id"))

    edges = member.select(op("operador_id").alias("a"), ute("ute_id").alias("b")).unionByName(
        assigned.select(op("operador_id").alias("a"), ute("ute_id").alias("b"))
    )
    operators = venture_members.select("operador_id").unionByName(assignments.select("operador_id")).where(
        F.col("operador_id").isNotNull()
    ).distinct()
    labels = connected_components(edges)
    labeled = labels.where(F.col("node.kind") == 0).select(
        F.col("node.id").alias("operador_id"), F.col("component.id").alias("group_id")
    )
    out = operators.join(labeled, "operador_id", "left").withColumn(
        "group_id", F.coalesce("group_id", "operador_id")
    )
    sizes = out.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return out.join(sizes, "group_id").select("operador_id", "group_id", F.col("group_size").cast("bigint"))
