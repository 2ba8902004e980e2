"""Operator shares: who receives a contract's population, and with what weight.

Assignments tie a contract to an operator directly, to a joint venture (UTE),
or to both; venture members carry their own percentage of the venture. The
report starts from venture members, so direct assignments without a venture
never allocate anything, and an assignment naming both an operator and a
venture credits every member's part to that operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigencia.functions.shares import percent_weight

SHARE_COLUMNS = ("operador_id", "porcentaje_qt", "ute_id", "porcentaje_ute_qt", "mediospp_sn", "w")


def operator_shares(venture_members: DataFrame, assignments: DataFrame) -> DataFrame:
    """Expand venture assignments to member operators.

    Each member row is combined with every assignment of its (non-NULL)
    venture, or with none. Per combination: the operator is the assignment's,
    else the member's, else 0; the reported percentage is the assignment's when
    it names an operator, else the member's; the venture id is the
    assignment's, else 0; the venture percentage is the assignment's when it
    names a venture; ``w`` compounds both percentages, NULL counting as 100.
    Assignment dates are ignored. Repeats multiply.
    """
    m = venture_members.select(
        F.col("ute_id").alias("m_ute"),
        F.col("operador_id").alias("m_op"),
        F.col("porcentaje_qt").alias("m_pct"),
    )
    a = assignments.select(
        "ufuga_id",
        F.col("ute_id").alias("a_ute"),
        F.col("operador_id").alias("a_op"),
        F.col("porcentaje_qt").alias("a_pct"),
        "mediospp_sn",
    )
    j = m.join(a, on=F.col("m_ute") == F.col("a_ute"), how="left")
    return j.select(
        "ufuga_id",
        F.coalesce("a_op", "m_op", F.lit(0).cast("bigint")).alias("operador_id"),
        F.when(F.col("a_op").isNotNull(), F.col("a_pct")).otherwise(F.col("m_pct")).alias("porcentaje_qt"),
        F.coalesce("a_ute", F.lit(0).cast("bigint")).alias("ute_id"),
        F.when(F.col("a_ute").isNotNull(), F.col("a_pct")).alias("porcentaje_ute_qt"),
        "mediospp_sn",
        percent_weight(F.col("a_pct"), F.col("m_pct")).alias("w"),
    )


def contract_shares(contracts: DataFrame, shares: DataFrame) -> DataFrame:
    """Every contract row with each of its shares, or once with NULL shares."""
    c = contracts.select("ufuga_id", "ugact_id", "unfac_id", "desde_dt", "hasta_dt")
    return c.join(shares, on="ufuga_id", how="left").select(
        "ufuga_id", "ugact_id", "unfac_id", "desde_dt", "hasta_dt", *SHARE_COLUMNS
    )
