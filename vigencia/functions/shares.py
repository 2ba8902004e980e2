"""Percentage shares compounded into an allocation weight."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from vigencia.tables import PERCENT, WEIGHT



def percent_weight(p1: Column, p2: Column) -> Column:
    """``coalesce(p1, 100) * coalesce(p2, 100) / 10000`` as an exact decimal.

    Percentages are on a 0-100 scale with four places, so the weight has at
    most twelve places and is exact in ``decimal(15,12)``.
    """
    hundred = F.lit(Decimal("100")).cast(PERCENT)
    return (F.coalesce(p1, hundred) * F.coalesce(p2, hundred) * F.lit(Decimal("0.0001"))).cast(WEIGHT)


def one_weight() -> Column:
    """The weight of an unshared allocation."""
    return F.lit(Decimal("1")).cast(WEIGHT)
