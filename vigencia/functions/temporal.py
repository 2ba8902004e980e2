"""Validity-interval predicates as Column expressions.

Intervals are closed, ``from`` to ``to``; a NULL ``to`` means still valid.
Period bounds may be Python dates (folded to literals) or Columns, so the same
predicate serves a single reporting period and a period carried per row.
Predicates return NULL where SQL would; use :func:`flag` for a strict boolean.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = Column | dt.date | str


def _c(x: DateLike) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, dt.date):
        return F.lit(x)
    return F.col(x)


def starts_in(frm: DateLike, s: DateLike, e: DateLike) -> Column:
    """The row starts inside the period: ``s <= from <= e``."""
    return _c(frm).between(_c(s), _c(e))


def active_in(frm: DateLike, to: DateLike, s: DateLike, e: DateLike) -> Column:
    """The period-activity rule of the report.

    A row is active when it starts in the period, or started on or before its
    first day and ends on or after it (or never ends). A row that starts in the
    period passes even when its end precedes the period.
    """
    f, t, s_ = _c(frm), _c(to), _c(s)
    return starts_in(f, s_, e) | ((f <= s_) & (t.isNull() | (t >= s_)))


def active_strict(frm: DateLike, to: DateLike, s: DateLike, e: DateLike) -> Column:
    """As :func:`active_in`, but a row ending exactly on the first day is out."""
    f, t, s_ = _c(frm), _c(to), _c(s)
    return starts_in(f, s_, e) | ((f < s_) & (t.isNull() | (t > s_)))


def covers(a_from: DateLike, a_to: DateLike, b_from: DateLike, b_to: DateLike) -> Column:
    """Interval a contains interval b: ``a.from <= b.from`` and ``a.to >= b.to`` or open."""
    at = _c(a_to)
    return (_c(a_from) <= _c(b_from)) & (at.isNull() | (at >= _c(b_to)))


def overlaps(a_from: DateLike, a_to: DateLike, b_from: DateLike, b_to: DateLike) -> Column:
    """The report's overlap test of a against b.

    ``a.from <= b.to`` and ``coalesce(a.to, b.from) >= b.from``: an open a
    matches, an open b never does.
    """
    bf = _c(b_from)
    return (_c(a_from) <= _c(b_to)) & (F.coalesce(_c(a_to), bf) >= bf)


def share_a_day(a_from: DateLike, a_to: DateLike, b_from: DateLike, b_to: DateLike) -> Column:
    """Two closed intervals, NULL end meaning open, have at least one day in common."""
    af, at, bf, bt = _c(a_from), _c(a_to), _c(b_from), _c(b_to)
    return (at.isNull() | (at >= bf)) & (bt.isNull() | (bt >= af))


def utc_date(timestamp: str) -> Column:
    """The day of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(timestamp)) / 86400).cast("int"))


def flag(predicate: Column) -> Column:
    """A predicate with NULL read as false."""
    return F.coalesce(predicate, F.lit(False))
