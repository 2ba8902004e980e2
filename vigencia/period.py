"""Reporting periods: a closed range of days."""

from __future__ import annotations

import calendar
import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Period:
    """A closed range of days, ``start`` to ``end`` inclusive."""

    start: dt.date
    end: dt.date

    @classmethod
    def month(cls, year: int, month: int) -> "Period":
        last = calendar.monthrange(year, month)[1]
        return cls(dt.date(year, month, 1), dt.date(year, month, last))

    @classmethod
    def of(cls, start: str | dt.date, end: str | dt.date | None = None) -> "Period":
        """Period from ISO dates; without an end, the month of ``start`` ends it."""
        s = _as_date(start)
        if end is None:
            return cls(s, dt.date(s.year, s.month, calendar.monthrange(s.year, s.month)[1]))
        return cls(s, _as_date(end))

    def months(self) -> list["Period"]:
        """Calendar months touched by the period, first to last."""
        out = []
        y, m = self.start.year, self.start.month
        while (y, m) <= (self.end.year, self.end.month):
            out.append(Period.month(y, m))
            y, m = (y + 1, 1) if m == 12 else (y, m + 1)
        return out


def _as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


# The report's default period and the span of the warehouse extract.
JULY_2017 = Period(dt.date(2017, 7, 1), dt.date(2017, 7, 31))
DATA_SPAN = Period(dt.date(2015, 1, 1), dt.date(2022, 6, 30))
