"""Date parsing and inclusive date ranges, used to scope job runs and reruns."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def parse_day(text: str) -> date:
    """Parse a ``yyyyMMdd`` string, raising ``ValueError`` if it is invalid."""
    if not re.fullmatch(r"[0-9]{8}", text):
        raise ValueError(f"Expected a day as yyyyMMdd, got {text!r}")
    return datetime.strptime(text, "%Y%m%d").date()


def format_day(day: date) -> str:
    """Format a date as ``yyyyMMdd``."""
    return day.isoformat().replace("-", "")


def check_month(text: str) -> str:
    """Return ``text`` if it is a valid ``yyyyMM`` month, otherwise raise ``ValueError``."""
    if not re.fullmatch(r"[0-9]{4}(0[1-9]|1[0-2])", text):
        raise ValueError(f"Expected a month as yyyyMM, got {text!r}")
    return text


@dataclass(frozen=True)
class DateRange:
    """A range of dates from ``first`` to ``last``, inclusive."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"The range ends on {self.last}, before it starts on {self.first}"
            )

    @classmethod
    def parse(cls, start: str, end: str) -> DateRange:
        """Parse a range from two ``yyyyMMdd`` strings."""
        return cls(parse_day(start), parse_day(end))

    @classmethod
    def spanning(cls, df: DataFrame, column: str) -> DateRange | None:
        """Return the range covering a date or timestamp column, or ``None`` if it has no values."""
        first, last = df.agg(
            F.min(column).cast("date"), F.max(column).cast("date")
        ).first()
        return cls(first, last) if first else None

    def days(self) -> list[date]:
        """Return every date in the range, in ascending order."""
        return [
            self.first + timedelta(n) for n in range((self.last - self.first).days + 1)
        ]

    def months(self) -> list[str]:
        """Return every month that overlaps the range, as ``yyyyMM``."""
        return sorted({format_day(day)[:6] for day in self.days()})
