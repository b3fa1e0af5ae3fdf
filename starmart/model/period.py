"""Inclusive date ranges, used for the date dimension and to filter reports."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date


def to_date_key(day: date) -> int:
    """Convert a date to its ``YYYYMMDD`` key."""
    return day.year * 10_000 + day.month * 100 + day.day


@dataclass(frozen=True)
class Period:
    """A date range from ``first`` to ``last``, inclusive."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the period ends on {self.last}, before it starts on {self.first}"
            )

    @classmethod
    def of_keys(cls, first: int, last: int) -> Period:
        """Create a period from two ``YYYYMMDD`` keys."""
        return cls(
            *(date(key // 10_000, key // 100 % 100, key % 100) for key in (first, last))
        )

    def spanning(self, other: Period) -> Period:
        """Return the shortest period that covers both this period and ``other``."""
        return Period(min(self.first, other.first), max(self.last, other.last))

    @property
    def days(self) -> int:
        """The number of days in the period."""
        return (self.last - self.first).days + 1

    @property
    def date_keys(self) -> tuple[int, int]:
        """The first and last day as ``YYYYMMDD``."""
        return to_date_key(self.first), to_date_key(self.last)

    @property
    def month_keys(self) -> tuple[int, int]:
        """The first and last month as ``YYYYMM``."""
        return to_date_key(self.first) // 100, to_date_key(self.last) // 100


DEFAULT_CALENDAR = Period(date(2022, 1, 1), date(2025, 12, 31))
