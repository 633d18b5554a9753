"""Date range helpers and the default periods for jobs."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"the period ends on {self.last}, before it starts on {self.first}"
            )

    def holds(self, column: str) -> str:
        """Return a SQL predicate for dates within the period. Supports partition pruning."""
        return f"{column} BETWEEN DATE '{self.first}' AND DATE '{self.last}'"

    def days(self) -> list[date]:
        """Return every date in the period, in ascending order."""
        return [
            self.first + timedelta(n) for n in range((self.last - self.first).days + 1)
        ]


def next_month(day: date) -> date:
    """Return the first day of the month following ``day``."""
    return (day.replace(day=1) + timedelta(31)).replace(day=1)


def date_in(column: str, days: Iterable[date]) -> str:
    """Return a SQL predicate for dates in ``days``. Supports partition pruning."""
    date_literals = ", ".join(f"DATE '{day}'" for day in days)
    return f"{column} IN ({date_literals})" if date_literals else "false"


MART_PERIOD = Period(date(2020, 11, 1), date(2020, 11, 5))

# Trips are filtered on the first day of their pickup month, so this includes all of July.
TRIP_MONTHS = Period(date(2021, 1, 1), date(2021, 7, 1))
