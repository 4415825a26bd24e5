"""Calendar date ranges."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date, timedelta

ONE_DAY = timedelta(days=1)

# Default opening day of a ledger. Source balances are as of the end of this day.
OPENING_DAY = date(2017, 12, 31)


@dataclass(frozen=True, order=True)
class Period:
    """A date range from ``start`` to ``end``, inclusive."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"a period cannot end on {self.end}, before its start {self.start}"
            )

    @classmethod
    def day(cls, day: date) -> Period:
        return cls(day, day)

    @classmethod
    def month_before(cls, report_date: date) -> Period:
        """Return the reporting period for ``report_date``: the previous calendar month."""
        last_day = report_date.replace(day=1) - ONE_DAY
        return cls(last_day.replace(day=1), last_day)

    @property
    def eve(self) -> date:
        """The day before the period, whose closing balances are the period's opening balances."""
        return self.start - ONE_DAY

    def __contains__(self, day: date) -> bool:
        return self.start <= day <= self.end

    def __len__(self) -> int:
        return (self.end - self.start).days + 1

    def __iter__(self) -> Iterator[date]:
        return (self.start + offset * ONE_DAY for offset in range(len(self)))


def get_covering_periods(days: Iterable[date], max_length: int) -> list[Period]:
    """Return the fewest disjoint periods of at most ``max_length`` days that cover ``days``."""
    periods: list[Period] = []
    for day in sorted(days):
        if periods and (day - periods[-1].start).days < max_length:
            periods[-1] = Period(periods[-1].start, day)
        else:
            periods.append(Period.day(day))
    return periods
