"""Run date parsing, and date ranges that generate filters for predicate pushdown."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from shopgauge.functions.sql import literal

DateLike = date | str


def today(zone: str) -> date:
    return datetime.now(ZoneInfo(zone)).date()


def parse_run_date(value: DateLike | None, zone: str = "UTC") -> date:
    """Convert a date or ISO string to a date, defaulting to today in `zone` for None."""
    if value is None:
        return today(zone)
    if isinstance(value, date) and not isinstance(value, datetime):
        return value
    try:
        return date.fromisoformat(value)
    except (TypeError, ValueError):
        raise ValueError(f"not a date of the form YYYY-MM-DD: {value!r}") from None


def start_of_day_epoch(day: date, zone: str) -> int:
    """Return the start of `day` in `zone` as epoch seconds."""
    return int(datetime.combine(day, time.min, ZoneInfo(zone)).timestamp())


@dataclass(frozen=True)
class Days:
    """An inclusive date range. A bound of None leaves that side unbounded."""

    first: date | None = None
    last: date | None = None

    def __post_init__(self) -> None:
        if self.is_bounded and self.first > self.last:
            raise ValueError(f"{self.first} is after {self.last}")

    @classmethod
    def spanning(cls, days: Iterable[date]) -> Days:
        """Return the smallest range that contains all of `days`."""
        days = list(days)
        return cls(min(days), max(days))

    @property
    def is_bounded(self) -> bool:
        return self.first is not None and self.last is not None

    @property
    def is_single(self) -> bool:
        return self.is_bounded and self.first == self.last

    def dates(self) -> list[date]:
        """Return every date in the range, which must be bounded."""
        return [
            self.first + timedelta(n) for n in range((self.last - self.first).days + 1)
        ]

    def widened(self, before: int = 0, after: int = 0) -> Days:
        """Return the range extended by `before` and `after` days; open bounds stay open."""
        return Days(
            self.first and self.first - timedelta(before),
            self.last and self.last + timedelta(after),
        )

    def earlier(self, days: int) -> Days:
        """Return the range shifted back by `days` days."""
        return self.widened(before=days, after=-days)

    def trailing(self, window_days: int) -> Days:
        """Return the range covering every trailing `window_days` window that ends in this range."""
        return self.widened(before=window_days - 1)

    def holds(self, date_expr: str) -> str:
        """Build a SQL predicate that checks whether `date_expr` is in the range."""
        predicates = [f"{date_expr} IS NOT NULL"]
        if self.first:
            predicates.append(f"{date_expr} >= {literal(self.first)}")
        if self.last:
            predicates.append(f"{date_expr} <= {literal(self.last)}")
        return f"({' AND '.join(predicates)})"

    def holds_epoch(self, epoch_seconds: str, zone: str) -> str:
        """Build a SQL predicate that checks whether `epoch_seconds` is in the range in `zone`.

        The column is compared without conversion, so Parquet can skip row groups.
        """
        predicates = [f"{epoch_seconds} IS NOT NULL"]
        if self.first:
            predicates.append(
                f"{epoch_seconds} >= {start_of_day_epoch(self.first, zone)}"
            )
        if self.last:
            predicates.append(
                f"{epoch_seconds} < {start_of_day_epoch(self.last + timedelta(1), zone)}"
            )
        return f"({' AND '.join(predicates)})"


ALL_DAYS = Days()
