"""UTC time arithmetic.

Spark's calendar functions and day intervals use the session time zone, where DST can shorten a day
to 23 hours. These helpers use epoch microseconds instead, so results are independent of the
session time zone.
"""

from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F

from blocktally.rules import LOOKBACK, REPORT_HOUR

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be UTC."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // MICROSECOND


def report_end_on(day: date, hour: int = REPORT_HOUR) -> datetime:
    """Return the UTC time at which the report for `day` is due."""
    return datetime(day.year, day.month, day.day, hour, tzinfo=UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Build a timestamp literal that supports predicate pushdown."""
    return F.expr(f"timestamp_micros({to_micros(as_utc(dt) - EPOCH)})")


def shift_timestamp(time_col: str, delta: timedelta) -> Column:
    """Shift a timestamp by an exact duration."""
    return F.expr(f"timestamp_micros(unix_micros({time_col}) + {to_micros(delta)})")


def elapsed(
    start: Column | str, end: Column | str, unit: timedelta = MICROSECOND
) -> Column:
    """Return the number of whole `unit`s from `start` to `end`."""
    elapsed_micros = F.unix_micros(end) - F.unix_micros(start)
    return F.call_function("div", elapsed_micros, F.lit(to_micros(unit)))


@dataclass(frozen=True)
class TimeGrid:
    """Fixed-interval time boundaries, such as whole hours, indexed from the epoch plus `offset`."""

    step: timedelta
    offset: timedelta = timedelta(0)

    def floor(self, time_col: str) -> Column:
        """Return the index of the last boundary at or before the timestamp."""
        return self._steps_since(time_col, self.offset)

    def ceil(self, time_col: str) -> Column:
        """Return the index of the first boundary at or after the timestamp."""
        return self._steps_since(time_col, self.offset - self.step + MICROSECOND)

    def hits(self, time_col: str) -> Column:
        """Return whether the timestamp falls exactly on a boundary."""
        return F.expr(
            f"(unix_micros({time_col}) - {to_micros(self.offset)}) % {to_micros(self.step)} = 0"
        )

    def time_of(self, index: Column) -> Column:
        """Convert a boundary index to a timestamp."""
        return F.timestamp_micros(index * to_micros(self.step) + to_micros(self.offset))

    def date_of(self, index: Column) -> Column:
        """Convert a boundary index to a UTC date. `step` must be a whole number of days."""
        return F.date_from_unix_date(
            (index * self.step.days + self.offset.days).cast("int")
        )

    def _steps_since(self, time_col: str, origin: timedelta) -> Column:
        elapsed_micros = f"(unix_micros({time_col}) - {to_micros(origin)})"
        step_micros = to_micros(self.step)
        return F.expr(
            f"({elapsed_micros} - pmod({elapsed_micros}, {step_micros})) div {step_micros}"
        )


HOURS = TimeGrid(HOUR)
MIDNIGHTS = TimeGrid(DAY)
REPORT_ENDS = TimeGrid(DAY, REPORT_HOUR * HOUR)
MONDAYS = TimeGrid(WEEK, datetime(1970, 1, 5, tzinfo=UTC) - EPOCH)


def utc_date(time_col: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(MIDNIGHTS.floor(time_col).cast("int"))


@dataclass(frozen=True)
class TimeWindow:
    """A time range with inclusive bounds. None leaves that side unbounded."""

    start: datetime | None
    end: datetime | None

    @classmethod
    def of_days(
        cls, first_day: date | None = None, last_day: date | None = None
    ) -> Self:
        """Create a window covering a range of report days."""
        start = report_end_on(first_day) - DAY if first_day else None
        return cls(start, report_end_on(last_day) if last_day else None)

    @classmethod
    def ending(
        cls, as_of: datetime | None = None, lookback: timedelta = LOOKBACK
    ) -> Self:
        """Create a lookback window ending at `as_of` (default: now, captured once at creation)."""
        end = as_utc(as_of) if as_of else datetime.now(UTC)
        return cls(end - lookback, end)

    def holds(self, time_col: str) -> Column:
        """Return a predicate matching non-null timestamps within the window."""
        return _between(
            F.col(time_col),
            *(bound and timestamp_literal(bound) for bound in (self.start, self.end)),
        )

    def touches(self, date_col: str) -> Column:
        """Return a predicate matching non-null UTC dates that overlap the window."""
        return _between(
            F.col(date_col),
            *(bound and F.lit(bound.date()) for bound in (self.start, self.end)),
        )


def _between(value: Column, lower: Column | None, upper: Column | None) -> Column:
    meets_lower_bound = value.isNotNull() if lower is None else value >= lower
    return meets_lower_bound if upper is None else meets_lower_bound & (value <= upper)
