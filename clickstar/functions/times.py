"""Wall-clock timestamps, date keys and fixed-interval time grids.

All timestamps stay in `timestamp_ntz`. Spark's `date_trunc`, `date_format` and `timestampdiff`
convert through the session time zone, which shifts timestamps that fall in a daylight-saving gap.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickstar.functions.numbers import floor_div

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
SECONDS_PER_DAY = 86_400

# Matches exactly yyyy-MM-dd HH:mm:ss. Year 0000 is rejected as an invalid calendar year.
_LOCAL_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching the warehouse format."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def ntz_literal(timestamp: datetime) -> Column:
    """Build a `timestamp_ntz` literal. Plain `F.lit` would apply the system time zone."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of whole microseconds from `start` to `end`."""
    return F.call_function("div", end - start, F.lit(MICROSECOND))


def minutes_between(start: Column, end: Column) -> Column:
    """Return the fractional number of minutes from `start` to `end`."""
    return micros_between(start, end) / 60_000_000


def seconds_since(epoch_seconds: Column, timestamp: Column) -> Column:
    """Return the number of whole seconds from `epoch_seconds` to a UTC timestamp.

    `epoch_seconds` is client-supplied, so a 64-bit overflow saturates instead of failing the job.
    """
    elapsed = F.try_subtract(
        floor_div(micros_between(ntz_literal(EPOCH), timestamp), 1_000_000),
        epoch_seconds,
    )
    saturated = (
        F.when(timestamp.isNull(), None)
        .when(epoch_seconds < 0, 2**63 - 1)
        .when(epoch_seconds > 0, -(2**63))
    )
    return F.coalesce(elapsed, saturated)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC timestamp."""
    return ntz_literal(EPOCH) + seconds * F.lit(timedelta(seconds=1))


def parse_local_time(text: Column) -> Column:
    """Parse the tracker's `yyyy-MM-dd HH:mm:ss`; return null for other formats or invalid dates."""
    return F.when(text.rlike(_LOCAL_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def date_key(timestamp: Column) -> Column:
    """Return the calendar dimension key as a yyyyMMddHH integer."""
    day_key = (
        F.year(timestamp).cast("bigint") * 10_000
        + F.month(timestamp) * 100
        + F.dayofmonth(timestamp)
    )
    return day_key * 100 + F.hour(timestamp)


def calendar_parts(key: Column) -> dict[str, Column]:
    """Split a date key into its year, month, day and hour."""
    return {
        "year": (key / 1_000_000).cast("int"),
        "month": (key % 1_000_000 / 10_000).cast("int"),
        "day": (key % 10_000 / 100).cast("int"),
        "hour": (key % 100).cast("int"),
    }


@dataclass(frozen=True)
class TimeGrid:
    """A grid of ticks spaced `step` apart. Tick 0 is at `start` and tick `size` at `end`."""

    start: datetime
    end: datetime
    step: timedelta = HOUR

    @classmethod
    def from_epoch(cls, step: timedelta) -> TimeGrid:
        """Create an epoch-aligned grid for indexing time buckets. Its `end` is a placeholder."""
        return cls(EPOCH, EPOCH, step)

    @property
    def size(self) -> int:
        """The number of whole steps from start to end."""
        return (self.end - self.start) // self.step

    def steps_in(self, duration: timedelta) -> int:
        """Return the number of steps in `duration`, which must be a multiple of `step`."""
        steps, remainder = divmod(duration, self.step)
        if remainder:
            raise ValueError(f"{duration} is not a multiple of the step {self.step}")
        return steps

    def floor(self, timestamp: Column) -> Column:
        """Return the last tick at or before `timestamp`; ticks before `start` are negative."""
        return floor_div(
            micros_between(ntz_literal(self.start), timestamp), self.step // MICROSECOND
        )

    def ceiling(self, timestamp: Column) -> Column:
        """Return the first tick at or after `timestamp`."""
        return -floor_div(
            micros_between(timestamp, ntz_literal(self.start)), self.step // MICROSECOND
        )

    def time_of(self, tick: Column) -> Column:
        """Convert a tick index to its timestamp."""
        return ntz_literal(self.start) + tick * F.lit(self.step)
