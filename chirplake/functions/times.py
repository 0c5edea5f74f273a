"""Source timestamp parsing, UTC literals and time range filters."""

from collections.abc import Collection
from datetime import UTC, date, datetime
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# A full ISO date with an optional time (up to microseconds) and UTC offset. A cast alone is too lenient:
# it accepts a bare year, single-digit months and surrounding whitespace.
ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?\z"
)


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp, assuming UTC if it has no offset; return null if invalid."""
    timestamp = text.try_cast("timestamp")
    return F.when(
        text.rlike(ISO_TIMESTAMP_PATTERN) & F.year(timestamp).between(1, 9999),
        timestamp,
    )


def parse_local_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp as wall-clock time, ignoring any offset; return null if invalid."""
    return F.when(
        parse_timestamp(text).isNotNull(),
        text.try_cast("timestamp_ntz").cast("timestamp"),
    )


def timestamp_or_now(timestamp: datetime | None) -> Column:
    """Return a timestamp literal, or the current time for None. Naive values are UTC regardless of host time zone."""
    return (
        F.current_timestamp()
        if timestamp is None
        else F.lit(timestamp.isoformat()).cast("timestamp")
    )


def to_utc_date(timestamp: datetime | None) -> date:
    """Return the UTC date of `timestamp`, or the current UTC date for None."""
    timestamp = timestamp or datetime.now(UTC)
    return (timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp).date()


def period_range_filter(
    column: str,
    period_starts: Collection[int],
    period_seconds: int,
    max_ranges: int = 32,
) -> Column:
    """Build a filter covering the periods of length `period_seconds` that begin at `period_starts` (Unix time).

    Uses at most `max_ranges` ranges, which can be pushed down to Parquet statistics. Only the largest gaps
    between periods are excluded, so timestamps in smaller gaps may also match.
    """
    sorted_starts = sorted(period_starts)
    gaps = [
        (start + period_seconds, next_start)
        for start, next_start in pairwise(sorted_starts)
        if next_start > start + period_seconds
    ]
    largest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: max_ranges - 1]
    )
    bounds = [
        sorted_starts[0],
        *(bound for gap in largest_gaps for bound in gap),
        sorted_starts[-1] + period_seconds,
    ]
    timestamps = [F.timestamp_seconds(F.lit(bound)) for bound in bounds]
    ranges = zip(timestamps[::2], timestamps[1::2], strict=True)
    return reduce(
        or_, ((F.col(column) >= start) & (F.col(column) < end) for start, end in ranges)
    )


def date_range_filter(column: str, dates: Collection[date]) -> Column:
    """Build a filter for timestamps on any of `dates`, using ranges that can be pushed down to Parquet statistics."""
    ordinals = {day.toordinal() for day in dates}
    start_dates = sorted(
        date.fromordinal(day) for day in ordinals if day - 1 not in ordinals
    )
    end_dates = sorted(
        date.fromordinal(day) for day in ordinals if day + 1 not in ordinals
    )
    predicates = [
        f"{column} BETWEEN TIMESTAMP '{start}' AND TIMESTAMP '{end} 23:59:59.999999'"
        for start, end in zip(start_dates, end_dates, strict=True)
    ]
    return F.expr(" OR ".join(predicates) or "false")
