"""Date and timestamp expressions, all independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    concat_ws,
    convert_timezone,
    lit,
    make_date,
    replace,
    timestamp_add,
    timestamp_seconds,
    trunc,
    unix_micros,
    when,
)

from tallyard.functions.text import cast_if_matches

# Monthly reports are dated on the latest day that exists in every month.
REPORT_DAY = 28


def report_date(year: Column, month: Column) -> Column:
    """Build the report date from raw strings; null unless year has 4 digits and month is 1-12."""
    year_number = cast_if_matches(year, "[0-9]{4}", "int")
    month_number = cast_if_matches(month, "0?[1-9]|1[0-2]", "int")
    return make_date(year_number, month_number, lit(REPORT_DAY))


def truncate_to_month(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the first day of its month."""
    return trunc(timestamp.cast("date"), "month")


def format_month_label(month: Column) -> Column:
    """Format a month's start date in the audience service's format, e.g. ``20190201``."""
    return replace(month.cast("string"), lit("-"))


def list_month_labels(first_month: str, last_month: str) -> list[str]:
    """Return the month labels for an inclusive range whose bounds are given as ``YYYY-MM``."""
    start, end = (
        datetime.strptime(month, "%Y-%m") for month in (first_month, last_month)
    )
    if start > end:
        raise ValueError(
            f"The first month, {first_month}, is after the last, {last_month}"
        )
    months = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    return [f"{month // 12:04d}{month % 12 + 1:02d}01" for month in months]


def in_month_range(timestamp: Column, first_month: str, last_month: str) -> Column:
    """Build a predicate for an inclusive month range that is pushed down to the Parquet scan."""
    start = lit(f"{first_month}-01").cast("timestamp_ntz")
    end = add_months(lit(f"{last_month}-01"), 1).cast("timestamp_ntz")
    return (timestamp >= start) & (timestamp < end)


def ntz_to_instant(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz``, interpreted as UTC, to an instant."""
    since_epoch = timestamp - lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_seconds(since_epoch.cast("decimal(18,6)"))


def instant_to_ntz(instant: Column) -> Column:
    """Convert an instant to a ``timestamp_ntz`` in UTC, the representation used in the tables."""
    return convert_timezone(None, lit("UTC"), instant)


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 date or timestamp, defaulting to UTC if it has no zone; null if invalid."""
    utc_suffix = when(text.rlike(r"[T ][0-9:.]+\z"), "Z").when(
        ~text.contains(":"), "T00:00:00Z"
    )
    instant = concat_ws("", text, utc_suffix).try_cast("timestamp")
    return when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"), instant)


def to_microseconds(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to epoch microseconds, which pandas can hold for any year."""
    return unix_micros(ntz_to_instant(timestamp))


def from_microseconds(epoch_micros: Column) -> Column:
    """Convert epoch microseconds to a ``timestamp_ntz``; the inverse of :func:`to_microseconds`."""
    return timestamp_add(
        "MICROSECOND", epoch_micros, lit("1970-01-01").cast("timestamp_ntz")
    )
