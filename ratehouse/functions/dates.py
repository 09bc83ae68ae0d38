"""Calendar attributes, and parsing and formatting of dates and timestamps."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    date_from_unix_date,
    dayofmonth,
    floor,
    lit,
    lpad,
    month,
    pmod,
    quarter,
    replace,
    struct,
    timestamp_add,
    timestamp_seconds,
    to_csv,
    unix_date,
    unix_micros,
    unix_seconds,
    weekday,
    when,
    year,
)

# Years 1 to 9999, as days since 1970-01-01.
MIN_EPOCH_DAY = (date.min - date(1970, 1, 1)).days
MAX_EPOCH_DAY = (date.max - date(1970, 1, 1)).days

_ISO_TIMESTAMP_PATTERN = (
    r"\A\d\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d++)?(?:Z|[+-]\d\d:\d\d)\z"
)


def date_key(date_col: Column) -> Column:
    """Return the date as a yyyymmdd integer key."""
    return (
        year(date_col).cast("bigint") * 10_000
        + month(date_col) * 100
        + dayofmonth(date_col)
    )


def is_weekend(date_col: Column) -> Column:
    """Return whether the date is a Saturday or Sunday."""
    return weekday(date_col) >= 5


def calendar_columns(date_col: Column, locale: str = "en") -> dict[str, Column]:
    """Return the calendar dimension columns. Monday is day 1, and month and day names use `locale`."""

    def format_localized(pattern: str) -> Column:
        # Use to_csv because date_format doesn't accept a locale.
        return to_csv(struct(date_col), {"dateFormat": pattern, "locale": locale})

    return {
        "date_key": date_key(date_col),
        "year": year(date_col),
        "quarter": quarter(date_col),
        "month": month(date_col),
        "month_name": format_localized("LLLL"),
        "day": dayofmonth(date_col),
        "day_of_week": weekday(date_col) + 1,
        "day_name": format_localized("EEEE"),
        "is_weekend": is_weekend(date_col),
    }


def format_request_date(date_col: Column) -> Column:
    """Format the date as dd/MM/yyyy for requests to the publisher."""
    return date_format(date_col, "dd/MM/yyyy")


def from_epoch_days(days: Column) -> Column:
    """Convert days since 1970-01-01 (a number or numeric string) to a date; null outside years 1 to 9999."""
    epoch_days = days.try_cast("int")
    return when(
        epoch_days.between(MIN_EPOCH_DAY, MAX_EPOCH_DAY),
        date_from_unix_date(epoch_days),
    )


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp ending in Z or a UTC offset of up to 18 hours; null for any other input."""
    return when(
        text.rlike(_ISO_TIMESTAMP_PATTERN) & ~text.startswith("0000"),
        text.try_cast("timestamp"),
    )


def format_timestamp(timestamp: Column) -> Column:
    """A timestamp as UTC text with six fraction digits, like 2025-11-20T06:00:00.123456Z."""
    utc_ntz = timestamp_add(
        "SECOND", unix_seconds(timestamp), lit("1970-01-01").cast("timestamp_ntz")
    )
    micros = lpad(pmod(unix_micros(timestamp), lit(1_000_000)).cast("string"), 6, "0")
    return concat(
        replace(utc_ntz.cast("string"), lit(" "), lit("T")), lit("."), micros, lit("Z")
    )


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing the timestamp, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of the timestamp."""
    return date_from_unix_date(time_bucket(timestamp, 86_400).cast("int"))


def utc_day_start(date_col: Column, offset: timedelta = timedelta(0)) -> Column:
    """Return the timestamp of midnight UTC on the date, plus `offset`."""
    return timestamp_seconds(
        unix_date(date_col).cast("bigint") * 86_400 + int(offset.total_seconds())
    )


def utc_hour(timestamp: Column) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    return timestamp_seconds(time_bucket(timestamp, 3_600) * 3_600)


def run_timestamp(run_time: datetime | None) -> Column:
    """Return `run_time`, or the current time if None, as a literal so that it is stable across retries."""
    return lit(run_time or datetime.now(timezone.utc))
