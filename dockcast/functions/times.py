"""Parsing and arithmetic for timezone-naive timestamps (``timestamp_ntz``).

``date_trunc``, ``date_format``, ``timestamp_diff`` and ``to_timestamp`` all convert through the
session time zone, which shifts timestamps in a daylight-saving gap. These functions avoid that.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    col,
    date_format,
    dayofmonth,
    expr,
    floor,
    format_string,
    get,
    last_day,
    lit,
    make_dt_interval,
    overlay,
    regexp_replace,
    second,
    split,
    substring,
    substring_index,
    to_date,
    trunc,
    unix_date,
    weekday,
    when,
    year,
)

from dockcast.schemas import DAY_NAMES

_YEAR = r"(?!0000)\d{4}"
_DATE = rf"{_YEAR}-\d\d-\d\d"
_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_SECOND = rf"{_MINUTE}:[0-5]\d"
_FRACTION = r"(?:\.\d{1,6})?"
_MONTH_FIRST = rf"(\d\d?)/(\d\d?)/({_YEAR}) ((?:[01]?\d|2[0-3]):[0-5]\d)"
_CLOCK_12H = r"(?:0?[1-9]|1[0-2]):[0-5]\d [AaPp][Mm]"


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def parse_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with optional fractional seconds; null if invalid."""
    return when(
        _matches(text, f"{_DATE} {_SECOND}{_FRACTION}"), text.try_cast("timestamp_ntz")
    )


def parse_time_strict(text: Column) -> Column:
    """Parse a timestamp in exactly ``yyyy-MM-dd HH:mm:ss`` format; null if invalid."""
    return when(_matches(text, f"{_DATE} {_SECOND}"), text.try_cast("timestamp_ntz"))


def parse_time_mixed(text: Column) -> Column:
    """Parse like ``parse_time``, also accepting a ``T`` separator and ``M/d/yyyy H:mm``."""
    iso_text = when(_matches(text, f"{_DATE}[ T]{_SECOND}{_FRACTION}"), text).when(
        _matches(text, _MONTH_FIRST), regexp_replace(text, _MONTH_FIRST, "$3-$1-$2 $4")
    )
    return iso_text.try_cast("timestamp_ntz")


def parse_date(text: Column) -> Column:
    """Parse a date in exactly ``yyyy-MM-dd`` format; null if invalid."""
    return when(_matches(text, _DATE), text.try_cast("date"))


def parse_clock_time(date: Column, time_text: Column) -> Column:
    """Combine a date with a 12-hour time such as ``1:52 PM``; null if the time is invalid."""
    hour = substring_index(time_text, ":", 1).try_cast("int") % 12
    pm_offset = when(substring(time_text, -2, 1).isin("P", "p"), 12).otherwise(0)
    minute = substring(time_text, -5, 2).try_cast("int")
    offset = make_dt_interval(hours=hour + pm_offset, mins=minute)
    return when(_matches(time_text, _CLOCK_12H), date.cast("timestamp_ntz") + offset)


def parse_clock_hour(time_text: Column) -> Column:
    """Extract the hour from a 24-hour time in exactly ``HH:mm`` format; null if invalid."""
    return when(
        _matches(time_text, _MINUTE), substring(time_text, 1, 2).try_cast("int")
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in signed, fractional seconds."""
    return (end - start).cast("decimal(18,6)").cast("double")


def add_hours(time: Column, hours: Column) -> Column:
    """Add a whole number of hours to ``time``."""
    return time + hours * expr("INTERVAL 1 HOUR")


def to_epoch_hours(time: Column | str) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return unix_date(to_date(time)).cast("bigint") * 24 + F.hour(time)


def to_epoch_seconds(time: Column | str) -> Column:
    """Return the number of seconds since the Unix epoch, rounded down."""
    return to_epoch_hours(time) * 3600 + F.minute(time) * 60 + second(time)


def from_epoch_seconds(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp. This is the inverse of ``to_epoch_seconds``."""
    return expr("TIMESTAMP_NTZ '1970-01-01'") + epoch_seconds * expr(
        "INTERVAL 1 SECOND"
    )


def period_start(time: Column | str, period_seconds: int) -> Column:
    """Return the start of the midnight-aligned tumbling window that contains ``time``."""
    if period_seconds <= 0 or 86_400 % period_seconds:
        raise ValueError(
            f"A day does not divide into periods of {period_seconds} seconds"
        )
    second_of_day = F.hour(time) * 3600
    if period_seconds % 3600:
        second_of_day = second_of_day + F.minute(time) * 60 + second(time)
    offset = floor(second_of_day / period_seconds) * expr(
        f"INTERVAL {period_seconds} SECONDS"
    )
    return to_date(time).cast("timestamp_ntz") + offset


def day_name(time: Column | str) -> Column:
    """Return the full English name of the weekday."""
    return get(split(lit(" ".join(DAY_NAMES)), " "), weekday(time))


def calendar_fields(time: Column | str, *names: str) -> dict[str, Column]:
    """Extract the requested fields: ``year``, ``month``, ``day``, ``hour`` or ``day_name``."""
    extractors = {
        "year": year,
        "month": F.month,
        "day": dayofmonth,
        "hour": F.hour,
        "day_name": day_name,
    }
    return {name: extractors[name](time) for name in names}


def format_minute_timestamp(time: Column | str) -> Column:
    """Format a timestamp as ``yyyyMMdd_HHmm``."""
    date_text = date_format(to_date(time), "yyyyMMdd")
    return format_string("%s_%02d%02d", date_text, F.hour(time), F.minute(time))


def period_label(time: Column | str, grain: str) -> Column:
    """Truncate ``time`` to its ``day``, ``week`` or ``month`` and return the date as a string."""
    if grain not in ("day", "week", "month"):
        raise ValueError(f"Unknown grain {grain!r}")
    date = to_date(time)
    return (date if grain == "day" else trunc(date, grain)).cast("string")


def file_month(file_name: Column | str) -> Column:
    """Extract the ``yyyyMM`` month from the first six characters of a file name."""
    return substring(file_name, 1, 6)


def file_month_between(
    file_name_col: str, start: str | None, end: str | None
) -> Column:
    """Check whether ``file_month`` is in an inclusive range. Supports Parquet filter pushdown."""
    name = col(file_name_col)
    start_filter = name >= start if start else lit(True)
    return (
        start_filter
        if end is None
        else start_filter & ((name < end) | name.startswith(end))
    )


def file_month_in(file_name_col: str, months: Collection[str]) -> Column:
    """Check whether ``file_month`` is in ``months``. Supports Parquet filter pushdown."""
    in_range = file_month_between(
        file_name_col, min(months, default=None), max(months, default=None)
    )
    return in_range & file_month(file_name_col).isin(list(months))


def date_in_months(date_col: str, months: Collection[str]) -> Column:
    """Check whether a date falls in one of ``months``. Supports Parquet filter pushdown."""
    month_starts = array(*[month_start(lit(month)) for month in months]).cast(
        "array<date>"
    )
    in_range = col(date_col).between(
        array_min(month_starts), last_day(array_max(month_starts))
    )
    return in_range & array_contains(month_starts, trunc(date_col, "month"))


def month_start(year_month: Column) -> Column:
    """Return the first day of a month in ``yyyyMM`` format; null if invalid."""
    is_valid = _matches(year_month, rf"{_YEAR}(?:0[1-9]|1[0-2])")
    return when(is_valid, overlay(year_month, lit("-"), 5, 0).try_cast("date"))
