"""Month arithmetic for job arguments. Months are strings in ``yyyyMM`` format."""

from __future__ import annotations

from datetime import date, datetime


def month_of(day: date, months_back: int = 0) -> str:
    """Return the month of ``day``, shifted back by ``months_back`` months."""
    return _format_month_index(_to_month_index(day) - months_back)


def month_range(first: str, last: str) -> list[str]:
    """Return all months from ``first`` to ``last``, inclusive."""
    start, end = (
        _to_month_index(datetime.strptime(month, "%Y%m")) for month in (first, last)
    )
    return [_format_month_index(index) for index in range(start, end + 1)]


def _to_month_index(day: date) -> int:
    return day.year * 12 + day.month - 1


def _format_month_index(index: int) -> str:
    return f"{index // 12:04d}{index % 12 + 1:02d}"
