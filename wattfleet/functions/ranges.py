"""Parse human-readable date ranges such as ``yesterday``, ``today-3``, ``2024-02`` or ``2024-02-29,2024-03``.

``parse_range`` parses a job parameter on the driver, so its dates are pushed down to the scan as literals.
``day_range_sql`` parses a column of range strings. ``parse_time_range`` also accepts hours, minutes and seconds,
as in ``2024-03-05 18:07,2024-03-06 09``.
"""

import calendar
import re
from datetime import date, datetime, time, timedelta
from typing import NamedTuple

# Named ranges, as (first, last) day offsets from today.
NAMED_RANGES = {
    "today": (0, 0),
    "yesterday": (-1, -1),
    "dbfyesterday": (-2, -2),
    "last_week": (-7, 0),
}
DAY_OFFSET_PATTERN = "today([+-][0-9]{1,4})"
PERIOD_PATTERN = "(?!0000)([0-9]{4})(?:-([0-9]{2})(?:-([0-9]{2}))?)?"
_TIME_PERIOD_PATTERN = (
    "([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2})(?::([0-9]{2})(?::([0-9]{2}))?)?"
)


class DayRange(NamedTuple):
    """An inclusive date range. It is empty if ``first`` is after ``last``."""

    first: date
    last: date


class TimeRange(NamedTuple):
    """An inclusive timestamp range."""

    first: datetime
    last: datetime

    @classmethod
    def of_days(cls, day_range: DayRange) -> "TimeRange":
        return cls(
            datetime.combine(day_range.first, time.min),
            datetime.combine(day_range.last, time.max),
        )


def parse_period(text: str) -> DayRange:
    """Parse ``yyyy``, ``yyyy-MM`` or ``yyyy-MM-dd`` into the date range it covers."""
    match = re.fullmatch(PERIOD_PATTERN, text)
    if not match:
        raise ValueError(f"{text!r} is no year, month or day")
    year, month, day = match.groups()
    try:
        first_day = date(int(year), int(month or 1), int(day or 1))
    except ValueError as error:
        raise ValueError(f"{text!r} is no year, month or day: {error}") from None
    if day:
        return DayRange(first_day, first_day)
    if month:
        return DayRange(
            first_day,
            first_day.replace(
                day=calendar.monthrange(first_day.year, first_day.month)[1]
            ),
        )
    return DayRange(first_day, first_day.replace(month=12, day=31))


def parse_range(text: str | None, today: date | None = None) -> DayRange | None:
    """Parse a relative range, a period or ``start,end``. Return ``None`` (unbounded) for empty input."""
    if not text:
        return None
    today = today or date.today()
    if text in NAMED_RANGES:
        return DayRange(
            *(today + timedelta(days=offset) for offset in NAMED_RANGES[text])
        )
    if offset_match := re.fullmatch(DAY_OFFSET_PATTERN, text):
        day = today + timedelta(days=int(offset_match[1]))
        return DayRange(day, day)
    start, comma, end = text.partition(",")
    return DayRange(
        parse_period(start).first, parse_period(end if comma else start).last
    )


def parse_time_range(text: str | None, today: date | None = None) -> TimeRange | None:
    """Like ``parse_range``, but a period may also be an hour, minute or second. The end period is fully included."""
    if not text:
        return None
    start, comma, end = text.partition(",")
    if not comma and not re.fullmatch(_TIME_PERIOD_PATTERN, text):
        return TimeRange.of_days(parse_range(text, today))
    return TimeRange(
        _parse_time_period(start).first,
        _parse_time_period(end if comma else start).last,
    )


def _parse_time_period(text: str) -> TimeRange:
    match = re.fullmatch(_TIME_PERIOD_PATTERN, text)
    if not match:
        return TimeRange.of_days(parse_period(text))
    day, hour, minute, second = match.groups()
    try:
        start_time = time(int(hour), int(minute or 0), int(second or 0))
    except ValueError as error:
        raise ValueError(f"{text!r} is no hour, minute or second: {error}") from None
    end_time = time.max.replace(start_time.hour, int(minute or 59), int(second or 59))
    return TimeRange(
        *(
            datetime.combine(parse_period(day).first, time_of_day)
            for time_of_day in (start_time, end_time)
        )
    )


def day_range_sql(range_expr: str, today_expr: str) -> str:
    """Build SQL that parses a range string into a ``first_day``/``last_day`` struct, or null if empty or invalid."""

    def build_range_struct(first_day: str, last_day: str) -> str:
        return f"named_struct('first_day', {first_day}, 'last_day', {last_day})"

    named_range_cases = " ".join(
        f"WHEN {range_expr} = '{name}' THEN {build_range_struct(f'date_add({today_expr}, {first_offset})', f'date_add({today_expr}, {last_offset})')}"
        for name, (first_offset, last_offset) in NAMED_RANGES.items()
    )
    offset_date = f"date_add({today_expr}, try_cast(regexp_extract({range_expr}, '{DAY_OFFSET_PATTERN}') AS INT))"
    start_period = f"substring_index({range_expr}, ',', 1)"
    end_period = f"substring_index({range_expr}, ',', -1)"
    start_date = f"try_cast({start_period} AS DATE)"
    end_period_start = f"try_cast({end_period} AS DATE)"
    end_date = f"""CASE length({end_period})
        WHEN length('yyyy') THEN last_day(add_months({end_period_start}, 11))
        WHEN length('yyyy-MM') THEN last_day({end_period_start})
        ELSE {end_period_start}
    END"""
    return rf"""CASE
        {named_range_cases}
        WHEN {range_expr} RLIKE r'^{DAY_OFFSET_PATTERN}\z' THEN {build_range_struct(offset_date, offset_date)}
        WHEN {range_expr} RLIKE r'^{PERIOD_PATTERN}(,{PERIOD_PATTERN})?\z' AND {start_date} IS NOT NULL AND {end_period_start} IS NOT NULL
            THEN {build_range_struct(start_date, end_date)}
    END"""
