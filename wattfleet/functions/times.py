"""SQL expressions for wall-clock times. Meter timestamps have no time zone, so the session time zone is never used."""

import datetime

DAY_SECONDS = 86_400
DAY_EXPR = "CAST(ts AS DATE)"
EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

DAY_FIRST_DATE_PATTERN = r"^(\d\d?)/(\d\d?)/(?!0000)(\d{4})\z"
CLOCK_TIME_PATTERN = r"^([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d\z"


def seconds_between(start_ts: str, end_ts: str) -> str:
    return f"CAST({end_ts} - {start_ts} AS BIGINT)"


def epoch_seconds(ts: str) -> str:
    return seconds_between(EPOCH, ts)


def from_epoch_seconds(seconds: str) -> str:
    return f"({EPOCH} + CAST({seconds} AS INTERVAL SECOND))"


def start_of_day(day: str) -> str:
    """Truncate a date or timestamp to a timestamp at midnight."""
    return f"CAST(CAST({day} AS DATE) AS TIMESTAMP_NTZ)"


def bucket_start(seconds: int) -> str:
    """Return the start of the time bucket containing ``ts``. Buckets align to midnight if their width divides a day."""
    return f"window(ts, '{seconds} seconds').start"


def second_of_day(ts: str) -> str:
    return f"pmod({epoch_seconds(ts)}, {DAY_SECONDS})"


def in_clock_window(ts: str, start: datetime.time, end: datetime.time) -> str:
    """Check that the time of day is in ``[start, end]``. The window wraps past midnight if ``start > end``."""
    start_sec, end_sec = (
        time.hour * 3600 + time.minute * 60 + time.second for time in (start, end)
    )
    bool_op = "AND" if start_sec <= end_sec else "OR"
    # Check the hour first: it is cheaper to compute than the second of day and short-circuits for most rows.
    return (
        f"((hour({ts}) >= {start.hour} {bool_op} hour({ts}) <= {end.hour})"
        f" AND ({second_of_day(ts)} >= {start_sec} {bool_op} {second_of_day(ts)} <= {end_sec}))"
    )


def parse_day_first_date(text: str) -> str:
    """Parse a ``day/month/year`` date with optional zero padding. Invalid dates become null."""
    iso_date = f"regexp_replace({text}, r'{DAY_FIRST_DATE_PATTERN}', '$3-$2-$1')"
    return f"IF({text} RLIKE r'{DAY_FIRST_DATE_PATTERN}', try_cast({iso_date} AS DATE), NULL)"


def parse_day_first_timestamp(date_text: str, time_text: str) -> str:
    """Parse a day-first date and an ``hour:minute:second`` time into a timestamp, or null if either is invalid."""
    timestamp_text = f"concat({parse_day_first_date(date_text)}, ' ', {time_text})"
    return f"IF({time_text} RLIKE r'{CLOCK_TIME_PATTERN}', try_cast({timestamp_text} AS TIMESTAMP_NTZ), NULL)"


def format_timestamp(ts: str, template: str) -> str:
    """Format a timestamp using ``template``, where ``$1`` to ``$4`` are the year, month, day and ``HH:mm:ss``."""
    return rf"regexp_replace(CAST({ts} AS STRING), r'^(\d+)-(\d+)-(\d+) ([\d:]+).*', '{template}')"
