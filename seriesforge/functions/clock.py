"""Timestamp arithmetic on ``timestamp_ntz`` values, which are UTC unless described as local."""

from datetime import datetime

from seriesforge.functions.projection import string_array_literal

UTC_OFFSET_HOURS = 5
MICROS_PER_HOUR = 3_600_000_000
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_CSV_TIME_PATTERN = r"^\d{4}-\d\d-\d\d \d\d:\d\d(:\d\d)?\z"
_EXACT_TIME_PATTERN = r"^\d{4}-\d\d-\d\d \d\d:\d\d(:\d\d(\.\d{1,6})?)?\z"
_ISO_MINUTE_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d\z"


def timestamp_literal(dt: datetime) -> str:
    """Format a Python datetime as a ``TIMESTAMP_NTZ`` literal."""
    return f"TIMESTAMP_NTZ'{dt.isoformat(sep=' ')}'"


def in_period(ts: str, start: datetime | None, end: datetime | None) -> str:
    """Build the predicate ``start <= ts < end``. A bound of ``None`` is ignored."""
    conditions = [
        f"{ts} {op} {timestamp_literal(bound)}"
        for op, bound in ((">=", start), ("<", end))
        if bound
    ]
    return " AND ".join(conditions) or "true"


def from_epoch(seconds: str) -> str:
    """Convert epoch seconds to a UTC timestamp, or null on overflow."""
    return f"try_add({_EPOCH}, try_multiply(INTERVAL 1 SECOND, {seconds}))"


def epoch_micros(ts: str) -> str:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return f"(({ts} - {_EPOCH}) div INTERVAL '0.000001' SECOND)"


def epoch_seconds(ts: str) -> str:
    """Convert a timestamp to whole seconds since the Unix epoch."""
    return f"CAST({ts} - {_EPOCH} AS BIGINT)"


def add_hours(ts: str, hours: int) -> str:
    """Add a fixed number of hours to a timestamp."""
    return f"({ts} + INTERVAL '{hours}' HOUR)"


def to_local_time(ts: str) -> str:
    """Convert a UTC timestamp to the stations' local time."""
    return add_hours(ts, UTC_OFFSET_HOURS)


def truncate_to_hour(ts: str) -> str:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which uses the session time zone."""
    return f"(CAST(CAST({ts} AS DATE) AS TIMESTAMP_NTZ) + hour({ts}) * INTERVAL 1 HOUR)"


def parse_csv_time(text: str) -> str:
    """Parse ``yyyy-MM-dd HH:mm`` with optional seconds. Invalid input yields null."""
    return _parse_timestamp(text, _CSV_TIME_PATTERN)


def parse_exact_time(text: str) -> str:
    """Parse like ``parse_csv_time``, but allow the fractional seconds in published CSV files."""
    return _parse_timestamp(text, _EXACT_TIME_PATTERN)


def parse_iso_minute(text: str) -> str:
    """Parse ``yyyy-MM-ddTHH:mm``. Invalid input yields null."""
    return _parse_timestamp(text, _ISO_MINUTE_PATTERN)


def calendar_parts(ts: str) -> dict[str, str]:
    """Return expressions for the models' five calendar features. Monday is day 0."""
    return {
        "year": f"bigint(year({ts}))",
        "month": f"bigint(month({ts}))",
        "day": f"bigint(day({ts}))",
        "hour": f"bigint(hour({ts}))",
        "day_of_week": f"bigint(weekday({ts}))",
    }


def day_name(day_of_week: str) -> str:
    """Map a weekday number to its English name."""
    return f"get({string_array_literal(DAY_NAMES)}, int({day_of_week}))"


def _parse_timestamp(text: str, pattern: str) -> str:
    return f"IF({text} RLIKE r'{pattern}', try_cast({text} AS TIMESTAMP_NTZ), NULL)"
