"""Timestamp truncation and formatting in UTC, independent of the session time zone."""


def _periods_since_epoch(timestamp: str, period_seconds: int) -> str:
    """Return the number of periods between the Unix epoch and the timestamp, rounded down."""
    return f"floor(unix_seconds({timestamp}) / {period_seconds})"


def utc_day(timestamp: str) -> str:
    return f"date_from_unix_date(cast({_periods_since_epoch(timestamp, 86400)} AS int))"


def utc_week(timestamp: str) -> str:
    """Return the Monday of the timestamp's week."""
    return f"trunc({utc_day(timestamp)}, 'week')"


def utc_month(timestamp: str) -> str:
    """Return the first day of the timestamp's month."""
    return f"trunc({utc_day(timestamp)}, 'month')"


def utc_hour(timestamp: str) -> str:
    """Truncate the timestamp to the hour."""
    return f"timestamp_seconds({_periods_since_epoch(timestamp, 3600)} * 3600)"


def format_utc_timestamp(timestamp: str) -> str:
    """Format the timestamp as ISO 8601, e.g. ``2024-03-05T07:08:09.000123Z``."""
    utc_ntz = f"timestampadd(MICROSECOND, unix_micros({timestamp}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    return f"""date_format({utc_ntz}, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")"""


def format_day_month_year(timestamp: str) -> str:
    """Format the timestamp's date as ``dd/MM/yyyy``, e.g. ``05/03/2024``."""
    return f"array_join(reverse(split(cast({utc_day(timestamp)} AS string), '-')), '/')"
