"""Date arithmetic on wall-clock timestamps, independent of the session time zone."""

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
# Include the UTC offset to disambiguate the hour that repeats when daylight saving time ends.
INSTANT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSxxxxx"


def season_of(timestamp: str) -> str:
    """Return the start year of the season containing the timestamp. Seasons start on 1 July."""
    return f"year(add_months(cast({timestamp} AS DATE), -6))"


def day_number(timestamp: str) -> str:
    return f"unix_date(cast({timestamp} AS DATE))"


def seconds_between(start: str, end: str) -> str:
    """Return the wall-clock difference in whole seconds, ignoring daylight saving time."""
    return f"cast(cast({end} - {start} AS INTERVAL SECOND) AS BIGINT)"


def epoch_micros(timestamp: str) -> str:
    seconds = f"cast(cast({timestamp} - {EPOCH} AS INTERVAL SECOND) AS DECIMAL(20, 6))"
    return f"cast({seconds} * 1000000 AS BIGINT)"


def floor_to_minutes(timestamp: str, minutes: int) -> str:
    """Round a timestamp down to a multiple of ``minutes`` within its hour."""
    since_midnight = f"make_dt_interval(0, hour({timestamp}), minute({timestamp}) - minute({timestamp}) % {minutes})"
    return f"(cast(cast({timestamp} AS DATE) AS TIMESTAMP_NTZ) + {since_midnight})"


def completed_years(birth_date: str, as_of_date: str) -> str:
    """Return the age in whole years. A 29 February birthday falls on 1 March in non-leap years."""
    before_birthday = f"month({as_of_date}) * 100 + day({as_of_date}) < month({birth_date}) * 100 + day({birth_date})"
    return f"(year({as_of_date}) - year({birth_date}) - cast({before_birthday} AS INT))"
