"""Calendar attributes and timestamp helpers that are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

END_OF_TIME = datetime(9999, 12, 31)


def timestamp_literal(timestamp: datetime | None) -> str:
    """Build a TIMESTAMP_NTZ literal from a naive datetime, or a typed null from None."""
    if timestamp is None:
        return "cast(NULL AS timestamp_ntz)"
    if timestamp.tzinfo is not None:
        raise ValueError(f"warehouse times carry no zone: {timestamp}")
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'"


OPEN_END = timestamp_literal(END_OF_TIME)


def format_timestamp(timestamp: str) -> str:
    """Format as yyyy-MM-dd HH:mm:ss. Reports use strings for validity bounds because year 9999 overflows in pandas."""
    return f"left(string({timestamp}), 19)"


def epoch_seconds(timestamp: str) -> str:
    """Return seconds since the Unix epoch, assuming 86,400-second days and truncating fractional seconds."""
    return f"(unix_date(date({timestamp})) * 86400L + hour({timestamp}) * 3600 + minute({timestamp}) * 60 + second({timestamp}))"


def ceil_to_date(timestamp: str) -> str:
    """Return the date of the first midnight at or after a timestamp."""
    return f"date_add(date({timestamp}), IF(cast(date({timestamp}) AS timestamp_ntz) < {timestamp}, 1, 0))"


def date_key(date: str) -> str:
    """Return the yyyymmdd key that facts use to reference the date dimension."""
    return f"(year({date}) * 10000L + month({date}) * 100 + day({date}))"


def month_key(date: str) -> str:
    """Return the yyyymm key for a date."""
    return f"(year({date}) * 100 + month({date}))"


def date_key_to_month_key(key: str) -> str:
    """Convert a yyyymmdd key to yyyymm, or to 0 if it is not a valid date in the years 1 to 9999."""
    has_valid_month = f"{key} >= 10101 AND {key} <= 99991231 AND {key} % 10000 > 100 AND {key} % 10000 < 1300"
    days_in_month = (
        f"day(last_day(make_date(int({key} div 10000), int({key} div 100 % 100), 1)))"
    )
    return f"IF({has_valid_month}, IF({key} % 100 >= 1 AND {key} % 100 <= {days_in_month}, int({key} div 100), 0), 0)"


def month_index(date: str) -> str:
    """Return a sequential month index for computing differences in calendar months."""
    return f"(year({date}) * 12 + month({date}))"


def weekday_number(date: str) -> str:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return f"(weekday({date}) + 1)"


def week_number(date: str) -> str:
    """Return the Monday-based week (1 to 54), counted from 1 January. Unlike ISO weeks, these never span years."""
    return f"((dayofyear({date}) + weekday(trunc({date}, 'year')) - 1) div 7 + 1)"


def quarter_name(date: str) -> str:
    """Return the quarter label, Q1 to Q4."""
    return f"concat('Q', quarter({date}))"
