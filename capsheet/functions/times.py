"""Time buckets in UTC, whatever the session time zone.

Built on microseconds since the epoch, so a day, hour or minute is the same
instant-aligned span on every machine. Functions ending in ``_sql`` return Spark
SQL expression text.
"""

from __future__ import annotations

MICROS = {"minute": 60_000_000, "ten_minutes": 600_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}


def utc_date_sql(ts: str) -> str:
    """The UTC calendar date of a timestamp."""
    return f"date_from_unix_date(CAST(floor(unix_micros({ts}) / {MICROS['day']}) AS INT))"


def utc_month_sql(ts: str) -> str:
    """The first day of the UTC month of a timestamp."""
    return f"trunc({utc_date_sql(ts)}, 'MM')"


def floor_time_sql(ts: str, micros: int) -> str:
    """The timestamp truncated to a multiple of ``micros`` since the epoch."""
    return f"timestamp_micros(unix_micros({ts}) - pmod(unix_micros({ts}), {int(micros)}))"
