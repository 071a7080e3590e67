"""Calendar buckets and instants used by the weigh-in series."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def week_start(ts: Column) -> Column:
    """Monday of the calendar week of a timestamp's date."""
    return F.trunc(F.to_date(ts), "week")


def month_start(ts: Column) -> Column:
    return F.trunc(F.to_date(ts), "month")


def utc_instant(ts_ntz: Column) -> Column:
    """Read a zone-less timestamp as UTC wall-clock time, as an instant."""
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), ts_ntz).cast("timestamp")


def ntz_micros(ts_ntz: Column) -> Column:
    """Microseconds since the epoch of a zone-less timestamp, read as UTC whatever the session's zone."""
    minutes = (day_number(ts_ntz).cast("long") * 24 + F.hour(ts_ntz)) * 60 + F.minute(ts_ntz)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), ts_ntz) * 1_000_000).cast("long")


def day_number(ts: Column) -> Column:
    """Days since 1970-01-01 of a timestamp's date."""
    return F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date"))
