"""UTC calendar parts of timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_day(ts: Column) -> Column:
    """The UTC date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(utc_day(ts), "month")


def utc_hour(ts: Column) -> Column:
    """The instant truncated to its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))
