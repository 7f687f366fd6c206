"""Calendar parts of instants taken in UTC whatever the session time zone is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(c) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(c) -> Column:
    """UTC hour of day, 0 to 23."""
    return F.pmod(F.floor(F.unix_micros(_col(c)) / F.lit(_MICROS_PER_HOUR)), F.lit(24)).cast("int")


def utc_year(c) -> Column:
    return F.year(utc_date(c))


def month_start(c) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(c), "month")


def iso_weekday(c) -> Column:
    """ISO weekday of the UTC date: 1 Monday to 7 Sunday."""
    return (F.weekday(utc_date(c)) + F.lit(1)).cast("int")
