"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import col_of


def utc_hour(c) -> Column:
    """Hour of day (0-23) of a timestamp, in UTC."""
    return (F.pmod(F.unix_seconds(col_of(c)), F.lit(86400)) / 3600).cast("int")


# Epoch seconds of 0001-01-01 and 10000-01-01: the range Spark dates and timestamps hold.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300800


def in_time_range(seconds) -> Column:
    """Whether epoch seconds fall in the range of Spark dates and timestamps."""
    s = col_of(seconds)
    return (s >= MIN_EPOCH_SECONDS) & (s < MAX_EPOCH_SECONDS)


def epoch_day_label(seconds, fmt: str = "MMdd") -> Column:
    """Calendar day of epoch seconds in UTC, formatted (``MMdd`` merges years); null
    outside the range of dates."""
    s = col_of(seconds)
    days = F.floor(s / 86400).cast("int")
    return F.when(in_time_range(s), F.date_format(F.date_from_unix_date(days), fmt))


def epoch_hour_start(seconds) -> Column:
    """Start of the UTC hour holding epoch seconds; null outside the range of timestamps."""
    s = col_of(seconds)
    return F.when(in_time_range(s), F.timestamp_seconds(F.floor(s / 3600) * 3600))


def utc_date(c) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_of(c)) / 86400).cast("int"))


def utc_hour_start(c) -> Column:
    """Start of the UTC clock hour holding a timestamp."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(col_of(c)) / 3600) * 3600)
