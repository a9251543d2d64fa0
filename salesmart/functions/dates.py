"""Date rules: strict day-first parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole text, untrimmed: one- or two-digit day and month, four-digit year.
DAY_FIRST_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
# One Spark pattern parses both padded and unpadded day and month.
DAY_FIRST_FORMAT = "d/M/yyyy"


def day_first_date(c: Column) -> Column:
    """``3/7/2022`` and ``03/07/2022`` give 2022-07-03; anything else, impossible days included, gives NULL.

    Date-typed input passes through unchanged.
    """
    t = c.cast("string")
    return F.when(t.rlike(DAY_FIRST_PATTERN), F.try_to_date(t, DAY_FIRST_FORMAT))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))
