"""Date and time arithmetic on timezone-naive timestamps.

``date_trunc`` converts through the session time zone and shifts timestamps that fall in a daylight
saving gap, so bucket indices are computed from the date and hour instead.
"""

from __future__ import annotations

from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    hour,
    lit,
    lpad,
    timestamp_add,
    to_date,
    unix_date,
)


def epoch_day(timestamp: Column | str) -> Column:
    """Return the number of days since 1970-01-01."""
    return unix_date(to_date(timestamp))


def epoch_week(timestamp: Column | str) -> Column:
    """Return the number of calendar weeks (Monday to Sunday) since the week of 1970-01-01, which was a Thursday."""
    return F.floor((epoch_day(timestamp) + 3) / 7).cast("int")


def week_start_date(week: Column) -> Column:
    """Return the start date of a week index from :func:`epoch_week`."""
    return date_from_unix_date(week * 7 - 3)


class TimeGranularity(Enum):
    """The width of a time bucket. Each value is the bucket's datetime format pattern."""

    HOUR = "yyyy-MM-dd HH"
    DAY = "yyyy-MM-dd"

    def number(self, timestamp: Column | str) -> Column:
        """Return the index of the bucket containing ``timestamp``. Adjacent buckets differ by one."""
        return (
            epoch_day(timestamp)
            if self is TimeGranularity.DAY
            else epoch_day(timestamp) * 24 + hour(timestamp)
        )

    def start(self, bucket_index: Column) -> Column:
        """Return the start of a bucket: a date for days, a ``timestamp_ntz`` for hours."""
        if self is TimeGranularity.DAY:
            return date_from_unix_date(bucket_index.cast("int"))
        return timestamp_add(
            "HOUR", bucket_index, expr("timestamp_ntz'1970-01-01 00:00:00'")
        )

    def floor(self, timestamp: Column | str) -> Column:
        """Truncate ``timestamp`` to the start of its bucket."""
        return self.start(self.number(timestamp))

    def key(self, timestamp: Column | str) -> Column:
        """Return the bucket containing ``timestamp`` as a string key that sorts chronologically."""
        day = to_date(timestamp).cast("string")
        return (
            day
            if self is TimeGranularity.DAY
            else concat(day, lit(" "), lpad(hour(timestamp), 2, "0"))
        )
