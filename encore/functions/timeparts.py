"""Epoch-millisecond conversion and calendar parts, independent of the session time zone.

Event times arrive as epoch milliseconds in text. A play's start time is the UTC wall clock at
whole seconds: 1970-01-01 00:00:00 plus floor(ts / 1000) seconds, held as TIMESTAMP_NTZ so that
no session zone ever shifts it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from encore.functions.jsonrec import INTEGER_TEXT

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_ms_to_timestamp(ts_text: Column, strict: bool = True) -> Column:
    """UTC start time at whole seconds from epoch-millisecond text.

    With ``strict`` a value that is not an integer fails the query; otherwise it gives NULL.
    """
    is_int = ts_text.rlike(INTEGER_TEXT)
    ms = ts_text.try_cast("bigint")
    if strict:
        ms = F.when(ts_text.isNull() | (is_int & ms.isNotNull()), ms).otherwise(
            F.raise_error(F.concat(F.lit("ts is not an integer: "), ts_text)).cast("bigint"))
    else:
        ms = F.when(is_int, ms)
    # floor(ms / 1000) done exactly in integers, also for negative values
    secs = (ms - F.pmod(ms, F.lit(1000))) / F.lit(1000)
    return F.timestamp_add("SECOND", secs.cast("bigint"), F.expr(EPOCH_NTZ))


def ts_as_long(ts_text: Column) -> Column:
    """Epoch milliseconds as a number for ordering; NULL when not an integer."""
    return F.when(ts_text.rlike(INTEGER_TEXT), ts_text.try_cast("bigint"))


def calendar_parts(t: Column) -> list[Column]:
    """hour, day, ISO week, month, calendar year and weekday (0 = Sunday) of a timestamp."""
    return [
        F.hour(t).alias("hour"),
        F.dayofmonth(t).alias("day"),
        F.weekofyear(t).alias("week"),
        F.month(t).alias("month"),
        F.year(t).alias("year"),
        (F.dayofweek(t) - 1).alias("weekday"),
    ]


def utc_date(t: Column) -> Column:
    """Calendar date of a UTC wall-clock timestamp."""
    return F.to_date(t)
