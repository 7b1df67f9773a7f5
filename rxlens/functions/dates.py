"""Date and time column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxlens.functions.text import col_


def ts_lit(value: dt.datetime | dt.date) -> Column:
    """A ``timestamp_ntz`` literal."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def date_lit(value: dt.date | dt.datetime) -> Column:
    if isinstance(value, dt.datetime):
        value = value.date()
    return F.lit(value.isoformat()).cast("date")


def date_and_time(date_col: str | Column, time_col: str | Column) -> Column:
    """Merge a date and an ``HH:mm:ss`` text into a ``timestamp_ntz``; NULL when
    either is NULL or the time does not parse."""
    text = F.concat(F.date_format(col_(date_col), "yyyy-MM-dd"), F.lit(" "), F.trim(col_(time_col)))
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz")


def epoch_text_to_ts(c: str | Column) -> Column:
    """Epoch seconds held as text to a UTC wall-clock ``timestamp_ntz``; text
    that is not an integer gives NULL."""
    secs = F.trim(col_(c)).try_cast("bigint")
    return F.timestamp_seconds(secs).cast("timestamp_ntz")


def ts_to_date(c: str | Column) -> Column:
    return F.to_date(col_(c))


def tier_by_bounds(value: Column, bounds: list[int], overflow: str,
                   null_label: str | None = None) -> Column:
    """Band a number by inclusive upper bounds; labels are the bounds as text."""
    expr = None
    if null_label is not None:
        expr = F.when(value.isNull(), F.lit(null_label))
    for b in bounds:
        cond = value <= F.lit(b)
        expr = F.when(cond, F.lit(str(b))) if expr is None else expr.when(cond, F.lit(str(b)))
    return expr.otherwise(F.lit(overflow))


def days_since_tier(days: Column, date_col: Column) -> Column:
    """Days-since-start tier: '0' without a date, then 15, 30 and every 30 up to
    360, else '360+'."""
    bounds = [15, 30] + list(range(60, 361, 30))
    return F.when(date_col.isNull(), F.lit("0")).otherwise(tier_by_bounds(days, bounds, "360+"))
