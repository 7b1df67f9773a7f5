"""Row generators: number series, date spines, calendars and recurrences."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlens.functions.dates import date_lit, ts_lit

_UNITS = {"day": "DAY", "week": "WEEK", "month": "MONTH", "quarter": "QUARTER", "year": "YEAR",
          "hour": "HOUR", "minute": "MINUTE", "second": "SECOND"}


def number_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """``generated_number`` from 1 to ``upper_bound``; a bound below 1 is an error."""
    if upper_bound < 1:
        raise ValueError("upper_bound must be at least 1")
    return spark.range(1, upper_bound + 1).select(F.col("id").alias("generated_number"))


def date_spine(spark: SparkSession, datepart: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """``date_<datepart>`` from ``start`` in steps of one unit, ``end`` excluded.

    The steps are generated with ``spark.range`` over the number of periods, so
    a long spine is built in parallel rather than as one array.
    """
    unit = _UNITS[datepart]
    n = _periods(datepart, start, end)
    name = f"date_{datepart}"
    base = ts_lit(start)
    out = spark.range(0, max(n, 0)).select(
        F.timestamp_add(unit, F.col("id").cast("int"), base).alias(name))
    return out.filter(F.col(name) < ts_lit(end))


def _periods(datepart: str, start: dt.datetime, end: dt.datetime) -> int:
    seconds = (end - start).total_seconds()
    per = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 7 * 86400}
    if datepart in per:
        return int(-(-seconds // per[datepart]))
    months = (end.year - start.year) * 12 + end.month - start.month + 1
    return {"month": months, "quarter": months // 3 + 1, "year": end.year - start.year + 1}[datepart]


def calendar(spark: SparkSession, as_of: dt.date, grain: str = "month",
             start: dt.date = dt.date(2019, 1, 1)) -> DataFrame:
    """Column ``date`` from ``start`` up to ``as_of`` inclusive, by day, week or month."""
    step = {"day": "INTERVAL 1 DAY", "week": "INTERVAL 7 DAYS", "month": "INTERVAL 1 MONTH"}[grain]
    return spark.range(1).select(F.explode(F.sequence(date_lit(start), date_lit(as_of), F.expr(step))).alias("date"))


def expand_recurrence(df: DataFrame, start: str, step_days: str, count: str,
                      number_col: str = "k", date_col: str = "occurrence_date") -> DataFrame:
    """One row per occurrence k = 1..count at ``start + k * step_days``; a
    count below 1 gives no rows (``sequence(1, 0)`` would count down)."""
    n = F.col(count)
    steps = F.when(n >= 1, F.sequence(F.lit(1), n.cast("int"))).otherwise(F.array().cast("array<int>"))
    out = df.withColumn(number_col, F.explode(steps))
    return out.withColumn(date_col, F.date_add(F.col(start), F.col(number_col) * F.col(step_days)))


def ordered_limit(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """Global top-n: a distributed top-k, not a full sort."""
    return df.orderBy(*order).limit(n)
