"""Table-wide column transforms: period columns, elapsed units, safe sums and
ratios, portable type casts, array merges and load stamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxlens.functions.dates import ts_lit
from rxlens.functions.text import col_

# Portable type names and the Spark types they map to.
PORTABLE_TYPES = {"string": "string", "timestamp": "timestamp_ntz", "float": "double",
                  "numeric": "decimal(28,6)", "int": "int", "bigint": "bigint", "boolean": "boolean",
                  "date": "date"}


def add_period_columns(df: DataFrame, column: str, datepart: str = "month", offset: int = 0) -> DataFrame:
    """Shifted date, period start and period end of ``column``."""
    c = F.col(column)
    unit = datepart.upper()
    start = F.date_trunc(datepart, c)
    end = F.when(F.lit(datepart == "month"), F.last_day(c).cast("timestamp_ntz")).otherwise(
        F.timestamp_add("DAY", F.lit(-1), F.timestamp_add(unit, F.lit(1), start)))
    return df.withColumns({
        f"{column}_shifted": F.timestamp_add(unit, F.lit(offset), c),
        f"{column}_{datepart}_start": start.cast("timestamp_ntz"),
        f"{column}_{datepart}_end": F.to_date(end),
    })


def elapsed(first: str | Column, second: str | Column, datepart: str) -> Column:
    """Calendar boundaries of ``datepart`` crossed from ``first`` to ``second``
    (negative when ``second`` is earlier); weeks start on Sunday."""
    a, b = col_(first), col_(second)
    years = F.year(b) - F.year(a)
    if datepart == "year":
        return years
    if datepart == "quarter":
        return years * 4 + F.quarter(b) - F.quarter(a)
    if datepart == "month":
        return years * 12 + F.month(b) - F.month(a)
    if datepart == "day":
        return F.datediff(F.to_date(b), F.to_date(a))
    if datepart == "week":
        sunday = F.lit("1970-01-04").cast("date")
        return (F.floor(F.datediff(F.to_date(b), sunday) / 7)
                - F.floor(F.datediff(F.to_date(a), sunday) / 7)).cast("int")
    trunc = {"hour": "hour", "minute": "minute", "second": "second", "millisecond": "millisecond",
             "microsecond": "microsecond"}[datepart]
    ta = F.date_trunc(trunc, a.cast("timestamp"))
    tb = F.date_trunc(trunc, b.cast("timestamp"))
    micros = F.unix_micros(tb) - F.unix_micros(ta)
    per = {"hour": 3_600_000_000, "minute": 60_000_000, "second": 1_000_000, "millisecond": 1_000,
           "microsecond": 1}[datepart]
    return (micros / F.lit(per)).cast("long")


def safe_add(*cols: str | Column) -> Column:
    """Sum treating NULL as 0."""
    out = None
    for c in cols:
        t = F.coalesce(col_(c), F.lit(0))
        out = t if out is None else out + t
    return out


def safe_ratio(numerator: str | Column, denominator: str | Column, scale: int = 4) -> Column:
    """Ratio rounded to ``scale`` places; NULL when the denominator is 0 or NULL."""
    return F.round(F.try_divide(col_(numerator), col_(denominator)), scale)


def conform_types(df: DataFrame, types: dict[str, str], safe: bool = True) -> DataFrame:
    """Cast columns to portable types; ``safe`` gives NULL where a value does
    not convert instead of failing the job."""
    cast = {}
    for name, portable in types.items():
        target = PORTABLE_TYPES.get(portable, portable)
        cast[name] = F.col(name).try_cast(target) if safe else F.col(name).cast(target)
    return df.withColumns(cast)


def merge_array_columns(*cols: str | Column) -> Column:
    """Concatenate arrays (a scalar counts as a one-element array), dropping
    NULL elements; never NULL."""
    parts = []
    for c in cols:
        parts.append(F.coalesce(col_(c), F.array().cast("array<string>")))
    return F.array_compact(F.concat(*parts))


def stamp_load_time(df: DataFrame, as_of: dt.datetime, zone: str | None = None,
                    name: str = "loaded_at") -> DataFrame:
    """Add the run time (a fixed ``as_of``, UTC), shown in ``zone`` when given."""
    stamp = ts_lit(as_of)
    if zone:
        stamp = F.from_utc_timestamp(stamp.cast("timestamp"), zone).cast("timestamp_ntz")
    return df.withColumn(name, stamp)
