"""Row generators, column transforms and lookup dimensions on built rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxlens.functions.transforms import (add_period_columns, conform_types, elapsed, merge_array_columns,
                                         safe_add, safe_ratio, stamp_load_time)
from rxlens.operators.series import date_spine, expand_recurrence, number_series


def test_number_series(spark):
    assert [r[0] for r in number_series(spark, 5).collect()] == [1, 2, 3, 4, 5]
    with pytest.raises(ValueError):
        number_series(spark, 0)


def test_date_spine_excludes_end(spark):
    days = date_spine(spark, "day", dt.datetime(2019, 1, 1), dt.datetime(2020, 1, 1))
    assert days.count() == 365
    months = date_spine(spark, "month", dt.datetime(2019, 1, 31), dt.datetime(2019, 5, 1)).collect()
    assert len(months) == 4


def test_expand_recurrence_skips_empty_counts(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 1), 30, 3), (dt.date(2021, 1, 1), 30, 0)],
                               "start date, step int, n int")
    rows = expand_recurrence(df, "start", "step", "n").select("k", "occurrence_date").collect()
    assert [(r[0], r[1]) for r in rows] == [(1, dt.date(2021, 1, 31)), (2, dt.date(2021, 3, 2)),
                                            (3, dt.date(2021, 4, 1))]


def test_elapsed_units(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 12, 31, 23, 59, 59), dt.datetime(2021, 1, 1, 0, 0, 1))],
                               "a timestamp_ntz, b timestamp_ntz")
    r = df.select(*[elapsed("a", "b", u).alias(u) for u in
                    ["year", "quarter", "month", "week", "day", "hour", "minute", "second"]]).first()
    assert (r["year"], r["quarter"], r["month"], r["day"], r["hour"], r["minute"], r["second"]) == \
        (1, 1, 1, 1, 1, 1, 2)


def test_safe_measures_and_types(spark):
    df = spark.createDataFrame([(None, 2, "7", "x"), (1, 0, "2.5", "3")], "a int, b int, c string, d string")
    r = df.select(safe_add("a", "b").alias("s"), safe_ratio("a", "b").alias("q")).collect()
    assert [x["s"] for x in r] == [2, 1] and [x["q"] for x in r] == [None, None]
    typed = conform_types(df, {"c": "numeric", "d": "int"}).collect()
    assert typed[0]["d"] is None and typed[1]["d"] == 3 and float(typed[1]["c"]) == 2.5


def test_period_columns_and_arrays(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 2, 14, 10, 0), ["a", None], None)],
                               "t timestamp_ntz, x array<string>, y array<string>")
    r = add_period_columns(df, "t", "month", 1).first()
    assert r["t_shifted"] == dt.datetime(2021, 3, 14, 10, 0)
    assert r["t_month_end"] == dt.date(2021, 2, 28)
    assert df.select(merge_array_columns("x", "y").alias("m")).first()["m"] == ["a"]
    stamped = stamp_load_time(df, dt.datetime(2024, 1, 1), "America/New_York").first()["loaded_at"]
    assert stamped == dt.datetime(2023, 12, 31, 19, 0)
