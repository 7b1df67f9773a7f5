"""Staging all sources with blank text turned into missing values."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxlens.operators.rows import blank_to_null_columns
from rxlens.sources.io import load_source
from rxlens.sources.schemas import SOURCE_SCHEMAS


def stage_table(df: DataFrame, path: str) -> list[tuple[str, int, int, int]]:
    """Write ``df`` with '' in text columns as null, and return (column, rows,
    nulls, blanks) as they were before.  The counts are taken while the table is
    written, so it is read once."""
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    seen = Observation()
    counts = [F.count("*").alias("rows")]
    for i, c in enumerate(df.columns):
        counts.append(F.count_if(F.col(c).isNull()).alias(f"nulls_{i}"))
        if c in text:
            counts.append(F.count_if(F.col(c) == "").alias(f"blanks_{i}"))
    blank_to_null_columns(df.observe(seen, *counts)).write.mode("overwrite").parquet(path)
    got = seen.get
    return [(c, got["rows"], got[f"nulls_{i}"], got.get(f"blanks_{i}", 0)) for i, c in enumerate(df.columns)]


def stage_sources(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Stage every source table under ``out_dir`` and report, per table and
    column, its rows, missing values and blank texts.  Only '' counts as blank,
    and only outside lists and structs."""
    report = [(name, *row) for name in SOURCE_SCHEMAS
              for row in stage_table(load_source(spark, source_dir, name), os.path.join(out_dir, name))]
    return spark.createDataFrame(report, "table_name string, column_name string, rows long, nulls long, blanks long")
