"""Row-selection operators: best row per key, unions and set operations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def best_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep one row per key: the first by ``order`` (``DISTINCT ON``).

    ``row_number() == 1`` is planned as a ``WindowGroupLimit`` on both sides of
    the shuffle, so even a key holding a large share of the rows is cut to one
    candidate per input partition before it is exchanged.  ``order`` should end
    with a unique column so the pick is deterministic.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def union_all(dfs: list[DataFrame]) -> DataFrame:
    """Bag union by column name; columns missing on one side become typed NULLs."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def union_distinct(dfs: list[DataFrame]) -> DataFrame:
    return union_all(dfs).distinct()


def except_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Set difference (duplicates removed), as SQL ``EXCEPT``."""
    return a.subtract(b)


def intersect_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.intersect(b)


def select_except(df: DataFrame, exclude: list[str]) -> DataFrame:
    """All columns but those named (case-sensitive)."""
    return df.select(*[c for c in df.columns if c not in set(exclude)])


def blank_to_null_columns(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Turn '' into NULL in the given (default: all string) columns."""
    string_cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    cols = string_cols if cols is None else cols
    return df.withColumns({c: F.when(F.col(c) == "", None).otherwise(F.col(c)) for c in cols})
