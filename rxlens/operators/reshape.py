"""Reshaping and profiling operators: pivot, unpivot, top values, histogram,
union of differing schemas."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def pivot(df: DataFrame, keys: list[str], column: str, values: list, agg: str = "sum",
          cmp: str = "=", prefix: str = "", suffix: str = "", then_value=1, else_value=0,
          quote_identifiers: bool = False, alias_fn=None) -> DataFrame:
    """One conditional aggregate per listed value.

    Unlike ``groupBy().pivot()``, the else value takes part in the aggregate
    (so a missing value counts 0 rather than NULL), and comparisons other than
    equality are allowed.
    """
    ops = {"=": lambda c, v: c == v, "!=": lambda c, v: c != v, "<": lambda c, v: c < v,
           ">": lambda c, v: c > v, "<=": lambda c, v: c <= v, ">=": lambda c, v: c >= v}
    fn = getattr(F, agg)
    cols = []
    for v in values:
        name = alias_fn(v) if alias_fn else f"{prefix}{v}{suffix}"
        cond = ops[cmp](F.col(column), F.lit(v))
        cols.append(fn(F.when(cond, F.lit(then_value)).otherwise(F.lit(else_value))).alias(name))
    return df.groupBy(*keys).agg(*cols)


def unpivot(df: DataFrame, cast_to: str = "string", exclude: list[str] | None = None,
            remove: list[str] | None = None, field_name: str = "field_name",
            value_name: str = "value") -> DataFrame:
    """Wide to long: ``exclude`` columns stay as identifiers, ``remove``
    columns are dropped (both compared case-insensitively); NULL values stay
    as rows.  Planned as one ``Expand`` over a single scan."""
    excl = {c.lower() for c in (exclude or [])}
    rem = {c.lower() for c in (remove or [])}
    ids = [c for c in df.columns if c.lower() in excl]
    vals = [c for c in df.columns if c.lower() not in excl and c.lower() not in rem]
    casted = df.select(*ids, *[F.col(c).cast(cast_to).alias(c) for c in vals])
    return casted.unpivot(ids, vals, field_name, value_name)


def top_values(df: DataFrame, column: str, max_records: int | None = None) -> DataFrame:
    """Distinct values of a column by falling frequency, NULL included, with
    their rank.

    With ``max_records`` the grouped counts go through a distributed top-k
    (``orderBy().limit()``), so only k rows ever meet in one task.
    """
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("nbr_rows"))
    order = [F.col("nbr_rows").desc(), F.col("value").asc_nulls_last()]
    if max_records is not None:
        counts = counts.orderBy(*order).limit(max_records)
        ranked = counts.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    else:
        ranked = global_rank(counts, order, "rank")
    return ranked.select(F.col("value").cast("string").alias("value"), "nbr_rows", "rank")


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Number rows 1..n in ``order`` without gathering them into one task.

    The rows are range-partitioned by a global sort; each partition numbers
    its rows, and a partition's offset is the number of rows in the partitions
    before it (a per-partition count, one row per partition).
    """
    part_bits = 1 << 33  # monotonically_increasing_id puts the partition id above bit 33
    # Checkpointed so that both uses below see the same partitioning of the sorted rows.
    ordered = df.orderBy(*order).withColumn("_pid", F.spark_partition_id()) \
        .withColumn("_local", F.monotonically_increasing_id() - F.col("_pid").cast("long") * part_bits) \
        .checkpoint()
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset", F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
    out = ordered.join(F.broadcast(offsets.select("_pid", F.coalesce("_offset", F.lit(0)).alias("_offset"))),
                       "_pid")
    return out.withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("int")).drop(
        "_pid", "_local", "_offset")


def histogram(df: DataFrame, column: str, lo: float, hi: float, n: int) -> DataFrame:
    """Equal-width buckets 1..n over [lo, hi), with 0 for values below and
    n + 1 for values at or above the range; empty buckets are listed."""
    v = F.col(column)
    bucket = (F.when(v < lo, F.lit(0)).when(v >= hi, F.lit(n + 1))
              .otherwise(F.lit(1) + F.floor((v - F.lit(lo)) * F.lit(n) / F.lit(hi - lo))))
    counts = df.filter(v.isNotNull()).groupBy(bucket.cast("int").alias("bucket")) \
        .agg(F.count(F.lit(1)).alias("nbr_fills"))
    spark = df.sparkSession
    all_buckets = spark.range(0, n + 2).select(F.col("id").cast("int").alias("b"))
    width = (hi - lo) / n
    inner = (F.col("b") >= 1) & (F.col("b") <= n)
    lower = F.lit(float(lo)) + (F.col("b") - 1).cast("double") * F.lit(float(width))
    return all_buckets.join(counts, F.col("b") == F.col("bucket"), "left").select(
        F.col("b").alias("bucket"),
        F.when(inner, lower).alias("lower_bound"),
        F.when(inner, lower + F.lit(float(width))).alias("upper_bound"),
        F.coalesce(F.col("nbr_fills"), F.lit(0)).cast("bigint").alias("nbr_fills"),
    )


def like_to_regex(pattern: str) -> str:
    """A SQL ``LIKE`` pattern (``%`` any text, ``_`` one character) as an
    anchored, case-insensitive regular expression."""
    out = []
    for ch in pattern:
        out.append(".*" if ch == "%" else "." if ch == "_" else re.escape(ch))
    return "(?is)^" + "".join(out) + "$"


def union_relations(dfs: list[tuple[str, DataFrame]], source_column_name: str = "_source_relation",
                    include: list[str] | None = None, exclude: list[str] | None = None,
                    column_override: dict[str, T.DataType] | None = None) -> DataFrame:
    """Union tables with differing schemas.

    Columns are matched by case-insensitive name in order of first
    appearance; each takes the first type seen (or the override), other tables
    are cast to it, and missing columns are NULL.  A source column naming each
    row's table comes first.
    """
    if include and exclude:
        raise ValueError("give include or exclude, not both")
    order: list[str] = []
    types: dict[str, T.DataType] = {}
    for _, df in dfs:
        for f in df.schema.fields:
            key = f.name.lower()
            if key not in types:
                order.append(f.name)
                types[key] = f.dataType
    if include:
        wanted = {c.lower() for c in include}
        order = [c for c in order if c.lower() in wanted]
    if exclude:
        unwanted = {c.lower() for c in exclude}
        order = [c for c in order if c.lower() not in unwanted]
    override = {k.lower(): v for k, v in (column_override or {}).items()}
    parts = []
    for name, df in dfs:
        present = {c.lower(): c for c in df.columns}
        cols: list[Column] = [F.lit(name).alias(source_column_name)]
        for c in order:
            typ = override.get(c.lower(), types[c.lower()])
            src = present.get(c.lower())
            cols.append((F.col(src) if src else F.lit(None)).cast(typ).alias(c))
        parts.append(df.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
