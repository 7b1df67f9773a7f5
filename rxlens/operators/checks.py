"""Generic data-quality checks.

Each check returns a ``Check``: the offending rows as a DataFrame and a
one-row DataFrame holding the number of failures (0 passes).  Failures are
counted with aggregates, so a check never brings rows to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxlens.functions.text import col_
from rxlens.operators.sequence import group_sequence


@dataclass
class Check:
    name: str
    failures: DataFrame  # one row, column ``failures`` (bigint)
    offending: DataFrame | None = None

    def row(self) -> DataFrame:
        return self.failures.select(F.lit(self.name).alias("check_name"),
                                    F.col("failures").cast("bigint").alias("failures"))


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("failures"))


def check_at_least_one(name: str, df: DataFrame, column: str) -> Check:
    """1 when the column holds no non-null value (an empty table fails)."""
    f = df.agg(F.when(F.count(F.col(column)) == 0, 1).otherwise(0).alias("failures"))
    return Check(name, f)


def check_not_constant(name: str, df: DataFrame, column: str) -> Check:
    """1 when the column has exactly one distinct non-null value."""
    f = df.agg(F.when(F.count_distinct(F.col(column)) == 1, 1).otherwise(0).alias("failures"))
    return Check(name, f)


def check_expression_is_true(name: str, df: DataFrame, expression: Column,
                             condition: Column | None = None) -> Check:
    """Rows (within ``condition``) where the expression is false; NULL passes."""
    scope = df if condition is None else df.filter(condition)
    bad = scope.filter(expression == F.lit(False))
    return Check(name, _count(bad), bad)


def check_not_null_where(name: str, df: DataFrame, column: str, where: Column | None = None) -> Check:
    scope = df if where is None else df.filter(where)
    bad = scope.filter(F.col(column).isNull())
    return Check(name, _count(bad), bad)


def check_unique_where(name: str, df: DataFrame, column: str, where: Column | None = None) -> Check:
    """Distinct non-null values occurring more than once (within ``where``)."""
    scope = df if where is None else df.filter(where)
    dup = scope.filter(F.col(column).isNotNull()).groupBy(column).count().filter("count > 1")
    bad = scope.join(dup.select(column), column, "left_semi")
    return Check(name, _count(dup), bad)


def check_unique_combination(name: str, df: DataFrame, columns: list[str]) -> Check:
    """Combinations occurring more than once; NULLs group together."""
    dup = df.groupBy(*columns).count().filter("count > 1")
    cond = None
    for c in columns:
        t = df[c].eqNullSafe(dup[c])
        cond = t if cond is None else cond & t
    bad = df.join(dup, cond, "left_semi")
    return Check(name, _count(dup), bad)


def check_relationships_where(name: str, df: DataFrame, column: str, to: DataFrame, field: str,
                              from_condition: Column | None = None,
                              to_condition: Column | None = None) -> Check:
    """Child rows whose non-null reference has no parent row."""
    child = df if from_condition is None else df.filter(from_condition)
    parent = to if to_condition is None else to.filter(to_condition)
    parent = parent.select(F.col(field).alias("_parent_key"))
    bad = child.filter(F.col(column).isNotNull()).join(
        parent, F.col(column) == F.col("_parent_key"), "left_anti")
    return Check(name, _count(bad), bad)


def check_equal_rowcount(name: str, a: DataFrame, b: DataFrame) -> Check:
    ca = a.agg(F.count(F.lit(1)).alias("a"))
    cb = b.agg(F.count(F.lit(1)).alias("b"))
    return Check(name, ca.crossJoin(cb).select(F.abs(F.col("a") - F.col("b")).alias("failures")))


def check_equality(name: str, a: DataFrame, b: DataFrame, compare_columns: list[str] | None = None) -> Check:
    """Set comparison ignoring duplicates: with x and y the sizes of the two
    differences, failures = x + y + |x - y|."""
    cols = compare_columns or a.columns
    da, db = a.select(*cols), b.select(*cols)
    x = da.subtract(db)
    y = db.subtract(da)
    cx = x.agg(F.count(F.lit(1)).alias("x"))
    cy = y.agg(F.count(F.lit(1)).alias("y"))
    f = cx.crossJoin(cy).select(
        (F.col("x") + F.col("y") + F.abs(F.col("x") - F.col("y"))).alias("failures"))
    return Check(name, f, x.unionByName(y))


def check_cardinality_equality(name: str, a: DataFrame, column: str, b: DataFrame, field: str) -> Check:
    """(value, frequency) pairs found on one side only, counted over both sides."""
    fa = a.groupBy(F.col(column).alias("v")).count()
    fb = b.groupBy(F.col(field).alias("v")).count()
    diff = fa.subtract(fb).unionByName(fb.subtract(fa))
    return Check(name, _count(diff), diff)


def check_recency(name: str, df: DataFrame, field: Column, cutoff: Column) -> Check:
    """1 when no row has ``field`` at or after the cut-off (an empty table fails)."""
    f = df.agg(F.when(F.count_if(field >= cutoff) == 0, 1).otherwise(0).alias("failures"))
    return Check(name, f)


def check_mutually_exclusive_ranges(name: str, df: DataFrame, lower: str, upper: str,
                                    partition_by: list[str] | None = None, gaps: str = "allowed",
                                    order_tiebreak: list[str] | None = None) -> Check:
    """Ranges within each partition must not overlap.

    A row fails when a bound is NULL, when lower >= upper, or when its upper
    bound compares wrongly with the next row's lower bound: ``allowed`` needs
    upper <= next lower, ``not_allowed`` upper = next lower, ``required``
    upper < next lower.

    With ``order_tiebreak``, which must make the order total, a partition that
    holds a large share of the rows is split between tasks.
    """
    if gaps not in ("allowed", "not_allowed", "required"):
        raise ValueError("gaps must be allowed, not_allowed or required")
    order = [F.col(lower)] + [F.col(c) for c in (order_tiebreak or [])]
    if partition_by and order_tiebreak:
        nxt = F.col(f"_next_{lower}")
        ranges = group_sequence(df, partition_by, order, [lower])
    else:
        nxt = F.lead(lower).over(Window.partitionBy(*(partition_by or [])).orderBy(*order))
        ranges = df
    u, lo = F.col(upper), F.col(lower)
    if gaps == "allowed":
        ok_next = u <= F.col("_next_lower")
    elif gaps == "not_allowed":
        ok_next = u == F.col("_next_lower")
    else:
        ok_next = u < F.col("_next_lower")
    ranges = ranges.select(*df.columns, nxt.alias("_next_lower"))
    bad_cond = (lo.isNull() | u.isNull() | (lo >= u)
                | (F.col("_next_lower").isNotNull() & ~F.coalesce(ok_next, F.lit(False))))
    bad = ranges.filter(bad_cond)
    return Check(name, _count(bad), bad)


def write_offending(checks: list[Check], folder: str) -> None:
    """Store the offending rows of each check that has them as the Parquet
    table ``<folder>/<check name>``."""
    for c in checks:
        if c.offending is not None:
            c.offending.write.parquet(f"{folder}/{c.name}")


def checks_table(checks: list[Check]) -> DataFrame:
    """One row per check: ``check_name``, ``failures``."""
    out = checks[0].row()
    for c in checks[1:]:
        out = out.unionByName(c.row())
    return out


__all__ = ["Check", "check_at_least_one", "check_not_constant", "check_expression_is_true",
           "check_not_null_where", "check_unique_where", "check_unique_combination",
           "check_relationships_where", "check_equal_rowcount", "check_equality",
           "check_cardinality_equality", "check_recency", "check_mutually_exclusive_ranges",
           "checks_table", "write_offending", "col_"]
