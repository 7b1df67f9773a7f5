"""Loading sources: validated raw loads with quarantine, pattern-matched
unions, and resumable period-by-period appends."""

from __future__ import annotations

import datetime as dt
import fnmatch
import os
import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlens.functions.dates import ts_lit
from rxlens.operators.reshape import union_relations
from rxlens.session import work_dir
from rxlens.sources.io import load_source
from rxlens.sources.schemas import SOURCE_PROMISES, SOURCE_SCHEMAS


def validate(df: DataFrame, not_null: tuple[str, ...], unique_first: bool) -> DataFrame:
    """Add ``failed_rule``: the first broken promise of each row, else NULL.

    A repeated first column fails every row holding that value; repeats are
    found with a grouped count, which combines map-side even for a hot key.
    """
    key = df.columns[0]
    rules = [F.when(F.col(c).isNull(), F.lit(f"null:{c}")) for c in not_null]
    if unique_first:
        dups = df.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("_dup_key")).count() \
            .filter("count > 1").select("_dup_key", F.lit(True).alias("_is_dup"))
        df = df.join(dups, F.col(key) == F.col("_dup_key"), "left").drop("_dup_key")
        rules.append(F.when(F.col("_is_dup"), F.lit(f"duplicate:{key}")))
    out = df.withColumn("failed_rule", F.coalesce(*rules) if rules else F.lit(None).cast("string"))
    return out.drop("_is_dup") if unique_first else out


def load_sources(spark: SparkSession, source_dir: str, out_dir: str,
                 tables: list[str] | None = None) -> DataFrame:
    """Read each source with its declared schema, write valid rows to
    ``<out_dir>/raw/<table>`` and failing rows, with the failed rule, to
    ``<out_dir>/quarantine/<table>``; return per-table counts read back from
    what was written."""
    rows = []
    for name in tables or list(SOURCE_PROMISES):
        not_null, unique = SOURCE_PROMISES[name]
        checked = validate(load_source(spark, source_dir, name), not_null, unique)
        raw_path = os.path.join(out_dir, "raw", name)
        bad_path = os.path.join(out_dir, "quarantine", name)
        checked.filter(F.col("failed_rule").isNull()).drop("failed_rule") \
            .write.mode("overwrite").parquet(raw_path)
        checked.filter(F.col("failed_rule").isNotNull()).write.mode("overwrite").parquet(bad_path)
        loaded = spark.read.parquet(raw_path).agg(F.count(F.lit(1)).alias("n"))
        quarantined = spark.read.parquet(bad_path).agg(F.count(F.lit(1)).alias("n"))
        rows.append(loaded.crossJoin(quarantined.withColumnRenamed("n", "q")).select(
            F.lit(name).alias("table_name"), (F.col("n") + F.col("q")).alias("rows_read"),
            F.col("n").alias("rows_loaded"), F.col("q").alias("rows_quarantined")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def matching_tables(spark: SparkSession, source_dir: str, pattern: str) -> list[str]:
    """Names of the Parquet tables in a folder matching a case-insensitive
    ``LIKE`` pattern (``%`` any text, ``_`` one character), in name order."""
    glob = pattern.lower().replace("%", "*").replace("_", "?")
    # Spark lists the files, wherever they are stored; the schema keeps it from opening them.
    files = spark.read.schema("a int").parquet(os.path.join(source_dir, "*.parquet")).inputFiles()
    names = {re.search(r"/([^/]+)\.parquet(?:/|$)", f)[1] for f in files}
    return sorted(n for n in names if fnmatch.fnmatchcase(n.lower(), glob))


def union_matching_tables(spark: SparkSession, source_dir: str, pattern: str = "bill_%",
                          source_column_name: str = "_source_relation") -> DataFrame:
    """Union every table whose name matches ``pattern`` into one table with a
    source column, aligning differing schemas."""
    names = matching_tables(spark, source_dir, pattern)
    dfs = []
    for n in names:
        if n in SOURCE_SCHEMAS:
            dfs.append((n, load_source(spark, source_dir, n)))
        else:
            dfs.append((n, spark.read.parquet(os.path.join(source_dir, f"{n}.parquet"))))
    return union_relations(dfs, source_column_name)


def insert_by_period(source: DataFrame, target_path: str, ts_col: str, start: dt.datetime,
                     stop: dt.datetime, period: dt.timedelta = dt.timedelta(weeks=1),
                     transform=None, log: list | None = None, max_periods: int | None = None) -> int:
    """Append ``source`` to the Parquet table at ``target_path`` one period at
    a time, resuming from the target's latest timestamp.

    Period i holds rows with ``begin + i*p < ts <= begin + (i+1)*p`` and
    ``ts < stop``, where ``begin`` is the target's greatest ``ts_col`` (or
    ``start`` for an empty target).  Each period is one atomic append, so a
    run stopped between periods resumes without loading a row twice.  The source
    is scanned once, and empty periods are skipped.  ``transform`` runs
    after the period filter, so aggregates stay per period.  Returns the
    number of rows appended; ``log`` receives ``(period_start, rows)``.
    """
    spark = source.sparkSession
    begin = start
    if _exists(spark, target_path):
        latest = spark.read.parquet(target_path).agg(F.max(ts_col)).first()[0]
        if latest is not None:
            begin = latest
    if begin >= stop:
        return 0
    step = int(period.total_seconds())
    ts = F.col(ts_col)
    window = source.filter((ts > ts_lit(begin)) & (ts < ts_lit(stop)))
    # Period index of each row: ceil((ts - begin) / p) - 1, computed in whole microseconds.
    micros = (F.unix_micros(ts.cast("timestamp")) - F.lit(_unix_micros(begin)))
    idx = (F.ceil(micros / F.lit(step * 1_000_000)) - 1).cast("long")
    # One scan of the source: the rows wait in a folder for each period.
    staged = os.path.join(work_dir(spark, "periods"), "rows")
    window.withColumn("_period", idx).hint("rebalance", "_period").write.partitionBy("_period").parquet(staged)
    counts = spark.read.parquet(staged).groupBy("_period").count().orderBy("_period").collect() if _exists(spark, staged) else []
    total = 0
    for row in counts[:max_periods]:
        i = row["_period"]
        batch = spark.read.schema(source.schema).parquet(f"{staged}/_period={i}")
        if transform is not None:
            batch = transform(batch)
        batch.write.mode("append").parquet(target_path)
        total += row["count"]
        if log is not None:
            log.append((begin + i * period, row["count"]))
    return total


def _unix_micros(value: dt.datetime) -> int:
    epoch = dt.datetime(1970, 1, 1)
    delta = value - epoch
    return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a readable Parquet table is stored at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def union_catalog_tables(spark: SparkSession, pattern: str, database: str | None = None,
                         exclude: list[str] | None = None,
                         source_column_name: str = "_source_relation") -> DataFrame:
    """Union the catalog tables (in ``database``, default the current one)
    whose names match a case-insensitive ``LIKE`` pattern, in name order,
    aligning differing schemas."""
    glob = pattern.lower().replace("%", "*").replace("_", "?")
    skip = {e.lower() for e in (exclude or [])}
    tables = sorted(t.name for t in spark.catalog.listTables(database)
                    if fnmatch.fnmatchcase(t.name.lower(), glob) and t.name.lower() not in skip)
    prefix = f"{database}." if database else ""
    return union_relations([(t, spark.table(prefix + t)) for t in tables], source_column_name)
