"""Structured Streaming jobs over arriving source files.

Progress lives in a checkpoint folder, so a restarted query neither loses
nor re-counts input.  Sinks are written from ``foreachBatch`` to keyed tables,
where a batch that is replayed after a failure changes nothing.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlens.operators.rows import best_per_key
from rxlens.sources.schemas import BILL_HEADER, SHOP_ORDERS


def _stream(spark: SparkSession, source_dir: str, name: str, schema, max_files: int = 1000) -> DataFrame:
    """Stream the Parquet files of one table: the file ``<name>.parquet``, or
    the part files in a folder of that name or of ``<name>``."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
    path = os.path.join(source_dir, f"{name}.parquet")
    try:
        files = spark.read.schema(schema).parquet(path).inputFiles()
    except AnalysisException:
        return reader.parquet(os.path.join(source_dir, name))
    if any(os.path.basename(f) != f"{name}.parquet" for f in files):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir)


def daily_fill_totals(bills: DataFrame) -> DataFrame:
    """Fill count and net amount per dispense date and drug; rows without a
    dispense date are left out, rows lacking pay or tax count but add
    nothing to the amount."""
    net = F.col("patient_pay") - F.col("sales_tax_amount")
    return bills.filter(F.col("dispense_date").isNotNull()).groupBy("dispense_date", "drug_id").agg(
        F.count(F.lit(1)).alias("nbr_bills"), F.sum(net).cast("decimal(38,4)").alias("net_amount"))


def run_fill_stream_daily_totals(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Stream bills into daily totals per drug.

    The aggregation keeps every (date, drug) group in state with no
    watermark, so a row arriving long after its date is still counted.  Each
    micro-batch replaces the totals table with the updated full result.
    """
    totals = KeyedTable(spark, os.path.join(out_dir, "daily_fill_totals"), ["dispense_date", "drug_id"])
    ckpt = os.path.join(out_dir, "_checkpoints", "daily_fill_totals")

    def sink(batch: DataFrame, batch_id: int) -> None:
        totals.replace(batch)

    q = (daily_fill_totals(_stream(spark, source_dir, "bill_header", BILL_HEADER))
         .writeStream.outputMode("complete").option("checkpointLocation", ckpt)
         .foreachBatch(sink).trigger(availableNow=True).start())
    q.awaitTermination()
    return totals.read()


class KeyedTable:
    """A stored table with one row per key: the one with the greatest ``version``.

    Each merge stores only the rows it brings, in a folder of their own, and
    then enters that folder in the table's list.  A write that did not finish
    is not in the list and is never read.  Readers pick the latest version of
    each key; after ``fold`` merges the rows are folded into one folder.
    Merging a batch twice changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], version: str | None = None, fold: int = 16):
        self.spark, self.root, self.keys, self.version, self.fold = spark, root, keys, version, fold

    def _latest(self, rows: DataFrame) -> DataFrame:
        return best_per_key(rows, self.keys, [F.col(self.version).desc_nulls_last()]) if self.version else rows

    def _entries(self) -> list:
        """The list's entries since the last one that holds the whole table."""
        try:
            entries = self.spark.read.schema("n long, folder string, whole boolean").parquet(os.path.join(self.root, "list")).orderBy("n").collect()
        except AnalysisException:
            return []
        return entries[max((i for i, e in enumerate(entries) if e["whole"]), default=0):]

    def _add(self, rows: DataFrame, entries: list, whole: bool) -> None:
        folder = uuid.uuid4().hex
        rows.write.parquet(os.path.join(self.root, "rows", folder))
        entry = (entries[-1]["n"] + 1 if entries else 0, folder, whole)
        self.spark.createDataFrame([entry], "n long, folder string, whole boolean").coalesce(1).write.mode("append").parquet(os.path.join(self.root, "list"))

    def read(self) -> DataFrame | None:
        """The table, or None before its first rows."""
        entries = self._entries()
        if not entries:
            return None
        rows = self.spark.read.parquet(*[os.path.join(self.root, "rows", e["folder"]) for e in entries])
        return self._latest(rows) if len(entries) > 1 else rows

    def merge(self, batch: DataFrame) -> None:
        entries = self._entries()
        whole = len(entries) >= self.fold
        self._add(self._latest(self.read().unionByName(batch) if whole else batch), entries, whole)

    def replace(self, rows: DataFrame) -> None:
        self._add(rows, self._entries(), True)


def run_shop_orders_current(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Merge arriving order versions into the current-orders table by order id."""
    table = KeyedTable(spark, os.path.join(out_dir, "shop_orders_current"), ["order_id"], "_sdc_batched_at")
    ckpt = os.path.join(out_dir, "_checkpoints", "shop_orders_current")

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch)

    q = (_stream(spark, source_dir, "shop_orders", SHOP_ORDERS).writeStream
         .option("checkpointLocation", ckpt).foreachBatch(sink).trigger(availableNow=True).start())
    q.awaitTermination()
    return table.read()


def run_order_status_stream(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Keep each order's latest version as state and publish how many orders
    currently sit in each status after every batch."""
    table = KeyedTable(spark, os.path.join(out_dir, "order_state"), ["order_id"], "_sdc_batched_at")
    counts = KeyedTable(spark, os.path.join(out_dir, "order_status_counts"), ["status"])
    ckpt = os.path.join(out_dir, "_checkpoints", "order_status")

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch.select("order_id", "status", "_sdc_batched_at"))
        counts.replace(table.read().groupBy("status").agg(F.count(F.lit(1)).alias("nbr_orders")))

    q = (_stream(spark, source_dir, "shop_orders", SHOP_ORDERS).writeStream
         .option("checkpointLocation", ckpt).foreachBatch(sink).trigger(availableNow=True).start())
    q.awaitTermination()
    return counts.read()
