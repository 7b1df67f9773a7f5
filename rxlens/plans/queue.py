"""The pharmacy's work queue: when each fill reached each stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxlens.config import DEFAULT_OFFICE
from rxlens.functions.dates import date_and_time

#: The stages after check-in, in order, with the column that has their time.
STAGES = {"printed": "printed_date", "fill": "fill_date", "checkout": "checkout_date", "pickup": "pickup_date"}


def fact_queue_header(walkins: DataFrame, office: int = DEFAULT_OFFICE) -> DataFrame:
    """Queue rows of one office with each stage's date and time merged; a stage
    that lacks either has no time."""
    return walkins.where(F.col("office_id") == office).select(
        F.col("tran_id").alias("walkin_tran_id"), "tran_type", "signature_flag", "checkout_tran_id",
        date_and_time("checkin_date", "checkin_time").alias("checkin_date"),
        date_and_time("print_date", "print_time").alias("printed_date"),
        *[date_and_time(f"{s}_date", f"{s}_time").alias(f"{s}_date") for s in ["fill", "checkout", "pickup"]],
        "created_date", "changed_date", "tracking_number", "company_name", "queue_status")


def queue_turnaround(queue: DataFrame) -> DataFrame:
    """Per month of check-in and later stage: fills queued, those that reached
    the stage, those stamped before check-in, and the exact median and 90th
    percentile of the minutes in between.

    Fills are first counted per length of time.  The percentiles are then read
    off the running sums of these counts, so no task holds a month's fills.
    """
    times = F.array(*[F.struct(F.lit(s).alias("stage"), F.col(c).alias("at")) for s, c in STAGES.items()])
    rows = queue.where("checkin_date is not null").select("checkin_date", F.inline(times))
    seconds = F.unix_seconds(F.col("at").cast("timestamp")) - F.unix_seconds(F.col("checkin_date").cast("timestamp"))
    counts = rows.select(F.trunc("checkin_date", "month").alias("month"), "stage", seconds.alias("seconds")) \
        .groupBy("month", "stage", "seconds").agg(F.count("*").alias("n"))
    forward = F.when(F.col("seconds") >= 0, F.col("n"))
    group = Window.partitionBy("month", "stage")
    counts = counts.withColumn("total", F.sum(forward).over(group)).withColumn("so_far", F.sum(forward).over(group.orderBy("seconds")))
    value = lambda percent: F.min(F.when((F.col("seconds") >= 0) & (100 * F.col("so_far") >= percent * F.col("total")), F.col("seconds"))) / 60
    some = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    return counts.groupBy("month", "stage").agg(
        F.sum("n").alias("queued"), some(F.col("seconds").isNotNull()).alias("reached"), some(F.col("seconds") < 0).alias("backwards"),
        value(50).alias("median_minutes"), value(90).alias("p90_minutes"))
