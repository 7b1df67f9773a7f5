"""Spark session with the settings the pipelines assume."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def configure(spark: SparkSession) -> SparkSession:
    """Apply run-wide settings to an existing session.

    UTC session time, adaptive execution (partition coalescing and skew-join
    splitting) and a checkpoint folder: the cluster's ``spark.checkpoint.dir``
    when it names one, else a fresh local folder.  A cluster without the
    setting gets an error, as its executors share no local folder.
    """
    conf = spark.conf
    conf.set("spark.sql.session.timeZone", "UTC")
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    if not checkpoint_dir(spark):
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rxlens-ckpt-"))
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """The settings every job relies on, applied to whatever session runs it:
    UTC session time (epoch seconds and time-zone conversions are defined in
    UTC) and a checkpoint folder (the session's own when it names one)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    if not checkpoint_dir(spark):
        configure(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the session, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if value and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(value)
    return value or spark.sparkContext.getCheckpointDir()


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "rxlens") -> SparkSession:
    """A local session for tests and single-machine runs."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run's stored tables, inside the shared checkpoint folder."""
    root = checkpoint_dir(spark) or checkpoint_dir(configure(spark))
    return os.path.join(root, f"{name}-{uuid.uuid4().hex}")
