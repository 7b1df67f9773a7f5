"""Reading sources and seeds, publishing tables and views."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rxlens.sources.schemas import SOURCE_SCHEMAS

#: How much larger the rows of a table may be in memory than in its compressed files.
ROWS_TO_FILES = 10


def load_source(spark: SparkSession, source_dir: str, name: str,
                schema: T.StructType | None = None) -> DataFrame:
    """Read one source table ``<source_dir>/<name>.parquet`` with its declared schema."""
    schema = schema or SOURCE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(os.path.join(source_dir, f"{name}.parquet"))


class Sources:
    """Lazy accessor for the source tables under one folder.

    Each attribute access builds a fresh scan; Spark prunes columns and pushes
    filters into it, so nothing is read that a job does not use.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        from rxlens.session import prepare

        self.spark = prepare(spark)
        # Spark estimates tables by their compressed files and never takes a planned broadcast back:
        # without this, a few columns of a large table are broadcast and fill every executor's memory.
        self.spark.conf.set("spark.sql.sources.fileCompressionFactor", str(ROWS_TO_FILES))
        self.source_dir = source_dir

    def table(self, name: str) -> DataFrame:
        return load_source(self.spark, self.source_dir, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)


def load_seed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Load a CSV lookup with a header row and declared column types.

    Declared string types keep leading zeros (ZIP codes) intact; a byte-order
    mark on the header is tolerated.
    """
    return (
        spark.read.option("header", True)
        .option("encoding", "UTF-8")
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )


def publish_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  fmt: str = "parquet") -> DataFrame:
    """Replace the table stored at ``path`` in full and return a reader over it.

    Reading the written files back cuts the lineage, so later jobs start from
    the stored table rather than recomputing it.
    """
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return df.sparkSession.read.format(fmt).load(path)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Name a result without storing it."""
    df.createOrReplaceTempView(name)
    return df


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under ``folder`` and return a reader over it.

    Used for results that several later steps read: they scan the stored
    columns (with pruning and filter pushdown) instead of re-running the
    joins, and the short lineage survives lost executors.
    """
    path = os.path.join(folder, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
