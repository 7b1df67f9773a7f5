"""Choosing the labelled rows a model learns from."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def held_out(key: str):
    """True for the fifth of all keys that no model may learn from."""
    return F.crc32(F.col(key).cast("string")) % 5 == 0


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """At most ``rows`` labelled texts as (key, text, label), chosen by a hash
    of the key, so the choice is the same in every run.

    Rows without a key, a text or a label are left out; of several labels for
    one key the largest counts.  Only the chosen keys (at most ``rows``) are
    broadcast to the scan of ``docs``.
    """
    chosen = (
        labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
        .where("key is not null and label is not null")
        .groupBy("key").agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("key"), "key").limit(rows)
    )
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where("text is not null")
    return texts.join(F.broadcast(chosen), "key")


def feature_rows(column: pa.ChunkedArray, order: np.ndarray) -> np.ndarray:
    """Rows of half-precision numbers, collected as binary, as one matrix in
    the given order; no second copy of them is made."""
    width = len(column[0].as_buffer()) // 2 if len(order) else 0
    out = np.empty((len(order), width), np.float32)
    for row, i in zip(out, order.tolist()):
        row[:] = np.frombuffer(column[i].as_buffer(), np.float16)
    return out
