"""Removing passages that other documents already hold.

Every window of 50 consecutive words gets a Rabin-Karp hash, and Spark finds
the smallest document key of each hash.  A window that also starts in a
document with a smaller key is a repeat; overlapping repeats form the longest
stretches of words to remove.  Windows are judged on the texts as given, not
on what is left of them.

A passage that very many documents share must not meet in one task row by
row.  Each task therefore compares the windows of a whole block of documents
first.  Only the smallest key of a hash goes on to the comparison with other
blocks; the others of the block are repeats already.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxlens.llm.grams import mix, rolling, word_hashes
from rxlens.session import work_dir
from rxlens.sources.io import stored

#: Windows that a task compares before it sends any on.
BLOCK = 1 << 20


def first_windows(docs: DataFrame, words: int, slices: int) -> DataFrame:
    """The windows of (key, text) rows as (slice, repeats, hashes, keys).

    Hashes travel in arrays, one for each block and slice of all possible
    hashes, as rows of their own would take twice the room.  Where ``repeats``
    is true, the block has the same windows under smaller keys; these rows only
    pass through, and their slices follow from the keys, to deal them out evenly.
    """
    longs = pa.list_(pa.int64())

    def rows(spread: np.ndarray, found: np.ndarray, keys: np.ndarray, repeats: bool) -> pa.RecordBatch:
        part = ((spread >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)).astype(np.min_scalar_type(slices))
        order = np.argsort(part, kind="stable")
        part, found, keys = part[order], found[order].view(np.int64), keys[order]
        starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]][:len(part)])
        offsets = pa.array(np.r_[starts, len(part)], pa.int32())
        return pa.RecordBatch.from_arrays(
            [pa.array(part[starts].astype(np.int32)), pa.array(np.full(len(starts), repeats)),
             pa.ListArray.from_arrays(offsets, pa.array(found), type=longs), pa.ListArray.from_arrays(offsets, pa.array(keys), type=longs)],
            ["slice", "repeats", "hashes", "keys"])

    def compare(block: list[tuple[int, np.ndarray]]):
        block.sort(key=lambda x: x[0])
        found = np.concatenate([h for _, h in block])
        keys = np.repeat(np.array([k for k, _ in block], np.int64), [len(h) for _, h in block])
        order = np.argsort(found, kind="stable")
        by_hash = found[order]
        starts = np.flatnonzero(np.r_[True, by_hash[1:] != by_hash[:-1]])
        least = np.repeat(keys[order[starts]], np.diff(np.r_[starts, len(order)]))
        repeats = np.zeros(len(found), bool)
        repeats[order] = keys[order] > least
        first = np.sort(order[starts])
        yield rows(found[first], found[first], keys[first], False)
        yield rows(mix(keys[repeats].view(np.uint64)), found[repeats], keys[repeats], True)

    def windows(batches):
        block, size = [], 0
        for b in batches:
            for key, text in zip(b["key"].to_pylist(), b["text"]):
                found = rolling(word_hashes(text.as_py().encode()), words)
                if len(found):
                    block.append((key, found))
                    size += len(found)
                if size >= BLOCK:
                    yield from compare(block)
                    block, size = [], 0
        if block:
            yield from compare(block)

    return docs.where("key is not null and text is not null").mapInArrow(
        windows, "slice int, repeats boolean, hashes array<long>, keys array<long>")


def repeated_windows(docs: DataFrame, words: int) -> DataFrame:
    """(doc, hash) of every window that a document with a smaller key has too."""
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = first_windows(docs, words, partitions).repartitionById(partitions, "slice")
    rows = rows.select("slice", "repeats", F.inline(F.arrays_zip(F.col("hashes").alias("hash"), F.col("keys").alias("doc"))))
    # With the slice named, Spark knows that equal hashes are together already.
    least = F.min("doc").over(Window.partitionBy("hash", "slice", "repeats"))
    return rows.withColumn("least", least).where("repeats or least < doc").select("doc", "hash")


def remove_repeated_passages(docs: DataFrame, words: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_words, removed, text) for every row of ``docs``.

    ``removed`` lists the stretches (start, end) of removed words, numbered
    from 0, the end not included; ``text`` has the words that stay, joined by
    one space.  Words are separated by U+0020 and U+0009 to U+000D and compared
    as they are.  Keys are whole numbers.  Of equal texts the one with the
    smallest key stays whole; rows that repeat a key are not compared with each
    other.  A missing text has no words.  A row without a key stays as it is,
    and nothing is removed because of it.
    """
    docs = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    repeats = stored(repeated_windows(docs, words), work_dir(docs.sparkSession, "repeated-passages"), "windows")
    repeats = repeats.groupBy(F.col("doc").alias("key")).agg(F.collect_set("hash").alias("hashes"))

    def cut(batches):
        for b in batches:
            sizes, stretches, texts = [], [], []
            for x, hashes in zip(b["text"], b["hashes"]):
                data = (x.as_py() or "").encode()
                kept = data.split()
                sizes.append(len(kept))
                stretches.append([])
                if hashes.is_valid:
                    hit = np.isin(rolling(word_hashes(data), words), hashes.values.to_numpy().view(np.uint64))
                    covered = np.zeros(len(kept) + 2, np.int64)
                    at = np.flatnonzero(hit) + 1
                    covered[at] += 1
                    np.subtract.at(covered, at + words, 1)
                    edges = np.flatnonzero(np.diff(np.cumsum(covered) > 0))
                    stretches[-1] = [{"start": s, "end": e} for s, e in edges.reshape(-1, 2).tolist()]
                    for s, e in edges.reshape(-1, 2)[::-1].tolist():
                        del kept[s:e]
                texts.append(b" ".join(kept).decode())
            yield pa.RecordBatch.from_arrays(
                [b["key"], pa.array(sizes, pa.int64()), pa.array(stretches, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array(texts, pa.string())], ["key", "n_words", "removed", "text"])

    result = docs.join(repeats, "key", "left").mapInArrow(cut, "key long, n_words long, removed array<struct<start: long, end: long>>, text string")
    return result.withColumnRenamed("key", key)
