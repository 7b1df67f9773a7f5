"""Hard negatives: for a query vector and one of its positives, the vectors of
another label that score nearly as high.

A negative of a positive with score p must lie between a share of p and p
itself.  These windows overlap, but the upper limits of an anchor's positives
split the scores into disjoint slots.  It is enough to keep the best negatives
of each slot: the best of a window are among those of its own slot and of the
slots below.

Vectors travel in blocks, and each pair of an anchor block and a row block
gives one matrix product and the few best rows of each anchor and slot.  So
neither scores nor vectors of one anchor are ever gathered in one place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxlens.session import work_dir
from rxlens.sources.io import stored

BLOCK_FIELDS = "ids binary, labels binary, vectors binary, limits binary"


def blocks(rows: DataFrame, limits: int = 0) -> DataFrame:
    """Rows (id, label, vector[, limits]) packed into blocks of up to 1000, as
    arrays in binary columns; shorter vectors are filled up with zeros."""

    def pack(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                b = batch.slice(start, 1000)
                order = np.argsort(b["id"].to_numpy(), kind="stable")
                columns = [b["id"].to_numpy()[order], b["label"].to_numpy()[order], _matrix(b["vector"], 0.0)[order],
                           _matrix(b["limits"], -np.inf)[order] if limits else np.empty(0)]
                yield pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in columns], ["ids", "labels", "vectors", "limits"])

    return rows.mapInArrow(pack, BLOCK_FIELDS)


def _matrix(lists: pa.Array, fill: float) -> np.ndarray:
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.full((len(lists), sizes.max(initial=0)), fill)
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def best(groups: np.ndarray, scores: np.ndarray, rows: np.ndarray, most: int) -> np.ndarray:
    """Which entries are among the ``most`` best of their group: higher scores
    first, ties by smaller row."""
    order = np.lexsort((rows, -scores, groups))
    starts = np.flatnonzero(np.r_[True, np.diff(groups[order]) != 0][:len(order)])
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.r_[starts, len(order)]))
    return order[rank < most]


def block_pairs(anchors: DataFrame, rows: DataFrame) -> DataFrame:
    """Every anchor block beside every row block.

    Row blocks are dealt to as many shares as there are shuffle partitions, and
    each share gets all anchor blocks, one at a time.
    """
    shares = int(anchors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = rows.withColumn("share", F.pmod(F.xxhash64("ids"), F.lit(shares)))
    right = anchors.select(*(F.col(c).alias(f"anchor_{c}") for c in anchors.columns), F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"))
    return left.join(right.withColumn("share", F.col("share").cast("long")), "share").drop("share")


def compare(pairs: DataFrame, most: int, percent: int | None = None) -> DataFrame:
    """(anchor, slot, id, score) of the best rows of each pair of blocks.

    Without ``percent``: other rows of the anchor's label, all in slot 0.  With
    it: rows of other labels whose score fits the window of a positive.
    """

    def score(batches):
        for b in batches:
            found = []
            for x in b.to_pylist():
                ids, labels, anchor_ids, anchor_labels = (np.frombuffer(x[c], np.int64) for c in ("ids", "labels", "anchor_ids", "anchor_labels"))
                rows, anchors = np.frombuffer(x["vectors"]).reshape(len(ids), -1), np.frombuffer(x["anchor_vectors"]).reshape(len(anchor_ids), -1)
                width = min(rows.shape[1], anchors.shape[1])
                scores = anchors[:, :width] @ rows[:, :width].T
                same = anchor_labels[:, None] == labels
                if percent is None:
                    fits = same & (anchor_ids[:, None] != ids)
                    if len(ids) > most:
                        masked = np.where(fits, scores, -np.inf)
                        fits &= masked >= np.partition(masked, len(ids) - most, axis=1)[:, len(ids) - most, None]
                    a, r = np.nonzero(fits)
                    slots = np.zeros(len(a), np.int64)
                else:
                    limits = np.frombuffer(x["anchor_limits"]).reshape(len(anchor_ids), -1)
                    least = np.where(limits >= 0, limits, np.inf).min(axis=1)[:, None]
                    a, r = np.nonzero(~same & (scores <= limits[:, :1]) & (100 * scores >= percent * least))
                    slots = (limits[a] >= scores[a, r][:, None]).sum(axis=1) - 1
                take = best(a * (slots.max(initial=0) + 1) + slots, scores[a, r], r, most)
                a, r, slots = a[take], r[take], slots[take]
                found.append((anchor_ids[a], slots, ids[r], scores[a, r].astype(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["anchor", "slot", "id", "score"])

    return pairs.mapInArrow(score, "anchor long, slot long, id long, score long")


def top(rows: DataFrame, most: int, *group: str) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_hard_negatives(rows: DataFrame, anchors: str, positives: int = 5, negatives: int = 5, percent: int = 80,
                        key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``anchors`` is a condition on the columns of ``rows``.  An anchor's
    positives are the ``positives`` rows of its label with the highest inner
    products.  For each of them the best ``negatives`` rows of other labels are
    returned whose score is at least ``percent`` percent of the positive's and
    no higher; ties go to the smaller key.

    Keys and labels are whole numbers, and so are the components of vectors;
    scores are exact below 2^53 / 100.  Rows without a key, a label or a
    vector, and those with a missing or non-finite component, take no part.  Of
    rows that repeat a key only the one with the smallest label and vector
    counts.  A missing component at the end of a shorter vector counts as 0.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    rows = rows.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                       F.col(vector).cast("array<double>").alias("vector"), F.expr(anchors).alias("anchor"))
    rows = rows.where("id is not null and label is not null and vector is not null").where(finite)
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*")
    folder = work_dir(rows.sparkSession, "hard-negatives")
    rows = stored(rows, folder, "rows")
    chosen, packed = rows.where("anchor").drop("anchor"), stored(blocks(rows.drop("anchor")), folder, "blocks")

    near = top(compare(block_pairs(blocks(chosen), packed), positives), positives, "anchor")
    near = stored(near.select("anchor", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"), (F.col("rank") - 1).alias("upper")), folder, "positives")
    limits = near.groupBy(F.col("anchor").alias("id")).agg(F.sort_array(F.collect_list(F.col("positive_score").cast("double")), asc=False).alias("limits"))
    others = top(compare(block_pairs(blocks(chosen.join(limits, "id"), positives), packed), negatives, percent), negatives, "anchor", "slot").drop("rank")
    window = near.join(others, "anchor").where("slot >= upper")
    return (top(window, negatives, "anchor", "positive_id").where(f"100 * score >= {percent} * positive_score")
            .select(F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
