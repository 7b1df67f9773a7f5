"""Renewal lineage: follow each prescription's renewal pointer back to the
original prescription, however many hops.

The walk is distributed pointer jumping: every round joins the pointer table
with itself, so each prescription's pointer skips twice as far as before, and
a chain of length L resolves in about log2(L) rounds.  Every round is
checkpointed to the session's checkpoint folder to keep the plan short.
Prescriptions whose walk runs into a cycle never reach a root; the loop
stops as soon as a round resolves nothing new, and those rows get NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def renewal_lineage(prescriptions: DataFrame) -> DataFrame:
    p = prescriptions.select("tran_id", "rx_id", "last_tran_id")
    ids = p.select(F.col("tran_id").alias("_tid"))
    pointed = F.col("last_tran_id").isNotNull() & (F.col("last_tran_id") != 0)
    # A pointer counts only if it names an existing prescription.
    edges = p.filter(pointed).join(ids, F.col("last_tran_id") == F.col("_tid"), "left_semi") \
        .select("tran_id", F.col("last_tran_id").alias("anc"))
    state = p.select("tran_id").join(edges, "tran_id", "left") \
        .withColumn("dep", F.when(F.col("anc").isNull(), 0).otherwise(1)).checkpoint()

    def resolved_count(s: DataFrame) -> tuple[DataFrame, int]:
        t = s.select(F.col("tran_id").alias("_t"), F.col("anc").alias("_t_anc"),
                     F.col("dep").alias("_t_dep"))
        j = s.join(t, F.col("anc") == F.col("_t"), "left")
        done = F.col("anc").isNull() | F.col("_t_anc").isNull()
        nxt = j.select(
            "tran_id",
            F.when(done, F.col("anc")).otherwise(F.col("_t_anc")).alias("anc"),
            F.when(done, F.col("dep")).otherwise(F.col("dep") + F.col("_t_dep")).alias("dep"),
            done.alias("_done"),
        ).checkpoint()
        return nxt, nxt.filter("_done").count()

    # Every round resolves at least one more walk that ends at a root, so a
    # round that resolves nothing new leaves only walks caught in cycles.
    last = -1
    while True:
        state, resolved = resolved_count(state)
        state = state.drop("_done")
        if resolved == last:
            break
        last = resolved
    t = state.select(F.col("tran_id").alias("_t"), F.col("anc").alias("_t_anc"))
    final = state.join(t, F.col("anc") == F.col("_t"), "left")
    ok = F.col("anc").isNull() | F.col("_t_anc").isNull()
    roots = p.select(F.col("tran_id").alias("_r"), F.col("rx_id").alias("root_rxno"))
    out = final.select(
        "tran_id",
        F.when(ok, F.coalesce(F.col("anc"), F.col("tran_id"))).alias("root_tran_id"),
        F.when(ok, F.col("dep")).cast("int").alias("depth"))
    return out.join(roots, F.col("root_tran_id") == F.col("_r"), "left") \
        .select("tran_id", "root_tran_id", "root_rxno", "depth")
