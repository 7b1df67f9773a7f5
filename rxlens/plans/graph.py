"""Connected components of vets linked by a shared phone or street address.

Links are never expanded into member pairs: each shared value is a hub that
all its vets attach to, and labels propagate vet -> hub -> vet as grouped
minimums.  Each round is two aggregations and one join; the loop stops when
no label changes.  Rounds are checkpointed to the session's checkpoint folder
so the plan stays short however many rounds a long chain needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlens.functions.text import blank_to_null


def connected_components(nodes: DataFrame, memberships: DataFrame) -> DataFrame:
    """Smallest node id of each node's component.

    ``nodes`` has column ``node``; ``memberships`` has ``node`` and ``hub``
    (any key shared by the nodes it links).  Returns ``node``, ``component_id``.
    Rounds continue until no label changes; each round lowers at least one
    label, so the loop ends after at most the component diameter in rounds.
    """
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint()
    members = memberships.select("node", "hub").distinct().checkpoint()
    while True:
        hub_min = members.join(labels, "node").groupBy("hub").agg(F.min("label").alias("hub_label"))
        pulled = members.join(hub_min, "hub").groupBy("node").agg(F.min("hub_label").alias("pulled"))
        new = labels.join(pulled, "node", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("pulled"), F.col("label"))).alias("label"),
            (F.col("pulled") < F.col("label")).alias("_changed")).checkpoint()
        changed = new.filter("_changed").count()
        labels = new.drop("_changed")
        if changed == 0:
            break
    return labels.select("node", F.col("label").alias("component_id"))


def practice_components(doctors: DataFrame) -> DataFrame:
    """Vets sharing a phone, or the same address and ZIP, directly or through
    other vets, form one group."""
    phone = blank_to_null(F.concat("phone11", "phone12", "phone13"))
    addr = blank_to_null(F.lower(F.trim(F.col("address"))))
    m1 = doctors.filter(phone.isNotNull()).select(
        F.col("srno").alias("node"), F.concat(F.lit("p:"), phone).alias("hub"))
    m2 = doctors.filter(addr.isNotNull() & F.col("zip").isNotNull()).select(
        F.col("srno").alias("node"),
        F.concat(F.lit("a:"), F.col("zip").cast("string"), F.lit("|"), addr).alias("hub"))
    nodes = doctors.select(F.col("srno").alias("node")).distinct()
    comp = connected_components(nodes, m1.unionByName(m2))
    sizes = comp.groupBy(F.col("component_id").alias("_c")).agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, F.col("component_id") == F.col("_c")).select(
        F.col("node").alias("doctor_id"), "component_id", "component_size")
