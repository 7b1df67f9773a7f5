"""Position, size, first value and neighbours within ordered groups, without
putting a whole group into one task.

A window partitioned by the group key sends every row of a group to one
task, so one hot key (a pet and drug holding a large share of the rows)
becomes one long sort.  Here the rows are range-partitioned by a global sort
on (keys, order) instead, which splits a hot group across many partitions of
roughly equal size.  Each partition computes positions and neighbours
locally; only the first and last group of a partition can continue into the
neighbouring partitions, so one summary row per partition (its head and tail
rows) is enough to stitch positions, group sizes, first values and
neighbours across partition boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def group_sequence(df: DataFrame, keys: list[str], order: list[Column], carry: list[str]) -> DataFrame:
    """Add ``_seq`` (1-based position in the group), ``_group_size``, and for
    each carried column ``c``: ``_first_c``, ``_prev_c`` and ``_next_c``.

    ``order`` must order the rows of a group totally (end it with a unique
    column); keys compare NULL-equal, as in a window partition.
    """
    sort = [F.col(k).asc_nulls_first() for k in keys] + order
    # Checkpointed so that the positions below and the partition summary see
    # one and the same partitioning of the sorted rows.
    ranked = (df.orderBy(*sort)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id())
              .checkpoint())
    w = Window.partitionBy("_pid", *keys).orderBy("_pos")
    whole = Window.partitionBy("_pid", *keys)
    local = ranked.select(
        "*",
        F.row_number().over(w).alias("_lrn"),
        F.count(F.lit(1)).over(whole).alias("_lcnt"),
        *[F.first(c).over(w).alias(f"_lfirst_{c}") for c in carry],
        *[F.lag(c).over(w).alias(f"_lprev_{c}") for c in carry],
        *[F.lead(c).over(w).alias(f"_lnext_{c}") for c in carry],
    )
    edge_fields = keys + carry + ["_lcnt"] + [f"_lfirst_{c}" for c in carry]
    edges = local.groupBy("_pid").agg(
        F.min_by(F.struct(*edge_fields), "_pos").alias("head"),
        F.max_by(F.struct(*edge_fields), "_pos").alias("tail"),
    ).collect()
    fixes = _boundary_fixes(edges, keys, carry)

    key_types = {f.name: f.dataType for f in df.schema.fields}
    fix_schema = T.StructType(
        [T.StructField("_fpid", T.IntegerType())]
        + [T.StructField(f"_fk_{k}", key_types[k]) for k in keys]
        + [T.StructField("_before", T.LongType()), T.StructField("_after", T.LongType())]
        + [T.StructField(f"_fprev_{c}", key_types[c]) for c in carry]
        + [T.StructField(f"_ffirst_{c}", key_types[c]) for c in carry]
        + [T.StructField(f"_fnext_{c}", key_types[c]) for c in carry]
        + [T.StructField("_has_prev", T.BooleanType()), T.StructField("_has_next", T.BooleanType())])
    fix_df = df.sparkSession.createDataFrame(fixes, fix_schema)
    cond = F.col("_pid") == F.col("_fpid")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_fk_{k}"))
    joined = local.join(F.broadcast(fix_df), cond, "left")

    before = F.coalesce(F.col("_before"), F.lit(0))
    after = F.coalesce(F.col("_after"), F.lit(0))
    first_row = (F.col("_lrn") == 1) & F.coalesce(F.col("_has_prev"), F.lit(False))
    last_row = (F.col("_lrn") == F.col("_lcnt")) & F.coalesce(F.col("_has_next"), F.lit(False))
    out = {
        "_seq": (F.col("_lrn") + before).cast("long"),
        "_group_size": (F.col("_lcnt") + before + after).cast("long"),
    }
    for c in carry:
        out[f"_first_{c}"] = F.when(F.col("_before") > 0, F.col(f"_ffirst_{c}")).otherwise(F.col(f"_lfirst_{c}"))
        out[f"_prev_{c}"] = F.when(first_row, F.col(f"_fprev_{c}")).otherwise(F.col(f"_lprev_{c}"))
        out[f"_next_{c}"] = F.when(last_row, F.col(f"_fnext_{c}")).otherwise(F.col(f"_lnext_{c}"))
    helper = ["_pid", "_pos", "_lrn", "_lcnt", "_fpid", "_before", "_after", "_has_prev", "_has_next"]
    helper += [f"_fk_{k}" for k in keys]
    helper += [f"{p}_{c}" for c in carry for p in ("_lfirst", "_lprev", "_lnext", "_fprev", "_ffirst", "_fnext")]
    return joined.withColumns(out).drop(*helper)


def _boundary_fixes(edges, keys: list[str], carry: list[str]) -> list[tuple]:
    """From each partition's head and tail rows, the rows of a group that lie
    in earlier and later partitions, and the neighbour values across the
    boundaries."""
    parts = sorted(edges, key=lambda r: r["_pid"])
    pids = [r["_pid"] for r in parts]

    def key_of(row):
        return tuple(row[k] for k in keys)

    fixes: dict[tuple, dict] = {}
    # Rows of the group at hand in the partitions passed so far, and its first row.
    before, first = 0, None
    for i in range(1, len(parts)):
        last, g = parts[i - 1]["tail"], key_of(parts[i]["head"])
        if key_of(parts[i - 1]["head"]) != key_of(last):
            before = 0
        if before == 0:
            first = tuple(last[f"_lfirst_{c}"] for c in carry)
        before += last["_lcnt"]
        if key_of(last) == g:
            fixes.setdefault((pids[i], g), {}).update(prev=tuple(last[c] for c in carry), before=before, first=first)
        else:
            before = 0
    after = 0
    for i in range(len(parts) - 2, -1, -1):
        following, g = parts[i + 1]["head"], key_of(parts[i]["tail"])
        if key_of(parts[i + 1]["tail"]) != key_of(following):
            after = 0
        after += following["_lcnt"]
        if key_of(following) == g:
            fixes.setdefault((pids[i], g), {}).update(next=tuple(following[c] for c in carry), after=after)
        else:
            after = 0
    rows = []
    none = tuple(None for _ in carry)
    for (pid, g), fix in fixes.items():
        rows.append((pid, *g, fix.get("before", 0), fix.get("after", 0), *fix.get("prev", none),
                     *(fix.get("first") or none), *fix.get("next", none), "prev" in fix, "next" in fix))
    return rows
