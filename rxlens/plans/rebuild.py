"""Rebuild 22 pharmacy tables from the sources, in dependency order.

The shop tables, the crosswalks, the forecasts, the weekly snapshot and the
reporting tables are not among them; each has a job of its own.

Each table is written in full and read back, so the tables that many others
depend on (the fill fact, the refill state, the vet dimension) are computed
once and later steps start from stored files instead of recomputing them.
The fill fact is partitioned by dispense month for partition pruning.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlens.config import DEFAULT_AS_OF
from rxlens.plans import dims, fills, history, refills, schedule, segments
from rxlens.session import work_dir
from rxlens.sources.io import Sources, publish_table, stored


def full_rebuild(spark: SparkSession, source_dir: str, out_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    src = Sources(spark, source_dir)
    written: list[tuple[str, str]] = []

    def put(name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        path = os.path.join(out_dir, name)
        written.append((name, path))
        return publish_table(df, path, partition_by)

    put("dim_drug", dims.dim_drug(src))
    vets = put("dim_vet", dims.dim_vet(src))
    practices = put("dim_practice", dims.dim_practice(src))
    put("dim_patient", dims.dim_patient(src))
    put("dim_owner", dims.dim_owner(src))
    chains = put("renewal_chains", refills.renewal_chains(src))
    fact = put("fill_fact", fills.fill_fact(src).withColumn(
        "dispense_month", F.date_format("dispense_date", "yyyy-MM")), ["dispense_month"])
    state = put("refill_state", refills.refill_state(src, as_of, fills=fact))
    put("refill_status", refills.refill_status(state))
    put("refill_measures", refills.refill_measures(state))
    events = put("refill_events", history.refill_events(fact, state))
    hist = put("refill_status_history", history.refill_status_history(events, state, as_of))
    put("refill_status_monthly", history.refill_status_monthly(hist, as_of))
    sched = put("refill_schedule", schedule.refill_schedule(fact, state))
    put("refill_plan", schedule.refill_plan(fact, sched))
    put("fact_master_prescription", schedule.fact_master_prescription(fact, state, chains))
    # Five segments read these rows; the join behind them runs once.
    rows = stored(segments.segment_rows(fact, state, vets).select(*segments.ROW_COLUMNS), work_dir(spark, "full_rebuild"), "segment_rows")
    put("segment_drug", segments.segment_drug(rows))
    put("segment_owner", segments.segment_owner(rows))
    put("segment_practice", segments.segment_practice(rows))
    put("segment_vet", segments.segment_vet(rows))
    put("segment_practice_zip", segments.segment_practice_zip(rows, practices))
    put("segment_patient", segments.segment_patient(fact, state, vets, as_of))

    counts = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("table_name"), F.lit(path).alias("path"), "rows")
              for name, path in written]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
