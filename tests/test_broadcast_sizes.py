"""Tables are broadcast by the size of their rows, not of their compressed files."""

import os

from rxlens import shop_jobs
from rxlens.sources.io import Sources
from tests.sources_builder import write_sources


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _with_threshold(spark, size, plan):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", str(size))
    try:
        return plan()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_well_compressed_table_is_not_broadcast(spark, tmp_path):
    folder = str(tmp_path)
    rows = spark.range(50_000).selectExpr("id as tran_id", "id as fillcheck_id", "'on its way' as tracking_number")
    rows.coalesce(1).write.parquet(f"{folder}/delivery.parquet")
    size = sum(os.path.getsize(f"{folder}/delivery.parquet/{f}") for f in os.listdir(f"{folder}/delivery.parquet"))
    table = Sources(spark, folder).delivery
    plan = _with_threshold(spark, 2 * size, lambda: _plan(table.join(table.select("tran_id", "delivery_date", "tracking_number"), "tran_id")))
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_pet_match_does_not_broadcast_what_only_its_files_make_small(spark, tmp_path, monkeypatch):
    factors, store = [], shop_jobs.stored
    monkeypatch.setattr(shop_jobs, "stored", lambda df, folder, name: factors.append(
        float(spark.conf.get("spark.sql.sources.fileCompressionFactor"))) or store(df, folder, name))
    spark.conf.set("spark.sql.sources.fileCompressionFactor", "1")
    shop_jobs.patient_crosswalk_job(spark, write_sources(spark, str(tmp_path), {}))
    assert factors and min(factors) > 1
