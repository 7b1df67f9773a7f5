"""Loads and streams: resumable period appends, validated loads, streamed
totals and order states survive restarts and equal their batch results."""

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from rxlens.plans.shop import current_orders
from rxlens.sources import loading
from rxlens.sources.io import Sources
from rxlens.streaming import streams


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_insert_by_period_resumes_without_duplicates(spark, sf001, tmp_path):
    src = Sources(spark, sf001).bill_detail
    start, stop = dt.datetime(2019, 1, 1), dt.datetime(2024, 1, 1)
    one = str(tmp_path / "one")
    loading.insert_by_period(src, one, "created_date", start, stop, dt.timedelta(days=30))
    resumed = str(tmp_path / "resumed")
    log = []
    loading.insert_by_period(src, resumed, "created_date", start, stop, dt.timedelta(days=30),
                             log=log, max_periods=5)
    assert len(log) == 5
    loading.insert_by_period(src, resumed, "created_date", start, stop, dt.timedelta(days=30))
    loading.insert_by_period(src, resumed, "created_date", start, stop, dt.timedelta(days=30))
    want = src.filter((F.col("created_date") > F.lit(start)) & (F.col("created_date") < F.lit(stop)))
    assert _rows(spark.read.parquet(one)) == _rows(want)
    assert _rows(spark.read.parquet(resumed)) == _rows(want)


def test_load_sources_quarantines_broken_promises(spark, sf001, tmp_path):
    out = loading.load_sources(spark, sf001, str(tmp_path / "load"), ["prescription", "shop_orders"])
    rows = {r["table_name"]: r for r in out.collect()}
    for name in ("prescription", "shop_orders"):
        r = rows[name]
        assert r["rows_read"] == spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).count()
        assert r["rows_loaded"] + r["rows_quarantined"] == r["rows_read"]


def test_validate_flags_nulls_and_repeated_keys(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, None), (3, "c")], "id bigint, name string")
    got = {(r["id"], r["name"]): r["failed_rule"] for r in loading.validate(df, ("name",), True).collect()}
    assert got == {(1, "a"): "duplicate:id", (1, "b"): "duplicate:id", (2, None): "null:name", (3, "c"): None}


def _split(spark, df, folder, parts):
    os.makedirs(folder, exist_ok=True)
    chunks = df.randomSplit([1.0] * parts, seed=7)
    for i, c in enumerate(chunks):
        c.write.mode("overwrite").parquet(os.path.join(folder, f"batch{i}"))
    return [os.path.join(folder, f"batch{i}") for i in range(parts)]


def _arrive(spark, batches, table_dir):
    """Move finished batch files into the streamed table folder (as new files arrive)."""
    os.makedirs(table_dir, exist_ok=True)
    for b in batches:
        for f in os.listdir(b):
            if f.endswith(".parquet"):
                os.link(os.path.join(b, f), os.path.join(table_dir, f"{os.path.basename(b)}-{f}"))


def test_fill_stream_survives_restart(spark, sf001, tmp_path):
    bills = Sources(spark, sf001).bill_header
    staged = _split(spark, bills, str(tmp_path / "staged"), 4)
    source = str(tmp_path / "source")
    out = str(tmp_path / "out")
    _arrive(spark, staged[:2], os.path.join(source, "bill_header"))
    streams.run_fill_stream_daily_totals(spark, source, out)
    _arrive(spark, staged[2:], os.path.join(source, "bill_header"))
    got = streams.run_fill_stream_daily_totals(spark, source, out)
    want = streams.daily_fill_totals(bills)
    assert _rows(got.select(*want.columns)) == _rows(want)


def test_order_status_stream_counts_current_versions(spark, sf001, tmp_path):
    orders = Sources(spark, sf001).shop_orders
    staged = _split(spark, orders, str(tmp_path / "staged"), 3)
    source = str(tmp_path / "source")
    out = str(tmp_path / "out")
    _arrive(spark, staged[:1], os.path.join(source, "shop_orders"))
    streams.run_order_status_stream(spark, source, out)
    _arrive(spark, staged[1:], os.path.join(source, "shop_orders"))
    got = streams.run_order_status_stream(spark, source, out)
    want = current_orders(orders).groupBy("status").agg(F.count(F.lit(1)).alias("nbr_orders"))
    assert _rows(got) == _rows(want)


def test_current_orders_merge_is_idempotent(spark, sf001, tmp_path):
    orders = Sources(spark, sf001).shop_orders
    table = streams.KeyedTable(spark, str(tmp_path / "current"), ["order_id"], "_sdc_batched_at", fold=2)
    halves = orders.randomSplit([1.0, 1.0], seed=3)
    table.merge(halves[1])
    table.merge(halves[0])
    table.merge(halves[0])
    cols = ["order_id", "status", "_sdc_batched_at"]
    assert _rows(table.read().select(*cols)) == _rows(current_orders(orders).select(*cols))


def test_an_unfinished_write_is_not_read(spark, tmp_path):
    rows = lambda *r: spark.createDataFrame(list(r), "id int, v int")
    table = streams.KeyedTable(spark, str(tmp_path / "t"), ["id"], "v")
    assert table.read() is None
    table.merge(rows(*[(i, 1) for i in range(10)]))
    rows((99, 5)).write.parquet(str(tmp_path / "t" / "rows" / "stopped"))
    table.merge(rows((3, 2), (10, 1), (4, 0)))
    assert sorted(map(tuple, table.read().collect())) == sorted([(i, 2 if i == 3 else 1) for i in range(11)])


def test_stream_reads_a_folder_of_part_files(spark, sf001, tmp_path):
    from rxlens.streaming.streams import run_fill_stream_daily_totals

    bills = spark.read.parquet(os.path.join(sf001, "bill_header.parquet"))
    bills.repartition(3).write.parquet(str(tmp_path / "in" / "bill_header.parquet"))
    rows = lambda source, out: sorted(map(tuple, run_fill_stream_daily_totals(spark, source, str(tmp_path / out)).collect()), key=str)
    assert rows(str(tmp_path / "in"), "folder") == rows(sf001, "file") != []


def test_tables_of_a_pattern_are_joined_with_and_without_a_declared_schema(spark, tmp_path):
    spark.createDataFrame([(7, 1)], "tran_id bigint, fill_number int").write.parquet(str(tmp_path / "bill_header.parquet"))
    spark.createDataFrame([(8, "late")], "tran_id int, note string").write.parquet(str(tmp_path / "bill_notes.parquet"))
    spark.createDataFrame([(9,)], "tran_id bigint").write.parquet(str(tmp_path / "delivery.parquet"))
    out = loading.union_matching_tables(spark, str(tmp_path), "BILL_%")
    rows = out.select("_source_relation", "tran_id", "fill_number", "note").collect()
    assert {tuple(r) for r in rows} == {("bill_header", 7, 1, None), ("bill_notes", 8, None, "late")}
