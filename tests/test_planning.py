"""Prices, queue times, retention, addresses, stock, staging and lookups on built rows.

All names, addresses and amounts are made up for the tests."""

import datetime as dt
from rxlens.plans import  queue


def test_queue_percentiles_are_exact(spark):
    start = dt.datetime(2023, 5, 1, 8)
    minutes = [0, 0, 1, 2, 3, 5, 8, 13, 21, 34, -5, None]
    rows = [(start, start + dt.timedelta(minutes=m) if m is not None else None, None, None, None) for m in minutes]
    df = spark.createDataFrame(rows + [(None, start, start, start, start)], ", ".join(f"{c} timestamp_ntz" for c in ["checkin_date", *queue.STAGES.values()]))
    got = {r["stage"]: tuple(r)[2:] for r in queue.queue_turnaround(df).collect()}
    assert got == {"printed": (12, 11, 1, 3.0, 21.0)} | {s: (12, 0, 0, None, None) for s in ["fill", "checkout", "pickup"]}
