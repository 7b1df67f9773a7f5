"""Refill status history and calendar snapshots.

The monthly and weekly snapshots are as-of joins: for each calendar date,
each prescription's latest event at or before it.  Rather than join every
event against every calendar date, each event gets a validity interval up to
the prescription's next event (``lead``), and only the calendar dates inside
that interval are generated (``explode(sequence(...))``).  Work is therefore
proportional to the output, with no correlated subquery and no cross join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxlens.config import (CALENDAR_START, DEFAULT_AS_OF, WEEKLY_CALENDAR_START, as_datetime,
                           shift_months)
from rxlens.functions.dates import date_lit, ts_lit
from rxlens.operators.rows import best_per_key, union_all

EVENT_COLUMNS = ["rxno", "status_date", "fill_number", "no_of_refill", "days_supply",
                 "rx_expire_date", "start_date", "amount", "patient_id", "doctor_id", "drug_id"]


def refill_events(fills: DataFrame, state: DataFrame) -> DataFrame:
    """One status event per fill date of each prescription, plus an expiry
    event for prescriptions whose status is now Expired."""
    rx_fills = fills.filter(F.col("transaction_type") == "Prescription")
    fill_events = rx_fills.select(
        *[c for c in EVENT_COLUMNS if c != "status_date"], "bill_tran_id",
        F.when(F.col("fill_number") == 0, F.col("start_date")).otherwise(F.col("dispense_date"))
        .alias("status_date"),
        F.lit(0).alias("_expiry"),
    )
    expired = state.filter(F.col("refill_status") == "Expired").select(F.col("rxno").alias("_x_rxno"))
    last_rows = best_per_key(
        rx_fills.join(expired, F.col("rxno") == F.col("_x_rxno"), "left_semi"), ["rxno"],
        [F.col("fill_number").desc_nulls_last(), F.col("dispense_date").desc_nulls_last(),
         F.col("bill_tran_id").desc_nulls_last()])
    expiry_events = last_rows.select(
        *[c for c in EVENT_COLUMNS if c != "status_date"], "bill_tran_id",
        F.col("rx_expire_date").alias("status_date"), F.lit(1).alias("_expiry"))
    # Dealt out by prescription, the events need not move again to meet their status.
    events = union_all([fill_events, expiry_events]).repartition("rxno")
    best = best_per_key(
        events, ["rxno", "status_date"],
        [F.col("fill_number").desc_nulls_last(), F.col("bill_tran_id").desc_nulls_last(),
         F.col("_expiry").asc()])
    return best.select(*EVENT_COLUMNS)


#: What the events and their history read of the refill state.
STATE_COLUMNS = ["rxno", "refill_status", "first_fill_date", "last_dispense_date"]

STATUS_PRIORITY = {"Complete": 1, "Open": 2, "Expired": 3, "Lost": 4}


def refill_status_history(events: DataFrame, state: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Status of each prescription at each of its events, the event date
    acting as the clock."""
    as_of = as_datetime(as_of)
    st = state.select(F.col("rxno").alias("_s_rxno"), "first_fill_date", "last_dispense_date")
    df = events.join(st, F.col("rxno") == F.col("_s_rxno"))
    f, n, d, x, t = (F.col(c) for c in ["fill_number", "no_of_refill", "days_supply",
                                        "rx_expire_date", "status_date"])
    overdue = F.bround(F.try_divide(F.datediff(t, F.col("first_fill_date")), d), 0) - f
    lost = (d != 0) & (overdue > 3) & \
        (F.col("last_dispense_date").cast("timestamp_ntz") < ts_lit(shift_months(as_of, -2)))
    status = (F.when(n <= f, "Complete").when((n > f) & (t >= x), "Expired")
              .when(lost, "Lost").otherwise("Open"))
    prio = F.when(status == "Complete", 1).when(status == "Open", 2) \
        .when(status == "Expired", 3).otherwise(4)
    return df.select(
        *EVENT_COLUMNS, status.alias("refill_status"), prio.cast("int").alias("priority"),
        F.when(status == "Open", F.lit(None).cast("date")).otherwise(t).alias("end_date"))


def _monthly_ceil(d: Column) -> Column:
    month_start = F.trunc(d, "month")
    return F.when(d == month_start, d).otherwise(F.add_months(month_start, 1))


def _monthly_floor(d: Column) -> Column:
    return F.trunc(d, "month")


def _weekly_ceil(d: Column, start: dt.date) -> Column:
    off = F.datediff(d, date_lit(start))
    return F.date_add(date_lit(start), (F.ceil(off / 7) * 7).cast("int"))


def _weekly_floor(d: Column, start: dt.date) -> Column:
    off = F.datediff(d, date_lit(start))
    return F.date_add(date_lit(start), (F.floor(off / 7) * 7).cast("int"))


SNAPSHOT_COLUMNS = ["status_date", "rxno", "refill_status", "start_date", "rx_expire_date",
                    "doctor_id", "patient_id", "drug_id", "days_supply", "current_calendar"]


def _snapshot(history: DataFrame, as_of, start: dt.date, step: str, ceil, floor) -> DataFrame:
    as_of = as_datetime(as_of)
    first_cal = date_lit(start)
    last_cal = floor(date_lit(as_of.date()))
    dated = history.filter(F.col("status_date").isNotNull())

    w = Window.partitionBy("rxno").orderBy("status_date")
    with_next = dated.withColumn("_next", F.lead("status_date").over(w))
    lo = F.greatest(ceil(F.col("status_date")), first_cal)
    upper = F.when(F.col("_next").isNull(), date_lit(as_of.date())) \
        .otherwise(F.least(F.date_sub(F.col("_next"), 1), date_lit(as_of.date())))
    hi = floor(upper)
    interval = F.expr("INTERVAL 1 MONTH" if step == "MONTH" else "INTERVAL 7 DAYS")
    closing = F.col("refill_status").isin("Expired", "Complete", "Lost") & (F.col("status_date") >= first_cal)
    # An event is either open or closing, so one pass over the history gives both kinds of rows.
    dates = F.when((F.col("refill_status") == "Open") & (lo <= hi), F.sequence(lo, hi, interval)) \
        .when(closing, F.array(F.least(floor(F.col("status_date")), last_cal)))
    return with_next.withColumn("_cal", F.explode(dates)).select(
        F.col("_cal").alias("status_date"), "rxno", "refill_status", "start_date",
        "rx_expire_date", "doctor_id", "patient_id", "drug_id", "days_supply",
        (F.year("start_date") == F.year("_cal")).alias("current_calendar"))


def refill_status_monthly(history: DataFrame, as_of=DEFAULT_AS_OF,
                          start: dt.date = CALENDAR_START) -> DataFrame:
    """Prescriptions open at each month start, plus each closing event placed
    in its month."""
    return _snapshot(history, as_of, start, "MONTH", _monthly_ceil, _monthly_floor)


def refill_status_weekly(history: DataFrame, as_of=DEFAULT_AS_OF,
                         start: dt.date = WEEKLY_CALENDAR_START) -> DataFrame:
    """The same snapshot on a weekly calendar starting on a Sunday."""
    return _snapshot(history, as_of, start, "WEEK",
                     lambda d: _weekly_ceil(d, start), lambda d: _weekly_floor(d, start))


def calendar(as_of=DEFAULT_AS_OF, grain: str = "month", start: dt.date | None = None,
             spark=None) -> DataFrame:
    """Calendar dates (column ``date``) from the grain's anchor up to ``as_of``
    inclusive: daily and monthly from 2019-01-01, weekly from Sunday 2019-12-29."""
    as_of = as_datetime(as_of)
    if start is None:
        start = WEEKLY_CALENDAR_START if grain == "week" else CALENDAR_START
    step = {"day": "INTERVAL 1 DAY", "week": "INTERVAL 7 DAYS", "month": "INTERVAL 1 MONTH"}[grain]
    return spark.range(1).select(F.explode(F.sequence(
        date_lit(start), date_lit(as_of.date()), F.expr(step))).alias("date"))
