"""Refill schedules, forecasts and plans against actual fills, plus
prescription-chain and monthly dispensing roll-ups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxlens.functions.dates import days_since_tier
from rxlens.operators.rows import union_all


def _steps(count: Column) -> Column:
    """``explode`` source 1..count; an empty series for counts below 1."""
    return F.when(count >= 1, F.sequence(F.lit(1), count.cast("int"))) \
        .otherwise(F.array().cast("array<int>"))


def refill_schedule(fills: DataFrame, state: DataFrame) -> DataFrame:
    """Scheduled refills at start + k * supply for k = 1..remaining refills,
    priced at the prescription's average price.  The last scheduled date has no
    fill number."""
    first = fills.filter((F.col("fill_number") == 0) & (F.col("transaction_type") == "Prescription")
                         & (F.col("days_supply") != 0))
    m = state.select(F.col("rxno").alias("_m_rxno"), "remaining_refills", "prescription_avg_price")
    j = first.join(m, F.col("rxno") == F.col("_m_rxno")).filter(F.col("remaining_refills") != 0)
    k = j.withColumn("_k", F.explode(_steps(F.col("remaining_refills"))))
    return k.select(
        "rxno", "drug_id", "patient_id",
        F.when(F.col("_k") < F.col("remaining_refills"), F.col("_k")).cast("int").alias("fill_number"),
        F.date_add("start_date", F.col("_k") * F.col("days_supply")).alias("refill_date"),
        F.col("prescription_avg_price").alias("amount"), "qty",
        F.lit("scheduled").alias("scenario"), "start_date",
    )


def _actuals(fills: DataFrame) -> DataFrame:
    return fills.filter((F.col("transaction_type") == "Prescription") & (F.col("fill_number") >= 0)) \
        .select("rxno", "fill_number", F.col("dispense_date").alias("date"),
                F.col("amount").cast("double").alias("amount"), F.lit("actuals").alias("scenario"),
                "start_date")


def _refill_id() -> Column:
    return F.when(F.col("fill_number").isNull(), F.lit(None).cast("string")) \
        .otherwise(F.concat_ws(":", "rxno", F.col("fill_number").cast("string")))


def refill_plan(fills: DataFrame, schedule: DataFrame) -> DataFrame:
    """Scheduled and actual fills in one table, with the age tier of each."""
    sched = schedule.select("rxno", "fill_number", F.col("refill_date").alias("date"), "amount",
                            "scenario", "start_date")
    both = union_all([sched, _actuals(fills)])
    days = F.datediff("date", "start_date")
    return both.select(
        "rxno", _refill_id().alias("refill_id"), F.col("fill_number").cast("int"), "date", "amount",
        "scenario", days.alias("days_since_start"),
        days_since_tier(days, F.col("date")).alias("tier"))


def refill_forecast(state: DataFrame) -> DataFrame:
    """Future refills of Open prescriptions from the next fill on, up to expiry."""
    o = state.filter((F.col("refill_status") == "Open") & (F.col("days_supply") != 0)
                     & (F.col("remaining_refills") != 0))
    k = o.withColumn("_k", F.explode(_steps(F.col("remaining_refills"))))
    k = k.withColumn("forecast_date", F.date_add("start_date", F.col("_k") * F.col("days_supply")))
    return k.filter(F.col("forecast_date") <= F.col("rx_expire_date")).select(
        "rxno", (F.col("fill_number") + F.col("_k")).cast("int").alias("fill_number"),
        "forecast_date", F.col("prescription_avg_price").alias("amount"),
        F.lit("forecast").alias("scenario"))


def refill_forecast_plan(fills: DataFrame, forecast: DataFrame) -> DataFrame:
    """Forecast refills and actual fills together."""
    fc = forecast.select("rxno", "fill_number", F.col("forecast_date").alias("date"), "amount",
                         "scenario")
    both = union_all([fc, _actuals(fills).drop("start_date")])
    return both.select("rxno", _refill_id().alias("refill_id"), "fill_number", "date", "amount",
                       "scenario")


def fact_master_prescription(fills: DataFrame, state: DataFrame, chains: DataFrame) -> DataFrame:
    """Per renewal chain: first and last prescription dates, distinct
    prescriptions and distinct fills."""
    masters = state.select(F.col("rxno").alias("_s_rxno")).join(
        chains.select(F.col("rxno").alias("_c_rxno"), "master_rxno"),
        F.col("_s_rxno") == F.col("_c_rxno")).filter(F.col("master_rxno").isNotNull())
    j = fills.select("rxno", "start_date", "fill_number", "refill_id").join(
        masters, F.col("rxno") == F.col("_s_rxno"))
    return j.groupBy("master_rxno").agg(
        F.min("start_date").alias("first_rx_date"), F.max("start_date").alias("last_rx_date"),
        F.count_distinct("rxno").alias("nbr_prescriptions"),
        F.count_distinct(F.when(F.col("fill_number") >= 0, F.col("refill_id"))).alias("nbr_fills"))


def monthly_dispensing_summary(fills: DataFrame) -> DataFrame:
    """Fills, prescriptions, revenue and quantity per dispensing month and
    transaction type, with month totals and a grand total (``rollup``)."""
    billed = fills.filter((F.col("fill_number") >= 0) & F.col("dispense_date").isNotNull()) \
        .withColumn("month", F.trunc("dispense_date", "month"))
    return billed.rollup("month", "transaction_type").agg(
        F.count(F.lit(1)).alias("nbr_fills"),
        F.count_distinct("rxno").alias("nbr_prescriptions"),
        F.sum("amount").cast("decimal(38,4)").alias("amount"),
        F.sum("qty").cast("decimal(38,4)").alias("qty"),
    )
