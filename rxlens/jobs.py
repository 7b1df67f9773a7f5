"""Runnable jobs: each takes a Spark session and the folder holding the source
tables, and returns the job's result as a DataFrame.

These are the entry points a scheduler or notebook calls; the pipeline
functions they compose take DataFrames and parameters and can be reused on
any tables with the same shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxlens.config import DEFAULT_AS_OF
from rxlens.plans import dims, fills, history, lineage, refills, reporting, schedule, segments
from rxlens.session import work_dir
from rxlens.sources.io import Sources, stored


def _src(spark: SparkSession, source_dir: str) -> Sources:
    return Sources(spark, source_dir)


# Fill facts

def fact_delivery_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return fills.fact_delivery(_src(spark, source_dir))


def fact_prescription_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return fills.fact_prescription(_src(spark, source_dir))


def fill_tiers_and_flags_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return fills.fill_tiers_and_flags(fills.fill_fact(_src(spark, source_dir)))


def fact_prescription_shipping_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return fills.fact_prescription_shipping(_src(spark, source_dir))


# Lifecycle

def renewal_chains_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return refills.renewal_chains(_src(spark, source_dir))


def _state(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return refills.refill_state(_src(spark, source_dir), as_of)


def refill_status_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return refills.refill_status(_state(spark, source_dir))


def refill_opportunity_ranking_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return refills.refill_opportunity_ranking(_state(spark, source_dir))


def refill_measures_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return refills.refill_measures(_state(spark, source_dir))


def refill_revenue_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return refills.refill_revenue_summary(_state(spark, source_dir))


# Dimensions

def dim_patient_doctor_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return dims.dim_patient_doctor(_src(spark, source_dir))


def dim_patient_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return dims.dim_patient(_src(spark, source_dir))


def dim_practice_map_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return dims.dim_practice_map(_src(spark, source_dir))


def dim_vet_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return dims.dim_vet(_src(spark, source_dir))


def dim_practice_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return dims.dim_practice(_src(spark, source_dir))


def dim_owner_contacts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return dims.dim_owner_contacts(_src(spark, source_dir))


def dim_owner_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return dims.dim_owner(_src(spark, source_dir))


def dim_drug_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return dims.dim_drug(_src(spark, source_dir))


def drug_product_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return dims.drug_product_keys(_src(spark, source_dir))


# History, schedules and roll-ups

def _fills_and_state(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF):
    """The fill fact and the refill state.  The fills are computed once and
    stored in the shared checkpoint folder: later steps read the stored rows
    instead of re-running the joins, and a lost executor costs a re-read, not a
    recomputation of the whole lineage."""
    src = _src(spark, source_dir)
    folder = work_dir(spark, "fills")
    f = stored(fills.fill_fact(src), folder, "fill_fact")
    return src, f, refills.refill_state(src, as_of, fills=f)


def refill_events_job(spark: SparkSession, source_dir: str) -> DataFrame:
    _, f, st = _fills_and_state(spark, source_dir)
    return history.refill_events(f, st)


def _history(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The status history.  Fills and states are stored before it with only the
    columns that it reads, as each row passes through several joins."""
    src, folder = _src(spark, source_dir), work_dir(spark, "fills")
    f = stored(fills.fill_fact(src).select(*refills.FILL_COLUMNS), folder, "fill_fact")
    st = stored(refills.refill_state(src, as_of, fills=f).select(*history.STATE_COLUMNS), folder, "refill_state")
    return history.refill_status_history(history.refill_events(f, st), st, as_of)


def refill_status_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored(_history(spark, source_dir), work_dir(spark, "history"), "refill_status_history")


def refill_status_monthly_job(spark: SparkSession, source_dir: str) -> DataFrame:
    monthly = history.refill_status_monthly(_history(spark, source_dir))
    return stored(monthly, work_dir(spark, "history"), "refill_status_monthly")


def refill_status_weekly_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.refill_status_weekly(_history(spark, source_dir))


def refill_schedule_job(spark: SparkSession, source_dir: str) -> DataFrame:
    _, f, st = _fills_and_state(spark, source_dir)
    return schedule.refill_schedule(f, st).drop("start_date")


def refill_plan_job(spark: SparkSession, source_dir: str) -> DataFrame:
    _, f, st = _fills_and_state(spark, source_dir)
    return schedule.refill_plan(f, schedule.refill_schedule(f, st))


def refill_forecast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    _, _, st = _fills_and_state(spark, source_dir)
    return schedule.refill_forecast(st)


def refill_forecast_plan_job(spark: SparkSession, source_dir: str) -> DataFrame:
    _, f, st = _fills_and_state(spark, source_dir)
    return schedule.refill_forecast_plan(f, schedule.refill_forecast(st))


def fact_master_prescription_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src, f, st = _fills_and_state(spark, source_dir)
    return schedule.fact_master_prescription(f, st, refills.renewal_chains(src))


def monthly_dispensing_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return schedule.monthly_dispensing_summary(fills.fill_fact(_src(spark, source_dir)))


def renewal_lineage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return lineage.renewal_lineage(_src(spark, source_dir).prescription)


# Segments

def _segment_rows(spark: SparkSession, source_dir: str):
    src, f, st = _fills_and_state(spark, source_dir)
    return src, segments.segment_rows(f, st, dims.dim_practice_map(src))


def segment_drug_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return segments.segment_drug(_segment_rows(spark, source_dir)[1])


def segment_owner_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return segments.segment_owner(_segment_rows(spark, source_dir)[1])


def segment_practice_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return segments.segment_practice(_segment_rows(spark, source_dir)[1])


def segment_vet_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return segments.segment_vet(_segment_rows(spark, source_dir)[1])


def segment_practice_zip_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src, rows = _segment_rows(spark, source_dir)
    return segments.segment_practice_zip(rows, dims.dim_practice(src))


def segment_patient_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src, f, st = _fills_and_state(spark, source_dir)
    return segments.segment_patient(f, st, dims.dim_practice_map(src))


# Reporting

def analyst_view_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src, f, st = _fills_and_state(spark, source_dir)
    return reporting.analyst_view(
        f, dims.dim_drug(src), src.drug_master, dims.dim_practice_map(src), refills.renewal_chains(src),
        dims.dim_patient(src), src.patient_master, dims.dim_owner(src), st)


def fills_pivot_by_status_job(spark: SparkSession, source_dir: str) -> DataFrame:
    _, f, st = _fills_and_state(spark, source_dir)
    return reporting.fills_pivot_by_status(f, st)


def fill_amount_histogram_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reporting.fill_amount_histogram(fills.fill_fact(_src(spark, source_dir)))


def elapsed_periods_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reporting.elapsed_periods(fills.fill_fact(_src(spark, source_dir)))


def fill_surrogate_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reporting.fill_surrogate_keys(fills.fill_fact(_src(spark, source_dir)))


def approx_segment_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reporting.approx_segment_counts(fills.fill_fact(_src(spark, source_dir)))


def refill_gap_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reporting.refill_gap_quantiles(fills.fill_fact(_src(spark, source_dir)))


def owner_vet_distance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return reporting.owner_vet_distance(src.prescription, src.responsible_party_master,
                                        src.doctor_master, src.zip_master)
