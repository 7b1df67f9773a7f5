"""Runnable jobs for data checks, loading, streaming, export and cleaning.

Jobs that store tables write them under a fresh folder inside the session's
shared checkpoint folder (``spark.checkpoint.dir``), never to a path of their
own choosing.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from rxlens.config import DEFAULT_AS_OF
from rxlens.operators.checks import Check, checks_table, write_offending
from rxlens.operators.reshape import top_values
from rxlens.plans import (cleaning, dims, export, fills, graph, history, models, quality, refills,
                          rebuild)
from rxlens.session import work_dir
from rxlens.sources import loading
from rxlens.sources.io import Sources, stored
from rxlens.streaming import streams


def _src(spark: SparkSession, source_dir: str) -> Sources:
    return Sources(spark, source_dir)


# Data checks

def _checked(spark: SparkSession, name: str, checks: list[Check]) -> DataFrame:
    """Failures per check; the offending rows are stored under ``name-*`` in
    the session's checkpoint folder, a table for each check."""
    write_offending(checks, work_dir(spark, name))
    return checks_table(checks)


def check_source_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _checked(spark, "check_source_keys", quality.source_key_checks(_src(spark, source_dir)))


def check_relationships_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _checked(spark, "check_relationships", quality.relationship_checks(_src(spark, source_dir)))


def check_renewal_overlaps_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _checked(spark, "check_renewal_overlaps", [quality.renewal_overlap_check(_src(spark, source_dir))])


def check_recency_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks_table(quality.recency_checks(_src(spark, source_dir)))


def check_table_equality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    folder = work_dir(spark, "check_table_equality")
    f = stored(fills.fill_fact(src).select(*refills.FILL_COLUMNS), folder, "fills")
    st = refills.refill_state(src, DEFAULT_AS_OF, fills=f)
    status = stored(refills.refill_status(st), folder, "refill_status")
    measures = stored(refills.refill_measures(st), folder, "refill_measures")
    return checks_table(quality.table_equality_checks(f, status, measures, history.refill_events(f, st)))


def check_column_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks_table(quality.column_profile_checks(_src(spark, source_dir)))


# Loading

def load_sources_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return loading.load_sources(spark, source_dir, work_dir(spark, "load_sources"))


def union_matching_tables_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return loading.union_matching_tables(spark, source_dir, "bill_%")


def incremental_claim_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    target = os.path.join(work_dir(spark, "incremental_claim_load"), "bill_detail")
    loading.insert_by_period(_src(spark, source_dir).bill_detail, target, "created_date",
                             dt.datetime(2019, 1, 1), dt.datetime(2024, 1, 1), dt.timedelta(weeks=1))
    return spark.read.parquet(target)


def full_rebuild_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return rebuild.full_rebuild(spark, source_dir, work_dir(spark, "full_rebuild"))


# Streaming

def fill_stream_daily_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return streams.run_fill_stream_daily_totals(spark, source_dir, work_dir(spark, "fill_stream"))


def order_status_stream_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return streams.run_order_status_stream(spark, source_dir, work_dir(spark, "order_status"))


# Export

def customer_profiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    out = export.customer_profiles(dims.dim_owner(src), dims.dim_patient(src), dims.dim_vet(src),
                                   src.doctor_master, DEFAULT_AS_OF)
    path = os.path.join(work_dir(spark, "customer_profiles"), "profiles")
    export.write_profiles(out, path)
    return out


# Cleaning and reshaping

def clean_emails_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return cleaning.clean_emails(src.responsible_party_master, src.patient_master, src.doctor_master)


def standardize_owner_names_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.standardize_owner_names(_src(spark, source_dir).responsible_party_master)


def standardize_phones_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return cleaning.standardize_phones(src.responsible_party_master, src.shop_orders)


def url_parts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.url_parts(_src(spark, source_dir).shop_orders)


def shop_text_to_types_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return cleaning.shop_text_to_types(src.shop_orders, src.shop_order_lines)


def shop_users_issuers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.shop_users_issuers(_src(spark, source_dir).shop_orders)


def unpivot_drug_prices_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.unpivot_drug_prices(_src(spark, source_dir).drug_master)


def top_values_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_values(_src(spark, source_dir).shop_orders, "status")


def practice_components_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return graph.practice_components(_src(spark, source_dir).doctor_master)


def refill_lapse_model_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return models.refill_lapse_model(src, fills.fill_fact(src), work_dir(spark, "refill_lapse_model"))

