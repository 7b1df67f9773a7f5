"""Data checks on the sources and on published results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlens.config import DEFAULT_AS_OF, DEFAULT_OFFICE, as_datetime
from rxlens.functions.dates import epoch_text_to_ts, ts_lit
from rxlens.operators import checks as q
from rxlens.sources.io import Sources


def source_key_checks(src: Sources, office: int = DEFAULT_OFFICE) -> list[q.Check]:
    p = src.prescription
    return [
        q.check_unique_where("unique_prescription_tran_id", p, "tran_id"),
        q.check_unique_where("unique_bill_tran_id", src.bill_header, "tran_id"),
        q.check_unique_combination("unique_order_version", src.shop_orders, ["order_id", "_sdc_batched_at"]),
        q.check_unique_combination("unique_order_line", src.shop_order_lines,
                                   ["_sdc_source_key_order_id", "_sdc_level_0_id"]),
        q.check_not_null_where("expiry_not_null_in_scope", p, "rx_expire_date", F.col("office_id") == office),
    ]


def relationship_checks(src: Sources) -> list[q.Check]:
    rx = src.prescription
    return [
        q.check_relationships_where("bill_to_prescription", src.bill_header, "rx_id", rx, "tran_id"),
        q.check_relationships_where("detail_to_bill", src.bill_detail, "tran_id", src.bill_header, "tran_id"),
        q.check_relationships_where("delivery_to_bill", src.delivery, "fillcheck_id", src.bill_header,
                                    "walkin_tran_id"),
        q.check_relationships_where("rx_to_patient", rx, "patient_id", src.patient_master, "id"),
        q.check_relationships_where("rx_to_doctor", rx, "doctor_id", src.doctor_master, "srno",
                                    from_condition=F.col("doctor_id") != -1),
        q.check_relationships_where("rx_to_drug", rx, "drug_id", src.drug_master, "drug_id"),
        q.check_relationships_where("line_to_product", src.shop_order_lines, "product_id",
                                    src.shop_products, "product_id"),
    ]


def renewal_overlap_check(src: Sources, office: int = DEFAULT_OFFICE) -> q.Check:
    p = src.prescription.filter(F.col("office_id") == office).select(
        "tran_id", "patient_id", "drug_id", "start_date", "rx_expire_date")
    return q.check_mutually_exclusive_ranges(
        "renewal_overlaps", p, "start_date", "rx_expire_date", ["patient_id", "drug_id"], "allowed",
        order_tiebreak=["tran_id"])


def recency_checks(src: Sources, as_of=DEFAULT_AS_OF) -> list[q.Check]:
    as_of = as_datetime(as_of)
    week = ts_lit(as_of - dt.timedelta(days=7))
    day = ts_lit(as_of - dt.timedelta(days=1))
    return [
        q.check_recency("fills_recent", src.bill_header, F.col("dispense_date").cast("timestamp_ntz"), week),
        q.check_recency("claims_recent", src.bill_detail, F.col("created_date"), week),
        q.check_recency("orders_recent", src.shop_orders, epoch_text_to_ts(F.col("timestamp")), day),
    ]


def table_equality_checks(fills: DataFrame, state: DataFrame, measures: DataFrame, events: DataFrame) -> list[q.Check]:
    rx_fills = fills.filter(F.col("transaction_type") == "Prescription")
    return [
        q.check_equal_rowcount("rowcount_status_measures", state, measures),
        q.check_equality("equality_status_rxno", state.select("rxno"), rx_fills.select("rxno")),
        q.check_cardinality_equality("cardinality_fact_events", rx_fills, "rxno", events, "rxno"),
    ]


def column_profile_checks(src: Sources) -> list[q.Check]:
    bh = src.bill_header
    return [
        q.check_at_least_one("hold_date_at_least_one", src.prescription, "hold_date"),
        q.check_not_constant("office_not_constant", src.prescription, "office_id"),
        q.check_expression_is_true("pay_covers_tax", bh, F.col("patient_pay") >= F.col("sales_tax_amount"),
                                   F.col("dispense_flag") == "Y"),
    ]
