"""Prescription lifecycle: renewal chains, refill status, opportunity score
and refill measures as of a cut-off time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxlens.config import DEFAULT_AS_OF, DEFAULT_OFFICE, as_datetime, shift_months
from rxlens.functions.dates import date_lit, ts_lit
from rxlens.operators.rows import best_per_key
from rxlens.operators.sequence import group_sequence
from rxlens.plans.dims import patient_states
from rxlens.plans.fills import fill_fact
from rxlens.sources.io import Sources


def _chain_members(src: Sources, office: int) -> DataFrame:
    """Chain members with their window attributes, kept when the chain has
    several members or the prescription names a predecessor."""
    members = src.prescription.filter(
        (F.col("office_id") == office) & ~F.col("rx_id").startswith("otc")).select(
        "tran_id", "rx_id", "patient_id", "drug_id", "last_tran_id", "created_date", "start_date")
    # Positions and neighbours within each (pet, drug) chain, computed so that a
    # pet and drug with a huge number of prescriptions is split across tasks.
    seq = group_sequence(members, ["patient_id", "drug_id"],
                         [F.col("created_date").asc(), F.col("tran_id").asc()],
                         ["rx_id", "created_date", "start_date"])
    chained = seq.select(
        "tran_id", "rx_id", "patient_id", "drug_id", "last_tran_id", "created_date", "start_date",
        F.col("_seq").alias("rx_renewal_sequence"),
        F.col("_group_size").alias("nbr_renewals"),
        F.col("_first_rx_id").alias("_first_rxno"),
        F.col("_first_created_date").alias("master_rx_start_date"),
        F.col("_prev_rx_id").alias("previous_rxno"),
        F.col("_prev_start_date").alias("previous_rx_date"),
        F.col("_next_rx_id").alias("next_rxno"),
        F.col("_next_start_date").alias("next_rx_date"),
    )
    linked = F.col("last_tran_id").isNotNull() & (F.col("last_tran_id") != 0)
    return chained.filter((F.col("nbr_renewals") > 1) | linked).withColumn(
        "prescription_renewal",
        ((F.col("nbr_renewals") > 1) & (F.col("rx_renewal_sequence") != 1)) | linked)


def renewal_links(src: Sources, office: int = DEFAULT_OFFICE) -> DataFrame:
    """Per chained prescription number: its successor and whether it renews
    another (the part of the chains the refill status reads)."""
    return _chain_members(src, office).select(
        F.col("rx_id").alias("rxno"), "next_rxno", "prescription_renewal")


def renewal_chains(src: Sources, office: int = DEFAULT_OFFICE) -> DataFrame:
    """Link prescriptions of one pet and drug into renewal chains.

    Members are the office's prescriptions not numbered 'otc...'; a chain is
    ordered by creation time.  The window functions share one partitioning,
    so the whole job costs a single shuffle on (patient_id, drug_id) plus the
    lookup of explicit predecessor numbers.
    """
    kept = _chain_members(src, office)
    pointed = src.prescription.select(F.col("tran_id").alias("_t_id"), F.col("rx_id").alias("_t_rxno"))
    kept = kept.join(pointed, F.col("last_tran_id") == F.col("_t_id"), "left")
    return kept.select(
        F.col("rx_id").alias("rxno"), "tran_id", "patient_id", "drug_id", "last_tran_id",
        F.col("rx_renewal_sequence").cast("int").alias("rx_renewal_sequence"),
        "nbr_renewals",
        F.when(F.col("nbr_renewals") == 1, F.col("_t_rxno")).otherwise(F.col("_first_rxno"))
        .alias("master_rxno"),
        "master_rx_start_date", "previous_rxno", "previous_rx_date", "next_rxno", "next_rx_date",
        (F.col("nbr_renewals") > 1).alias("product_renewal"),
        "prescription_renewal",
    )


def _lapsed(first_fill: Column, clock_date: Column, last_dispense: Column,
            as_of: dt.datetime) -> Column:
    """Four or more supplies overdue since the first fill, and no fill in the
    two months before ``as_of``."""
    d = F.col("days_supply")
    overdue = F.bround(F.try_divide(F.datediff(clock_date, first_fill), d), 0) - F.col("fill_number")
    recent_cut = ts_lit(shift_months(as_of, -2))
    return (d != 0) & (overdue > 3) & (last_dispense.cast("timestamp_ntz") < recent_cut)


#: What the refill state and the status events read of the fill fact.
FILL_COLUMNS = ["rxno", "transaction_type", "fill_number", "dispense_date", "bill_tran_id", "patient_id", "drug_id", "account_id",
                "doctor_id", "no_of_refill", "days_supply", "rx_expire_date", "hold_date", "start_date", "qty", "amount"]


def refill_state(src: Sources, as_of=DEFAULT_AS_OF, office: int = DEFAULT_OFFICE,
                 fills: DataFrame | None = None, links: DataFrame | None = None) -> DataFrame:
    """Per prescription number: its last fill, the totals over all its fills,
    the pet's state and the renewal chain row, with status, stage, score and
    measures derived from them.  ``links`` are the ``renewal_links``, for callers
    that derive several states and need not find the chains for each."""
    as_of = as_datetime(as_of)
    fills = fills if fills is not None else fill_fact(src, office)
    # A bill may name another drug than its prescription, whose own drug must be known.
    known = src.drug_master.select("drug_id")
    rx_fills = fills.filter(F.col("transaction_type") == "Prescription").join(known, "drug_id", "left_semi")

    last = best_per_key(
        rx_fills, ["rxno"],
        [F.col("fill_number").desc_nulls_last(), F.col("dispense_date").desc_nulls_last(),
         F.col("bill_tran_id").desc_nulls_last()],
    ).select("rxno", "patient_id", "drug_id", "account_id", "doctor_id", "fill_number",
             "no_of_refill", "days_supply", "rx_expire_date", "hold_date", "start_date", "qty",
             F.col("dispense_date").alias("last_dispense_date"))

    totals = rx_fills.groupBy(F.col("rxno").alias("_t_rxno")).agg(
        F.min("dispense_date").alias("first_fill_date"),
        F.sum("amount").alias("dispensed_total_amount"),
        F.sum("qty").alias("dispensed_total_qty"),
        F.count(F.when(F.col("fill_number") > 0, F.lit(1))).alias("dispensed_nbr_refills"),
        (F.sum("amount").cast("double") / F.count(F.lit(1))).alias("prescription_avg_price"),
        F.max("fill_number").alias("_max_fill"),
        F.avg("no_of_refill").alias("_avg_refills"),
    )

    pets = patient_states(src, office).select(
        F.col("patient_id").alias("_pet_id"), F.col("dod").alias("_dod"),
        F.col("active").alias("_pet_active"))
    chains = (links if links is not None else renewal_links(src, office)).select(
        F.col("rxno").alias("_c_rxno"), F.col("next_rxno").alias("_next_rxno"),
        F.col("prescription_renewal").alias("_renewal"), F.lit(True).alias("_has_chain"))

    df = (last.join(totals, F.col("rxno") == F.col("_t_rxno"))
          .join(pets, F.col("patient_id") == F.col("_pet_id"), "left")
          .join(chains, F.col("rxno") == F.col("_c_rxno"), "left"))

    f, n, x = F.col("fill_number"), F.col("no_of_refill"), F.col("rx_expire_date")
    now = ts_lit(as_of)
    x_ts = x.cast("timestamp_ntz")
    expired = (n > f) & (now >= x_ts)
    expiring = (n > f) & (x_ts >= now) & (x_ts <= ts_lit(shift_months(as_of, 2)))
    lapsed = _lapsed(F.col("first_fill_date"), date_lit(as_of), F.col("last_dispense_date"), as_of)
    dead = F.col("_dod").isNotNull()
    renewal = F.col("_renewal")
    successor = F.col("_next_rxno").isNotNull()

    status = (F.when(dead, "Deceased")
              .when((f == -1) & F.col("hold_date").isNotNull(), "OnHold")
              .when(f == -1, "InProgress")
              .when(n <= f, "Complete")
              .when(expired, "Expired")
              .when(lapsed, "Lost")
              .otherwise("Open"))
    stage = F.when(F.col("_pet_active") == F.lit(False), "Lost").when(dead, "Lost").otherwise(status)
    ranking = (F.when(dead, 0)
               .when(f == -1, 1)
               .when(expired, F.when(renewal, 29).otherwise(20))
               .when((n <= f) & successor, 1)
               .when((n <= f) & renewal, 99)
               .when((n <= f) & F.col("_has_chain").isNull(), 90)
               .when(expiring, F.when(renewal, 69).otherwise(60))
               .when(lapsed, F.when(renewal, 59).otherwise(50))
               .otherwise(0))

    actual = F.when(F.col("_max_fill") > F.col("_avg_refills"), F.col("_max_fill").cast("double")) \
        .otherwise(F.col("_avg_refills"))
    avg_price = F.col("prescription_avg_price")
    next_date = F.date_add(F.col("last_dispense_date"), F.col("days_supply"))
    return df.select(
        "rxno", "patient_id", "drug_id", "account_id", "doctor_id", "fill_number", "no_of_refill",
        "days_supply", "rx_expire_date", "last_dispense_date", "first_fill_date", "hold_date",
        "start_date", "qty",
        status.alias("refill_status"), stage.alias("opportunity_stage"),
        F.when(successor, "Renewed").otherwise("Unrenewed").alias("renewal_status"),
        ranking.cast("int").alias("opportunity_ranking"),
        F.when(n < f, 0).otherwise(n - f).cast("int").alias("remaining_refills"),
        F.when(n < f, 0).otherwise(f + 1).cast("int").alias("next_fill_number"),
        F.when(n == f, F.lit(None)).when(now >= x_ts, F.lit(None))
        .when(next_date > x, x).otherwise(next_date).cast("date").alias("next_refill_date"),
        F.col("dispensed_total_amount").cast("decimal(38,4)").alias("dispensed_total_amount"),
        F.col("dispensed_total_qty").cast("decimal(38,4)").alias("dispensed_total_qty"),
        "dispensed_nbr_refills", "prescription_avg_price",
        actual.alias("actual_no_of_refill"),
        (avg_price * (actual - f)).alias("prescribed_refill_scheduled_amount"),
        (avg_price * (actual + 1)).alias("prescribed_total_fill_amount"),
        (actual > n).alias("over_prescribed"),
        F.col("_renewal").alias("prescription_renewal"),
        F.col("_next_rxno").alias("next_rxno"),
    )


REFILL_STATUS_COLUMNS = [
    "rxno", "patient_id", "drug_id", "account_id", "doctor_id", "fill_number", "no_of_refill",
    "days_supply", "rx_expire_date", "last_dispense_date", "first_fill_date", "refill_status",
    "opportunity_stage", "renewal_status",
]

REFILL_MEASURE_COLUMNS = [
    "rxno", "remaining_refills", "next_fill_number", "next_refill_date", "dispensed_total_amount",
    "dispensed_total_qty", "dispensed_nbr_refills", "prescription_avg_price",
    "actual_no_of_refill", "prescribed_refill_scheduled_amount", "prescribed_total_fill_amount",
    "over_prescribed",
]


def refill_status(state: DataFrame) -> DataFrame:
    return state.select(*REFILL_STATUS_COLUMNS)


def refill_opportunity_ranking(state: DataFrame) -> DataFrame:
    return state.select("rxno", "opportunity_ranking")


def refill_measures(state: DataFrame) -> DataFrame:
    return state.select(*REFILL_MEASURE_COLUMNS)


def refill_revenue_summary(state: DataFrame) -> DataFrame:
    """Prescriptions and remaining scheduled refill revenue per status."""
    return state.groupBy("refill_status").agg(
        F.count("rxno").alias("nbr_prescriptions"),
        F.sum("prescribed_refill_scheduled_amount").alias("scheduled_refill_amount"),
        F.sum("dispensed_total_amount").cast("decimal(38,6)").alias("dispensed_total_amount"),
    )
