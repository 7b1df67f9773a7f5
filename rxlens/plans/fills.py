"""Fill-level facts: deliveries, the central fill fact and its derived flags.

Joins are stated as plain equi-joins and semi/anti joins; adaptive execution
turns the ones against small masters into broadcasts once their runtime size
is known, and splits skewed partitions (one drug or one clinic account can
hold a large share of the bills) in the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlens.config import DEFAULT_OFFICE
from rxlens.functions.dates import date_and_time, days_since_tier, tier_by_bounds
from rxlens.functions.text import ilike_any
from rxlens.operators.rows import best_per_key, union_all
from rxlens.sources.io import Sources

# Origin codes of a written prescription, '1'..'5' in order.
ORIGINS = ["Paper", "Phone", "Electronic", "Fax", "Transfer"]
# Supply tiers (days), inclusive upper bounds; anything longer is '180'.
SUPPLY_TIER_BOUNDS = [15, 30, 60, 90, 120, 150]


def in_scope_prescriptions(src: Sources, office: int = DEFAULT_OFFICE,
                           active_only: bool = False) -> DataFrame:
    """Prescriptions of one office whose number does not start with lower-case 'otc'."""
    p = src.prescription.filter((F.col("office_id") == office) & ~F.col("rx_id").startswith("otc"))
    if active_only:
        p = p.filter(F.col("active") == "Y")
    return p


def fact_delivery(src: Sources, office: int = DEFAULT_OFFICE) -> DataFrame:
    """One delivery time and tracking number per fill of an active, in-scope
    prescription: the latest delivery of the fill's walk-in transaction."""
    rx = in_scope_prescriptions(src, office, active_only=True).select(
        F.col("tran_id").alias("rx_tran_id"), F.col("rx_id").alias("rxno"))
    bh = src.bill_header.select(
        F.col("rx_id").alias("rx_tran_id"), "fill_number", "walkin_tran_id")
    dl = src.delivery.select(
        F.col("fillcheck_id").alias("walkin_tran_id"),
        F.col("tran_id").alias("delivery_tran_id"),
        date_and_time("delivery_date", "delivery_time").alias("delivery_date"),
        "tracking_number",
    )
    joined = rx.join(bh, "rx_tran_id").join(dl, "walkin_tran_id")
    best = best_per_key(
        joined, ["rxno", "fill_number"],
        [F.col("delivery_date").desc_nulls_last(), F.col("delivery_tran_id").desc_nulls_last(),
         F.col("tracking_number").desc_nulls_last()],
    )
    return best.select(
        "rxno",
        F.concat_ws(":", "rxno", F.col("fill_number").cast("string")).alias("refill_id"),
        "fill_number", "delivery_date", "tracking_number",
    )


def _office_use() -> F.Column:
    return ilike_any(F.col("sig_code"), ["fou%", "for%offic%"])


def fill_fact(src: Sources, office: int = DEFAULT_OFFICE) -> DataFrame:
    """The central fill fact with every attribute the downstream jobs use.

    Billed branch: each claim detail of a bill whose prescription is in the
    office, whose pet, doctor and drug exist, and whose net amount is non-zero;
    two details repeat the row.  Unbilled branch: active, in-scope prescriptions
    without any bill, as fill -1 priced at the written price.
    """
    p = src.prescription.filter(F.col("office_id") == office)
    patients = src.patient_master.select(F.col("id").alias("_pid"))
    doctors = src.doctor_master.select(F.col("srno").alias("_did"))
    drugs = src.drug_master.select(F.col("drug_id").alias("_gid"))

    bh = src.bill_header.select(
        F.col("tran_id").alias("bill_tran_id"), F.col("rx_id").alias("_rx_tran_id"),
        F.col("patient_id").alias("_bh_patient_id"), F.col("drug_id").alias("_bh_drug_id"),
        "fill_number", "dispense_date", "walkin_tran_id",
        (F.col("patient_pay") - F.col("sales_tax_amount")).cast("decimal(18,4)").alias("amount"),
    ).filter(F.col("amount").isNotNull() & (F.col("amount") != 0))
    bd = src.bill_detail.select(F.col("tran_id").alias("bill_tran_id"))

    rx_cols = ["tran_id", "rx_id", "patient_id", "doctor_id", "drug_id", "account_id",
               "last_tran_id", "no_of_refill", "days_supply", "price", "qty", "start_date",
               "rx_expire_date", "hold_date", "created_date", "active", "sig", "sig_code",
               "receive_through", "charge_to_account", "ips_bill"]

    billed = (
        bd.join(bh, "bill_tran_id")
        .join(p.select(*rx_cols), F.col("_rx_tran_id") == F.col("tran_id"))
        .join(patients, F.col("_bh_patient_id") == F.col("_pid"), "left_semi")
        .join(doctors, F.col("doctor_id") == F.col("_did"), "left_semi")
        .join(drugs, F.col("_bh_drug_id") == F.col("_gid"), "left_semi")
        .withColumn("prescription_price", F.coalesce(F.col("price"), F.col("amount")))
        .withColumn("prescription_type",
                    F.when(_office_use(), "Office Use").otherwise("Patient Use"))
        .drop("_rx_tran_id", "_bh_patient_id", "_bh_drug_id")
    )

    bills_by_rx = src.bill_header.select(F.col("rx_id").alias("_rx_tran_id"))
    unbilled = (
        p.filter((F.col("active") == "Y") & ~F.col("rx_id").startswith("otc"))
        .select(*rx_cols)
        .join(bills_by_rx, F.col("tran_id") == F.col("_rx_tran_id"), "left_anti")
        .join(patients, F.col("patient_id") == F.col("_pid"), "left_semi")
        .join(doctors, F.col("doctor_id") == F.col("_did"), "left_semi")
        .join(drugs, F.col("drug_id") == F.col("_gid"), "left_semi")
        .withColumns({
            "bill_tran_id": F.lit(None).cast("bigint"),
            "fill_number": F.lit(-1),
            "dispense_date": F.lit(None).cast("date"),
            "walkin_tran_id": F.lit(None).cast("bigint"),
            "amount": F.col("price"),
            "prescription_price": F.col("price"),
            "prescription_type": F.when(_office_use(), "Office Use").otherwise("Standard"),
        })
    )

    fills = union_all([billed, unbilled.select(*billed.columns)])
    delivery = fact_delivery(src, office).select(
        F.col("refill_id").alias("_d_refill_id"), "delivery_date")
    fills = (
        fills.withColumnRenamed("rx_id", "rxno")
        .withColumn("refill_id", F.concat_ws(":", "rxno", F.col("fill_number").cast("string")))
        .withColumn("raw_days_supply", F.col("days_supply"))
        .withColumn("days_supply", F.coalesce(F.col("days_supply"), F.lit(1)))
        .withColumn("transaction_type", _transaction_type_on("rxno"))
        .withColumn("is_first_fill",
                    F.when(F.col("fill_number") == -1, F.lit(None).cast("boolean"))
                    .otherwise(F.col("fill_number") == 0))
    )
    return fills.join(
        delivery, (F.col("fill_number") >= 0) & (F.col("refill_id") == F.col("_d_refill_id")), "left"
    ).drop("_d_refill_id")


def _transaction_type_on(rx_col: str) -> F.Column:
    otc = F.col(rx_col).ilike("%otc%")
    return (F.when(otc & (F.col("charge_to_account") == "Y"), "Shipping")
            .when(otc & (F.col("charge_to_account") == "N"), "Samples")
            .otherwise("Prescription"))


FACT_PRESCRIPTION_COLUMNS = [
    "tran_id", "bill_tran_id", "rxno", "refill_id", "fill_number", "patient_id", "doctor_id",
    "drug_id", "account_id", "start_date", "dispense_date", "rx_expire_date", "hold_date",
    "no_of_refill", "days_supply", "qty", "amount", "prescription_price", "transaction_type",
    "prescription_type", "is_first_fill", "delivery_date",
]


def fact_prescription(src: Sources, office: int = DEFAULT_OFFICE) -> DataFrame:
    """The published fill fact (see ``fill_fact``)."""
    return fill_fact(src, office).select(*FACT_PRESCRIPTION_COLUMNS)


def fill_tiers_and_flags(fills: DataFrame) -> DataFrame:
    """Supply tier, days-since-start tier, origin, flavour and position flags per fill."""
    billed = F.col("fill_number") >= 0
    days = F.datediff("dispense_date", "start_date")
    bracket = F.split_part(F.split_part(F.col("sig"), F.lit("("), F.lit(2)), F.lit(")"), F.lit(1))
    flavor_text = F.trim(F.regexp_replace(
        F.regexp_replace(bracket, "flavored|flavors|flavor", ""), "  ", " "))
    origin = None
    for i, name in enumerate(ORIGINS, start=1):
        cond = F.col("receive_through") == str(i)
        origin = F.when(cond, name) if origin is None else origin.when(cond, name)
    return fills.select(
        "refill_id", "bill_tran_id",
        tier_by_bounds(F.col("raw_days_supply"), SUPPLY_TIER_BOUNDS, "180", null_label="15")
        .alias("schedule_type"),
        F.when(billed, days).otherwise(F.lit(0)).alias("days_since_first_fill"),
        F.when(billed, days_since_tier(days, F.col("dispense_date"))).otherwise(F.lit("0"))
        .alias("days_since_first_fill_tier"),
        origin.alias("origin"),
        F.when(billed, F.col("no_of_refill") == F.col("fill_number")).otherwise(F.lit(False))
        .alias("is_last_fill"),
        F.when(billed, F.when(F.col("no_of_refill") == F.col("fill_number"), F.lit(None))
               .otherwise(F.col("fill_number") + 1))
        .otherwise(F.lit(0)).cast("int").alias("next_fill_number"),
        F.when(F.lower(bracket).contains("flavor"), flavor_text).alias("flavor"),
    )


def fact_prescription_shipping(src: Sources, office: int = DEFAULT_OFFICE) -> DataFrame:
    """Latest active shipping or sample line per prescription number."""
    p = src.prescription.filter(
        (F.col("office_id") == office) & (F.col("active") == "Y") & F.col("rx_id").ilike("%otc%"))
    best = best_per_key(p, ["rx_id"], [F.col("created_date").desc_nulls_last(),
                                        F.col("tran_id").desc_nulls_last()])
    return best.select(
        F.col("rx_id").alias("rxno"), "tran_id", "patient_id", "account_id", "created_date", "drug",
        F.coalesce(F.col("drug").ilike("%pri%over%"), F.lit(False)).alias("is_priority"),
        F.when(F.col("charge_to_account") == "Y", "Shipping")
        .when(F.col("charge_to_account") == "N", "Samples").alias("shipping_type"),
    )
