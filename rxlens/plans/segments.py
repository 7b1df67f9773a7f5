"""Customer-value segment measures per drug, owner, practice, ZIP, vet and pet.

Each segment is one grouped aggregate over the fill rows joined to the
prescription's status and score.  Exact distinct counts are kept; Spark plans
them with partial aggregation, so a hot group (one drug or one clinic
account) is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlens.config import DEFAULT_AS_OF, as_datetime, shift_months
from rxlens.functions.dates import date_lit


#: What the segments read of their rows.
ROW_COLUMNS = ["rxno", "refill_id", "drug_id", "account_id", "doctor_id", "patient_id", "practice_id", "practice", "start_date",
               "dispense_date", "amount", "refill_status", "opportunity_ranking"]


def segment_rows(fills: DataFrame, state: DataFrame, vets: DataFrame) -> DataFrame:
    """Fill rows with the prescription's status and score and the fill
    doctor's practice."""
    st = state.select(F.col("rxno").alias("_s_rxno"), "refill_status", "opportunity_ranking")
    v = vets.select(F.col("doctor_id").alias("_v_id"), "practice_id", "practice")
    return (fills.join(st, F.col("rxno") == F.col("_s_rxno"))
            .join(v, F.col("doctor_id") == F.col("_v_id"), "left"))


def _measures(practices: str | None, with_start: bool = True) -> list:
    opp = F.col("opportunity_ranking") > 10
    opened = F.col("refill_status") == "Open"
    out = []
    if practices == "names":
        out.append(F.count_distinct("practice").alias("nbr_practices"))
    elif practices == "ids":
        out.append(F.count_distinct("practice_id").alias("nbr_practices"))
    if with_start:
        out.append(F.min("start_date").alias("min_start_date"))
    out += [
        F.count_distinct("doctor_id").alias("nbr_vets"),
        F.count_distinct("patient_id").alias("nbr_patients"),
        F.count_distinct("drug_id").alias("nbr_drugs"),
        F.count_distinct("account_id").alias("nbr_owners"),
        F.count_distinct("refill_id").alias("ltv_refills_count"),
        F.count_distinct("rxno").alias("ltv_prescriptions_count"),
        F.count_distinct(F.when(opp, F.col("rxno"))).alias("open_opportunities_count"),
        F.sum(F.when(opp, F.col("amount"))).cast("decimal(38,4)").alias("open_opportunities_amount"),
        F.count_distinct(F.when(opened, F.col("rxno"))).alias("open_prescriptions_count"),
        F.sum(F.when(opened, F.col("amount"))).cast("decimal(38,4)").alias("open_prescriptions_amount"),
        F.min("dispense_date").alias("min_dispense_date"),
        F.max("dispense_date").alias("max_dispense_date"),
    ]
    return out


def segment_drug(rows: DataFrame) -> DataFrame:
    return rows.groupBy("drug_id").agg(*_measures("names", with_start=False))


def segment_owner(rows: DataFrame) -> DataFrame:
    return rows.groupBy("account_id").agg(*_measures("names"))


def segment_practice(rows: DataFrame) -> DataFrame:
    return rows.groupBy("practice_id").agg(*_measures(None))


def segment_vet(rows: DataFrame) -> DataFrame:
    return rows.groupBy("doctor_id").agg(*_measures("names"))


def segment_practice_zip(rows: DataFrame, practices: DataFrame) -> DataFrame:
    pz = practices.select(F.col("practice_id").alias("_p_id"), "zip")
    j = rows.join(pz, F.col("practice_id") == F.col("_p_id"))
    return j.groupBy("zip").agg(*_measures("ids"))


def segment_patient(fills: DataFrame, state: DataFrame, vets: DataFrame,
                    as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per-pet measures with lifetime, first-twelve-month and
    last-twelve-month value."""
    as_of = as_datetime(as_of).date()
    cohort = fills.groupBy(F.col("patient_id").alias("_c_pid")).agg(
        F.min("dispense_date").alias("cohort_date"))
    st = state.select(F.col("rxno").alias("_s_rxno"), "refill_status", "opportunity_ranking")
    v = vets.select(F.col("doctor_id").alias("_v_id"))
    rows = (fills.filter(F.col("transaction_type") == "Prescription")
            .join(v, F.col("doctor_id") == F.col("_v_id"), "left_semi")
            .join(st, F.col("rxno") == F.col("_s_rxno"))
            .join(cohort, F.col("patient_id") == F.col("_c_pid"), "left"))
    d = F.col("dispense_date")
    l12 = d.between(date_lit(shift_months(as_of, -12)), date_lit(as_of))
    f12 = (d >= F.col("cohort_date")) & (d <= F.add_months(F.col("cohort_date"), 12))
    return rows.groupBy("patient_id").agg(
        F.sum("amount").cast("decimal(38,4)").alias("ltv_amount"),
        F.sum(F.when(l12, F.col("amount"))).cast("decimal(38,4)").alias("l12_amount"),
        F.sum(F.when(f12, F.col("amount"))).cast("decimal(38,4)").alias("f12_amount"),
        F.count_distinct("rxno").alias("ltv_prescriptions_count"),
        F.count_distinct(F.when(F.col("opportunity_ranking") > 10, F.col("rxno")))
        .alias("open_opportunities_count"),
        F.count_distinct(F.when(F.col("refill_status") == "Open", F.col("rxno")))
        .alias("open_prescriptions_count"),
        F.min("start_date").alias("min_start_date"),
        F.min("dispense_date").alias("min_dispense_date"),
        F.max("dispense_date").alias("max_dispense_date"),
        F.max("rxno").alias("last_rxno"),
    )
