"""Nested customer profiles for a messaging platform."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlens.config import DEFAULT_AS_OF, as_datetime
from rxlens.functions.dates import ts_lit
from rxlens.functions.text import three_part_phone


def customer_profiles(owners: DataFrame, pets: DataFrame, vets: DataFrame, doctor_master: DataFrame,
                      as_of=DEFAULT_AS_OF, zone: str = "America/New_York") -> DataFrame:
    """One JSON document per active Patient-type owner with an email.

    ``record`` is ``{email, dataFields: {owner fields..., patients: [...]}}``;
    each pet carries its vet.  Pets are nested with one grouped
    ``collect_list`` per owner and sorted by id; NULL fields are written as
    JSON nulls.
    """
    as_of = as_datetime(as_of)
    phones = doctor_master.select(F.col("srno").alias("_ph_id"),
                                  three_part_phone("phone11", "phone12", "phone13").alias("_vet_phone"))
    v = vets.join(phones, F.col("doctor_id") == F.col("_ph_id"), "left").select(
        F.col("doctor_id").alias("_v_id"),
        F.struct(
            F.col("vet_name").alias("doctor_name"),
            F.col("doctor_id").alias("ips_doctor_id"),
            F.when(F.lower(F.col("email")).contains("ggvcp"), F.lit("")).otherwise(F.col("email")).alias("email"),
            F.concat(F.lit("+1"), F.col("_vet_phone")).alias("phoneNumber"),
        ).alias("doctor"))
    p = pets.join(v, F.col("doctor_id") == F.col("_v_id")).select(
        F.col("account_id").alias("_p_acct"),
        F.struct(
            F.col("patient_id").alias("ips_patient_id"),
            F.col("name").alias("patient_name"),
            F.date_format("dob", "yyyy-MM-dd").alias("dob"),
            F.coalesce("sex", F.lit("")).alias("sex"),
            F.coalesce("species", F.lit("")).alias("species"),
            F.date_format("dod", "yyyy-MM-dd").alias("dod"),
            "doctor",
        ).alias("pet"))
    nested = p.groupBy("_p_acct").agg(F.array_sort(F.collect_list("pet")).alias("patients"))
    o = owners.filter(F.col("active") & (F.col("account_type") == "Patient") & F.col("email").isNotNull())
    j = o.join(nested, F.col("account_id") == F.col("_p_acct"), "left")
    record = F.struct(
        F.col("email"),
        F.struct(
            F.col("account_id").alias("ips_account_id"),
            F.concat(F.lit("+1"), F.col("phone1")).alias("phoneNumber"),
            "owner_name", "zip", "account_type", "state", "city", "patients",
        ).alias("dataFields"))
    changed = F.from_utc_timestamp(ts_lit(as_of).cast("timestamp"), zone).cast("timestamp_ntz")
    return j.select("email", F.to_json(record, {"ignoreNullFields": "false"}).alias("record"),
                    changed.alias("changed_date"))


def write_profiles(profiles: DataFrame, path: str) -> None:
    """One JSON document per line, one line per owner."""
    profiles.select("record").write.mode("overwrite").text(path)
