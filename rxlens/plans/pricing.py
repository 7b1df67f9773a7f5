"""Price plans and what fills should have been charged by them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dim_price_plans(templates: DataFrame) -> DataFrame:
    """One row per band of each price plan, and one for a plan without bands.

    The plan code is what stands in brackets in the description, from the first
    opening to the last closing one, without the brackets themselves.
    """
    code = F.translate(F.regexp_extract("description", r"(?s)\(.*\)", 0), "()", "")
    return templates.select(
        F.col("tran_id").alias("price_plan_id"), F.when(code != "", code).alias("price_plan_code"), "description", "cost_type",
        "minimum_price", (F.col("active") == "Y").alias("active"), (F.col("flat_flag") == "Y").alias("flat_rate"),
        F.explode_outer("bands").alias("band")).select(
        "*", F.col("band.sr_id").alias("line_id"), "band.amount_from", "band.amount_to", "band.markup_factor", "band.add_fee",
        "band.markup_flat").drop("band")


def fill_price_audit(bills: DataFrame, drugs: DataFrame, templates: DataFrame) -> DataFrame:
    """One row per bill: the price that its drug's plan gives, and what was charged.

    A plan's band holds from its lower amount up to, but not including, its
    upper one.  The band is looked up in the plan's own list, so a bill stays
    one row however many bands there are.  Of several bands that hold, the one
    with the highest lower amount counts, then the first in the list.
    """
    plans = templates.select(
        F.col("tran_id").alias("price_plan_id"), "minimum_price",
        F.transform("bands", lambda b, i: F.struct(
            b["amount_from"].alias("low"), (-i).alias("order"), b["amount_to"].alias("high"), b["sr_id"].alias("line_id"),
            F.coalesce(b["markup_factor"], F.lit(1)).cast("decimal(18,4)").alias("factor"),
            F.coalesce(b["add_fee"], F.lit(0)).cast("decimal(18,4)").alias("fee"))).alias("bands"))
    drugs = drugs.select("drug_id", F.col("m_price_template_id").alias("price_plan_id"))
    rows = bills.select("tran_id", "drug_id", "acquisition_cost", (F.col("patient_pay") - F.col("sales_tax_amount")).alias("charged"))
    rows = rows.join(drugs, "drug_id", "left").join(plans, "price_plan_id", "left")
    cost = F.col("acquisition_cost")
    fits = F.filter("bands", lambda b: (b["low"] <= cost) & (b["high"].isNull() | (cost < b["high"])))
    rows = rows.withColumn("band", F.array_max(fits))
    price = F.round(cost * F.col("band.factor") + F.col("band.fee"), 4)
    price = F.when(price.isNotNull(), F.greatest(price, "minimum_price")).cast("decimal(38,4)")
    return rows.select("tran_id", "drug_id", "price_plan_id", F.col("band.line_id").alias("line_id"), price.alias("plan_price"),
                       F.col("charged").cast("decimal(38,4)").alias("charged")).withColumn(
        "difference", (F.col("charged") - F.col("plan_price")).cast("decimal(38,4)"))
