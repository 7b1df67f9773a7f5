"""Runnable shop and linkage jobs: each takes a Spark session and the folder
holding the source tables and returns the job's result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlens.config import DEFAULT_AS_OF
from rxlens.functions.text import three_part_phone
from rxlens.plans import dims, fills, linkage, refills, shop
from rxlens.session import work_dir
from rxlens.sources.io import Sources, stored
from rxlens.streaming import streams


def _src(spark: SparkSession, source_dir: str) -> Sources:
    return Sources(spark, source_dir)


def shop_orders_current_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the order versions into the current-orders table (merge by order
    id, older versions never replace newer ones) and return the table."""
    return streams.run_shop_orders_current(spark, source_dir, work_dir(spark, "shop_orders_current"))


def shop_owners_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return shop.shop_owners(_src(spark, source_dir).shop_orders)


def shop_doctors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return shop.shop_doctors(_src(spark, source_dir).shop_orders)


def shop_patients_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return shop.shop_patients(_src(spark, source_dir).shop_orders)


def pet_birth_dates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return shop.pet_birth_dates(_src(spark, source_dir).shop_orders)


def pet_species_sex_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return shop.pet_species_sex(_src(spark, source_dir).shop_orders)


def shop_segment_owner_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return shop.shop_segment_owner(_src(spark, source_dir).shop_orders)


def shop_segment_doctor_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return shop.shop_segment_doctor(_src(spark, source_dir).shop_orders)


def shop_segment_product_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return shop.shop_segment_product(src.shop_orders, src.shop_order_lines)


def shop_products_clean_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return shop.shop_products_clean(_src(spark, source_dir).shop_products)


def shop_options_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return shop.shop_options(_src(spark, source_dir).shop_order_lines)


def shop_order_lines_enriched_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return shop.shop_order_lines_enriched(_src(spark, source_dir).shop_order_lines)


def shop_order_shipping_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return shop.shop_order_shipping(_src(spark, source_dir).shop_orders)


def _cold_chain(src: Sources) -> DataFrame:
    return shop.shop_order_cold_chain(shop.shop_order_lines_enriched(src.shop_order_lines),
                                      shop.shop_products_clean(src.shop_products))


def shop_order_cold_chain_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _cold_chain(_src(spark, source_dir))


def _orders_fact(src: Sources, as_of=DEFAULT_AS_OF) -> DataFrame:
    return shop.shop_orders_fact(src.shop_orders, _cold_chain(src), as_of)


def shop_orders_fact_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _orders_fact(_src(spark, source_dir))


def shop_segment_patient_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return shop.shop_segment_patient(_orders_fact(_src(spark, source_dir)))


def drug_form_images_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return shop.drug_form_images(shop.shop_products_clean(_src(spark, source_dir).shop_products))


def _product_crosswalk(src: Sources) -> DataFrame:
    return linkage.product_crosswalk(shop.shop_products_clean(src.shop_products),
                                     dims.drug_match_keys(src))


def product_crosswalk_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _product_crosswalk(_src(spark, source_dir))


def shop_products_enriched_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return linkage.shop_products_enriched(shop.shop_products_clean(src.shop_products),
                                          _product_crosswalk(src), src.drug_master)


def _last_orders(src: Sources) -> DataFrame:
    return linkage.last_order_per_drug(_orders_fact(src),
                                       shop.shop_order_lines_enriched(src.shop_order_lines),
                                       _product_crosswalk(src))


def last_order_per_drug_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _last_orders(_src(spark, source_dir))


def _owner_crosswalk(src: Sources) -> DataFrame:
    """The owner match, with its two inputs stored once: the match reads each
    of them in several blocked passes."""
    folder = work_dir(src.spark, "owner_crosswalk")
    created = src.responsible_party_master.select(F.col("srno").alias("account_id"), "created_date")
    shop_owners = stored(shop.shop_owners(src.shop_orders).join(
        shop.shop_owner_surnames(src.shop_orders), "account_id", "left"), folder, "shop_owners")
    owners = stored(dims.dim_owner(src).join(created, "account_id", "left"), folder, "owners")
    return linkage.owner_crosswalk(shop_owners.drop("s_lastname"), shop_owners.select("account_id", "s_lastname"),
                                   owners.drop("created_date"), owners.select("account_id", "created_date"))


def owner_crosswalk_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _owner_crosswalk(_src(spark, source_dir))


def contact_overlap_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return linkage.contact_overlap(shop.shop_owners(src.shop_orders), dims.dim_owner(src))


def doctor_crosswalk_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    phones = src.doctor_master.select(
        F.col("srno").alias("doctor_id"),
        F.array_compact(F.array(three_part_phone("phone11", "phone12", "phone13"),
                                three_part_phone("phone21", "phone22", "phone23"),
                                three_part_phone("phone31", "phone32", "phone33"))).alias("phones"))
    return linkage.doctor_crosswalk(shop.shop_doctors(src.shop_orders), dims.dim_vet(src), phones)


def _patient_crosswalk(src: Sources) -> DataFrame:
    folder = work_dir(src.spark, "patient_crosswalk")
    owners = stored(_owner_crosswalk(src), folder, "owner_crosswalk")
    return linkage.patient_crosswalk(stored(shop.shop_patients(src.shop_orders), folder, "shop_patients"),
                                     owners, stored(dims.dim_patient(src), folder, "dim_patient"),
                                     stored(shop.shop_patient_name_variants(src.shop_orders), folder, "name_variants"),
                                     dims.pet_address_keys(src))


def patient_crosswalk_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _patient_crosswalk(_src(spark, source_dir))


def order_prescription_links_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    state = refills.refill_state(src, DEFAULT_AS_OF, fills=fills.fill_fact(src))
    return linkage.order_prescription_links(_last_orders(src), _patient_crosswalk(src), state)
