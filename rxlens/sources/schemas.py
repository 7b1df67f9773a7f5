"""Declared schemas of the pharmacy and shop source tables.

Every source is read with an explicit schema so that a drifting file cannot
silently change a column's type, and so that Parquet scans prune to the
columns a job needs.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)
TS = T.TimestampNTZType()


def _fields(spec: str) -> list[T.StructField]:
    """Parse ``name:type, name:type`` into nullable struct fields."""
    kinds = {
        "bigint": T.LongType(),
        "int": T.IntegerType(),
        "string": T.StringType(),
        "date": T.DateType(),
        "ts": TS,
        "dec": MONEY,
        "double": T.DoubleType(),
    }
    out = []
    for item in spec.split(","):
        name, kind = item.strip().split(":")
        out.append(T.StructField(name, kinds[kind], True))
    return out


def _schema(spec: str) -> T.StructType:
    return T.StructType(_fields(spec))


PRESCRIPTION = _schema(
    "tran_id:bigint, rx_id:string, patient_id:bigint, doctor_id:bigint, drug_id:bigint,"
    " account_id:bigint, last_tran_id:bigint, office_id:int, no_of_refill:int, days_supply:int,"
    " price:dec, qty:dec, start_date:date, rx_expire_date:date, hold_date:date,"
    " created_date:ts, changed_date:ts, drug:string, active:string, note:string,"
    " med_type:string, sig:string, sig_code:string, hold:string, hold_note:string,"
    " ips_bill:string, receive_through:string, charge_to_account:string"
)

BILL_HEADER = _schema(
    "tran_id:bigint, rx_id:bigint, patient_id:bigint, drug_id:bigint, account_id:bigint,"
    " walkin_tran_id:bigint, fill_number:int, dispense_date:date, patient_pay:dec,"
    " sales_tax_amount:dec, acquisition_cost:dec, bill_amount:dec, dispense_flag:string"
)

BILL_DETAIL = _schema(
    "tran_id:bigint, created_date:ts, fill_status:string, check_status:string,"
    " response_message:string, delay_reason_code:string"
)

DELIVERY = _schema(
    "tran_id:bigint, fillcheck_id:bigint, delivery_date:date, delivery_time:string,"
    " tracking_number:string"
)

PATIENT_MASTER = _schema(
    "id:bigint, account_id:bigint, facility_id:bigint, zip:bigint, office_id:int,"
    " bdate:date, deceased_date:date, created_date:ts, firstname:string, middlename:string,"
    " lastname:string, sex:string, patient_type:string, email:string,"
    " phone11:string, phone12:string, phone13:string, phone21:string, phone22:string,"
    " phone23:string, phone31:string, phone32:string, phone33:string, address:string,"
    " address2:string, country:string, patnote:string, account_type:string,"
    " pregnant_flag:string, active:string"
)

RESPONSIBLE_PARTY_MASTER = _schema(
    "srno:bigint, zip:bigint, created_date:ts, changed_date:ts, name:string, care_of:string,"
    " email:string, phone11:string, phone12:string, phone13:string, phone21:string,"
    " phone22:string, phone23:string, fax1:string, fax2:string, fax3:string,"
    " address:string, address2:string, note:string, active:string"
)

DOCTOR_MASTER = _schema(
    "srno:bigint, zip:bigint, designation_id:bigint, dea_expiration_date:date,"
    " sln_expiration_date:date, created_date:ts, changed_date:ts, firstname:string,"
    " lastname:string, credential:string, email:string, phone11:string, phone12:string,"
    " phone13:string, phone21:string, phone22:string, phone23:string, phone31:string,"
    " phone32:string, phone33:string, address:string, address2:string, note:string,"
    " upin:string, dea:string, sln:string, website:string, active:string"
)

DRUG_MASTER = _schema(
    "drug_id:bigint, m_price_template_id:bigint, price_template_id:bigint,"
    " expire_date_days:int, qty:dec, qty_pack:dec, acquisition_cost:dec, awp:dec,"
    " swp_price:dec, wac_price:dec, created_date:ts, changed_date:ts, drug:string,"
    " strength:string, strength_value:string, drug_form:string, ndc:string, generic:string,"
    " quick_code:string, color:string, shape:string, flavor:string, drug_class_group:string,"
    " drug_subtype:string, drug_schedule:string, compound_flag:string, active:string"
)

ZIP_MASTER = _schema(
    "srno:bigint, zipid:string, city:string, state:string, country:string,"
    " latitude:double, longitude:double"
)

SHIPPING_ELEMENT = T.StructType(
    [
        T.StructField("shipping", T.StringType()),
        T.StructField("rate", T.StringType()),
        T.StructField("delivery_time", T.StringType()),
    ]
)

SHOP_ORDERS = T.StructType(
    _fields(
        "order_id:string, user_id:string, issuer_id:string, pet_id:string,"
        " refill_order_id:string, timestamp:string, status:string, notes:string,"
        " details:string, is_patient_order:string, is_order_due:string,"
        " is_parent_order:string, firstname:string, lastname:string, company:string,"
        " email:string, fax:string, s_firstname:string, s_lastname:string,"
        " b_firstname:string, b_lastname:string, b_phone:string, b_address:string,"
        " b_address_2:string, b_city:string, b_county:string, b_state:string,"
        " b_zipcode:string, b_country:string, pet_data__user_id:string,"
        " pet_data__name:string, pet_data__dob:string, pet_data__sex:string,"
        " pet_data__species:string, pet_data__breed:string, pet_data__weight:string,"
        " vet_data__id:string, vet_data__firstname:string, vet_data__lastname:string,"
        " vet_data__sin:string, vet_data__email:string, vet_data__phone:string,"
        " vet_data__fax:string, doctor_data__user_type:string,"
        " doctor_data__clinic_id:string, doctor_data__phone:string,"
        " doctor_data__b_phone:string, doctor_data__s_phone:string,"
        " doctor_data__b_address:string, doctor_data__b_address_2:string,"
        " doctor_data__b_city:string, doctor_data__b_state:string,"
        " doctor_data__b_zipcode:string, doctor_data__b_country:string,"
        " doctor_data__tax_exempt:string, doctor_data__birthday:string,"
        " doctor_data__url:string, doctor_data__staff_notes:string, total:dec,"
        " tax_subtotal:dec, shipping_cost:dec, subtotal_discount:dec, paid_data__total:dec"
    )
    + [
        T.StructField("shipping", T.ArrayType(SHIPPING_ELEMENT)),
        T.StructField("_sdc_batched_at", TS),
    ]
)

OPTION_ELEMENT = T.StructType(
    _fields(
        "option_id:string, option_name:string, option_type:string, variant_name:string,"
        " modifier:string, modifier_type:string, status:string, _sdc_received_at:ts"
    )
)

SHOP_ORDER_LINES = T.StructType(
    _fields(
        "_sdc_source_key_order_id:string, _sdc_level_0_id:bigint, order_id:string,"
        " item_id:string, product_id:string, product:string, amount:dec, price:dec,"
        " subtotal:dec, discount:dec, tax_value:dec"
    )
    + [T.StructField("product_options", T.ArrayType(OPTION_ELEMENT))]
)

SHOP_PRODUCTS = _schema(
    "product_id:string, product:string, product_code:string, status:string,"
    " timestamp:string, updated_timestamp:string, price:dec,"
    " main_pair__detailed__http_image_path:string"
)

_QUEUE_STAGES = " ".join(f"{s}_date:date, {s}_time:string," for s in ["checkin", "print", "fill", "checkout", "pickup"])
WALKIN_HEADER = _schema(
    "tran_id:bigint, office_id:bigint, tran_type:string, signature_flag:string,"
    f" checkout_tran_id:bigint, {_QUEUE_STAGES} created_date:ts, changed_date:ts,"
    " tracking_number:string, company_name:string, queue_status:string"
)

PRICE_BAND = T.StructType(
    _fields(
        "sr_id:bigint, amount_from:dec, amount_to:dec, markup_factor:dec, add_fee:dec,"
        " markup_flat:dec, created_date:ts, changed_date:ts"
    )
)
PRICE_TEMPLATE = T.StructType(
    _fields(
        "tran_id:bigint, description:string, cost_type:string, minimum_price:dec,"
        " allow_customer_discount:string, allow_special_prices:string, round_up:string,"
        " round_to_number:dec, unit_dose_markup:dec, unit_dose_markup_type:string,"
        " allow_override_at_fill:string, active:string, created_date:ts, changed_date:ts,"
        " calculation_base_flag:string, flat_flag:string"
    )
    + [T.StructField("bands", T.ArrayType(PRICE_BAND))]
)

SITE_MASTER = _schema(
    "site_id:bigint, kind:string, office_id:bigint, zip:bigint, name:string, address:string,"
    " email:string, phone11:string, phone12:string, phone13:string, phone21:string,"
    " phone22:string, phone23:string, fax1:string, fax2:string, fax3:string,"
    " facility_id:bigint, address2:string, note:string, active:string, created_date:ts"
)

LOOKUP_MASTER = _schema(
    "line_id:bigint, lookup:string, master_drug:string, api_category:string, common:string,"
    " controlled:string, organization_id:bigint, name:string, zip:string, territory:string,"
    " drug_id:bigint, doctor_id:bigint, practice_id:bigint, practice:string"
)

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "prescription": PRESCRIPTION,
    "bill_header": BILL_HEADER,
    "bill_detail": BILL_DETAIL,
    "delivery": DELIVERY,
    "patient_master": PATIENT_MASTER,
    "responsible_party_master": RESPONSIBLE_PARTY_MASTER,
    "doctor_master": DOCTOR_MASTER,
    "drug_master": DRUG_MASTER,
    "zip_master": ZIP_MASTER,
    "shop_orders": SHOP_ORDERS,
    "shop_order_lines": SHOP_ORDER_LINES,
    "shop_products": SHOP_PRODUCTS,
    "walkin_header": WALKIN_HEADER,
    "price_template": PRICE_TEMPLATE,
    "site_master": SITE_MASTER,
    "lookup_master": LOOKUP_MASTER,
}

# What each source promises: columns that are never null, and whether its
# first column is a unique key.
SOURCE_PROMISES: dict[str, tuple[tuple[str, ...], bool]] = {
    "prescription": (
        ("created_date", "doctor_id", "drug_id", "office_id", "patient_id", "rx_id",
         "start_date", "tran_id"),
        True,
    ),
    "bill_header": (("drug_id", "fill_number", "patient_id", "rx_id", "tran_id"), True),
    "bill_detail": (("tran_id",), False),
    "delivery": (("fillcheck_id", "tran_id"), False),
    "patient_master": (("created_date", "id", "office_id"), True),
    "responsible_party_master": (("created_date", "srno"), True),
    "doctor_master": (("created_date", "srno"), True),
    "drug_master": (("created_date", "drug", "drug_id"), True),
    "zip_master": (("srno", "zipid"), True),
    "shop_orders": (("_sdc_batched_at", "order_id", "status", "timestamp"), False),
    "shop_order_lines": (
        ("_sdc_level_0_id", "_sdc_source_key_order_id", "amount", "product_id"),
        False,
    ),
    "shop_products": (("product", "product_id", "status", "timestamp"), False),
}
