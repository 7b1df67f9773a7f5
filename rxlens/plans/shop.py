"""Web-shop models: current orders, customers, vets and pets recovered from
flat order documents, order lines with their options, shipping, products
and the shop segments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxlens.config import DEFAULT_AS_OF, as_datetime
from rxlens.functions.dates import date_lit, epoch_text_to_ts, tier_by_bounds
from rxlens.functions.text import (
    PRODUCT_KEY_DROP, SHOP_KEY_DROP, blank_to_null, product_key, clean_email, contains_any, digits_only, is_blank,
    punctuated_phone, shop_key, strip_chars, title_case,
)
from rxlens.operators.rows import best_per_key


def current_orders(orders: DataFrame) -> DataFrame:
    """One row per order id: its latest received version.  Versions equal in
    order id and receive time are copies, so any of them may stand."""
    return best_per_key(orders, ["order_id"], [F.col("_sdc_batched_at").desc_nulls_last()])


def _real(c: str) -> Column:
    """The text unless it is NULL or '0'."""
    return F.when(F.col(c) == "0", F.lit(None)).otherwise(F.col(c))


def shop_account_id() -> Column:
    """Pet owner's user id, else the ordering user, else a guest id 'U<order>'."""
    return F.coalesce(_real("pet_data__user_id"), _real("user_id"),
                      F.concat(F.lit("U"), F.col("order_id")))


def shop_doctor_id() -> Column:
    return F.coalesce(blank_to_null(F.col("vet_data__id")), F.concat(F.lit("U"), F.col("order_id")))


def order_time() -> Column:
    return epoch_text_to_ts(F.col("timestamp"))


def _latest(df: DataFrame, key: str) -> DataFrame:
    return best_per_key(df, [key], [F.col("timestamp").desc_nulls_last(),
                                    F.col("order_id").desc_nulls_last()])


def shop_owners(orders: DataFrame) -> DataFrame:
    """Each account from its latest order, with a match key and contacts."""
    o = current_orders(orders).withColumn("account_id", shop_account_id())
    o = _latest(o, "account_id")
    phone = punctuated_phone(F.col("b_phone"))
    low_email = F.lower(F.trim(F.col("email")))
    blocked = contains_any(low_email, ["ggvcp", "ggcvp"], case_insensitive=False)
    empty = F.array().cast("array<string>")
    owner_name = F.trim(F.concat(F.coalesce(title_case(F.col("b_firstname")), F.lit("")), F.lit(" "),
                                 title_case(F.col("b_lastname"))))
    return o.select(
        "account_id",
        shop_key("firstname", "lastname").alias("key_owner"),
        F.when(is_blank(F.col("b_lastname")), F.lit(None)).otherwise(owner_name).alias("owner_name"),
        phone.alias("phone"),
        clean_email(F.col("email")).alias("email"),
        F.when(phone.isNull(), empty).otherwise(F.array(phone)).alias("array_phone"),
        F.when(F.col("email").isNull() | (low_email == "") | blocked, empty)
        .otherwise(F.array(low_email)).alias("array_email"),
        order_time().alias("last_order_date"),
        shop_doctor_id().alias("last_doctor_id"),
    )


def shop_owner_surnames(orders: DataFrame) -> DataFrame:
    """Lower-cased last word of each account's billing surname, from the same
    latest order as ``shop_owners``."""
    o = _latest(current_orders(orders).withColumn("account_id", shop_account_id()), "account_id")
    last = F.lower(F.split_part(F.trim(F.col("b_lastname")), F.lit(" "), F.lit(-1)))
    return o.select("account_id", blank_to_null(last).alias("s_lastname"))


def _named_vet() -> Column:
    return F.trim(F.concat(F.coalesce("vet_data__firstname", F.lit("")),
                           F.coalesce("vet_data__lastname", F.lit("")))) != ""


_PHONE_DROP = " ,&.-()"


def shop_doctors(orders: DataFrame) -> DataFrame:
    """Each named vet from their latest order."""
    o = current_orders(orders).filter(_named_vet()).withColumn("doctor_id", shop_doctor_id())
    o = _latest(o, "doctor_id")
    key = F.lower(strip_chars(F.concat("vet_data__firstname", "vet_data__lastname"), SHOP_KEY_DROP))
    registered = (F.coalesce(strip_chars(F.col("vet_data__id"), " -") != "", F.lit(False))
                  | F.coalesce(strip_chars(F.col("company"), " -") != "", F.lit(False)))
    return o.select(
        "doctor_id",
        title_case(F.col("vet_data__firstname")).alias("firstname"),
        title_case(F.col("vet_data__lastname")).alias("lastname"),
        blank_to_null(key).alias("name_key"),
        blank_to_null(digits_only(F.col("vet_data__sin"))).alias("licence_key"),
        clean_email(F.col("vet_data__email")).alias("email"),
        F.coalesce(*[punctuated_phone(F.col(c), _PHONE_DROP) for c in
                     ["vet_data__phone", "doctor_data__phone", "doctor_data__b_phone"]]).alias("phone"),
        punctuated_phone(F.col("doctor_data__b_zipcode"), _PHONE_DROP).alias("zip"),
        blank_to_null(title_case(F.col("doctor_data__b_city"))).alias("city"),
        registered.alias("doctor_registered"),
    )


# Species groups: (group, code, case-insensitive LIKE patterns); the first match wins.
SPECIES_RULES = [
    ("dog", "dog", ["%dog%", "%k%9%", "%king%", "%terrier%", "%poodle%", "cani%", "%hound%",
                    "%malte%", "%pi%cher%", "%doodle%", "%spaniel%", "%c%nine%", "%ch%hua%"]),
    ("bird", "bird", ["%bird%", "%parrot%", "%macaw%", "%chicken%", "%pigeon%"]),
    ("rabbit", "rab", ["%rabbit%", "%bunny%"]),
    ("rat", "rat", ["%rat%", "%mouse%", "%rodent%"]),
    ("reptile", "rep", ["%reptile%", "%lizard%", "%frog%", "%snake%", "%dragon%", "%chameleon%"]),
    ("horse", "hor", ["%horse%"]),
    ("ferret", "frrts", ["%ferret%"]),
    ("gerbil", "ger", ["%gerbil%", "%hamster%"]),
    ("cat", "cat", ["%cat%", "%siam%", "%tabby%", "%fe%ne%"]),
    ("primate", "pri", ["%primate%", "%monke%"]),
    ("guinea pig", "swine", ["%g%pig%", "%inea%pig%"]),
]
# Sex from free text: (label, patterns), tested in order.
SEX_RULES = [("Female", ["%female%"]), ("Male", ["%male%"]), ("Other", ["%other%"]),
             ("Female", ["F%"]), ("Male", ["M%"]), ("Other", ["O%"])]


def _ladder(c: Column, rules, pick: int) -> Column:
    expr = None
    for rule in rules:
        label, patterns = rule[pick], rule[-1]
        cond = None
        for p in patterns:
            t = c.ilike(p)
            cond = t if cond is None else cond | t
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def species_group(c: Column) -> Column:
    return _ladder(c, SPECIES_RULES, 0)


def species_code(c: Column) -> Column:
    return _ladder(c, SPECIES_RULES, 1)


def pet_sex(c: Column) -> Column:
    return _ladder(c, SEX_RULES, 0)


def birth_date(c: Column) -> Column:
    """Free-text birth date in eleven accepted shapes to a date; NULL otherwise.

    month/day/year (1-2 digit month and day, 2 or 4 digit year; space, '.' and
    '-' also separate), then on the raw text 'yyyy' and 'm/yyyy' or 'mm/yyyy'.
    Two-digit years 70-99 are 19xx and 00-69 are 20xx.
    """
    norm = F.regexp_replace(c, r"[ .\-]", "/")
    mdy = norm.rlike(r"^\d{1,2}/\d{1,2}/(\d{2}|\d{4})$")
    m = F.split_part(norm, F.lit("/"), F.lit(1))
    d = F.split_part(norm, F.lit("/"), F.lit(2))
    y = F.split_part(norm, F.lit("/"), F.lit(3))
    yy = y.cast("int")
    year = F.when(F.length(y) == 4, yy).when(yy >= 70, yy + 1900).otherwise(yy + 2000)

    def make(yc: Column, mc: Column, dc: Column) -> Column:
        text = F.concat(F.lpad(yc.cast("string"), 4, "0"), F.lit("-"), F.lpad(mc, 2, "0"), F.lit("-"),
                        F.lpad(dc, 2, "0"))
        return F.try_to_date(text, "yyyy-MM-dd")

    only_year = c.rlike(r"^\d{4}$")
    month_year = c.rlike(r"^\d{1,2}/\d{4}$")
    return (F.when(mdy, make(year, m, d))
            .when(only_year, make(c, F.lit("1"), F.lit("1")))
            .when(month_year, make(F.split_part(c, F.lit("/"), F.lit(2)),
                                   F.split_part(c, F.lit("/"), F.lit(1)), F.lit("1"))))


def pet_birth_dates(orders: DataFrame) -> DataFrame:
    o = current_orders(orders)
    return o.select("order_id", F.col("pet_data__dob").alias("dob_text"),
                    birth_date(F.col("pet_data__dob")).alias("dob"))


def pet_species_sex(orders: DataFrame) -> DataFrame:
    o = current_orders(orders)
    return o.select("order_id", F.col("pet_data__species").alias("species_text"),
                    species_group(F.col("pet_data__species")).alias("species_group"),
                    pet_sex(F.col("pet_data__sex")).alias("sex"))


def _key(*parts: Column) -> Column:
    """Shop pet key; NULL when any part is blank."""
    blank = None
    for p in parts:
        t = is_blank(p)
        blank = t if blank is None else blank | t
    return F.when(blank, F.lit(None)).otherwise(
        F.lower(strip_chars(F.concat(*parts), SHOP_KEY_DROP)))


def _named_pets(orders: DataFrame) -> DataFrame:
    """The latest order of each named pet, with its account and pet id."""
    o = current_orders(orders).filter(~is_blank(F.col("pet_data__name")))
    o = o.withColumn("account_id", shop_account_id()).withColumn(
        "patient_id", F.concat_ws(":", "account_id", F.coalesce("pet_id", F.lit(""))))
    return _latest(o, "patient_id")


def shop_patients(orders: DataFrame) -> DataFrame:
    """Each named pet from its latest order, with birth date, sex, species
    and match keys."""
    o = _named_pets(orders)
    last_word = F.split_part(F.col("lastname"), F.lit(" "), F.lit(-1))
    first_name = F.split_part(F.col("pet_data__name"), F.lit(" "), F.lit(1))
    code = species_code(F.col("pet_data__species"))
    return o.select(
        "patient_id", "account_id",
        F.trim(title_case(F.trim(F.col("pet_data__name")))).alias("name"),
        last_word.alias("lastname"),
        birth_date(F.col("pet_data__dob")).alias("dob"),
        pet_sex(F.col("pet_data__sex")).alias("sex"),
        species_group(F.col("pet_data__species")).alias("species"),
        code.alias("species_code"),
        _key(last_word, first_name).alias("key_patient"),
        _key(first_name, last_word).alias("key_reversed"),
        _key(last_word, first_name, code).alias("key_species"),
    )


def shop_patient_name_variants(orders: DataFrame) -> DataFrame:
    """More match keys of each named pet, for owners known by another name:
    either part of a hyphenated surname, the last word of a surname up to its
    hyphen, or the start of the email address, each with the pet's first name.

    Also the time of the latest order.  Pets without a surname have no keys.
    """
    o = _named_pets(orders)
    part = lambda text, n, by="-": F.split_part(text, F.lit(by), F.lit(n))
    surname = F.col("lastname")
    first_name = part(F.col("pet_data__name"), 1, " ")
    named = lambda text: F.when(~is_blank(surname), _key(text, first_name))
    second = part(surname, 2)
    return o.select(
        "patient_id", epoch_text_to_ts(F.col("timestamp")).alias("last_order"),
        named(part(surname, 1)).alias("key_surname_start"),
        named(F.when(is_blank(second), part(surname, 1)).otherwise(second)).alias("key_surname_end"),
        named(part(part(F.col("email"), 1, "@"), 1, ".")).alias("key_email"),
        named(part(part(surname, -1, " "), 1)).alias("key_last_word"),
    )


def shop_segment_owner(orders: DataFrame) -> DataFrame:
    """First and last order and order count per account (guests share '0')."""
    o = current_orders(orders).withColumn(
        "account_id", F.coalesce(_real("pet_data__user_id"), F.col("user_id")))
    return o.groupBy("account_id").agg(
        F.min(order_time()).alias("first_order_date"), F.max(order_time()).alias("last_order_date"),
        F.count_distinct("order_id").alias("nbr_orders"))


def shop_segment_doctor(orders: DataFrame) -> DataFrame:
    o = current_orders(orders).filter(_named_vet()).withColumn("doctor_id", shop_doctor_id())
    return o.groupBy("doctor_id").agg(
        F.min(order_time()).alias("first_order_date"), F.max(order_time()).alias("last_order_date"),
        F.count_distinct("order_id").alias("nbr_orders"))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Order lines with exact repeats collapsed (rows equal in source order and
    line number are copies)."""
    return lines.dropDuplicates(["_sdc_source_key_order_id", "_sdc_level_0_id"])


def shop_segment_product(orders: DataFrame, lines: DataFrame) -> DataFrame:
    o = current_orders(orders).select("order_id", "user_id", order_time().alias("order_time"))
    lj = distinct_lines(lines).join(o, F.col("_sdc_source_key_order_id") == o["order_id"])
    return lj.groupBy("product_id").agg(
        F.min("order_time").alias("first_order_date"), F.max("order_time").alias("last_order_date"),
        F.sum("amount").cast("decimal(38,4)").alias("ltv_qty"),
        F.sum("subtotal").cast("decimal(38,4)").alias("ltv_amount"),
        F.count_distinct(o["order_id"]).alias("nbr_orders"),
        F.count_distinct("user_id").alias("nbr_customers"))


STATUS_NAMES = {"A": "Active", "D": "Disabled", "H": "Hidden"}
DEFAULT_COLD_PATTERNS = ["%CHEW%"]
def shop_products_clean(products: DataFrame, cold_patterns: list[str] | None = None) -> DataFrame:
    """One row per product: match keys, status name, dates, image and
    cold-chain flag."""
    cold_patterns = cold_patterns or DEFAULT_COLD_PATTERNS
    upd = F.trim(F.col("updated_timestamp")).try_cast("decimal(38,0)")
    best = best_per_key(products, ["product_id"], [upd.desc_nulls_last(), F.col("price").desc_nulls_last()])
    low = F.lower(F.col("product"))
    status = None
    for code, name in STATUS_NAMES.items():
        status = F.when(F.col("status") == code, name) if status is None else status.when(F.col("status") == code, name)
    cold = None
    for p in cold_patterns:
        t = F.col("product").ilike(p)
        cold = t if cold is None else cold | t
    return best.select(
        "product_id", "product",
        blank_to_null(product_key(low, PRODUCT_KEY_DROP)).alias("key1"),
        blank_to_null(product_key(low, PRODUCT_KEY_DROP, suffix=False)).alias("key2"),
        F.lower("product_code").alias("product_code"),
        status.alias("status_name"), "price",
        epoch_text_to_ts(F.col("timestamp")).alias("created_date"),
        epoch_text_to_ts(F.col("updated_timestamp")).alias("updated_date"),
        F.col("main_pair__detailed__http_image_path").alias("image_path"),
        cold.alias("cold_shipping"),
    )


def _exploded_options(lines: DataFrame) -> DataFrame:
    return lines.select("_sdc_source_key_order_id", "_sdc_level_0_id",
                        F.explode("product_options").alias("o")).select(
        "_sdc_source_key_order_id", "_sdc_level_0_id", "o.*")


def shop_options(lines: DataFrame) -> DataFrame:
    """Latest received definition of each option, with its price-plan code."""
    opts = lines.select(F.explode("product_options").alias("o")).select("o.*")
    best = best_per_key(opts, ["option_id"], [F.col("_sdc_received_at").desc_nulls_last(),
                                              F.col("option_name").desc_nulls_last(),
                                              F.col("variant_name").desc_nulls_last()])
    modifier = F.coalesce(F.trim(F.col("modifier")).try_cast("decimal(38,10)"), F.lit(0))
    name = F.col("option_name")
    has_code = (F.col("option_type") == "S") & (modifier != 0) & name.startswith("(") & name.contains(")")
    code = F.regexp_replace(F.regexp_extract(name, r"\(.*\)", 0), r"[()]", "")
    return best.select("option_id", "option_name",
                       F.when(has_code, code).alias("price_plan_code"))


def shop_order_lines_enriched(lines: DataFrame) -> DataFrame:
    """Order lines with strength, flavour, instruction and price-plan code from
    their active options."""
    dl = distinct_lines(lines)
    opts = _exploded_options(dl).filter(F.col("status") == "A")
    named = opts.filter(~is_blank(F.col("variant_name")))
    lname = F.lower(F.col("option_name"))

    def pick(word: str, value: Column) -> Column:
        return F.min(F.when(lname.contains(word), F.struct(F.col("option_id").alias("i"), value.alias("v"))))

    keys = ["_sdc_source_key_order_id", "_sdc_level_0_id"]
    attrs = named.groupBy(*keys).agg(
        pick("strength", F.col("variant_name")).alias("_s"),
        pick("flavor", title_case(F.col("variant_name"))).alias("_f"),
        pick("instruct", F.lower(F.col("variant_name"))).alias("_i"))
    codes = shop_options(lines).filter(F.col("price_plan_code").isNotNull()) \
        .select(F.col("option_id").alias("_oid"), "price_plan_code")
    plans = opts.join(codes, F.col("option_id") == F.col("_oid")).groupBy(*keys).agg(
        F.min(F.struct("option_id", "price_plan_code")).alias("_p"))
    out = dl.join(attrs, keys, "left").join(plans, keys, "left")
    instr = F.col("_i.v")
    return out.select(
        F.col("_sdc_source_key_order_id").alias("order_id"), F.col("_sdc_level_0_id").alias("line_id"),
        "product_id", "product", F.col("amount").alias("quantity"), "price", "subtotal",
        F.col("_s.v").alias("strength"), F.col("_f.v").alias("flavor"),
        F.when(instr == "-", F.lit(None)).otherwise(instr).alias("instruction"),
        F.col("_p.price_plan_code").alias("price_plan_code"))


def _shipping_fields(s: Column) -> list[Column]:
    low = F.lower(s)
    cls = (F.when(low.contains("pickup"), "Pickup").when(low.contains("free"), "Free")
           .when(low.contains("expedited") | low.contains("overnight"), "Overnight")
           .otherwise("Standard"))
    carrier = (F.when(low.contains("fedex"), "FEDEX").when(low.contains("ups"), "UPS")
               .when(low.contains("usps"), "USPS").when(low.contains("dhl"), "DHL"))
    method = blank_to_null(F.trim(F.regexp_replace(s, r"Discount|\(.*\)$", "")))
    return [method.alias("shipping_method"), cls.alias("shipping_class"), carrier.alias("shipping_carrier")]


def shop_order_shipping(orders: DataFrame) -> DataFrame:
    """One row per shipment of each current order."""
    o = current_orders(orders).select("order_id", F.explode("shipping").alias("s"))
    m, c, k = _shipping_fields(F.col("s.shipping"))
    return o.select("order_id", m, F.trim(F.col("s.rate")).try_cast("decimal(18,4)").alias("rate"),
                    c, k, blank_to_null(F.col("s.delivery_time")).alias("delivery_time"))


def shop_order_cold_chain(enriched_lines: DataFrame, products: DataFrame) -> DataFrame:
    p = products.select(F.col("product_id").alias("_pid"), "cold_shipping")
    j = enriched_lines.join(p, F.col("product_id") == F.col("_pid"))
    agg = j.groupBy("order_id").agg(F.coalesce(F.bool_or("cold_shipping"), F.lit(False)).alias("cold_shipping"))
    return agg.select("order_id", "cold_shipping",
                      F.when(F.col("cold_shipping"), 1).otherwise(2).alias("rank"))


# Order status codes and their names.
ORDER_STATUSES = {
    "P": "Awaiting Fulfillment", "C": "Complete", "O": "Open", "F": "Failed", "D": "Declined",
    "B": "Backordered", "I": "Cancelled", "Y": "Awaiting Call", "A": "Confirm Order Details",
    "E": "Fraud Checking", "G": "Processed", "H": "Pending Review", "J": "Processed (PK)",
    "K": "New Patient Order", "L": "Pending VET Approval",
}
ORDER_TIER_BOUNDS = [15, 30] + list(range(60, 331, 30))


def shop_orders_fact(orders: DataFrame, cold_chain: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Order fact per current order: ids, amounts, decoded status, flags, days
    open, tenure tier, first shipping method, cold chain and PO number."""
    as_of = as_datetime(as_of)
    o = current_orders(orders)
    seg = shop_segment_owner(orders).select(F.col("account_id").alias("_seg_user"), "first_order_date")
    cc = cold_chain.select(F.col("order_id").alias("_cc_order"), "cold_shipping")
    o = o.join(seg, o["user_id"] == F.col("_seg_user"), "left").join(
        cc, o["order_id"] == F.col("_cc_order"), "left")
    status_map = F.create_map(*[x for kv in ORDER_STATUSES.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    odate = F.to_date(order_time())
    since = F.datediff(odate, F.to_date("first_order_date"))
    method = _shipping_fields(F.try_element_at(F.col("shipping"), F.lit(1)).getField("shipping"))[0]
    po = F.when(F.col("b_lastname").contains("#"), F.split_part(F.col("b_lastname"), F.lit("#"), F.lit(2))) \
        .otherwise(digits_only(F.col("b_lastname")))
    account = shop_account_id()
    return o.select(
        "order_id", account.alias("account_id"),
        F.concat_ws(":", account, F.coalesce("pet_id", F.lit(""))).alias("patient_id"),
        shop_doctor_id().alias("doctor_id"),
        order_time().alias("order_date"),
        F.col("total").alias("order_amount"),
        (F.col("total") - F.col("tax_subtotal") - F.col("shipping_cost")).cast("decimal(18,4)")
        .alias("gross_amount"),
        F.col("status").alias("status_code"),
        F.try_element_at(status_map, F.col("status")).alias("status"),
        (F.col("user_id").isNull() | (F.col("user_id") == "0")).alias("is_guest_order"),
        (F.col("is_order_due") == "y").alias("is_order_due"),
        F.when(F.col("status").isin("C", "I"), F.lit(None))
        .otherwise(F.datediff(date_lit(as_of), odate)).cast("int").alias("days_open"),
        F.when(since.isNull(), "360+").otherwise(tier_by_bounds(since, ORDER_TIER_BOUNDS, "360+"))
        .alias("days_since_first_order_tier"),
        blank_to_null(po).alias("po_nbr"),
        method.alias("shipping_method"),
        "cold_shipping",
    )


def shop_segment_patient(fact: DataFrame) -> DataFrame:
    return fact.groupBy("patient_id").agg(
        F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"),
        F.count_distinct("order_id").alias("nbr_orders"), F.max("order_id").alias("last_order_id"))


def drug_form_of(product: Column) -> Column:
    """Dose form named last in a product title, upper-cased."""
    stripped = F.trim(F.regexp_replace(product, r"-|x|X|[0-9]|/|\"|\(.*\)|S$|s$", ""))
    return F.upper(F.split_part(stripped, F.lit(" "), F.lit(-1)))


def drug_form_images(products_clean: DataFrame) -> DataFrame:
    p = products_clean.withColumn("drug_form", drug_form_of(F.col("product"))) \
        .filter(F.trim(F.col("drug_form")) != "")
    best = best_per_key(p, ["drug_form"], [F.col("updated_date").desc_nulls_last(),
                                           F.col("product_id").desc()])
    return best.select("drug_form", "product_id", "image_path")
