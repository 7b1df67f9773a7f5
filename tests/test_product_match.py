"""Shop products find their pharmacy drug by each rule, and orders follow them."""

import pytest

from rxlens import shop_jobs
from tests.sources_builder import write_sources

# Made-up products and drugs for the test: rank, product name, drug name.
PAIRS = [
    (1, "Abcdine 5 mg Tablets", "ABCDINE 5MG TABLET"),
    (2, "Bcdeine 5 mg Tablet", "BCDEINE 5MG TABLET (NEW)"),
    (3, "Cdefine 5 mg Tablet", "CDEFINE HCL 5MG TABLET"),
    (4, "Defgine 5 mg (box)", "DEFGINE 5MG"),
    (5, "Efghine 5 mg (box)", "EFGHINE 5MG (NEW)"),
    (6, "Fghiine 5 mg (box)", "FGHIINE SULFATE 5MG"),
    (7, "Ghijine 5 mg suspension", "GHIJINE MALEATE 5MG SOLUTION"),
    (8, "Hijkine suspension (box)", "HIJKINE MALEATE SOLUTION"),
    (9, "Ijkline Transdermal 5 mg Gel", "IJKLINE PLO 5MG"),
    (9, "Klmnine Topi-Click 5 mg", "KLMNINE TOPICLICK"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    products = [{"product_id": f"p{i}", "product": p, "updated_timestamp": "1"} for i, (_, p, _) in enumerate(PAIRS)]
    products += [{"product_id": "code", "product": "Other", "product_code": "QC-1"},
                 {"product_id": "none", "product": None}, {"product_id": "old", "product": "Lmnoine"},
                 {"product_id": "tie", "product": "Mnopine"}]
    drugs = [{"drug_id": i, "drug": d, "active": "Y"} for i, (_, _, d) in enumerate(PAIRS)]
    drugs += [{"drug_id": 77, "drug": "UNLIKE", "quick_code": "qc-1", "active": "Y"}, {"drug_id": 78, "drug": None, "active": "Y"},
              {"drug_id": 99, "drug": "LMNOINE", "active": "N"},
              {"drug_id": 100, "drug": "MNOPINE", "active": "Y", "m_price_template_id": 1, "compound_flag": "Y"},
              {"drug_id": 101, "drug": "MNOPINE", "active": "Y"}, {"drug_id": 103, "drug": "MNOPINE", "active": "Y", "compound_flag": "Y"},
              {"drug_id": 102, "drug": "MNOPINE", "active": "Y", "compound_flag": "Y"}]
    orders = [{"order_id": f"o{i}", "user_id": "u", "pet_id": "pet", "timestamp": str(86400 * i), "status": "C"} for i in (1, 2)]
    lines = [{"_sdc_source_key_order_id": f"o{i}", "_sdc_level_0_id": 0, "product_id": "p0", "amount": 1} for i in (1, 2)]
    return write_sources(spark, str(tmp_path_factory.mktemp("products")), {
        "shop_products": products, "drug_master": drugs, "shop_orders": orders, "shop_order_lines": lines})


def test_each_rule_links_its_pair(spark, folder):
    got = {r["product_id"]: (r["drug_id"], r["rank"]) for r in shop_jobs.product_crosswalk_job(spark, folder).collect()}
    want = {f"p{i}": (i, rank) for i, (rank, _, _) in enumerate(PAIRS)}
    # No price plan comes first, then compounds, then the smallest id.
    assert got == want | {"code": (77, 77), "none": (None, 88), "old": (99, 99), "tie": (102, 1)}


def test_products_and_orders_carry_the_drug(spark, folder):
    named = {r["product_id"]: r["ips_drug"] for r in shop_jobs.shop_products_enriched_job(spark, folder).collect()}
    assert named["p0"] == "ABCDINE 5MG TABLET" and named["none"] is None
    last = shop_jobs.last_order_per_drug_job(spark, folder).collect()
    assert [(r["drug_id"], r["order_id"], r["product_id"]) for r in last] == [(0, "o2", "p0")]
