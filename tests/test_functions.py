"""Column helpers and reusable operators on small rows built here, odd rows included."""

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from rxlens.functions.text import clean_email, pharmacy_key, shop_key, title_case
from rxlens.operators import checks as q
from rxlens.operators.reshape import histogram, pivot, top_values, union_relations, unpivot
from rxlens.plans.shop import birth_date, drug_form_of, pet_sex, species_code, species_group


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_title_case_after_any_non_alphanumeric(spark):
    assert _one(spark, title_case(F.col("v")), "mary-jo o'neil") == "Mary-Jo O'Neil"
    assert _one(spark, title_case(F.col("v")), "  ANN  smith") == "  Ann  Smith"
    assert _one(spark, title_case(F.col("v")), None) is None


@pytest.mark.parametrize("raw,expected", [
    (" A@B.Com ", "a@b.com"), ("a@b", None), ("x@ggvcp.example", None), ("X@GGCVP.example", None),
    (None, None), ("", None),
])
def test_clean_email(spark, raw, expected):
    assert _one(spark, clean_email(F.col("v")), raw) == expected


def test_clean_email_is_idempotent(spark):
    once = _one(spark, clean_email(F.col("v")), "  Jo.Doe@Example.ORG ")
    assert _one(spark, clean_email(F.col("v")), once) == once


def test_match_keys(spark):
    assert _one(spark, pharmacy_key(F.col("v")), "O'Neil, Mary-Jo") == "oneilmaryjo"
    assert _one(spark, shop_key(F.col("v")), "O'Neil, Mary-Jo") == "o'neilmaryjo"
    assert _one(spark, shop_key(F.col("v")), " - ") is None


@pytest.mark.parametrize("text,expected", [
    ("03.14.85", dt.date(1985, 3, 14)), ("2015", dt.date(2015, 1, 1)), ("3/2015", dt.date(2015, 3, 1)),
    ("3-2015", None), ("13/01/2015", None), ("02/30/2015", None), ("1/2/05", dt.date(2005, 1, 2)),
    ("12 25 1999", dt.date(1999, 12, 25)), ("", None), (None, None), ("about 3 years", None),
])
def test_birth_dates(spark, text, expected):
    assert _one(spark, birth_date(F.col("v")), text) == expected


def test_species_and_sex(spark):
    assert _one(spark, species_group(F.col("v")), "Chihuahua") == "dog"
    assert _one(spark, species_code(F.col("v")), "Guinea pig") == "swine"
    assert _one(spark, species_group(F.col("v")), "Bearded Dragon") == "reptile"
    assert _one(spark, species_group(F.col("v")), "axolotl") is None
    assert _one(spark, pet_sex(F.col("v")), "Female spayed") == "Female"
    assert _one(spark, pet_sex(F.col("v")), "MN") == "Male"


def test_pivot_counts_absent_values_as_zero(spark):
    df = spark.createDataFrame([("S", "red"), ("S", "blue"), ("S", "red"), ("M", "red")], "size string, color string")
    out = {r["size"]: (r["red"], r["blue"]) for r in pivot(df, ["size"], "color", ["red", "blue"]).collect()}
    assert out == {"S": (2, 1), "M": (1, 0)}


def test_unpivot_keeps_null_values(spark):
    df = spark.createDataFrame([(1, "S", None, "ok"), (2, "M", "red", "ok")],
                               "id int, size string, color string, status string")
    out = unpivot(df, exclude=["ID", "status"])
    assert out.count() == 4
    assert out.filter(F.col("value").isNull()).count() == 1
    assert out.columns == ["id", "status", "field_name", "value"]


def test_histogram_edges_and_empty_buckets(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (49.99,), (50.0,), (499.99,), (500.0,), (None,)], "amount double")
    rows = {r["bucket"]: r for r in histogram(df, "amount", 0, 500, 10).collect()}
    assert sorted(rows) == list(range(12))
    assert rows[0]["nbr_fills"] == 1 and rows[1]["nbr_fills"] == 2 and rows[2]["nbr_fills"] == 1
    assert rows[10]["nbr_fills"] == 1 and rows[11]["nbr_fills"] == 1 and rows[5]["nbr_fills"] == 0
    assert rows[0]["lower_bound"] is None and rows[1]["lower_bound"] == 0.0 and rows[1]["upper_bound"] == 50.0


def test_top_values_include_null(spark):
    df = spark.createDataFrame([("C",), ("C",), (None,), ("P",), (None,), ("A",)], "status string")
    rows = [(r["value"], r["nbr_rows"], r["rank"]) for r in top_values(df, "status").orderBy("rank").collect()]
    assert rows == [("C", 2, 1), (None, 2, 2), ("A", 1, 3), ("P", 1, 4)]
    assert top_values(df, "status", 2).count() == 2


def test_union_relations_aligns_schemas(spark):
    a = spark.createDataFrame([(1, "x")], "ID bigint, name string")
    b = spark.createDataFrame([("y", 2.5)], "Name string, extra double")
    out = union_relations([("a", a), ("b", b)])
    assert out.columns == ["_source_relation", "ID", "name", "extra"]
    rows = sorted(out.collect(), key=lambda r: r["_source_relation"])
    assert rows[0]["ID"] == 1 and rows[1]["name"] == "y" and rows[1]["ID"] is None
    with pytest.raises(ValueError):
        union_relations([("a", a)], include=["ID"], exclude=["name"])


def _failures(check):
    return check.failures.first()["failures"]


@pytest.mark.parametrize("gaps,ranges", [
    ("not_allowed", [(0, 1), (1, 2), (2, 3)]),
    ("allowed", [(0, 1), (2, 3), (3, 4)]),
    ("required", [(0, 1), (2, 3), (4, 5)]),
])
def test_mutually_exclusive_ranges_pass(spark, gaps, ranges):
    df = spark.createDataFrame(ranges, "lo int, hi int")
    assert _failures(q.check_mutually_exclusive_ranges("r", df, "lo", "hi", gaps=gaps)) == 0


def test_mutually_exclusive_ranges_fail(spark):
    df = spark.createDataFrame([(0, 2), (1, 3), (5, 4), (None, 9)], "lo int, hi int")
    assert _failures(q.check_mutually_exclusive_ranges("r", df, "lo", "hi")) == 3


def test_equality_check_counts_both_differences(spark):
    a = spark.createDataFrame([(1,), (2,), (3,)], "v int")
    b = spark.createDataFrame([(1,)], "v int")
    assert _failures(q.check_equality("e", a, b)) == 4


def test_unique_and_relationship_checks(spark):
    df = spark.createDataFrame([(1, 10), (1, 11), (2, None), (None, 12), (None, 13)], "k int, ref int")
    parent = spark.createDataFrame([(10,)], "id int")
    assert _failures(q.check_unique_where("u", df, "k")) == 1
    assert _failures(q.check_unique_combination("c", df.select("k"), ["k"])) == 2
    assert _failures(q.check_relationships_where("r", df, "ref", parent, "id")) == 3
    assert _failures(q.check_at_least_one("a", df.filter("k = 99"), "k")) == 1
    assert _failures(q.check_not_constant("n", df.filter("k = 1"), "k")) == 1


def test_drug_form_of_product_title(spark):
    assert _one(spark, drug_form_of(F.col("v")), "Carprofen 75 mg chewable tablets") == "TABLET"
    assert _one(spark, drug_form_of(F.col("v")), "Otic solution (2 x 15 ml)") == "SOLUTION"


def test_global_rank_matches_sorting(spark):
    from rxlens.operators.reshape import global_rank

    rows = [(i % 97, f"v{i:04d}") for i in range(2000)]
    df = spark.createDataFrame(rows, "n int, value string").repartition(7)
    ranked = global_rank(df, [F.col("n").desc(), F.col("value").asc()]).collect()
    got = sorted((r["rank"], r["n"], r["value"]) for r in ranked)
    want = [(i + 1, n, v) for i, (n, v) in enumerate(sorted(rows, key=lambda t: (-t[0], t[1])))]
    assert got == want


def test_product_keys_drop_a_plural_before_a_bracket(spark):
    from rxlens.functions.text import product_key

    row = spark.createDataFrame([("ear drops(10ml)", "oral gels")], "a string, b string").select(
        product_key(F.col("a"), ("oral",)).alias("whole"), product_key(F.col("a"), ("oral",), suffix=False).alias("bare"),
        product_key(F.col("b"), ("oral",)).alias("plural")).first()
    assert tuple(row) == ("eardrops10ml", "eardrop", "gel")


def test_overlaps_in_one_group_split_between_tasks(spark):
    rows = [(1, i, i, i + (2 if i % 10 == 0 else 1)) for i in range(200)] + [(2, 1000, 5, 4)]
    df = spark.createDataFrame(rows, "pet int, id int, lo int, hi int")
    check = q.check_mutually_exclusive_ranges("r", df, "lo", "hi", ["pet"], order_tiebreak=["id"])
    assert _failures(check) == 21
    assert {r["id"] for r in check.offending.collect()} == {*range(0, 200, 10), 1000}


def test_results_of_unequal_size_fail_the_row_count(spark):
    assert _failures(q.check_equal_rowcount("r", spark.range(5), spark.range(3))) == 2
