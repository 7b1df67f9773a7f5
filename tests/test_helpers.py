"""Address keys, keyword picks, text helpers and catalog unions on built rows."""

from pyspark.sql import functions as F

from rxlens.functions.addresses import address_key, pick_by_keywords, text_position, text_right
from rxlens.sources.loading import union_catalog_tables


def test_address_key(spark):
    df = spark.createDataFrame([("12 Main Street, Floor 2",), ("O'Hara Drive #5",)], "a string")
    assert [r[0] for r in df.select(address_key("a")).collect()] == ["12mainstfl2", "oharadr5"]


def test_pick_by_keywords(spark):
    df = spark.createDataFrame([("12 Main St", "Lakeside Vet Clinic", None), ("1 Oak Rd", None, "x")],
                               "address string, note string, address2 string")
    got = [r[0] for r in df.select(pick_by_keywords(["address", "note", "address2"], ["vet", "clinic"],
                                                    F.col("address"))).collect()]
    assert got == ["Lakeside Vet Clinic", "1 Oak Rd"]


def test_text_right_and_position(spark):
    df = spark.createDataFrame([("abcdef",)], "s string")
    r = df.select(text_right("s", 2).alias("a"), text_right("s", -2).alias("b"), text_right("s", 9).alias("c"),
                  text_position("cd", "s").alias("p"), text_position("zz", "s").alias("q")).first()
    assert (r["a"], r["b"], r["c"], r["p"], r["q"]) == ("ef", "cdef", "abcdef", 3, 0)


def test_union_catalog_tables(spark):
    spark.createDataFrame([(1, "x")], "id bigint, v string").createOrReplaceTempView("feed_a")
    spark.createDataFrame([("y", 2)], "v string, id int").createOrReplaceTempView("feed_b")
    spark.createDataFrame([(3,)], "z int").createOrReplaceTempView("other_c")
    out = union_catalog_tables(spark, "FEED_%")
    assert out.columns == ["_source_relation", "id", "v"]
    assert sorted((r[0], r[1], r[2]) for r in out.collect()) == [("feed_a", 1, "x"), ("feed_b", 2, "y")]
