"""Ordered-group positions and neighbours agree with plain windows, also when
one group spans many partitions."""

import random
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from rxlens.operators.sequence import group_sequence


def _expected(df, keys, order, carry):
    w = Window.partitionBy(*keys).orderBy(*order)
    whole = Window.partitionBy(*keys)
    return df.select("*", F.row_number().over(w).cast("long").alias("_seq"),
                     F.count(F.lit(1)).over(whole).alias("_group_size"),
                     *[F.first(c).over(w).alias(f"_first_{c}") for c in carry],
                     *[F.lag(c).over(w).alias(f"_prev_{c}") for c in carry],
                     *[F.lead(c).over(w).alias(f"_next_{c}") for c in carry])


def test_hot_group_spanning_partitions(spark):
    rnd = random.Random(5)
    rows = [(1, 1, rnd.randint(0, 10_000), i, f"r{i}") for i in range(6000)]  # one hot group
    rows += [(rnd.randint(2, 40), rnd.randint(1, 3), rnd.randint(0, 10_000), 10_000 + i, f"s{i}")
             for i in range(3000)]
    rows += [(None, 2, rnd.randint(0, 100), 20_000 + i, None) for i in range(50)]  # NULL key group
    df = spark.createDataFrame(rows, "pet bigint, drug bigint, t int, id bigint, v string").repartition(5)
    keys, order, carry = ["pet", "drug"], [F.col("t").asc(), F.col("id").asc()], ["v", "t"]
    # Small test data would otherwise be merged into one partition by adaptive execution.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = group_sequence(df, keys, order, carry)
        cols = _expected(df, keys, order, carry).columns
        got_rows = Counter(tuple(r) for r in got.select(*cols).collect())
        parts = df.orderBy("pet", "drug", "t", "id").withColumn("p", F.spark_partition_id()) \
            .filter("pet = 1 and drug = 1").select("p").distinct().count()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    want = _expected(df, keys, order, carry)
    assert got_rows == Counter(tuple(r) for r in want.collect())
    assert parts > 1  # the hot group was really split over several partitions


def test_single_rows_and_small_groups(spark):
    df = spark.createDataFrame([(1, 1, 5, 1, "a"), (1, 1, 3, 2, "b"), (2, 1, 1, 3, "c")],
                               "pet bigint, drug bigint, t int, id bigint, v string")
    got = {r["id"]: (r["_seq"], r["_group_size"], r["_first_v"], r["_prev_v"], r["_next_v"])
           for r in group_sequence(df, ["pet", "drug"], [F.col("t"), F.col("id")], ["v"]).collect()}
    assert got == {2: (1, 2, "b", None, "a"), 1: (2, 2, "b", "b", None), 3: (1, 1, "c", None, None)}
