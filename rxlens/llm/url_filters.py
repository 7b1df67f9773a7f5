"""Allowing and blocking URLs by a list of hosts and path prefixes.

The list is held in a blocked Bloom filter.  Every way in which a URL could be
listed is looked up there; the few possible hits go to an exact join with the
list, which removes the false ones.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The filter has two bytes for each entry up to this many bytes; a longer
#: list only sends more false hits to the join.
MOST_BYTES = 1 << 26


def with_url_parts(rows: DataFrame, url: str = "url") -> DataFrame:
    """Add host (A-Z lower-cased) and path; both are empty without ``://``."""
    after = F.when(F.col(url).contains("://"), F.regexp_replace(F.col(url), r"(?s)^.*?://", "")).otherwise("")
    host = F.regexp_extract(after, r"^[^/?#]*", 0)
    path = F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)
    return rows.withColumn("host", F.translate(host, string.ascii_uppercase, string.ascii_lowercase)).withColumn("path", path)


def _block(h: Column, blocks: int) -> Column:
    return F.shiftrightunsigned(h, 40) % blocks


def _mask(h: Column) -> Column:
    """Four bits of a 64-bit block."""
    mask = F.lit(0).cast("long")
    for at in (0, 6, 12, 18):
        bit = F.shiftrightunsigned(h, at).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    return mask


def bloom_filter(rules: DataFrame) -> np.ndarray:
    """The blocks of a filter over the (host, path) of ``rules``; Spark ORs
    the bits of each block, so only the filter itself reaches the driver."""
    blocks = 1 << max(0, min(rules.count() * 2 // 8, MOST_BYTES // 8)).bit_length()
    keys = rules.select(F.xxhash64("host", "path").alias("h"))
    rows = keys.select(_block(F.col("h"), blocks).alias("block"), _mask(F.col("h")).alias("mask")).groupBy("block").agg(F.bit_or("mask").alias("mask"))
    out = np.zeros(blocks, np.int64)
    got = rows.toArrow()
    out[got["block"].to_numpy()] = got["mask"].to_numpy()
    return out


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow", url: str = "url") -> DataFrame:
    """``pages`` with host, path, rule and verdict; columns of these names are
    replaced.

    ``rules`` has host, path and verdict.  A rule fits its host and every
    subdomain if the URL's path starts with its path.  The longest fitting
    rule gives the verdict, of equally long ones that with the longer host,
    and "block" if one rule is listed with both verdicts.  A URL without a
    rule gets ``otherwise`` and no rule.
    """
    rules = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    lengths = [r[0] for r in rules.select(F.length("path")).distinct().collect()]
    pages = with_url_parts(pages.drop("rule", "verdict"), url)
    if not lengths:
        return pages.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(otherwise)})
    filled = bloom_filter(rules)
    shared = pages.sparkSession.sparkContext.broadcast(filled)

    @F.arrow_udf("boolean")
    def maybe_listed(blocks: pa.Array, masks: pa.Array) -> pa.Array:
        m = masks.to_numpy(zero_copy_only=False)
        return pa.array(shared.value[blocks.to_numpy(zero_copy_only=False)] & m == m)

    urls = pages.select("host", "path").distinct()
    names = F.split("host", r"\.")
    ways = urls.select(F.col("host").alias("url_host"), F.col("path").alias("url_path"), names.alias("names"),
                       F.explode(F.sequence(F.lit(1), F.size(names))).alias("i"))
    ways = ways.withColumn("host", F.expr("array_join(slice(names, i, size(names)), '.')"))
    ways = ways.withColumn("n", F.explode(F.array(*map(F.lit, lengths)))).where("length(url_path) >= n")
    ways = ways.select("url_host", "url_path", "host", F.expr("left(url_path, n)").alias("path")).withColumn("h", F.xxhash64("host", "path"))
    hits = ways.where(maybe_listed(_block(F.col("h"), len(filled)), _mask(F.col("h"))))
    fits = hits.join(rules, ["host", "path"]).groupBy("url_host", "url_path").agg(F.max(F.struct(
        (F.length("host") + F.length("path")).alias("size"), F.length("host").alias("host_size"),
        F.concat("host", "path").alias("rule"), "verdict")).alias("best"))
    fits = fits.select(F.col("url_host").alias("host"), F.col("url_path").alias("path"), "best.rule", "best.verdict")
    return pages.join(fits, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(otherwise)))
