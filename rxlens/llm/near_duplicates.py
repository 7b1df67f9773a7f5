"""Near-duplicate documents by MinHash.

A document is the set of its five-word shingles.  One-permutation hashing
keeps the smallest hash of each of 128 bins; an empty bin borrows from a bin
that a fixed random sequence leads to (optimal densification).  Bands of five
bins are buckets, and every link is confirmed on the full sets.

Documents of a bucket are first compared with one hub each: a random one, then
the member that gained most links, as a group may resemble one original but
not each other.  In small buckets that still hold several components, all pairs
from different components follow.

In large ones each document is then described by its differences from one
member, the centre.  Two near copies of one text differ from it in few places,
so they can only be linked if they share some of these differences, or if both
have so few that a star around the closest member links them anyway.  Documents
meet at shared differences, rarest first: again at a hub, and then in pairs from
different components.  No pair that can be linked is left out.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxlens.llm.components import components
from rxlens.llm.grams import mix, runs, word_hashes
from rxlens.session import work_dir
from rxlens.sources.io import stored

BIN_BITS = 7
BINS = 1 << BIN_BITS
BAND = 5
#: Buckets of up to this many members are compared in pairs; in larger ones, members meet at shared differences.
SMALL = 16
_STARTS = np.arange(BINS, dtype=np.uint64) << np.uint64(64 - BIN_BITS)
_DONORS = np.random.default_rng(11).integers(0, BINS, (2048, BINS))


def shingles(text: str | None, words: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words, A-Z taken as
    a-z; a shorter text is one run, and one without words has none."""
    h = word_hashes((text or "").encode().lower())
    return np.unique(runs(h, min(words, len(h)))) if len(h) else h


def bands(found: np.ndarray) -> np.ndarray:
    """The bucket of each band for a set of sorted hashes."""
    at = np.searchsorted(found, _STARTS)
    least = found[np.minimum(at, len(found) - 1)]
    filled = (at < len(found)) & (least >> np.uint64(64 - BIN_BITS) == np.arange(BINS, dtype=np.uint64))
    empty = np.flatnonzero(~filled)
    for tries in (16, len(_DONORS)):
        if len(empty):
            hit = filled[_DONORS[:tries, empty]]
            first, some = hit.argmax(0), hit.any(0)
            least[empty[some]] = least[_DONORS[first[some], empty[some]]]
            empty = empty[~some]
    if len(empty):
        least[empty] = found[0]
    rows = least[:BINS // BAND * BAND].reshape(-1, BAND)
    return mix(runs_of_rows(rows) + np.arange(len(rows), dtype=np.uint64))


def runs_of_rows(rows: np.ndarray) -> np.ndarray:
    h = rows[:, 0].copy()
    for i in range(1, rows.shape[1]):
        h = mix(h) + rows[:, i]
    return h


def signatures(docs: DataFrame) -> DataFrame:
    """(id, n_shingles, same, buckets) for rows of (id, text); ``same`` is a
    digest of the whole set, null for an empty one."""

    def sign(batches):
        for b in batches:
            sizes, same, buckets = [], [], []
            for x in b["text"]:
                s = shingles(x.as_py())
                sizes.append(len(s))
                same.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
                buckets.append(bands(s).view(np.int64) if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [b["id"], pa.array(sizes, pa.int64()), pa.array(same, pa.binary()), pa.array(buckets, pa.list_(pa.int64()))],
                ["id", "n_shingles", "same", "buckets"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(sign, f"id {kind}, n_shingles long, same binary, buckets array<long>")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets have ``percent`` or more of their union in common."""

    @F.arrow_udf("boolean")
    def alike(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(left, right):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            both = np.sort(np.concatenate([x, y]))
            common = int((both[1:] == both[:-1]).sum())
            out.append(100 * common >= percent * (len(both) - common))
        return pa.array(out, pa.bool_())

    left, right = sets.select(F.col("id").alias("a"), F.col("s").alias("x")), sets.select(F.col("id").alias("b"), F.col("s").alias("y"))
    return pairs.join(left, "a").join(right, "b").where(alike("x", "y")).select("a", "b")


def differences(members: DataFrame, sets: DataFrame, percent: int, folder: str) -> DataFrame:
    """Where each of ``members`` (id, n, centre) can meet those it may be linked with.

    With D(x) the elements that only one of x and its centre has, x and y are
    linked if and only if ``(100 + percent) * |D(x) ^ D(y)| <= (100 - percent)
    * (|x| + |y|)``.  With ``weight(x) = (100 + percent) * |D(x)| - (100 -
    percent) * |x|`` they must share ``(weight(x) + weight(y)) / (2 * (100 +
    percent))`` elements of D.  If x must share k of its m elements with any
    partner, one of its m - k + 1 rarest is among them: these are ``meet``.
    ``most`` is the number of elements that x shares with anyone.
    """

    @F.arrow_udf("array<long>")
    def apart_from(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(left, right):
            x, y = np.frombuffer(x.as_buffer(), np.int64), np.frombuffer(y.as_buffer(), np.int64)
            out.append(np.setxor1d(x, y, assume_unique=True))
        return pa.array(out, pa.list_(pa.int64()))

    centres = sets.select(F.col("id").alias("centre"), F.col("s").alias("c"))
    found = stored(members.join(sets, "id").join(centres, "centre").select(
        "id", "n", "centre", (F.length("c") / 8).alias("centre_n"), apart_from("s", "c").alias("d"))
        .withColumn("weight", (100 + percent) * F.size("d") - (100 - percent) * F.col("n")), folder, "differences")
    each = found.select("id", "centre", F.explode("d").alias("x"))
    common = each.groupBy("centre", "x").count().where("count > 1")
    shared = each.join(common, ["centre", "x"]).groupBy("id").agg(F.sort_array(F.collect_list(F.struct("count", "x"))).alias("d"))
    least = found.groupBy("centre").agg(F.min(F.struct("weight", "id")).alias("closest"))
    must = F.greatest(F.lit(1), F.ceil((F.col("weight") + F.col("closest.weight")) / (2 * (100 + percent))),
                      F.ceil((F.col("weight") - (100 - percent) * F.col("centre_n")) / 200)).cast("int")
    most = F.coalesce(F.size("d.x"), F.lit(0))
    return stored(found.drop("d").join(shared, "id", "left").join(least, "centre").select(
        "id", "n", "centre", "weight", "closest", most.alias("most"),
        F.when(most >= must, F.slice("d.x", F.lit(1), most - must + 1)).alias("meet")), folder, "meeting")


def near_duplicates(docs: DataFrame, percent: int = 85, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_shingles, component_id, kept) for every row with a key.

    Documents are linked if their sets share at least ``percent`` of their
    union; a component is named by its smallest key, and that document is
    kept.  Documents without a word are linked with nothing.  Rows without a
    key are left out; rows that repeat a key each get their own result.
    """
    folder = work_dir(docs.sparkSession, "near-duplicates")
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).where("id is not null")
    signed = stored(signatures(docs), folder, "signatures")
    classes = signed.where("same is not null").groupBy("same").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n"), F.first("buckets").alias("buckets"))
    members = classes.select("same", "id", "n", F.explode("buckets").alias("bucket"))
    hub = F.struct(F.xxhash64("id", "bucket").alias("order"), "id", "n", "same")
    hubs = members.groupBy("bucket").agg(F.min(hub).alias("hub"), F.count("*").alias("size")).where("size > 1").drop("size")
    shared = stored(members.join(hubs, "bucket").select("bucket", "id", "n", "same", F.col("hub.id").alias("hub"), F.col("hub.n").alias("hub_n")),
                    folder, "shared")
    close = f"id <> hub and 100 * least(n, hub_n) >= {percent} * greatest(n, hub_n)"
    pairs = stored(shared.where(close).groupBy("id", "hub").count(), folder, "pairs")

    @F.arrow_udf("binary")
    def full_set(texts: pa.Array) -> pa.Array:
        return pa.array([shingles(x.as_py()).tobytes() for x in texts], pa.binary())

    wanted = shared.select("id", "same").distinct()
    again = docs.join(wanted, "id").select("id", "same", full_set("text").alias("s"))

    @F.arrow_udf("binary")
    def digest(sets: pa.Array) -> pa.Array:
        return pa.array([hashlib.blake2b(x.as_py(), digest_size=16).digest() for x in sets], pa.binary())

    sets = stored(again.where(digest("s") == F.col("same")).dropDuplicates(["id"]).select("id", "s"), folder, "sets")

    def apart(candidates: DataFrame, roots: DataFrame) -> DataFrame:
        """The pairs (a, b) whose documents are in different components."""
        of = lambda c: roots.select(F.col("id").alias(c), F.col("component").alias(f"{c}_root"))
        return (candidates.join(of("a"), "a", "left").join(of("b"), "b", "left")
                .where("coalesce(a_root, a) <> coalesce(b_root, b)").select("a", "b"))

    def central() -> DataFrame:
        """Each member of a bucket with the member that has most links."""
        degree = links.select(F.col("a").alias("id")).unionAll(links.select(F.col("b").alias("id"))).groupBy("id").count()
        rows = shared.join(degree, "id", "left").select("bucket", "id", "n", F.coalesce("count", F.lit(0)).alias("links"))
        best = rows.groupBy("bucket").agg(F.max(F.struct("links", "id", "n")).alias("best")).where("best.links > 0")
        rows = rows.join(best, "bucket").select("id", "n", F.col("best.id").alias("hub"), F.col("best.n").alias("hub_n"))
        return rows.where(close).select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct()

    most = Window.partitionBy("id").orderBy(F.desc("count"), "hub")
    first = pairs.withColumn("rank", F.row_number().over(most)).where("rank <= 2")
    links = stored(confirmed(first.select(F.col("id").alias("a"), F.col("hub").alias("b")), sets, percent), folder, "links-0")
    roots = components(links, folder, "roots-0")
    def join_up(candidates: DataFrame, name: str) -> None:
        """Confirm the candidates (a, b) and unite the components they link."""
        nonlocal links, roots
        found = stored(confirmed(candidates, sets, percent), folder, f"links-{name}")
        links = links.union(found)
        if found.take(1):
            # The components so far are stars already, so only the new links have to be worked in.
            roots = components(roots.select(F.col("id").alias("a"), F.col("component").alias("b")).union(found), folder, f"roots-{name}")

    def divided(rows: DataFrame, by: str, name: str) -> DataFrame:
        """The rows of groups that hold several components, with ``root``, the
        group's ``size`` and its largest component ``main``."""
        rows = rows.join(roots, "id", "left").withColumn("root", F.coalesce("component", "id")).drop("component")
        parts = rows.groupBy(by, "root").agg(F.countDistinct("id").alias("count")).groupBy(by).agg(
            F.sum("count").alias("size"), F.max(F.struct("count", "root")).alias("main"), F.count("*").alias("parts"))
        return stored(rows.join(parts.where("parts > 1").select(by, "size", F.col("main.root").alias("main")), by), folder, name)

    def across(rows: DataFrame, by: str, where: str) -> DataFrame:
        """Pairs from different components that meet in a group and satisfy ``where``."""
        return (rows.where("root <> main").alias("a").join(rows.alias("b"), by)
                .where("a.root <> b.root and (b.root = b.main or a.id < b.id)")
                .where(f"100 * least(a.n, b.n) >= {percent} * greatest(a.n, b.n)").where(where)
                .select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")).distinct())

    join_up(apart(central(), roots), "central")
    rows = divided(shared.select("bucket", "id", "n"), "bucket", "divided")
    join_up(across(rows.where(f"size <= {SMALL}"), "bucket", "true"), "small")
    rows = divided(rows.where(f"size > {SMALL}").select("bucket", "id", "n"), "bucket", "large")
    if rows.take(1):
        first = rows.groupBy("bucket").agg(F.min("id").alias("b"))
        groups = components(rows.join(first, "bucket").select(F.col("id").alias("a"), "b"), folder, "groups")
        members = rows.select("id", "n").distinct().join(groups, "id", "left").select("id", "n", F.coalesce("component", "id").alias("centre"))
        known = differences(members, sets, percent, folder)
        meeting = known.withColumn("x", F.explode("meet"))
        hubs = meeting.groupBy("centre", "x").agg(F.min(F.struct("weight", "id")).alias("hub"))
        stars = known.where("weight + closest.weight <= 0").select(F.col("id").alias("a"), F.col("closest.id").alias("b")).union(
            meeting.join(hubs, ["centre", "x"]).select("id", "hub.id"))
        join_up(apart(stars.where("a <> b").distinct(), roots), "stars")
        rest = divided(known.drop("closest"), "centre", "rest")
        if rest.take(1):
            meeting = rest.withColumn("x", F.explode("meet")).withColumn("place", F.struct("centre", "x"))
            join_up(across(meeting, "place", f"a.weight + b.weight <= {2 * (100 + percent)} * least(a.most, b.most) "
                                             "and array_intersect(a.meet, b.meet)[0] = a.x"), "meeting")

    named = classes.select("same", "id").join(roots, "id", "left").select("same", F.coalesce("component", "id").alias("component_id"))
    return (signed.join(named, "same", "left")
            .select(F.col("id").alias(key), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(key) == F.col("component_id")))
