"""Web archives: writing pages as WARC records and reading records back.

A record starts with the line ``WARC/1.0``, but so may a line of a payload.
Tasks therefore only propose records: each place with that line points to
where the next record would start.  Pointer jumping from the start of each
file keeps the records that the chain reaches; whatever lies between them is
payload.
"""

from __future__ import annotations

import base64
import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxlens.session import work_dir
from rxlens.sources.io import stored

MAGIC = b"WARC/1.0\r\n"
END = b"\r\n\r\n"
#: Revisits are joined to the pages by broadcast up to this many.
BROADCAST_ROWS = 500_000


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_warc(pages: DataFrame, path: str, date: str, key: str = "page_id", url: str = "url", payload: str = "html",
               least_bytes: int = 0) -> None:
    """Write a record for each row of ``pages`` under the new folder ``path``.

    Of equal payloads of at least ``least_bytes`` bytes only that with the
    largest key is stored, as a response; the others become revisits of it.
    A missing payload counts as empty, a missing URL is left out, and rows
    without a key are not written.
    """

    @F.arrow_udf("string")
    def digest(payloads: pa.Array) -> pa.Array:
        return pa.array([sha1_base32(x.as_py().encode()) for x in payloads], pa.string())

    rows = pages.select(F.col(key).alias("id"), F.col(url).alias("url"), F.coalesce(payload, F.lit("")).alias("payload")).where("id is not null")
    rows = rows.withColumn("bytes", F.octet_length("payload")).withColumn("digest", digest("payload"))
    folder = work_dir(pages.sparkSession, "warc-digests")
    digests = stored(rows.where(F.col("bytes") >= least_bytes).select("id", "digest"), folder, "digests")
    kept = digests.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = stored(digests.join(kept, "digest").where("id <> refers_to").select("id", "refers_to").distinct(), folder, "revisits")
    few = revisits.count() <= BROADCAST_ROWS
    rows = rows.join(F.broadcast(revisits) if few else revisits, "id", "left")

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    urn = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
    again = F.col("refers_to").isNotNull()
    record = F.concat(
        F.lit(MAGIC.decode()), line("WARC-Type", F.when(again, "revisit").otherwise("response")), line("WARC-Record-ID", urn("id")),
        line("WARC-Date", F.lit(date)), F.coalesce(line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")), F.coalesce(line("WARC-Refers-To", urn("refers_to")), F.lit("")),
        line("Content-Length", F.when(again, 0).otherwise(F.col("bytes")).cast("string")), F.lit("\r\n"),
        F.when(again, "").otherwise(F.col("payload")))
    rows.select(record.alias("value")).write.option("lineSep", END.decode()).text(path)


def _fields(head: bytes) -> dict[bytes, bytes]:
    pairs = (x.partition(b":") for x in head.split(b"\r\n"))
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _segments(spark: SparkSession, path: str) -> DataFrame:
    """The archives cut at every MAGIC, with file and start of the split."""
    return spark.read.option("lineSep", MAGIC.decode()).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.col("value").cast("binary").alias("value"))


_PLACED = "file string, block long, at long"


def _placed(batches):
    """Each segment with its place in its split, which Spark reads in order."""
    here, at = None, 0
    for b in batches:
        for file, block, value in zip(b["file"].to_pylist(), b["block"].to_pylist(), b["value"]):
            if here != (file, block):
                here, at = (file, block), 0
            value = value.as_py()
            yield file, block, at, value
            at += len(value) + len(MAGIC)


def _proposals(batches):
    """What each segment would be as a record.  ``joined`` says that the
    segment before it in the split points to it."""
    before = None
    rows = []

    def batch():
        names = ["file", "block", "at", "size", "successor", "joined", "type", "id", "refers_to", "content_length", "payload_bytes", "payload_digest"]
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    for file, block, at, value in _placed(batches):
        head, found, rest = value.partition(END)
        fields = _fields(head) if found else {}
        size = int(n) if (n := fields.get(b"content-length", b"")).isdigit() and len(n) < 19 else None
        successor = None if size is None else at + len(head) + len(END) + size + len(END) + len(MAGIC)
        whole = size is not None and len(rest) >= size
        text = lambda name: fields[name].decode("utf-8", "replace") if name in fields else None
        rows.append((file, block, at, len(value) + len(MAGIC), successor, before == (file, block, at), text(b"warc-type"), text(b"warc-record-id"),
                     text(b"warc-refers-to"), size, size if whole else None, sha1_base32(rest[:size]) if whole else None))
        before = (file, block, successor)
        if len(rows) == 5000:
            yield batch()
            rows = []
    if rows:
        yield batch()


def _reached(segments: DataFrame, folder: str) -> DataFrame:
    """The segments on the chain that starts at the first one of each file.

    Segments that point to their neighbour form runs, and a run also starts
    where another run points to, so jumping only has to cover the runs.
    """
    places = ["file", "offset"]
    ends = segments.withColumn("next_joined", F.lead("joined").over(Window.partitionBy("file", "block").orderBy("offset")))
    targets = ends.where("successor is not null and not coalesce(next_joined, false)").select("file", F.col("successor").alias("offset")).distinct()
    marked = segments.join(targets.withColumn("target", F.lit(True)), places, "left").withColumn(
        "head", F.when(~F.col("joined") | F.col("target").isNotNull(), F.col("offset")))
    within = Window.partitionBy("file", "block").orderBy("offset")
    runs = stored(marked.withColumn("run", F.last("head", True).over(within)).drop("head", "target"), folder, "runs")
    jumps = runs.groupBy("file", "run").agg(F.max_by("successor", "offset").alias("to")).where("to is not null")
    reached = runs.where("offset = 0").select("file", "run").distinct()
    heads, step, size = runs.where("offset = run").select("file", "run"), 0, -1
    jumps = jumps.join(heads.withColumnRenamed("run", "to"), ["file", "to"], "left_semi").select("file", "run", "to")
    while True:
        further = reached.join(jumps, ["file", "run"]).select("file", F.col("to").alias("run"))
        reached = stored(reached.union(further).distinct(), folder, f"reached-{step}")
        if (now := reached.count()) == size:
            return runs.join(reached, ["file", "run"], "left_semi")
        size = now
        onward = jumps.select("file", F.col("run").alias("to"), F.col("to").alias("end"))
        jumps = stored(jumps.join(onward, ["file", "to"]).select("file", "run", F.col("end").alias("to")), folder, f"jumps-{step}")
        step += 1


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records under ``path``: file, offset, type, id, refers_to,
    content_length, payload_bytes and payload_digest.

    The last two describe the payload as read.  A record that ends before its
    Content-Length, or has none, ends the chain of its file; without a whole
    payload both are null.  An empty folder gives no record.
    """
    folder = work_dir(spark, "warc-index")
    schema = f"{_PLACED}, size long, successor long, joined boolean, type string, id string, refers_to string, content_length long, payload_bytes long, payload_digest string"
    found = stored(_segments(spark, path).mapInArrow(_proposals, schema), folder, "proposals")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = found.groupBy("file", "block").agg(F.sum("size").alias("bytes")).withColumn("base", F.coalesce(F.sum("bytes").over(before), F.lit(0))).drop("bytes")
    # The text before the first MAGIC of a file is no record; offsets count from that MAGIC.
    found = found.join(blocks, ["file", "block"]).where("base + at > 0").withColumn("offset", F.col("base") + F.col("at") - len(MAGIC))
    found = found.withColumn("successor", F.col("successor") + F.col("base") - len(MAGIC))
    records = stored(_reached(found, folder), folder, "records")
    columns = ["file", "offset", "type", "id", "refers_to", "content_length", "payload_bytes", "payload_digest"]
    cut = records.where("payload_bytes is null and content_length is not null")
    if not cut.take(1):
        return records.select(columns)

    # Payloads with MAGIC inside: put their segments together again.
    inside = found.join(records.select("file", "offset"), ["file", "offset"], "left_anti").select("file", "block", "at", "offset", F.lit(None).cast("long").alias("record"))
    inside = inside.union(cut.select("file", "block", "at", "offset", F.col("offset").alias("record")))
    inside = inside.withColumn("record", F.last("record", True).over(Window.partitionBy("file").orderBy("offset"))).where("record is not null")

    def raw(batches):
        for file, block, at, value in _placed(batches):
            yield pa.RecordBatch.from_pydict({"file": [file], "block": [block], "at": [at], "value": [value]})

    parts = _segments(spark, path).mapInArrow(raw, f"{_PLACED}, value binary").join(inside, ["file", "block", "at"])
    whole = parts.groupBy("file", "record").agg(F.array_sort(F.collect_list(F.struct("offset", "value"))).alias("parts"))

    @F.arrow_udf("payload_bytes long, payload_digest string")
    def measured(column: pa.Array) -> pa.Array:
        out = []
        for x in column:
            head, _, rest = MAGIC.join(p["value"] for p in x.as_py()).partition(END)
            size = int(_fields(head)[b"content-length"])
            out.append((size, sha1_base32(rest[:size])) if len(rest) >= size else (None, None))
        return pa.StructArray.from_arrays([pa.array([x[0] for x in out], pa.int64()), pa.array([x[1] for x in out], pa.string())], ["payload_bytes", "payload_digest"])

    mended = whole.select("file", F.col("record").alias("offset"), measured("parts").alias("m")).select("file", "offset", F.col("m.payload_bytes").alias("b"), F.col("m.payload_digest").alias("d"))
    return (records.join(mended, ["file", "offset"], "left")
            .withColumns({"payload_bytes": F.coalesce("payload_bytes", "b"), "payload_digest": F.coalesce("payload_digest", "d")}).select(columns))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Give revisits the payload size and digest of the response they name."""
    responses = records.where("type = 'response'").groupBy(F.col("id").alias("refers_to")).agg(
        F.max("payload_bytes").alias("payload_bytes"), F.max("payload_digest").alias("payload_digest"))
    again = F.col("type").eqNullSafe("revisit")
    revisits = records.where(again).drop("payload_bytes", "payload_digest").join(responses, "refers_to", "left")
    return records.where(~again).unionByName(revisits.select(records.columns))
