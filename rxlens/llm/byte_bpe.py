"""Byte-level BPE: encoding texts to token ids and decoding them to bytes.

Long texts are cut into overlapping chunks that are split into pre-tokens in
parallel.  Two neighbouring chunks agree from the first boundary that both
have in their overlap; the text is divided there, and the parts are encoded
independently.  Decoding joins the bytes of the ids.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What one token may span: English endings, letters, digits, other signs, each with one space before it, and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The pattern looks at most this many characters past a boundary.
LOOKAHEAD = 4


class ByteBpe:
    def __init__(self, ranks: bytes, pattern: str = PATTERN):
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={})
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.pattern = regex.compile(pattern)

    def encode(self, text: str) -> list[int]:
        return self.encoding.encode_ordinary(text)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def boundaries(self, text: str) -> list[int]:
        """Where the pre-tokens of ``text`` start."""
        return [m.start() for m in self.pattern.finditer(text)]


@lru_cache(maxsize=2)
def byte_bpe(ranks: bytes, pattern: str = PATTERN) -> ByteBpe:
    return ByteBpe(ranks, pattern)


def encode_documents(docs: DataFrame, ranks: bytes, result: Callable[[ByteBpe, list[int]], tuple], schema: str,
                     key: str = "doc_id", text: str = "text", chunk: int = 32_768, overlap: int = 1024) -> DataFrame:
    """Encode the whole text of every row and return its key with the columns
    ``schema`` that ``result`` makes of the token ids, for example the ids.

    A missing text counts as empty and has no ids.  Texts of more than
    ``chunk`` characters are encoded in chunks, and repeated ones once.  A
    long text with a pre-token that spans a whole overlap is encoded in one
    go.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    key_type = rows.schema["key"].dataType.simpleString()
    fields = docs.sparkSession.createDataFrame([], schema).toArrow().schema

    def finish(bpe: ByteBpe, keys: pa.Array, ids: Iterator[list[int]]) -> pa.RecordBatch:
        made = [result(bpe, x) for x in ids]
        columns = [pa.array([row[i] for row in made], f.type) for i, f in enumerate(fields)]
        return pa.RecordBatch.from_arrays([keys, *columns], ["key", *fields.names])

    def whole(batches):
        bpe = byte_bpe(shared.value)
        for b in batches:
            if b.num_rows:
                yield finish(bpe, b["key"], (bpe.encode(x.as_py()) for x in b["text"]))

    short = rows.where(F.length("text") <= chunk).mapInArrow(whole, f"key {key_type}, {schema}")

    long = rows.where(F.length("text") > chunk).withColumn("digest", F.sha2("text", 256))
    texts = long.select(F.col("digest").alias("key"), "text").groupBy("key").agg(F.first("text").alias("text"))
    chunks = texts.select("key", "text", F.explode(F.sequence(F.lit(0), F.expr(f"(length(text) - 1) div {chunk}"))).alias("part"))
    chunks = chunks.select("key", "part", F.expr(f"substring(text, part * {chunk} + 1, {chunk + overlap})").alias("text"))

    @F.arrow_udf("head array<int>, tail array<int>")
    def edges(column: pa.Array) -> pa.Array:
        bpe, heads, tails = byte_bpe(shared.value), [], []
        for x in column:
            t = x.as_py()
            starts = [s for s in bpe.boundaries(t) if s <= len(t) - LOOKAHEAD]
            heads.append([s for s in starts if s < overlap])
            tails.append([s - chunk for s in starts if s >= chunk])
        kind = pa.list_(pa.int32())
        return pa.StructArray.from_arrays([pa.array(heads, kind), pa.array(tails, kind)], ["head", "tail"])

    by_part = Window.partitionBy("key").orderBy("part")
    cuts = (
        chunks.select("key", "part", edges("text").alias("edges")).select("key", "part", "edges.*")
        .withColumn("next", F.lead("head").over(by_part))
        .withColumn("cut", F.array_min(F.array_intersect("tail", "next")))
        .select("key", "part", F.coalesce(F.lag("cut").over(by_part), F.lit(0)).alias("start"), "cut",
                F.col("next").isNull().alias("last"))
    )
    failed = F.max((~F.col("last") & F.col("cut").isNull()).cast("int")).over(Window.partitionBy("key")) == 1
    cuts = cuts.withColumn("failed", failed)
    divided = chunks.join(cuts.where("not failed"), ["key", "part"]).select(
        "key", "part", F.expr(f"substring(text, start + 1, if(last, {chunk + overlap}, {chunk} + cut) - start)").alias("text"))
    undivided = texts.join(cuts.where("failed").select("key").distinct(), "key").select("key", F.lit(0).alias("part"), "text")

    @F.arrow_udf("array<int>")
    def ids_of(column: pa.Array) -> pa.Array:
        bpe = byte_bpe(shared.value)
        return pa.array([bpe.encode(x.as_py()) for x in column], pa.list_(pa.int32()))

    def joined(group: pa.Table) -> pa.Table:
        group = group.sort_by("part")
        ids = [i for part in group["ids"] for i in part.as_py()]
        return pa.Table.from_batches([finish(byte_bpe(shared.value), group["key"][:1].combine_chunks(), iter([ids]))])

    parts = divided.unionByName(undivided).select("key", "part", ids_of("text").alias("ids"))
    encoded = parts.groupBy("key").applyInArrow(joined, f"key string, {schema}").withColumnRenamed("key", "digest")
    return short.unionByName(long.select("key", "digest").join(encoded, "digest").drop("digest")).withColumnRenamed("key", key)
