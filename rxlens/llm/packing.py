"""Packing tokenised documents into windows of one length.

Documents longer than a window are cut at its length; what remains of each is
a piece.  Piece lengths are counted in classes, and non-negative least squares
finds how often each of many shallow combinations of classes, each filling a
window, has to repeat to use up the counts.  The rounded plan is filled up
greedily, and pieces that would leave their window part empty are cut once
more.  Only the class counts and the plan pass through the driver; pieces find
their place by their rank within their class.
"""

from __future__ import annotations

import re
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rxlens.session import work_dir
from rxlens.sources.io import stored

#: Lengths are counted in classes this many tokens wide.
UNIT = 16
#: A cut piece is divided into blocks of these lengths and a rest.
BLOCKS = (2048, 1024, 512, 256)
_SEPARATOR = "\0"
_STOP = re.compile(rb"([a-z])([.,])(?=\s)")


class WordTokens:
    """Token ids of texts, word by word, as bytes of little-endian uint32.

    The tokenizer must lower-case and must treat words between white space
    independently.  Words seen before come from a table of at most ``most``
    entries; new ones are encoded together, with a separator between them.
    """

    def __init__(self, definition: str, most: int = 300_000):
        self.tokenizer, self.most, self.known = Tokenizer.from_str(definition), most, {}
        self.separator = self.tokenizer.encode(_SEPARATOR, add_special_tokens=False).ids

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _learn(self, words: list[bytes]) -> None:
        plain = [w for w in words if b"\0" not in w]
        ids = self._ids(f" {_SEPARATOR} ".join(w.decode() for w in plain)) if len(self.separator) == 1 else np.empty(0, np.uint32)
        cuts = np.flatnonzero(ids == self.separator[0])
        if len(cuts) == len(plain) - 1:
            data, bounds = ids.tobytes(), [-1, *cuts.tolist(), len(ids)]
            self.known.update((w, data[4 * a + 4:4 * b]) for w, a, b in zip(plain, bounds, bounds[1:]))
        for w in words:
            if w not in self.known:
                self.known[w] = self._ids(w.decode()).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text.  ASCII letters are lower-cased and a full stop
        or comma after one is split off beforehand: the tokenizer does both
        itself, and fewer different words remain."""
        split = [_STOP.sub(rb"\1 \2", t.encode().lower()).split() for t in texts]
        words = set().union(*split)
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > self.most:
            self.known.clear()
            new = words
        if len(new) > self.most:
            return [self._ids(t).tobytes() for t in texts] if len(texts) == 1 else [x for t in texts for x in self.encode([t])]
        if new:
            self._learn(list(new))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def word_tokens(definition: str) -> WordTokens:
    return WordTokens(definition)


def pieces(docs: DataFrame, definition: str, end: int, window: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row of ``docs`` as its tokens and the id ``end``, cut at multiples
    of ``window``: (key, doc_tokens, start, length, crc, blocks).

    A missing text counts as empty.  ``blocks`` has the lengths and checksums
    of the parts that the piece can be cut into later.
    """
    tail = np.array([end], np.uint32).tobytes()
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    schema = pa.schema([
        ("row", pa.int64()), ("doc_tokens", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("crc", pa.int64()),
        ("blocks", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("crc", pa.int64())])))])

    def cut(batches):
        tokens = word_tokens(shared.value)
        for b in batches:
            rows = []
            encoded = (d for i in range(0, b.num_rows, 256) for d in tokens.encode([t or "" for t in b["text"][i:i + 256].to_pylist()]))
            for i, data in enumerate(encoded):
                data += tail
                n = len(data) // 4
                for start in range(0, n, window):
                    piece = data[4 * start:4 * (start + window)]
                    size, at, blocks = len(piece) // 4, 0, []
                    for length in (*[m for m in BLOCKS if m < size < window], size):
                        if at < size and at + length <= size or length == size:
                            part = piece[4 * at:4 * min(at + length, size)]
                            blocks.append({"start": start + at, "length": len(part) // 4, "crc": zlib.crc32(part)})
                            at += len(part) // 4
                    rows.append((i, n, start, size, zlib.crc32(piece), [x for x in blocks if x["length"]]))
            columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)] if rows else [pa.array([], f.type) for f in schema]
            yield pa.RecordBatch.from_arrays([b["key"].take(columns[0]), *columns[1:]], ["key", *schema.names[1:]])

    out = "doc_tokens long, start long, length long, crc long, blocks array<struct<start:long,length:long,crc:long>>"
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return source.mapInArrow(cut, f"key {source.schema['key'].dataType.simpleString()}, {out}")


def combinations(classes: int) -> np.ndarray:
    """Ways to fill a window of ``classes`` units, a row for each with how
    often it has each class (column 0 is class 1): a repeated length and up to
    two more that fill the rest."""
    found = set()
    for a in range(1, classes + 1):
        for times in range(1, min(8, classes // a) + 1):
            rest = classes - times * a
            for b in {0, *np.linspace(1, rest // 2, 8).astype(int).tolist()} if rest else {0}:
                found.add(tuple(sorted([a] * times + [x for x in (b, rest - b) if x > 0])))
    rows = np.zeros((len(found), classes), np.float32)
    for row, parts in zip(rows, sorted(found)):
        np.add.at(row, np.array(parts) - 1, 1)
    return rows


def nonnegative_least_squares(a: np.ndarray, y: np.ndarray, steps: int = 400) -> np.ndarray:
    """x >= 0 with a small |a x - y|, by accelerated projected gradient steps."""
    v = np.ones(a.shape[1], a.dtype)
    for _ in range(20):
        v = a.T @ (a @ v)
        v /= np.linalg.norm(v)
    rate = 1 / (1.05 * np.linalg.norm(a.T @ (a @ v)) + 1e-9)
    x = ahead = np.zeros(a.shape[1], a.dtype)
    for k in range(steps):
        moved = np.maximum(ahead - rate * (a.T @ (a @ ahead - y)), 0)
        ahead, x = moved + k / (k + 3) * (moved - x), moved
    return x


def plan_windows(counts: np.ndarray, fit: bool, least: float) -> list[tuple[dict[int, int], int]]:
    """Combinations {class: how often} with their repeats, using no class more
    often than ``counts`` (by class, from 1) has it.

    Windows that the greedy part fills to less than ``least`` are left out.
    """
    left, plan, classes = counts.astype(np.int64).copy(), [], len(counts)
    if fit and left.sum():
        rows = combinations(classes)
        total = float(left.sum())
        repeats = nonnegative_least_squares(rows.T.copy(), (left / total).astype(np.float32)) * total
        for t in np.argsort(-repeats, kind="stable"):
            used = np.flatnonzero(rows[t])
            n = min(int(repeats[t]), int((left[used] // rows[t][used].astype(np.int64)).min()))
            if n > 0:
                left[used] -= n * rows[t][used].astype(np.int64)
                plan.append(({int(c) + 1: int(rows[t][c]) for c in used}, n))
    while left.any():
        parts, room = {}, classes
        while room and (fits := np.flatnonzero(left[:room])).size:
            c = int(fits[-1])
            take = min(room // (c + 1), int(left[c]) - parts.get(c + 1, 0))
            if take <= 0:
                left_over = [x for x in fits[::-1].tolist() if left[x] > parts.get(x + 1, 0)]
                if not left_over:
                    break
                c = left_over[0]
                take = min(room // (c + 1), int(left[c]) - parts.get(c + 1, 0))
            parts[c + 1] = parts.get(c + 1, 0) + take
            room -= take * (c + 1)
        n = min(int(left[c - 1]) // m for c, m in parts.items())
        for c, m in parts.items():
            left[c - 1] -= n * m
        if 1 - room / classes >= least:
            plan.append((parts, n))
    return plan


def ranked(rows: DataFrame, size: int) -> DataFrame:
    """Add ``rank``, from 0 without gaps within each class.

    Classes are split into shards by hash; a shard counts its own rows, and
    the small table of shard sizes gives where it starts.
    """
    shards = max(16, size // 200_000)
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("key", "start"), F.lit(shards)))
    before = Window.partitionBy("class").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("class", "shard").count().withColumn("first", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    within = Window.partitionBy("class", "shard").orderBy("key", "start", "crc")
    return (rows.withColumn("rank", F.row_number().over(within) - 1).join(offsets, ["class", "shard"])
            .withColumn("rank", F.col("rank") + F.col("first")).drop("shard", "first"))


def placed(rows: DataFrame, plan: list[tuple[dict[int, int], int]], first: int) -> tuple[DataFrame, int]:
    """Add ``sequence_id`` (null where the plan has no place left) and the
    number of sequences after this plan."""
    slots: dict[int, list[tuple[int, int, int]]] = {}
    used: dict[int, int] = {}
    for parts, n in plan:
        for c, m in parts.items():
            slots.setdefault(c, []).append((used.get(c, 0), m, first))
            used[c] = used.get(c, 0) + n * m
        first += n
    tables = {c: np.array(s, np.int64).T for c, s in slots.items()}

    @F.arrow_udf("long")
    def sequence(classes: pa.Array, ranks: pa.Array) -> pa.Array:
        c, r = classes.to_numpy(zero_copy_only=False), ranks.to_numpy(zero_copy_only=False)
        out = np.full(len(c), -1, np.int64)
        for k in np.unique(c):
            if k in tables:
                starts, each, base = tables[k]
                mine = np.flatnonzero((c == k) & (r < used[k]))
                at = np.searchsorted(starts, r[mine], side="right") - 1
                out[mine] = base[at] + (r[mine] - starts[at]) // each[at]
        return pa.array(out, mask=out < 0)

    return rows.withColumn("sequence_id", sequence("class", "rank")), first


def pack(docs: DataFrame, definition: str, end: int = 2, window: int = 4096, least: float = 0.97,
         key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack every row of ``docs``: (key, start, length, ids_crc32, doc_tokens,
    sequence_id, offset), a row for each piece.

    ``definition`` is the JSON form of a tokenizer, ``end`` the id that closes
    a document, and ``window`` a multiple of UNIT.  Rows with one key, or none,
    are packed one by one like all others; an empty table gives no piece.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "packing")
    classed = lambda d: d.withColumn("class", F.ceil(F.col("length") / UNIT).cast("int"))

    def counts(d):
        found = np.zeros(window // UNIT, np.int64)
        for r in d.groupBy("class").count().collect():
            found[r["class"] - 1] = r["count"]
        return found

    whole = classed(stored(pieces(docs, definition, end, window, key, text), folder, "pieces"))
    sizes = counts(whole)
    first, n = placed(ranked(whole, int(sizes.sum())), plan_windows(sizes, True, least), 0)
    first = stored(first, folder, "first")
    rest = classed(first.where("sequence_id is null").select("key", "doc_tokens", F.inline("blocks")))
    sizes = counts(rest)
    second, _ = placed(ranked(rest, int(sizes.sum())), plan_windows(sizes, False, 0), n)
    columns = ["key", "start", "length", F.col("crc").alias("ids_crc32"), "doc_tokens", "sequence_id"]
    both = first.where("sequence_id is not null").select(*columns).unionByName(second.select(*columns))
    order = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "key", "start").rowsBetween(Window.unboundedPreceding, -1)
    return both.withColumn("offset", F.coalesce(F.sum("length").over(order), F.lit(0))).withColumnRenamed("key", key)
