"""Language identification by the nearest of several centroids per language.

A text is a normalised TF-IDF vector over hashed byte runs of its lower-cased
form.  Each language is described by a few centroids, found by spherical
k-means, and a text takes the language of the centroid with the largest
cosine.  A text much farther from its centroid than texts of that language and
length usually are is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlens.llm.grams import byte_grams, slot_counts
from rxlens.llm.samples import feature_rows

BITS = 12
#: Texts are classed by the number of binary digits of their length in bytes.
LENGTHS = 20
UNDETERMINED = "und"
#: Digits, punctuation and white space of ASCII all separate words.
_TO_SPACE = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))


@dataclass(frozen=True)
class LanguageModel:
    idf: np.ndarray
    languages: tuple[str, ...]  # of each centroid
    centroids: np.ndarray
    limits: np.ndarray  # the least cosine, by centroid and length class


def length_class(text: str) -> int:
    return min(len(text.encode()).bit_length(), LENGTHS - 1)


def gram_counts(text: str) -> np.ndarray:
    data = b" ".join(text.lower().encode().translate(_TO_SPACE).split())
    return slot_counts(np.concatenate([byte_grams(data, n) for n in (2, 3, 4)]), BITS)


def unit_rows(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=-1, keepdims=True), 1e-9)


def filled_slots(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slots that are not zero in a text's unit vector, and their values."""
    counts = gram_counts(text)
    slots = np.flatnonzero(counts)
    return slots, unit_rows(np.log1p(counts[slots]) * idf[slots])


def document_frequencies(texts: DataFrame) -> np.ndarray:
    """In how many of all texts each slot occurs; tasks add up their share,
    so that a task sends one number for each slot at most."""

    def count(batches):
        total = np.zeros(1 << BITS, np.int64)
        for b in batches:
            for x in b["text"]:
                total += gram_counts(x.as_py()) > 0
        yield pa.RecordBatch.from_pydict({"slot": np.arange(len(total)), "texts": total})

    sums = texts.select("text").mapInArrow(count, "slot long, texts long").groupBy("slot").agg(F.sum("texts").alias("texts"))
    found = np.zeros(1 << BITS)
    for row in sums.collect():
        found[row.slot] = row.texts
    return found


def cluster(x: np.ndarray, k: int, steps: int = 12) -> np.ndarray:
    """Centroids of unit rows by spherical k-means, started from the mean
    direction and then the row farthest from all centroids so far."""
    centroids = unit_rows(x.mean(0, keepdims=True))
    while len(centroids) < min(k, len(x)):
        centroids = np.vstack([centroids, x[np.argmin((x @ centroids.T).max(1))]])
    for _ in range(steps):
        nearest = (x @ centroids.T).argmax(1)
        centroids = unit_rows(np.stack([x[nearest == i].mean(0) if (nearest == i).any() else c for i, c in enumerate(centroids)]))
    return centroids


def refined(texts: DataFrame, idf: np.ndarray, names: tuple[str, ...], centroids: np.ndarray, steps: int = 2) -> np.ndarray:
    """Centroids moved to the mean direction of all texts (text, lang) that are
    nearest to them among those of their language, ``steps`` times.

    Tasks add up their share in whole numbers, so the sums do not depend on the
    order of the rows.
    """
    for _ in range(steps):
        def add_up(batches, centroids=centroids):
            own = {n: [i for i, x in enumerate(names) if x == n] for n in set(names)}
            total = np.zeros(centroids.shape, np.int64)
            for b in batches:
                for text, lang in zip(b["text"], b["lang"]):
                    if mine := own.get(lang.as_py()):
                        slots, x = filled_slots(text.as_py(), idf)
                        nearest = mine[int((centroids[np.ix_(mine, slots)] @ x).argmax())]
                        total[nearest, slots] += np.rint(x * (1 << 24)).astype(np.int64)
            centroid, slot = np.nonzero(total)
            yield pa.RecordBatch.from_pydict({"centroid": centroid, "slot": slot, "total": total[centroid, slot]})

        sums = texts.select("text", "lang").mapInArrow(add_up, "centroid long, slot long, total long") \
            .groupBy("centroid", "slot").agg(F.sum("total").alias("total")).toArrow()
        moved = np.zeros(centroids.shape)
        moved[sums["centroid"].to_numpy(), sums["slot"].to_numpy()] = sums["total"].to_numpy()
        centroids = np.where(moved.any(1, keepdims=True), unit_rows(moved), centroids).astype(np.float32)
    return centroids


def usual_cosines(texts: DataFrame, idf: np.ndarray, names: tuple[str, ...], centroids: np.ndarray) -> dict[tuple[str, int], float]:
    """The median cosine of texts (text, lang) and of their beginnings to the
    nearest centroid of their language, by language and length class."""
    own = {n: centroids[[i for i, x in enumerate(names) if x == n]] for n in set(names)}

    def measure(batches):
        for b in batches:
            rows = []
            for text, lang in zip(b["text"].to_pylist(), b["lang"].to_pylist()):
                if lang in own:
                    for part in (*[text[:12 << k] for k in range(LENGTHS) if 12 << k < len(text)], text):
                        slots, x = filled_slots(part, idf)
                        rows.append((lang, length_class(part), float((own[lang][:, slots] @ x).max())))
            columns = list(zip(*rows)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int32(), pa.float64()))], ["lang", "size", "cosine"])

    found = texts.select("text", "lang").mapInArrow(measure, "lang string, size int, cosine double")
    return {(r.lang, r.size): r.usual for r in found.groupBy("lang", "size").agg(F.percentile_approx("cosine", 0.5).alias("usual")).collect()}


def fit_languages(docs: DataFrame, rows: int = 4000, centroids: int = 4, min_similarity: float = 0.05,
                  key: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from all rows of ``docs`` with a text and a language.

    Slot frequencies, centroids and limits cover every one of them.  Only the
    places where the centroids start come from about ``rows`` texts, shared out
    evenly among the languages and chosen by a hash of the key.  A text is rejected under half the usual cosine of its
    language and length, and always under ``min_similarity``.  Without any such
    row the model knows no language.
    """
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    sizes = {r.lang: r["count"] for r in texts.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel(np.ones(1 << BITS), (), np.zeros((0, 1 << BITS)), np.zeros((0, LENGTHS)))
    idf = np.log((1 + sum(sizes.values())) / (1 + document_frequencies(texts))) + 0.05

    @F.arrow_udf("binary")
    def vectors(column: pa.Array) -> pa.Array:
        return pa.array([unit_rows(np.log1p(gram_counts(x.as_py())) * idf).astype(np.float16).tobytes() for x in column], pa.binary())

    share = F.create_map(*[F.lit(v) for name, n in sizes.items() for v in (name, rows / len(sizes) / n)])
    position = F.pmod(F.xxhash64("key"), F.lit(1_000_003)) / 1_000_003
    chosen = texts.where(position < share[F.col("lang")])
    sample = chosen.select("key", "lang", vectors("text").alias("x")).toArrow()
    names = np.array(sample["lang"].to_pylist(), object)
    order = np.array(sorted(range(len(names)), key=lambda i: (names[i], sample["key"][i].as_py() or 0)), np.int64)
    x, names = feature_rows(sample["x"], order), names[order]
    del sample
    found = {}
    for name in dict.fromkeys(names):
        mine = np.flatnonzero(names == name)
        found[name] = cluster(x[mine[0]:mine[-1] + 1], centroids)
    if not found:
        return LanguageModel(idf, (), np.zeros((0, 1 << BITS)), np.zeros((0, LENGTHS)))
    known = tuple(n for n, c in found.items() for _ in c)
    all_centroids = refined(texts, idf, known, np.vstack(list(found.values())))
    usual = usual_cosines(texts, idf, known, all_centroids)
    limits = np.full((len(known), LENGTHS), min_similarity)
    for i, name in enumerate(known):
        for size in range(1, LENGTHS):  # a length without texts has the limit of the next shorter one
            limits[i, size] = max(min_similarity, usual[name, size] / 2) if (name, size) in usual else limits[i, size - 1]
    return LanguageModel(idf, known, all_centroids, limits)


def identify(model: LanguageModel):
    """A column function: text to a struct of lang, score (the cosine, from
    0 to 1) and rejected.

    A missing text or one without a letter is undetermined with score 0 and
    rejected.  Any other text gets the nearest language, and is rejected if
    its cosine is below the model's limit for that length.  The first language in alphabetical
    order wins a tie.
    """

    @F.arrow_udf("lang string, score double, rejected boolean")
    def identified(texts: pa.Array) -> pa.Array:
        names, scores, rejected = [], [], []
        for x in texts:
            text = x.as_py()
            if not text or not model.languages or not any(map(str.isalpha, text)):
                names.append(UNDETERMINED)
                scores.append(0.0)
                rejected.append(True)
                continue
            near = model.centroids @ unit_rows(np.log1p(gram_counts(text)) * model.idf).astype(np.float32)
            best = int(near.argmax())
            names.append(model.languages[best])
            scores.append(float(np.clip(near[best], 0, 1)))
            rejected.append(bool(near[best] < model.limits[best, length_class(text)]))
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())], ["lang", "score", "rejected"])

    return identified


def identify_languages(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key of every row with lang, score and rejected."""
    return docs.select(F.col(key), identify(model)(F.col(text)).alias("found")).select(key, "found.*")
