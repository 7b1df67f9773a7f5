"""Quality scores from document statistics.

Random Fourier features approximate a Gaussian kernel over about thirty
statistics of a text.  Each partition sums its share of the normal equations,
so the fit needs one small matrix per task; ridge scores are then calibrated
by isotonic regression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlens.llm.samples import labelled_texts

_LETTER_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n\r",
    b".", b",", b";:", b"!?", b"'\"", b"-_", b"()[]{}", b"#*$%&|<>", b"/\\@=+~^`", bytes(range(128, 256)),
)
_CLASS_OF = np.zeros((256, len(_LETTER_CLASSES)), np.float64)
for _i, _members in enumerate(_LETTER_CLASSES):
    _CLASS_OF[list(_members), _i] = 1


@dataclass(frozen=True)
class QualityScorer:
    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray


def statistics(text: str | None) -> list[float]:
    """Statistics of a text that do not depend on what it is about."""
    data = (text or "").encode()
    words = data.split()
    lines = [x for x in data.split(b"\n") if x.strip()]
    n, w, k = max(len(data), 1), max(len(words), 1), max(len(lines), 1)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    shares = counts[counts > 0] / n
    distinct = set(words)
    lengths = [len(x) for x in distinct] or [0]
    same = sum(map(bytes.__eq__, words, words[1:]))
    pairs = len(set(zip(words, words[1:]))) / max(len(words) - 1, 1)
    ends = sum(x.rstrip()[-1:] in b".!?" for x in lines)
    return [
        *np.sqrt(counts @ _CLASS_OF / n).tolist(), float(-(shares * np.log(shares)).sum()),
        np.log1p(len(data)), np.log1p(len(words)), np.log1p(len(lines)), len(distinct) / w, pairs, same / w,
        len(data) / w / 10, float(np.mean(lengths)), float(np.std(lengths)), max(lengths) ** 0.5,
        len(set(lines)) / k, ends / k, np.log1p(len(words) / k),
    ]


def _statistics_column(column: str):
    @F.arrow_udf("array<double>")
    def statistics_of(texts: pa.Array) -> pa.Array:
        return pa.array([statistics(x.as_py()) for x in texts], pa.list_(pa.float64()))

    return statistics_of(column)


def fourier(x: np.ndarray, m: QualityScorer) -> np.ndarray:
    """Random Fourier features of rows of statistics, with a constant."""
    z = np.clip((x - m.mean) / m.scale, -8, 8) @ m.frequencies + m.phases
    return np.hstack([np.cos(z) * np.sqrt(2 / len(m.phases)), np.ones((len(x), 1))])


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.array(column.to_pylist(), np.float64)


def fit_quality_scorer(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = 20_000,
                       features: int = 384, width: float = 6.0, ridge: float = 1e-3, tasks: int = 12) -> QualityScorer:
    """Fit on at most ``rows`` labelled texts; three quarters of them give the
    normal equations, the rest the calibration.

    Without labels the score is 0.5 for every text; with one kind of label it
    is that label.
    """
    sample = (
        labelled_texts(docs, labels, label, rows)
        .select("key", F.col("label").cast("double").alias("label"), _statistics_column("text").alias("x"))
        .repartition(tasks, "key").checkpoint()
    )
    size = len(statistics(""))
    moments = sample.agg(F.avg("label"), *[f(F.col("x")[i]) for i in range(size) for f in (F.avg, F.stddev_pop)]).first()
    base = 0.5 if moments[0] is None else float(moments[0])
    rng = np.random.default_rng(7)
    empty = QualityScorer(
        np.array([v or 0.0 for v in moments[1::2]]), np.array([v or 1.0 for v in moments[2::2]]),
        rng.normal(size=(size, features)) / width, rng.uniform(0, 2 * np.pi, features),
        np.append(np.zeros(features), base), np.array([base]), np.array([base]))
    if base in (0.0, 1.0) or moments[0] is None:
        return empty
    calibrating = F.pmod(F.xxhash64("key", F.lit("calibration")), F.lit(4)) == 0

    def equations(batches):
        n = features + 1
        left, right = np.zeros((n, n)), np.zeros(n)
        for b in batches:
            if b.num_rows:
                z = fourier(_matrix(b["x"]), empty)
                left += z.T @ z
                right += z.T @ b["label"].to_numpy(zero_copy_only=False)
        yield pa.RecordBatch.from_pydict({"left": [left.tobytes()], "right": [right.tobytes()]})

    sums = sample.where(~calibrating).mapInArrow(equations, "left binary, right binary").toArrow()
    left = sum(np.frombuffer(v.as_py()) for v in sums["left"]).reshape(features + 1, features + 1)
    right = sum(np.frombuffer(v.as_py()) for v in sums["right"])
    penalty = np.full(features + 1, ridge * left[-1, -1])
    penalty[-1] = 0
    weights = np.linalg.solve(left + np.diag(penalty + 1e-9), right)
    ridge_only = QualityScorer(**{**vars(empty), "weights": weights})

    @F.arrow_udf("double")
    def ridge_score(x: pa.Array) -> pa.Array:
        return pa.array(fourier(_matrix(x), ridge_only) @ weights if len(x) else [], pa.float64())

    scored = sample.where(calibrating).select("label", ridge_score("x").alias("score"))
    if not scored.take(1):
        return QualityScorer(**{**vars(ridge_only), "raw": np.array([0.0, 1.0]), "calibrated": np.array([0.0, 1.0])})
    steps = IsotonicRegression(featuresCol="score", labelCol="label").fit(scored)
    return QualityScorer(**{**vars(ridge_only), "raw": steps.boundaries.toArray(), "calibrated": steps.predictions.toArray()})


def quality_score(model: QualityScorer):
    """A column function: text to its score between 0 and 1."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if not len(texts):
            return pa.array([], pa.float64())
        x = np.array([statistics(t.as_py()) for t in texts])
        return pa.array(np.clip(np.interp(fourier(x, model) @ model.weights, model.raw, model.calibrated), 0, 1))

    return score


def score_quality(docs: DataFrame, model: QualityScorer, threshold: float = 0.3,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score and prediction of every row; a missing text is scored as empty."""
    return (docs.select(F.col(key), quality_score(model)(F.col(text)).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
