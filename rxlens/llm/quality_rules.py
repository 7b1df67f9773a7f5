"""Quality rules: fixed measures of repetition and length, then a logistic
regression over hashed word and character n-grams.

The regression is trained on labelled texts, its output is calibrated to a
probability on labelled texts it has not seen, and documents are scored in
Arrow batches inside the scan: nothing is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlens.llm.grams import SPACES, byte_grams, runs, slot_counts, word_hashes
from rxlens.llm.samples import feature_rows, labelled_texts

#: Characters that mark up tables, code and spam rather than prose.
SYMBOLS = b"#*$%&|<>"
BITS = 11
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Fixed thresholds, and the fitted regression with its calibration."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float
    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5


def features(data: bytes) -> np.ndarray:
    """Unit vector of damped counts: words and word pairs in one table of
    slots, three- and four-byte runs in another."""
    words = word_hashes(data)
    counts = np.concatenate([
        slot_counts(np.concatenate([words, runs(words, 2)]), BITS),
        slot_counts(np.concatenate([byte_grams(data, 3), byte_grams(data, 4)]), BITS),
    ])
    x = np.log1p(counts.astype(np.float32))
    return x / max(float(np.linalg.norm(x)), 1e-9)


def measures(text: str, data: bytes) -> tuple[int, ...]:
    """The values of MEASURES for one text; ``data`` is its UTF-8 form."""
    words = data.split()
    spaces = len(data) - len(data.translate(None, SPACES))
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    lines = [x for x in data.split(b"\n") if x.strip()]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        first: dict = {}
        inside = np.zeros(len(words), bool)
        for i, w in enumerate(windows):
            if (at := first.setdefault(w, i)) != i:
                inside[at:at + 3] = inside[i:i + 3] = True
        repeated = int(inside.sum())
    return len(words), len(text) - spaces, symbols, len(lines) - len(set(lines)), repeated


def _feature_column(column: str):
    @F.arrow_udf("binary")
    def vectors(texts: pa.Array) -> pa.Array:
        return pa.array([features(x.as_py().encode()).astype(np.float16).tobytes() for x in texts], pa.binary())

    return vectors(column)


def fit_logistic(x: np.ndarray, y: np.ndarray, l2: float = 1e-4, steps: int = 250) -> tuple[np.ndarray, float]:
    """Weights and bias of an L2-regularised logistic regression over unit
    rows, by accelerated gradient steps."""
    w = ahead = np.zeros(x.shape[1], x.dtype)
    b = ahead_b = 0.0
    for k in range(steps):
        error = (1 / (1 + np.exp(-np.clip(x @ ahead + ahead_b, -30, 30))) - y) / len(y)
        moved, moved_b = ahead - 2 * (error @ x + l2 * ahead), ahead_b - 2 * (float(error.sum()) + l2 * ahead_b)
        on = k / (k + 3)
        ahead, ahead_b = moved + on * (moved - w), moved_b + on * (moved_b - b)
        w, b = moved, moved_b
    return w, b


def fit_platt(z: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn scores into probabilities, with labels
    drawn in from 0 and 1 so that separable scores keep a finite slope."""
    up, down = float(y.sum()), float(len(y) - y.sum())
    t = np.where(y > 0, (up + 1) / (up + 2), 1 / (down + 2))
    m, b = np.stack([z, np.ones_like(z)], 1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(m @ b, -30, 30)))
        h = m.T @ (m * (p * (1 - p))[:, None]) + 1e-6 * np.eye(2)
        step = np.linalg.solve(h, m.T @ (p - t))
        b = b - np.clip(step, -5, 5)
    return float(b[0]), float(b[1])


def fit_quality_rules(docs: DataFrame, labels: DataFrame, label: str = "quality",
                      rows: int = 4000, **thresholds) -> QualityRules:
    """Learn the regression from at most ``rows`` labelled texts, a quarter
    of them for the calibration.

    With labels of one kind only, or none, every text gets that kind (none:
    good), and the fixed measures alone decide.
    """
    sample = labelled_texts(docs, labels, label, rows).select("key", "label", _feature_column("text").alias("x"))
    got = sample.toArrow()
    keys, y = got["key"].to_numpy(), got["label"].to_numpy().astype(np.float32)
    if len(set(y)) < 2:
        return QualityRules(np.zeros(2 << BITS, np.float32), 0.0, 0.0, 5.0 if y.sum() == len(y) else -5.0, **thresholds)
    order = np.argsort(keys, kind="stable")
    order = np.concatenate([order[i::4] for i in range(4)])  # the first quarter calibrates
    x, y = feature_rows(got["x"], order), y[order]
    del got
    late = slice(0, -(-len(y) // 4))
    early = slice(late.stop, None)
    if len(set(y[late])) < 2 or len(set(y[early])) < 2:
        late = early = slice(None)
    w, b = fit_logistic(x[early], y[early])
    slope, offset = fit_platt((x[late] @ w + b).astype(np.float64), y[late])
    return QualityRules(w, b, slope, offset, **thresholds)


def judge(rules: QualityRules):
    """A column function: text to a struct of MEASURES, base_failed,
    probability and kept.  A missing text counts as empty: zero words, and so
    not kept."""
    fields = [(m, pa.int64()) for m in MEASURES] + [
        ("base_failed", pa.bool_()), ("probability", pa.float64()), ("kept", pa.bool_())]

    @F.arrow_udf(", ".join(f"{m} bigint" for m in MEASURES) + ", base_failed boolean, probability double, kept boolean")
    def judged(texts: pa.Array) -> pa.Array:
        rows = []
        for x in texts:
            text = x.as_py() or ""
            data = text.encode()
            m = measures(text, data)
            failed = m[0] < rules.min_words or 100 * m[4] > rules.max_repeat_percent * m[0]
            z = rules.slope * (float(features(data) @ rules.weights) + rules.bias) + rules.offset
            p = float(1 / (1 + np.exp(-np.clip(z, -30, 30))))
            rows.append((*m, failed, p, not failed and p >= rules.min_probability))
        columns = list(zip(*rows)) or [[] for _ in fields]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, fields)], [n for n, _ in fields])

    return judged


def apply_quality_rules(docs: DataFrame, rules: QualityRules, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key of every row with its measures and verdict; rows may repeat."""
    return docs.select(F.col(key), judge(rules)(F.col(text)).alias("judged")).select(key, "judged.*")
