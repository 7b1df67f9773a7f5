"""Periodic runs: stretches of a text that repeat the same words over and over.

A run has a smallest period q (words q apart are equal), holds at least three
periods and at least 24 words, and cannot be made longer to either side.

Periods up to 8 are found by comparing the words with themselves, shifted by
each period.  For longer ones the text is read at several scales.  At each
scale, groups of consecutive words are hashed, and the smallest hash of every
window is marked.  Inside a run the marks repeat at the distance of its
period, so two neighbouring marks with equal hashes are a seed, and comparing
words from there to both sides gives the whole run.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlens.llm.grams import mix, rolling, word_hashes

LEAST_WORDS = 24
LEAST_PERIODS = 3
#: Periods up to this are found by shifting; no run of fewer words than LEAST_WORDS is missed.
SHORT = LEAST_WORDS // LEAST_PERIODS
#: Bytes of text that are searched at once.
BLOCK = 1 << 22


def _slide(pick, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def _shifted(words: np.ndarray, period: int) -> np.ndarray:
    """(start, end, period) of the stretches where words ``period`` apart are equal."""
    same = np.zeros(max(0, len(words) - period) + 2, bool)
    same[1:-1] = words[period:] == words[:-period]
    edges = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2)
    return np.column_stack([edges[:, 0], edges[:, 1] + period, np.full(len(edges), period)])


def _seeds(words: np.ndarray, low: int, high: int) -> np.ndarray:
    """(position, period) with a seed in every run whose period is over ``low``
    and at most ``high`` (at most 1.5 times ``low``).

    Groups of ``high`` words differ within one period of a run, so no other
    equal group lies between a mark and the next.  The windows are so narrow
    that a run of three periods holds two of them one period apart.
    """
    groups = rolling(words, high)
    width = 2 * (low + 1) - high + 1
    if len(groups) < width:
        return np.empty((0, 2), np.int64)
    least = _slide(np.minimum, groups, width)
    edge = np.zeros(width - 1, np.uint64)
    marks = np.flatnonzero(_slide(np.maximum, np.concatenate([edge, least, edge]), width) == groups)
    marks = marks[np.argsort(groups[marks], kind="stable")]
    period = np.diff(marks)
    seed = (groups[marks[1:]] == groups[marks[:-1]]) & (period > low) & (period <= high)
    at, period = marks[:-1][seed], period[seed]
    order = np.lexsort((at, period))
    at, period = at[order], period[order]
    # Seeds of one run overlap; its first is enough.
    new = np.ones(len(at), bool)
    new[1:] = (period[1:] != period[:-1]) | (at[1:] > at[:-1] + high)
    return np.column_stack([at[new], period[new]])


def _agree(left: np.ndarray, right: np.ndarray) -> int:
    """How many words two sequences have in common from their start."""
    size = min(len(left), len(right))
    done, step = 0, 64
    while done < size:
        differ = left[done:min(size, done + step)] != right[done:min(size, done + step)]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + step, 2 * step
    return size


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """(start, end, period) of all runs in a sequence of word hashes, by start
    and period, if no run is longer than ``longest`` words."""
    found = [_shifted(words, p) for p in range(1, SHORT + 1)]
    low = SHORT
    while LEAST_PERIODS * (low + 1) <= longest:
        high = low * 3 // 2
        for at, period in _seeds(words, low, high).tolist():
            start = at - _agree(words[:at][::-1], words[:at + period][::-1])
            found.append(np.array([[start, at + period + _agree(words[at:], words[at + period:]), period]]))
        low = high
    runs = np.concatenate(found)
    size = runs[:, 1] - runs[:, 0]
    runs = runs[size >= np.maximum(LEAST_WORDS, LEAST_PERIODS * runs[:, 2])]
    # A multiple of the period gives the same stretch again.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _search(texts: list[bytes]) -> list[tuple[list[dict], str]]:
    """The runs of each text, and the text with only the first period of each."""
    hashes = [word_hashes(x) for x in texts]
    sizes = np.array([len(h) for h in hashes], np.int64)
    # Values between the texts that equal no word keep runs apart.
    breaks = mix(np.arange(1, len(texts) + 2, dtype=np.uint64) << np.uint64(40))
    words = np.concatenate([x for h, b in zip(hashes, breaks) for x in (breaks[:0], np.array([b]), h)] + [breaks[-1:]])
    starts = np.cumsum(sizes + 1) - sizes
    runs = find_runs(words, int(sizes.max(initial=0)))
    owner = np.searchsorted(starts, runs[:, 0], side="right") - 1
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    out = []
    for i, text in enumerate(texts):
        own = runs[bounds[i]:bounds[i + 1]] - np.array([starts[i], starts[i], 0])
        kept = text.split()
        if len(own):
            cover = np.zeros(len(kept) + 1, np.int64)
            np.add.at(cover, own[:, 0] + own[:, 2], 1)
            np.subtract.at(cover, own[:, 1], 1)
            kept = compress(kept, (np.cumsum(cover[:-1]) == 0).tolist())
        out.append(([{"start": s, "length": e - s, "period": p} for s, e, p in own.tolist()], b" ".join(kept).decode()))
    return out


def collapse_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, runs, text) for every row of ``docs``.

    ``runs`` lists start (word number from 0), length and period of each run,
    by start and period.  ``text`` has the words that stay, joined by one
    space: a word goes if any run contains it after that run's first period.
    Words are separated by U+0020 and U+0009 to U+000D.  A missing or empty
    text has no runs and gives an empty text; keys may be missing or repeat.
    """

    def search(batches):
        for b in batches:
            texts, found, size = [], [], 0
            for x in b["text"]:
                texts.append((x.as_py() or "").encode())
                size += len(texts[-1])
                if size >= BLOCK:
                    found += _search(texts)
                    texts, size = [], 0
            found += _search(texts) if texts else []
            yield pa.RecordBatch.from_arrays(
                [b["key"], pa.array([x[0] for x in found], pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))),
                 pa.array([x[1] for x in found], pa.string())], ["key", "runs", "text"])

    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = docs.schema["key"].dataType.simpleString()
    return docs.mapInArrow(search, f"key {kind}, runs array<struct<start: long, length: long, period: long>>, text string").withColumnRenamed("key", key)
