"""Repeated passages, periodic runs and hard negatives against brute force."""

import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxlens.llm import hard_negatives, periodic_runs, repeated_passages
from rxlens.llm.grams import mix

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def without_repeats(rows, size):
    """What stays of each text, comparing every window with every other."""
    words = {i: WORD.findall(t or "") for i, t in rows}
    first = {}
    for i in sorted(words):
        for at in range(len(words[i]) - size + 1):
            first.setdefault(tuple(words[i][at:at + size]), i)
    out = {}
    for i, w in words.items():
        gone = {k for at in range(len(w) - size + 1) if first[tuple(w[at:at + size])] < i for k in range(at, at + size)}
        out[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


@pytest.mark.parametrize("block", [1, 60, 1 << 20])
def test_repeated_passages_are_removed(spark, monkeypatch, block):
    monkeypatch.setattr(repeated_passages, "BLOCK", block)
    rng = random.Random(block)
    word = lambda: rng.choice(["a", "b", "é", " ", "c"]) * rng.choice([1, 9])
    shared = [[word() for _ in range(n)] for n in (5, 6, 7, 20)]
    texts = [None, "", " \n\t ", "a", "a a a a a a a a a", "a a a a a a a"]
    for _ in range(60):
        parts = [rng.choice(shared) if rng.random() < 0.5 else [word() for _ in range(rng.randrange(9))] for _ in range(5)]
        texts.append(rng.choice([" ", "\n\n", " \x0b"]).join(w for p in parts for w in p))
    texts += [texts[9]] * 5
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id int, text string, hash string, known int").repartition(3)
    got = repeated_passages.remove_repeated_passages(docs, 6)
    assert {r.doc_id: (r.n_words, sum(x.end - x.start for x in r.removed), r.text) for r in got.collect()} == without_repeats(rows, 6)


def test_rows_with_the_same_key_or_none_are_not_compared(spark):
    text = "one two three four five six"
    docs = spark.createDataFrame([(None, text), (3, text), (3, text + " seven"), (4, "x " + text)], "doc_id long, text string")
    got = repeated_passages.remove_repeated_passages(docs, 5).collect()
    assert {(r.doc_id, r.text) for r in got} == {(None, text), (3, text), (3, text + " seven"), (4, "x")}
    assert repeated_passages.remove_repeated_passages(docs.limit(0)).count() == 0


def all_runs(words):
    found = {}
    for q in range(1, len(words) // 3 + 1):
        start = 0
        for at in range(q, len(words) + 1):
            if at == len(words) or words[at] != words[at - q]:
                if at - start >= max(24, 3 * q):
                    found.setdefault((start, at), q)
                start = at - q + 1
    return sorted((s, q, e) for (s, e), q in found.items())


def test_runs_of_every_period_are_found():
    rng = random.Random(8)
    for _ in range(400):
        words = []
        while len(words) < rng.choice([0, 20, 100, 900]):
            unit = [rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(rng.choice([1, 3, 8, 9, 12, 13, 18, 19, 40, 200]))]
            if rng.random() < 0.4:  # periods that hold shorter runs themselves
                unit = (unit[:7] * 6)[:rng.randrange(8, 43)] + unit[:2]
            words += (unit * 6)[:rng.randrange(len(unit) * 6)] + [rng.randrange(3) for _ in range(rng.randrange(4))]
        hashes = mix(np.array(words, np.uint64) + np.uint64(1))
        assert [(s, q, e) for s, e, q in periodic_runs.find_runs(hashes, len(words)).tolist()] == all_runs(words)


def test_texts_keep_the_first_period_of_each_run(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "BLOCK", 300)
    rng = random.Random(2)
    texts = [None, "", "  ", "a " * 23, "a " * 24, "a\n" * 500, "é b   " * 9 + "é", "x " * 30 + "y " * 30]
    texts += [" ".join(rng.choices("ab", k=5) * rng.randrange(9) + rng.choices("ab", k=40) * rng.randrange(5)) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(None, "a " * 24), (3, "b")], "doc_id long, text string").withColumn("runs", F.lit(1))
    got = periodic_runs.collapse_runs(docs).collect()
    assert len(got) == len(texts) + 2
    for r in got[:len(texts)]:
        words = WORD.findall(texts[r.doc_id] or "")
        runs = all_runs(words)
        gone = {k for s, q, e in runs for k in range(s + q, e)}
        assert [(x.start, x.period, x.start + x.length) for x in r.runs] == runs
        assert r.text == " ".join(w for k, w in enumerate(words) if k not in gone)
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


def hardest(rows, is_anchor, positives, negatives, percent):
    rows = {i: (label, v) for i, label, v in rows if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a in filter(is_anchor, rows):
        score = {i: int(sum(x * y for x, y in zip(rows[a][1], v))) for i, (_, v) in rows.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if rows[i][0] == rows[a][0]][:positives]:
            fits = [i for i in order if rows[i][0] != rows[a][0] and percent * score[p] <= 100 * score[i] <= 100 * score[p]]
            out |= {(a, p, k, i, score[p], score[i]) for k, i in enumerate(fits[:negatives], 1)}
    return out


@pytest.mark.parametrize("spread", [1, 3, 40])
def test_hard_negatives_match_brute_force(spark, spread):
    rng = random.Random(spread)
    rows = [(i, rng.randrange(4), [float(rng.randrange(-spread, 2 * spread)) for _ in range(6)]) for i in range(0, 900)]
    rows += [(-5, 1, rows[7][2])] + [(2000 + i, i % 2, rows[3][2]) for i in range(50)]
    # Made-up odd rows: nothing in common, shorter, empty, missing and non-finite vectors.
    rows += [(1000, 1, [0.0] * 6), (1010, 1, [2.0, 1.0]), (1020, 2, []), (1030, 2, None), (1040, None, [1.0] * 6), (None, 1, [9.0] * 6),
             (1050, 1, [1.0, None]), (1060, 1, [float("nan")] * 6), (1070, 1, [float("-inf")] + [1.0] * 5), (1080, 77, [5.0] * 6)]
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, label int, embedding array<double>, rank int").repartition(3)
    got = {tuple(r) for r in hard_negatives.mine_hard_negatives(table, "vec_id % 10 = 0", 3, 4).collect()}
    assert got == hardest(rows, lambda i: i % 10 == 0, 3, 4, 80)


def test_hard_negatives_of_repeated_keys_and_empty_tables(spark):
    rows = [(0, 1, [1.0]), (0, 1, [1.0]), (0, 2, [9.0]), (1, 1, [5.0]), (2, 3, [4.0]), (2, 3, [4.0])]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")
    assert [tuple(r) for r in hard_negatives.mine_hard_negatives(table, "vec_id = 0").collect()] == [(0, 1, 1, 2, 5, 4)]
    assert hard_negatives.mine_hard_negatives(table.limit(0), "vec_id = 0").count() == 0
