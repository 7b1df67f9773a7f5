"""Near duplicates and fingerprints against brute force."""

import random
import re

import pytest
from pyspark.sql import functions as F

from rxlens.llm import fingerprints
from rxlens.llm import near_duplicates as module
from rxlens.llm.near_duplicates import near_duplicates


def brute(rows, percent=85):
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = frozenset(tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))) if w else frozenset()
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {(i, len(s), find(i), find(i) == i) for i, s in sets.items()}


def test_components_match_brute_force(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    rows = []
    # One original whose 120 copies are each close to it, but not to each other.
    original = [word() for _ in range(200)]
    for _ in range(120):
        copy = list(original)
        for at in rng.sample(range(200), 2):
            copy[at] = word()
        rows.append(" ".join(copy))
    rows.insert(77, " ".join(original))
    # Chains of small edits, exact copies in another case, short and empty texts.
    for _ in range(15):
        text = [word() for _ in range(rng.choice([3, 6, 40, 300]))]
        for _ in range(5):
            rows.append(" ".join(text))
            text = list(text)
            text[rng.randrange(len(text))] = word()
    rows += [rows[0].upper(), "", None, " \n ", "one", "ONE", "\u00a0"] + ["same text of six words here"] * 40
    rows = list(enumerate(rows, 10))
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n int").repartition(5)
    assert {tuple(r) for r in near_duplicates(docs).collect()} == brute(rows)


@pytest.mark.parametrize("small", [1, 16])
@pytest.mark.parametrize("edits", [[2], [2, 3, 4, 6, 9]])
def test_edited_copies_without_their_original(spark, monkeypatch, small, edits):
    monkeypatch.setattr(module, "SMALL", small)
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    original, rows = [word() for _ in range(200)], []
    for i in range(300):
        copy = list(original)
        for at in rng.sample(range(200), rng.choice(edits)):
            copy[at] = word()
        rows.append((i, " ".join(copy)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert {tuple(r) for r in near_duplicates(docs).collect()} == brute(rows)


def test_rows_without_a_key_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c"), (1, "a b c"), (1, "a b c")], "doc_id long, text string")
    assert [tuple(r) for r in near_duplicates(docs).collect()] == [(1, 1, 1, True)] * 2
    assert near_duplicates(docs.limit(0)).count() == 0


def test_fingerprints_keep_runs_where_texts_agree(spark):
    rng = random.Random(4)
    words = [str(rng.random()) for _ in range(400)]
    texts = [" ".join(words), " ".join(words[:200] + words[:1:-1][:200]), "x " * 5 + " ".join(words), " ".join(reversed(words)), "", None, "a"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i long, text string").select(
        "i", fingerprints.syncmers(F.col("text")).alias("s"), fingerprints.sketch(F.col("text")).alias("k"))
    got = {r.i: r for r in rows.collect()}
    first, shifted = ({(a.at, a.hash) for a in got[i].s if a.at >= 7} for i in (0, 2))
    assert {(at + 5, h) for at, h in first} >= {x for x in shifted if x[0] >= 12}
    assert 0.2 < len(first) / 400 < 0.5
    assert got[4].k == got[5].k
    pairs = rows.alias("a").join(rows.alias("b")).select(
        F.col("a.i").alias("i"), F.col("b.i").alias("j"), fingerprints.likeness(F.col("a.k"), F.col("b.k")).alias("near"))
    near = {(r.i, r.j): r.near for r in pairs.collect()}
    assert near[0, 0] == 1 and near[0, 2] > 0.9 and 0.15 < near[0, 1] < 0.6 and near[0, 3] < 0.05
