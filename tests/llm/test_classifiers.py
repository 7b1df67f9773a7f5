"""Quality rules, quality scores and language identification."""

import re

import numpy as np

from rxlens.llm import languages, quality_rules, quality_scores

DOCS = "doc_id long, text string, lang string, score string"
ODD = [None, "", "½ ² 12", "   \n ", "word", "#$% 123", "é" * 50_000, "\0 x"]


def corpus(spark, prose):
    """Made-up documents: every third one is spam full of signs."""
    rows, labels = [], []
    for i in range(240):
        lang = "de" if i % 2 else "en"
        text = prose(i, lang)
        if i % 3 == 0:
            text = " ".join(f"{w}$$$ ### |" for w in text.split())
        rows.append((i, text, lang, "x"))
        labels.append((i, int(i % 3 != 0)))
    return spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, "doc_id long, quality int")


def odd(spark):
    return spark.createDataFrame([(i, t, None, None) for i, t in enumerate(ODD)] + [(0, None, None, None), (None, "a b", None, None)], DOCS)


def brute_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    inside = {k for i, w in enumerate(windows) if windows.count(w) > 1 for k in (i, i + 1, i + 2)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), sum(x in lines[:i] for i, x in enumerate(lines)), len(inside))


def test_measures_match_brute_force():
    for text in ["", "a", "a b c a b c", "x x x x", "one\ntwo\none\n \n \none", "é|ü a\u00a0b\u2003c #&", "a b c d a b c e b c d"]:
        assert quality_rules.measures(text, text.encode()) == brute_measures(text), text


def test_quality_rules_learn_and_take_odd_rows(spark, prose):
    docs, labels = corpus(spark, prose)
    rules = quality_rules.fit_quality_rules(docs, labels)
    kept = {r.doc_id: r.kept for r in quality_rules.apply_quality_rules(docs, rules).collect()}
    assert sum(kept[i] == (i % 3 != 0) for i in kept) >= 0.97 * len(kept)
    got = quality_rules.apply_quality_rules(odd(spark), rules).collect()
    assert len(got) == len(ODD) + 2 and all(r.base_failed and not r.kept for r in got)
    no_labels = quality_rules.fit_quality_rules(docs, labels.limit(0))
    assert quality_rules.apply_quality_rules(docs, no_labels).where("kept").count() > 0
    assert quality_rules.apply_quality_rules(docs.limit(0), rules).count() == 0


def test_quality_scores_reach_held_out_accuracy(spark, prose):
    docs, labels = corpus(spark, prose)
    model = quality_scores.fit_quality_scorer(docs, labels.where("doc_id % 5 <> 0"))
    got = quality_scores.score_quality(docs, model).where("doc_id % 5 = 0").collect()
    assert sum(r.predicted == int(r.doc_id % 3 != 0) for r in got) >= 0.95 * len(got)
    assert all(0 <= r.score <= 1 for r in quality_scores.score_quality(odd(spark), model).collect())
    unknown = quality_scores.fit_quality_scorer(docs, labels.limit(0))
    assert {r.score for r in quality_scores.score_quality(docs, unknown).collect()} == {0.5}


def test_languages_reach_held_out_accuracy(spark, prose):
    docs, _ = corpus(spark, prose)
    model = languages.fit_languages(docs.where("doc_id % 5 <> 0"))
    got = languages.identify_languages(docs, model).where("doc_id % 5 = 0").collect()
    assert all(r.lang == ("de" if r.doc_id % 2 else "en") and not r.rejected for r in got)
    rest = {(r.doc_id, r.lang, r.score) for r in languages.identify_languages(odd(spark), model).collect() if r.rejected}
    assert {(i, "und", 0.0) for i in (0, 1, 2, 3, 5)} <= rest
    none = languages.fit_languages(docs.limit(0))
    assert {r.lang for r in languages.identify_languages(docs, none).collect()} == {"und"}


def test_a_language_left_out_of_training_is_rejected(spark, prose):
    rows = [(i, prose(i, lang, n), lang, "x") for i in range(200) for lang, n in [("de" if i % 2 else "en", 6 if i % 5 == 0 else 80)]]
    docs = spark.createDataFrame(rows, DOCS)
    model = languages.fit_languages(docs.where("lang = 'en' and doc_id % 3 <> 0"))
    got = {r.doc_id: r.rejected for r in languages.identify_languages(docs, model).collect()}
    assert not any(got[i] for i in got if i % 2 == 0)
    assert sum(got[i] for i in got if i % 2 and i % 5) >= 0.9 * 80


def test_language_centroids_are_learned_from_all_texts(spark):
    texts = [f"word{i} and some more of number {i * i}" for i in range(40)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    model = languages.fit_languages(docs, rows=5, centroids=1)
    vectors = languages.unit_rows(np.stack([np.log1p(languages.gram_counts(t)) * model.idf for t in texts]))
    assert np.allclose(model.centroids, languages.unit_rows(vectors.mean(0, keepdims=True)), atol=1e-5)
