"""Prepare a document corpus for training: keep texts in a known language that
pass the quality rules, one of each group of near copies, and pack them.

Each stage takes a Spark session, the documents left so far and the folder of
source tables.  Its result is stored before the next stage reads it, so a lost
executor costs at most a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxlens.llm import jobs, languages, near_duplicates, packing, quality_rules
from rxlens.session import work_dir
from rxlens.sources.io import stored


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter or unlike every language of the corpus."""
    jobs.ready(spark)
    model = languages.fit_languages(docs)
    return docs.where(~languages.identify(model)("text")["rejected"])


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    rules = quality_rules.fit_quality_rules(docs, jobs.table(spark, sf_dir, "labels"))
    return docs.where(quality_rules.judge(rules)("text")["kept"])


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies,
    which share at least 80 percent of their runs of five words."""
    jobs.ready(spark)
    copies = near_duplicates.near_duplicates(docs, percent=80).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into windows of 4096 tokens."""
    jobs.ready(spark)
    return packing.pack(docs, jobs.vocabulary("word_bpe_49k.json").decode())


STAGES = [
    ("language identification", known_languages),
    ("quality rules", good_quality),
    ("near duplicates", without_near_duplicates),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; the packed pieces."""
    docs, folder = jobs.table(spark, sf_dir, "documents"), work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, sf_dir), folder, f"stage-{i}")
    return docs
