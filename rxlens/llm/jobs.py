"""Jobs over the corpus tables of a folder: each takes a Spark session and the
folder, and returns its result for every row of the table it is about."""

from __future__ import annotations

import hashlib
import os

import rxlens
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlens.llm import byte_bpe, html_text, languages, layouts, near_duplicates, packing, quality_rules, quality_scores, repeated_passages, url_filters, warc
from rxlens.llm.samples import held_out
from rxlens.session import prepare, work_dir


def ready(spark: SparkSession) -> SparkSession:
    """The session with the settings that the operators need.

    Python workers look for this package where the calling process found it,
    so an unpacked copy works as well as an installed one.  Batches of 1000
    rows bound what a worker holds when texts are long.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    spark.sparkContext.environment.setdefault("PYTHONPATH", os.path.dirname(os.path.dirname(rxlens.__file__)))
    return prepare(spark)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return ready(spark).read.parquet(f"{folder}/{name}.parquet")


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, with the measures behind it."""
    docs = table(spark, folder, "documents")
    rules = quality_rules.fit_quality_rules(docs, table(spark, folder, "labels"))
    found = quality_rules.apply_quality_rules(docs, rules)
    return found.select(*(c for c in found.columns if c != "probability"), "probability")


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the
    labels; ``held_out`` marks the documents whose labels were left out."""
    docs = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").where(~held_out("doc_id"))
    scored = quality_scores.score_quality(docs, quality_scores.fit_quality_scorer(docs, labels))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = table(spark, folder, "documents")
    found = languages.identify_languages(docs, languages.fit_languages(docs.where(~held_out("doc_id"))))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), F.col("lang").alias("lang_pred"), "score", "rejected")


def vocabulary(name: str) -> bytes:
    """A vocabulary file from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into windows of 4096 tokens, piece by piece."""
    return packing.pack(table(spark, folder, "documents"), vocabulary("word_bpe_49k.json").decode())


def _digests(bpe: byte_bpe.ByteBpe, ids: list[int]) -> tuple[int, str, str]:
    return (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            hashlib.sha256(bpe.decode(ids)).hexdigest())


def document_byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level tokens of every document: their number, a digest of the ids
    and one of the bytes that they decode to, to compare with other runs."""
    return byte_bpe.encode_documents(table(spark, folder, "documents"), vocabulary("byte_bpe_50k.tiktoken"), _digests,
                                     "n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document belong to passages that an earlier
    document holds, and a digest of the words that stay."""
    found = repeated_passages.remove_repeated_passages(table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("text", 256).alias("kept_sha256"))


#: Hosts and path prefixes whose pages are wanted or not.
URL_RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"), ("net", "/fr/", "block"),
]


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filters.judge_urls(table(spark, folder, "pages"), rules).select("page_id", "host", "path", "rule", "verdict")


def page_archive_records(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, equal ones once, and list the records read back."""
    pages = table(spark, folder, "pages")
    archive = work_dir(spark, "archive")
    warc.write_warc(pages, archive, "2024-01-01T00:00:00Z")
    number = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).cast("long")
    return warc.resolve_revisits(warc.read_warc(spark, archive)).select(
        number("id").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"), number("refers_to").alias("refers_to"))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    model = html_text.fit_main_text(layouts.labelled_pages())
    pages = table(spark, folder, "pages").select("page_id", "url", "html")
    return html_text.extract_main_text(pages, model).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
