"""Packing and byte-level BPE against the tokenizer libraries."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from rxlens.llm import byte_bpe, packing
from rxlens.llm.jobs import vocabulary


@pytest.fixture(scope="module")
def texts(prose):
    """Made-up texts of many lengths and odd signs."""
    odd = ["", None, "a\0b \0 c", "ΑΣ ΟΔΟΣ. İx A\u030a, y ., a., b,. c", "it's, don't. we've 12.5\u00a0x\u2028y \x1c\x1d", "x" * 3000, " " * 700 + "a"]
    return odd + [prose(i, "en" if i % 2 else "de", 1 + i * i % 3000) for i in range(90)] + [prose(5, n=9000)] * 2


def test_every_token_is_packed_once(spark, texts):
    docs = spark.createDataFrame([(i % 95, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, start int")
    got = packing.pack(docs, vocabulary("word_bpe_49k.json").decode(), window=1024).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = {}
    for i, t in enumerate(texts):
        ids.setdefault(i % 95, []).append(np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [2], np.uint32))
    for r in got.itertuples():
        assert any(len(x) == r.doc_tokens and zlib.crc32(x[r.start:r.start + r.length].tobytes()) == r.ids_crc32 for x in ids[r.doc_id])
    assert got.length.sum() == sum(len(x) for v in ids.values() for x in v)
    for _, s in got.sort_values("offset").groupby("sequence_id"):
        assert s.offset.tolist() == [0, *s.length.cumsum().tolist()[:-1]] and s.length.sum() <= 1024
    assert got.length.sum() > 0.93 * 1024 * got.sequence_id.nunique()


def test_equal_lengths_that_fill_no_window_are_cut():
    counts = np.zeros(64, np.int64)
    counts[39] = 1000
    assert packing.plan_windows(counts, True, 0.97) == []
    assert sum(n * m for parts, n in packing.plan_windows(counts, False, 0) for m in parts.values()) == 1000


def test_packing_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(docs, vocabulary("word_bpe_49k.json").decode()).count() == 0


@pytest.mark.parametrize("chunk, overlap", [(32_768, 1024), (200, 30)])
def test_byte_tokens_equal_those_of_the_library(spark, texts, chunk, overlap):
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    both = lambda bpe, ids: (ids, bpe.decode(ids))
    got = byte_bpe.encode_documents(docs, ranks, both, "ids array<int>, bytes binary", chunk=chunk, overlap=overlap).collect()
    whole = byte_bpe.ByteBpe(ranks)
    assert {r.doc_id: (r.ids, bytes(r.bytes)) for r in got} == {i: (whole.encode(t or ""), (t or "").encode()) for i, t in enumerate(texts)}
    assert len(got) == len(texts)
