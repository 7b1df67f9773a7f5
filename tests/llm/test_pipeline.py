import os

import corpus_pipeline


def test_stages_keep_the_columns_and_pack_what_is_left(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    names, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == names and 0 < docs.count() <= before
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert pieces.select("doc_id").distinct().count() == docs.count()


def test_copies_that_share_four_fifths_are_dropped(spark):
    words = [f"w{i}" for i in range(104)]
    # 100 runs of five words; the copy's last 10 differ, so 90 of 110 are shared.
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[:94] + [f"x{i}" for i in range(10)]))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.without_near_duplicates(spark, docs, "").collect()] == [1]
