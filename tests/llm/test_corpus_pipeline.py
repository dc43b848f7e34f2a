"""The stages one after another on the smallest tables."""

from __future__ import annotations

import corpus_pipeline
from meterline.session import fresh_location


def test_stages_keep_the_columns_and_shrink_the_corpus(spark, sf0001):
    docs = corpus_pipeline.table(spark, sf0001, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, columns = docs.count(), docs.dtypes
        docs = corpus_pipeline.stored(stage(spark, docs, sf0001), fresh_location(spark, "stage"))
        assert docs.dtypes == columns, name
        assert 0 < docs.count() <= before
    pieces = corpus_pipeline.pack(spark, docs, sf0001)
    assert pieces.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_benchmark_text_without_id_goes(spark, scratch):
    items = [(1, "which river flows past the old mill before it reaches the northern harbour and the sea"), (2, "name the seven towns that signed the treaty of the long winter")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(None, f"An intro. {items[0][1]} And more."), (None, "a quiet text about gardens and the weather of the south"), (None, None), (42, items[1][1]),
            (43, "another text on boats and ropes, written long ago by someone else")]
    kept = corpus_pipeline.drop_benchmark(spark, spark.createDataFrame(rows, "doc_id long, text string"), scratch)
    assert sorted((tuple(r) for r in kept.collect()), key=str) == sorted([rows[1], rows[2], rows[4]], key=str)


def test_columns_named_like_results_stay(spark, scratch):
    docs = spark.createDataFrame([(1, "write to ann@example.org", "mine", 5)], "doc_id long, text string, clean_text string, pii_spans int")
    (row,) = corpus_pipeline.remove_personal_data(spark, docs, scratch).collect()
    assert row.asDict().keys() == set(docs.columns) and (row.clean_text, row.pii_spans) == ("mine", 5) and "ann@" not in row.text
