"""The corpus pipeline from a folder of tables to packed windows."""

from __future__ import annotations

import corpus_pipeline


def test_every_stage_takes_effect(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, sf0001).checkpoint()
        assert after.dtypes == docs.dtypes and 0 < after.count() <= docs.count(), name
        docs = after
    assert docs.where("text like '%token = \"%' or length(text) <> n_chars").isEmpty()
    packed = corpus_pipeline.run(spark, sf0001)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_one_document_of_equal_rows_stays(spark):
    text = " ".join(f"word{k}" for k in range(80)) + "."
    rows = [(2, text, "en", "a", 1), (1, text, "en", "b", 1), (1, text, "en", "b", 1), (None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    assert [r.doc_id for r in corpus_pipeline.near_dedup(spark, docs, "").collect() if r.text] == [1]


def test_every_group_keeps_a_document_whatever_its_id(spark):
    texts = [" ".join(f"{name}{k}" for k in range(80)) + "." for name in ("red", "green", "blue", "grey")]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[3]), (None, texts[3])]
    kept = corpus_pipeline.near_dedup(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(0, texts[0]), (0, texts[1]), (7, texts[2]), (7, texts[3])])


def test_clashing_columns_do_not_matter_to_near_dedup(spark):
    text = " ".join(f"word{k}" for k in range(80)) + "."
    docs = spark.createDataFrame([(1, text, 5, 6, 7), (2, text, 5, 6, 7), (3, "", 5, 6, 7)],
                                 "doc_id long, text string, first_id long, key long, doc long")
    kept = corpus_pipeline.near_dedup(spark, docs, "")
    assert kept.schema == docs.schema and sorted(r.doc_id for r in kept.collect()) == [1, 3]
