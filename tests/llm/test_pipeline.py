"""The corpus pipeline from documents to packed sequences."""

from __future__ import annotations

import corpus_pipeline


def test_every_stage_takes_effect(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.keep_good_text(spark, corpus_pipeline.keep_known_languages(spark, docs, folder), folder)
    assert kept.schema == docs.schema
    assert docs.count() // 2 < kept.count() < docs.count()
    pieces = corpus_pipeline.run(spark, folder)
    packed = pieces.select("doc_id").distinct()
    assert packed.count() < kept.count()
    assert packed.join(kept, "doc_id", "left_anti").count() == 0
