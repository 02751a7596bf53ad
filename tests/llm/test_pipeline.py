"""The corpus pipeline as a whole."""

from __future__ import annotations

import corpus_pipeline


def test_every_stage_keeps_the_columns_of_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, sf0001)
        assert after.columns == docs.columns
        docs = after
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] == counts[3]
    packed = corpus_pipeline.run(spark, sf0001)
    assert packed.where("piece = 0").count() == counts[4]
