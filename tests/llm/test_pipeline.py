"""The whole pipeline on small made-up documents with odd rows."""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int"


def write_documents(spark, folder, rows):
    docs = spark.createDataFrame([(i, text, "en", source, len(text or "")) for i, text, source in rows], SCHEMA)
    docs.write.parquet(f"{folder}/documents.parquet")
    return folder


def test_pipeline_without_documents(spark, scratch_dir):
    assert corpus_pipeline.run(spark, write_documents(spark, scratch_dir, [])).count() == 0
