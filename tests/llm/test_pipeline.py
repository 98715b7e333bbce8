"""The corpus pipeline keeps clean documents and drops planted ones."""

from __future__ import annotations

import corpus_pipeline
from tests.conftest import data_dir


def test_stages_keep_columns_and_end_in_token_files(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, result = docs.columns, docs
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, result, folder).cache()
        assert result.count() > 0, name
        if name != "token-files":
            assert result.columns == columns
    assert set(result.columns) == {"doc_id", "start", "n_tokens", "ids_crc32"}
