"""The corpus pipeline: from raw documents to token files of a clean, mixed corpus.

Each stage takes the documents that the one before it kept and passes on whole rows; the last one writes the
token files and returns their index. Stages read other tables, such as labels, from the data folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.llm import decontamination, mixing, near_duplicates, quality, token_files
from flowlab.session import checkpoint_root, stored

#: Documents that score less are rejected.
LEAST_QUALITY = 0.3


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the labelled ones among them."""
    weights = quality.quality_weights(spark, docs, data_dir)
    score = "quality" + "_" * max(map(len, docs.columns))  # a name that no column has
    return quality.score(docs, weights, into=score).where(F.col(score) >= LEAST_QUALITY).drop(score)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def unseen_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.without_items(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


def tokenized_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token files to the shared folder and return their index, with a checksum per document."""
    path = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    token_files.write_token_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path)
    return token_files.read_token_checksums(spark, path)


STAGES = [
    ("quality", good_documents),
    ("near-duplicates", distinct_documents),
    ("decontamination", unseen_documents),
    ("mixing", mixed_documents),
    ("token-files", tokenized_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of `data_dir`; each stage's result is stored before the next begins."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
