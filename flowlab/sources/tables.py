"""Readers for the lab's Parquet tables.

Every reader takes the folder that holds the tables; nothing here names a
particular folder. Reads are lazy, so Catalyst prunes columns and pushes
filters into the Parquet scan of whatever a job selects afterwards.
"""

from __future__ import annotations

import os

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

FLOWS = "flow_records"
MANIFEST = "capture_manifest"
TAXONOMY = "attack_taxonomy"
FEATURE_LISTS = "feature_lists"
CHECKSUMS = "capture_checksums"
BLOBS = "capture_blobs"
OUTPUTS = "detector_outputs"
PACKETS = "packet_records"

#: Size of the files that one batch of a stream takes at most; a larger file is a batch of its own.
BATCH_BYTES = 1 << 30


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FLOWS)


def read_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MANIFEST)


def read_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TAXONOMY)


def read_feature_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FEATURE_LISTS)


def read_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CHECKSUMS)


def read_blobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, BLOBS)


def read_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, OUTPUTS)


def read_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PACKETS)


def located(spark: SparkSession, *parts: str) -> tuple[JavaObject, JavaObject]:
    """A path on any file system that Spark can reach, and that file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path("/".join(parts))
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def stream_table(spark: SparkSession, data_dir: str, name: str, bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """A table read as a stream, whether it is one file or a folder of part files; new files are picked up as they land.

    Files that wait are taken together up to `bytes_per_trigger`, as every batch has its own fixed cost.
    """
    schema = read_table(spark, data_dir, name).schema
    stream = spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_trigger)
    path, files = located(spark, table_path(data_dir, name))
    if files.getFileStatus(path).isDirectory():
        return stream.parquet(table_path(data_dir, name))
    return stream.option("pathGlobFilter", path.getName()).parquet(data_dir)  # streams read folders only
