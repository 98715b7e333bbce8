"""Result-table bundle: numbered result tables written for an analysis tool, with an index table.

Each table is written once as CSV with a header under ``NN_<name>``; the
index lists number, name, folder and row count (read back from what was
written, so it describes the files on disk).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.plans import evaluation, triage
from flowlab.streaming.jobs import new_run_dir

# The bundle's tables, in their numbered order.
BUNDLE_TABLES = [
    ("summary_metrics", evaluation.summary_metrics),
    ("class_report", evaluation.class_report),
    ("confusion_wide", evaluation.confusion_wide),
    ("error_summary", evaluation.error_summary),
    ("error_pairs", evaluation.error_pairs),
    ("multi_level_metrics", evaluation.multi_level_metrics),
    ("result_gate", evaluation.result_gate),
    ("blind_report", evaluation.blind_report),
    ("triage_report", triage.triage_report),
    ("hypothesis_scores", triage.hypothesis_scores),
]


def _csv_ready(df: DataFrame) -> DataFrame:
    """Array and map columns as JSON text, since CSV holds only flat values."""
    cols = []
    for f in df.schema.fields:
        kind = f.dataType.typeName()
        cols.append(F.to_json(F.col(f.name)).alias(f.name) if kind in ("array", "map", "struct") else F.col(f.name))
    return df.select(*cols)


def write_bundle(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write every bundle table and the index; returns the index (table_no, table_name, path, rows)."""
    index = []
    for i, (name, job) in enumerate(BUNDLE_TABLES, start=1):
        path = os.path.join(out_dir, f"{i:02d}_{name}")
        _csv_ready(job(spark, data_dir)).write.mode("overwrite").option("header", True).csv(path)
        rows = spark.read.option("header", True).csv(path).count()
        index.append((i, name, path, rows))
    idx = spark.createDataFrame(index, "table_no int, table_name string, path string, rows long")
    idx.write.mode("overwrite").option("header", True).csv(os.path.join(out_dir, "00_index"))
    return idx


def result_table_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bundle written to a new folder on the session's shared storage; returns its index."""
    return write_bundle(spark, data_dir, new_run_dir(spark, "bundle"))
