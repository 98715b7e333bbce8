"""Saved feature lists: cleaning the stored text lines and auditing names for leakage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlab.functions.columns import strip_space

# Substrings that mark a feature name as leaking ports, addresses, time, ids or labels.
LEAK_MARKERS = ["port", "src_ip", "dst_ip", "timestamp", "flow_id", "capture_id", "attack_type", "label", "usage",
                "source_csv"]

MAX_LIST_LENGTH = 100_000


def clean_lists(lists: DataFrame) -> DataFrame:
    """(list_name, position, feature): trimmed names in line order, blank lines dropped, positions 1-based."""
    lines = lists.dropDuplicates(["list_name", "line_no"]).select(
        "list_name", "line_no", strip_space(F.col("feature")).alias("feature"))
    kept = lines.where(F.col("feature") != "")
    w = Window.partitionBy("list_name").orderBy("line_no")
    return kept.select("list_name", F.row_number().over(w).alias("position"), "feature")


def leaks(feature: F.Column) -> F.Column:
    low = F.lower(feature)
    out = None
    for m in LEAK_MARKERS:
        c = low.contains(m)
        out = c if out is None else (out | c)
    return out


def leakage_audit(cleaned: DataFrame) -> DataFrame:
    """Per list: feature count, leaking count, leaking names in list order and a pass/fail verdict."""
    flagged = cleaned.withColumn("leak", leaks(F.col("feature")))
    per_list = flagged.groupBy("list_name").agg(
        F.count(F.lit(1)).alias("n_features"),
        F.count(F.when(F.col("leak"), 1)).alias("n_leaking"),
        F.array_sort(F.collect_list(F.when(F.col("leak"), F.struct("position", "feature")))).alias("_leaks"))
    return per_list.select("list_name", "n_features", "n_leaking",
                           F.transform("_leaks", lambda s: s["feature"]).alias("leaking"),
                           F.when(F.col("n_leaking") == 0, F.lit("pass")).otherwise(F.lit("fail")).alias("verdict"))


def feature_list(cleaned: DataFrame, list_name: str) -> list[str]:
    """Names of one saved list in order (plan-time metadata, bounded in length)."""
    rows = (cleaned.where(F.col("list_name") == list_name).orderBy("position")
            .select("feature").limit(MAX_LIST_LENGTH + 1).collect())
    if len(rows) > MAX_LIST_LENGTH:
        raise ValueError(f"feature list {list_name} is longer than {MAX_LIST_LENGTH}")
    return [r["feature"] for r in rows]


def audit_names(names: list[str]) -> list[str]:
    """Leaking names of an in-memory feature list (same markers as the table audit)."""
    return [n for n in names if any(m in n.lower() for m in LEAK_MARKERS)]


def write_feature_list(spark: SparkSession, names: list[str], path: str) -> None:
    """One name per line, as a single text file under ``path``."""
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "pos int, feature string")
    df.orderBy("pos").select("feature").coalesce(1).write.mode("overwrite").text(path)
