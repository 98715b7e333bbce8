"""Capture truth from the manifest: which captures can be labelled, with which class, usage and binary label.

A capture id is the manifest file name with every '.pcap' removed; its class is
``lower(trim(attack_type))``. A capture is labelled only when all of its manifest
rows agree on class, usage and label (null equals null) and the class is a
taxonomy class. The manifest is tiny next to the flows, so these are cheap
aggregates; their results are joined to large tables through ``join_dimension``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlab.functions.columns import manifest_class, round_of_capture, stem_of_pcap


def manifest_entries(manifest: DataFrame) -> DataFrame:
    """One row per manifest row: capture_id, class, usage, label, manifest_name."""
    return manifest.select(
        stem_of_pcap(F.col("filename")).alias("capture_id"),
        manifest_class(F.col("attack_type")).alias("class"),
        F.col("usage"),
        F.col("label").cast("int").alias("label"),
        F.col("manifest_name"),
    )


def _agrees(col: str) -> F.Column:
    """All rows of the group hold the same value of ``col``, null counted as a value."""
    c = F.col(col)
    same_value = F.coalesce(F.min(c) == F.max(c), F.lit(True))
    all_or_none = (F.count(c) == 0) | (F.count(c) == F.count(F.lit(1)))
    return same_value & all_or_none


def capture_status(manifest: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Per capture id: agreement flags, class list, row count and the agreed truth."""
    classes = taxonomy.select(F.col("attack_type").alias("class"), F.lit(True).alias("known"))
    entries = manifest_entries(manifest).join(F.broadcast(classes), "class", "left")
    return entries.groupBy("capture_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sort_array(F.collect_set("class")).alias("classes"),
        F.min(F.coalesce(F.col("known"), F.lit(False))).alias("all_known"),
        (_agrees("class") & _agrees("usage") & _agrees("label")).alias("agrees"),
        F.min("class").alias("class"),
        F.min("usage").alias("usage"),
        F.min("label").alias("label"),
    )


def capture_truth(manifest: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Labelled captures: capture_id, class, usage, label, family, is_malicious, truth_binary."""
    tax = taxonomy.select(
        F.col("attack_type").alias("class"),
        F.col("family"),
        F.col("is_malicious"),
        F.when(F.col("is_malicious") == 0, F.lit("benign")).otherwise(F.lit("malicious")).alias("truth_binary"),
    )
    labelled = capture_status(manifest, taxonomy).where(F.col("agrees") & F.col("all_known"))
    return labelled.select("capture_id", "class", "usage", "label").join(F.broadcast(tax), "class", "inner")


def capture_rounds_of(manifest: DataFrame) -> DataFrame:
    """Distinct capture ids with their round: the digits after the last underscore, else 'unknown'."""
    ids = manifest.select(stem_of_pcap(F.col("filename")).alias("capture_id")).distinct()
    return ids.select("capture_id", round_of_capture(F.col("capture_id")).alias("round_id"))


def manifest_rejects_of(manifest: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Captures that cannot be labelled: 'unknown_class' before 'conflict'."""
    status = capture_status(manifest, taxonomy)
    reason = (F.when(~F.col("all_known"), F.lit("unknown_class"))
              .when(~F.col("agrees"), F.lit("conflict")))
    return (status.select("capture_id", reason.alias("reason"), "n_rows", "classes")
            .where(F.col("reason").isNotNull()))


def class_set_check_of(manifest: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Classes on either side with presence flags and the manifest capture count per class."""
    m = (manifest_entries(manifest).groupBy("class")
         .agg(F.count_distinct("capture_id").alias("n_captures"))
         .withColumn("in_manifest", F.lit(True)))
    t = taxonomy.select(F.col("attack_type").alias("class")).distinct().withColumn("in_taxonomy", F.lit(True))
    return (m.join(t, "class", "full_outer")
            .select("class",
                    F.coalesce("in_manifest", F.lit(False)).alias("in_manifest"),
                    F.coalesce("in_taxonomy", F.lit(False)).alias("in_taxonomy"),
                    F.coalesce("n_captures", F.lit(0)).cast("bigint").alias("n_captures")))


def capture_manifests(manifest: DataFrame, truth: DataFrame) -> DataFrame:
    """(capture_id, manifest_name) pairs of labelled captures: a capture listed in several manifests counts in each."""
    pairs = manifest_entries(manifest).select("capture_id", "manifest_name").distinct()
    return pairs.join(truth.select("capture_id"), "capture_id", "left_semi")
