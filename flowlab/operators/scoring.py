"""Detector outputs joined to capture truth.

Detector outputs may be written twice (same output_id, same values); each
output counts once. Outputs of captures without a labelled truth are left out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlab.operators.joins import join_dimension


def distinct_outputs(outputs: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per output_id. Copies are identical, so keeping any one is exact.

    Columns are pruned before the shuffle so only what the job needs moves.
    """
    if columns is not None:
        keep = ["output_id", *[c for c in columns if c != "output_id"]]
        outputs = outputs.select(*keep)
    return outputs.dropDuplicates(["output_id"])


def scored_rows(outputs: DataFrame, truth: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct outputs with truth columns: truth (class), truth_family, truth_binary, truth_usage, truth_label."""
    rows = distinct_outputs(outputs, list(dict.fromkeys(["capture_id", *columns])))
    dim = truth.select("capture_id", F.col("class").alias("truth"), F.col("family").alias("truth_family"),
                       "truth_binary", F.col("usage").alias("truth_usage"), F.col("label").alias("truth_label"))
    return join_dimension(rows, dim, "capture_id", "inner")


def with_remap(rows: DataFrame, taxonomy: DataFrame, pred: str = "pred_subtype") -> DataFrame:
    """Family and binary of the predicted class through the taxonomy (null when the class is unknown)."""
    tax = taxonomy.select(
        F.col("attack_type").alias("_pc"),
        F.col("family").alias("pred_family_remap"),
        F.when(F.col("is_malicious") == 0, F.lit("benign")).otherwise(F.lit("malicious")).alias("pred_binary_remap"),
    )
    return rows.join(F.broadcast(tax), rows[pred] == tax["_pc"], "left").drop("_pc")
