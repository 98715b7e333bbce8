"""The life of the detector replayed: each blind round is met with what was learned before it, and teaches if it was missed."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.operators import datasets as D
from flowlab.operators import forests as FO
from flowlab.operators.taxonomy import load_taxonomy
from flowlab.operators.truth import capture_truth, manifest_entries
from flowlab.plans.selection import BLIND_PREFIX, round_report
from flowlab.session import checkpoint_root, stored
from flowlab.sources.tables import read_flows, read_manifest, read_taxonomy


def write_replay(spark: SparkSession, flows: DataFrame, manifest: DataFrame, taxonomy: DataFrame, out_dir: str,
                 candidate: FO.Candidate = FO.CANDIDATES[0]) -> dict[str, str]:
    """Replay all blind rounds in the order of their names.

    Training starts with the dataset version without any blind round. Each round that has rows of its own is scored by a
    forest of all training rows so far, whose features and medians come from these alone. The rows of a rejected round join
    the training rows before the next one. Written: ``rounds``, ``predictions/<round>`` with a ``correct`` flag,
    ``models/<round>``, and ``version``, the final training rows with their lineage tags.
    """
    paths = {k: f"{out_dir}/{k}" for k in ("rounds", "predictions", "models", "version")}
    names = manifest_entries(manifest).where(F.col("manifest_name").startswith(BLIND_PREFIX)).select("manifest_name").distinct()
    names = sorted(r["manifest_name"] for r in names.collect())  # a few rounds
    rows = stored(D.version_values(flows, manifest, capture_truth(manifest, taxonomy), names), "replay")
    sizes = {r["dataset_source"]: r["count"] for r in rows.groupBy("dataset_source").count().collect()}
    classes = load_taxonomy(taxonomy).classes
    learned = [tag for tag in dict.fromkeys(tag for _, tag in D.VERSION_SOURCES) if tag in sizes]
    forest, report = None, []
    for name in names:
        tag = f"{name}_hardcase"
        if tag not in sizes:
            continue
        if forest is None:
            training = rows.where(F.col("dataset_source").isin(*learned))
            inputs = FO.fit_inputs(training.withColumn("usage", F.lit("train")))
            featured = stored(rows.select("capture_id", "dataset_source", "Attack_Type", inputs.from_values().alias("features")), "replay")
            forest = FO.fit_forest(featured.where(F.col("dataset_source").isin(*learned)), inputs, classes, candidate)
        forest.save(spark, f"{paths['models']}/{name}")
        scored = forest.predict(featured.where(F.col("dataset_source") == tag)).drop("features", "dataset_source")
        scored.withColumn("correct", F.col("prediction") == F.col("Attack_Type")).write.parquet(f"{paths['predictions']}/{name}")
        result = round_report(spark.read.parquet(f"{paths['predictions']}/{name}").withColumn("round", F.lit(name))).first()
        report.append((name, sum(sizes[s] for s in learned), *result[1:]))
        if result["verdict"] == "rejected":
            learned.append(tag)
            forest = None
    spark.createDataFrame(report, "round string, train_rows long, rows long, accuracy double, macro_f1 double, min_recall double, "
                          "verdict string").write.parquet(paths["rounds"])
    D.with_measures(rows.where(F.col("dataset_source").isin(*learned))).write.partitionBy("dataset_source").parquet(paths["version"])
    return paths


def replay_blind_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each blind round with the rows trained on before it, its quality and its verdict."""
    paths = write_replay(spark, read_flows(spark, data_dir), read_manifest(spark, data_dir), read_taxonomy(spark, data_dir),
                         f"{checkpoint_root(spark)}/replay-{uuid.uuid4().hex}")
    return spark.read.parquet(paths["rounds"])
