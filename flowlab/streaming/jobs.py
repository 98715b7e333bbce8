"""Streaming jobs: labelling flows, per-flow triage and hourly alerts as their inputs land.

Every job keeps its progress in a checkpoint folder, so a stopped job resumes
where it left off: file sinks commit each micro-batch exactly once and the
alert table is rewritten whole from the aggregation state on each batch.
Checkpoints and outputs live under one run folder on shared storage, below the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.operators import triage as T
from flowlab.operators.assembly import FLOW_COLUMNS, FLOW_PROTOCOLS, merged_flows, partial_flows
from flowlab.operators.labelling import label_by_stem
from flowlab.operators.taxonomy import load_taxonomy
from flowlab.operators.truth import capture_truth
from flowlab.session import checkpoint_root
from flowlab.sources.tables import FLOWS, OUTPUTS, PACKETS, read_manifest, read_taxonomy, stream_table
from flowlab.functions.columns import stem_of_csv
from flowlab.functions.flow_schema import FILE_COLUMN
from flowlab.plans.triage import TRIAGE_INPUT, TRIAGE_PER_FLOW_SQL

LABELLED_COLUMNS = ["source_csv", "src_ip", "dst_ip", "src_port", "dst_port", "timestamp", "flow_byts_s",
                    "flow_pkts_s", "measures", "Label", "Attack_Type", "capture_id", "usage"]
TRIAGE_COLUMNS = ["output_id", "run_id", "capture_id", "binary_prediction", "macro_prediction", "detailed_prediction",
                  "p_benign", "p_malicious", "focused_prediction", "focused_top1_prob"]
ALERT_THRESHOLD = 0.50
ALERT_WINDOW = "1 hour"


def new_run_dir(spark: SparkSession, job: str) -> str:
    return os.path.join(checkpoint_root(spark), "flowlab-streams", f"{job}-{uuid.uuid4().hex}")


def _run(writer, out_dir: str) -> None:
    writer.trigger(availableNow=True).start(out_dir).awaitTermination()


# ---------------------------------------------------------------- labelling
def start_label_flows(spark: SparkSession, data_dir: str, run_dir: str) -> None:
    """Label newly landed flow rows and append them (partitioned by usage); unmatched rows go to rejects."""
    truth = capture_truth(read_manifest(spark, data_dir), read_taxonomy(spark, data_dir))
    flows = stream_table(spark, data_dir, FLOWS)
    labelled = label_by_stem(flows, truth).select(*LABELLED_COLUMNS)
    _run(labelled.writeStream.format("parquet").partitionBy("usage")
         .option("checkpointLocation", os.path.join(run_dir, "labelled_checkpoint")), os.path.join(run_dir, "labelled"))
    rejects = (flows.withColumn("capture_id", stem_of_csv(F.col(FILE_COLUMN)))
               .join(truth.select("capture_id"), "capture_id", "left_anti"))
    _run(rejects.writeStream.format("parquet")
         .option("checkpointLocation", os.path.join(run_dir, "rejects_checkpoint")), os.path.join(run_dir, "rejects"))


def stream_label_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled flow rows written by the streaming job, read back from its table."""
    run_dir = new_run_dir(spark, "label-flows")
    start_label_flows(spark, data_dir, run_dir)
    return spark.read.parquet(os.path.join(run_dir, "labelled")).select(*LABELLED_COLUMNS)


# ---------------------------------------------------------------- per-flow triage
def start_triage(spark: SparkSession, data_dir: str, run_dir: str) -> None:
    """Append the per-flow triage row of every output id seen for the first time."""
    tax = load_taxonomy(read_taxonomy(spark, data_dir))
    outputs = stream_table(spark, data_dir, OUTPUTS).select(*dict.fromkeys(["output_id", *TRIAGE_INPUT]))
    fresh = outputs.dropDuplicates(["output_id"])
    rows = T.per_flow_fields(fresh, tax).select(*T.PER_FLOW_COLUMNS)
    _run(rows.writeStream.format("parquet").option("checkpointLocation", os.path.join(run_dir, "triage_checkpoint")),
         os.path.join(run_dir, "triage"))


def stream_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts from the per-flow triage table that the streaming job keeps; the capture summaries are refreshed from it."""
    run_dir = new_run_dir(spark, "triage")
    start_triage(spark, data_dir, run_dir)
    triage_dir = os.path.join(run_dir, "triage")
    capture_summaries(spark, triage_dir).write.mode("overwrite").parquet(os.path.join(run_dir, "capture_summaries"))
    return spark.read.parquet(triage_dir).select(*TRIAGE_COLUMNS)


def capture_summaries(spark: SparkSession, triage_dir: str) -> DataFrame:
    """Per run and capture verdicts refreshed from the stored per-flow triage table."""
    stored = spark.read.parquet(triage_dir)
    agg = stored.groupBy("run_id", "capture_id").agg(
        F.count(F.lit(1)).alias("flows"), F.count(F.when(F.col("binary_prediction") == "malicious", 1)).alias("malicious_flows"))
    share = F.col("malicious_flows") / F.col("flows")
    return agg.select("run_id", "capture_id", "flows", "malicious_flows", share.alias("malicious_share"))


# ---------------------------------------------------------------- alerts
def start_alerts(spark: SparkSession, data_dir: str, run_dir: str) -> None:
    """Hourly counts per run and capture; the table is replaced by the full aggregate after every batch."""
    outputs = stream_table(spark, data_dir, OUTPUTS).select("output_id", "run_id", "capture_id", "pred_binary", "scored_at")
    counts = (outputs.dropDuplicates(["output_id"])
              .groupBy("run_id", "capture_id", F.window("scored_at", ALERT_WINDOW).alias("w"))
              .agg(F.count(F.lit(1)).alias("flows"),
                   F.count(F.when(F.col("pred_binary") == "malicious", 1)).alias("malicious_flows")))
    out = os.path.join(run_dir, "alerts")

    def replace(batch: DataFrame, _batch_id: int) -> None:
        batch.select("run_id", "capture_id", F.col("w.start").alias("window_start"), "flows", "malicious_flows") \
            .write.mode("overwrite").parquet(out)

    (counts.writeStream.outputMode("complete").foreachBatch(replace)
     .option("checkpointLocation", os.path.join(run_dir, "alerts_checkpoint"))
     .trigger(availableNow=True).start().awaitTermination())


def alerts_from_counts(counts: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    share = F.col("malicious_flows") / F.col("flows")
    return counts.select("run_id", "capture_id", "window_start", F.col("flows").cast("bigint").alias("flows"),
                         F.col("malicious_flows").cast("bigint").alias("malicious_flows"),
                         share.alias("malicious_share"), (share >= threshold).alias("alert"))


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly malicious shares and alerts per run and capture, from the streaming job's table."""
    run_dir = new_run_dir(spark, "alerts")
    start_alerts(spark, data_dir, run_dir)
    return alerts_from_counts(spark.read.parquet(os.path.join(run_dir, "alerts")))


# ---------------------------------------------------------------- flows from packets
def start_assemble_flows(spark: SparkSession, data_dir: str, run_dir: str) -> None:
    """Add the partial flows of newly landed packets to those of earlier ones.

    A batch costs as much as its own packets, and one that is run again replaces what it wrote. Packets may be late by any
    time, so which ones have been seen is kept for good; this state is spread by packet_id.
    """
    packets = stream_table(spark, data_dir, PACKETS).where(F.col("proto").isin(*FLOW_PROTOCOLS)).dropDuplicates(["packet_id"])

    def add(batch: DataFrame, batch_id: int) -> None:
        partial_flows(batch).write.mode("overwrite").parquet(os.path.join(run_dir, "partial_flows", f"batch={batch_id}"))

    (packets.writeStream.foreachBatch(add).option("checkpointLocation", os.path.join(run_dir, "packets_checkpoint"))
     .trigger(availableNow=True).start().awaitTermination())


def assembled_flows(spark: SparkSession, run_dir: str) -> DataFrame:
    """All flows as far as packets have landed. They are final once no more packets can follow: until then, late ones may
    still extend a flow or join two."""
    return merged_flows(spark.read.parquet(os.path.join(run_dir, "partial_flows")).drop("batch")).select(*FLOW_COLUMNS)


def stream_assemble_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table of flows, written once all landed packets have been processed."""
    run_dir = new_run_dir(spark, "assemble-flows")
    start_assemble_flows(spark, data_dir, run_dir)
    flows = os.path.join(run_dir, "flows")
    assembled_flows(spark, run_dir).write.parquet(flows)
    return spark.read.parquet(flows)


# ---------------------------------------------------------------- reference SQL
STREAM_TRIAGE_SQL = f"SELECT {', '.join(TRIAGE_COLUMNS)} FROM ({TRIAGE_PER_FLOW_SQL})"

STREAM_ALERTS_SQL = """
WITH o AS (SELECT DISTINCT ON (output_id) * FROM detector_outputs ORDER BY output_id),
c AS (
  SELECT run_id, capture_id, date_trunc('hour', scored_at) AS window_start, count(*) AS flows,
         count(*) FILTER (WHERE pred_binary = 'malicious') AS malicious_flows
  FROM o GROUP BY ALL
)
SELECT run_id, capture_id, window_start, flows, malicious_flows, malicious_flows::DOUBLE / flows AS malicious_share,
       malicious_flows::DOUBLE / flows >= 0.5 AS alert
FROM c
"""
