"""Evidence jobs: checksum lists, capture hashes, the checksum audit and the per-capture evidence pack.

Hashing runs in the tasks that read the blobs (``sha2`` is a JVM
expression), so capture files are never pulled to the driver. The audit joins
listed names to stored names; both sides hold one row per file.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.operators import evidence as E
from flowlab.operators import triage as T
from flowlab.operators.joins import join_dimension
from flowlab.operators.scoring import distinct_outputs, scored_rows
from flowlab.operators.taxonomy import load_taxonomy
from flowlab.operators.truth import capture_truth
from flowlab.plans import evaluation
from flowlab.plans.oracle_sql import SCORED_CTE
from flowlab.plans.triage import CELL_INPUT, HYPOTHESIS_CTE
from flowlab.sources.tables import read_blobs, read_checksums, read_manifest, read_outputs, read_taxonomy

CAPTURE = T.CAPTURE
# Where a capture's packet file is stored, relative to the blob store root.
CAPTURE_BLOB = "captures/%s.pcap"


# ---------------------------------------------------------------- checksums
def read_checksum_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksum list lines as (line_id, hash, path, name); blank lines ignored."""
    return E.checksum_lines(read_checksums(spark, data_dir))


def capture_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """SHA-256 and size of every stored capture file."""
    return E.blob_hashes(read_blobs(spark, data_dir))


def checksum_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed entries and stored files: ok, mismatch, missing or unlisted, with the overall ok flag."""
    return E.audit(read_checksum_lines(spark, data_dir), capture_hashes(spark, data_dir))


def verify_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit, raising ChecksumError when any capture is not ok."""
    return E.require_all_ok(checksum_audit(spark, data_dir))


# ---------------------------------------------------------------- evidence pack
def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    truth = capture_truth(read_manifest(spark, data_dir), read_taxonomy(spark, data_dir))
    return scored_rows(read_outputs(spark, data_dir), truth,
                       ["output_id", "run_id", "pred_binary", "pred_family", "pred_subtype"])


def evidence_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and labelled capture: flows, binary errors, dominant family, top attack, top hypothesis, file hash.

    Counting happens in one aggregation over (run, capture, predicted family,
    predicted subtype, binary); the dominant values are picked from those
    cells, whose number is bounded by the class counts, not the flow count.
    """
    tax = load_taxonomy(read_taxonomy(spark, data_dir))
    scored = _scored(spark, data_dir)
    fn = (F.col("truth_binary") == "malicious") & (F.col("pred_binary") == "benign")
    fp = (F.col("truth_binary") == "benign") & (F.col("pred_binary") == "malicious")
    cells = scored.groupBy(*CAPTURE, "pred_binary", "pred_family", "pred_subtype").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(fn, 1)).alias("fn"), F.count(F.when(fp, 1)).alias("fp"))
    totals = cells.groupBy(*CAPTURE).agg(F.sum("n").cast("bigint").alias("flows"),
                                         F.sum("fn").cast("bigint").alias("false_negatives"),
                                         F.sum("fp").cast("bigint").alias("false_positives"))
    fam = T.dominant(cells, "pred_family").select(*CAPTURE, F.col("value").alias("dominant_family"),
                                                  F.col("count").alias("family_count"),
                                                  F.col("share").alias("family_share"))
    attack = T.dominant(cells, "pred_subtype", where=F.col("pred_binary") == "malicious") \
        .select(*CAPTURE, F.col("value").alias("top_attack"))
    outputs = read_outputs(spark, data_dir)
    hyp = T.hypotheses_from_cells(T.triage_cells(distinct_outputs(outputs, CELL_INPUT), tax), tax) \
        .where(F.col("rank") == 1).select(*CAPTURE, F.col("hypothesis").alias("top_hypothesis"))
    files = capture_hashes(spark, data_dir).select(F.col("blob_path"), "sha256")
    out = (totals.join(fam, CAPTURE, "left").join(attack, CAPTURE, "left").join(hyp, CAPTURE, "left")
           .withColumn("blob_path", F.format_string(CAPTURE_BLOB, F.col("capture_id"))))
    out = join_dimension(out, files, "blob_path", "left")
    return out.select(*CAPTURE, "flows", "false_negatives", "false_positives", "dominant_family", "family_count",
                      "family_share", "top_attack", "top_hypothesis", "sha256")


def write_evidence_pack(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write the evidence summary, the false-negative and false-positive flow lists and the confusion table."""
    paths = {k: os.path.join(out_dir, k) for k in ("summary", "false_negatives", "false_positives", "confusion")}
    evidence_summary(spark, data_dir).write.mode("overwrite").parquet(paths["summary"])
    errors = evaluation.binary_errors(spark, data_dir)
    for kind in ("false_negatives", "false_positives"):
        errors.where(F.col("kind") == kind.rstrip("s")).write.mode("overwrite").parquet(paths[kind])
    evaluation.confusion_long(spark, data_dir).write.mode("overwrite").parquet(paths["confusion"])
    return paths


# ---------------------------------------------------------------- reference SQL
_LINES_CTE = """
cl AS (
  SELECT line_id, string_split_regex(trim(line, ' \t\n\r'), '\\s+') AS tok FROM capture_checksums
  WHERE trim(line, ' \t\n\r') <> ''
),
lines AS (
  SELECT line_id, lower(tok[1]) AS hash, regexp_replace(tok[-1], '^\\*', '') AS path FROM cl
),
listed AS (SELECT line_id, hash, path, regexp_extract(path, '[^/]*$') AS name FROM lines),
files AS (
  SELECT blob_path, octet_length(content)::BIGINT AS bytes, sha256(content) AS sha256,
         regexp_extract(blob_path, '[^/]*$') AS name
  FROM capture_blobs
)"""

READ_CHECKSUM_LINES_SQL = "WITH " + _LINES_CTE + "\nSELECT line_id, hash, path, name FROM listed\n"

CAPTURE_HASHES_SQL = "WITH " + _LINES_CTE + "\nSELECT blob_path, bytes, sha256 FROM files\n"

CHECKSUM_AUDIT_SQL = "WITH " + _LINES_CTE + """,
rows AS (
  SELECT l.name, l.hash AS listed_hash, f.sha256 AS actual_hash,
         CASE WHEN f.sha256 IS NULL THEN 'missing' WHEN f.sha256 <> l.hash THEN 'mismatch' ELSE 'ok' END AS status
  FROM listed l LEFT JOIN files f ON l.name = f.name
  UNION ALL
  SELECT f.name, NULL, f.sha256, 'unlisted' FROM files f WHERE f.name NOT IN (SELECT name FROM listed)
)
SELECT name, listed_hash, actual_hash, status, coalesce(bool_and(status = 'ok') OVER (), true) AS ok FROM rows
"""

EVIDENCE_SUMMARY_SQL = "WITH " + HYPOTHESIS_CTE + "," + SCORED_CTE + """,
tot AS (
  SELECT run_id, capture_id, count(*) AS flows,
         count(*) FILTER (WHERE truth_binary = 'malicious' AND pred_binary = 'benign') AS false_negatives,
         count(*) FILTER (WHERE truth_binary = 'benign' AND pred_binary = 'malicious') AS false_positives
  FROM scored GROUP BY run_id, capture_id
),
fam AS (
  SELECT run_id, capture_id, pred_family, count(*) AS c,
         row_number() OVER (PARTITION BY run_id, capture_id ORDER BY count(*) DESC, pred_family) AS r
  FROM scored GROUP BY run_id, capture_id, pred_family
),
att AS (
  SELECT run_id, capture_id, pred_subtype, count(*) AS c,
         row_number() OVER (PARTITION BY run_id, capture_id ORDER BY count(*) DESC, pred_subtype) AS r
  FROM scored WHERE pred_binary = 'malicious' GROUP BY run_id, capture_id, pred_subtype
),
blobs AS (SELECT blob_path, sha256(content) AS sha256 FROM capture_blobs)
SELECT t.run_id, t.capture_id, t.flows, t.false_negatives, t.false_positives,
       fam.pred_family AS dominant_family, fam.c AS family_count, fam.c::DOUBLE / t.flows AS family_share,
       att.pred_subtype AS top_attack, rk.hypothesis AS top_hypothesis, b.sha256
FROM tot t
JOIN fam ON fam.run_id = t.run_id AND fam.capture_id = t.capture_id AND fam.r = 1
LEFT JOIN att ON att.run_id = t.run_id AND att.capture_id = t.capture_id AND att.r = 1
LEFT JOIN ranked rk ON rk.run_id = t.run_id AND rk.capture_id = t.capture_id AND rk.rank = 1
LEFT JOIN blobs b ON b.blob_path = 'captures/' || t.capture_id || '.pcap'
"""
