"""Dataset jobs: the clean training table, its gate, versioned datasets, promoted hard cases, feature lists and export.

The query functions return DataFrames; the ``write_*`` jobs persist the same
results with the side outputs a data team keeps next to a dataset (train and
test tables, the raw labelled copy, feature lists, leakage audit, gate
report, dropped columns).
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.functions.flow_schema import FILE_COLUMN, FLOW_IDENTITY, MEASURES, NUMERIC_MEASURES, PORTS, RATE_TEXT
from flowlab.operators import datasets as D
from flowlab.operators import features as FT
from flowlab.operators.flows import measures_map, raw_measure
from flowlab.operators.labelling import label_by_stem, truth_dimension, unmatched_files_by_stem
from flowlab.operators.taxonomy import load_taxonomy
from flowlab.operators.truth import capture_truth, manifest_entries
from flowlab.plans import evaluation
from flowlab.plans.oracle_sql import TRUTH_CTE, clean_sql, map_sql
from flowlab.sources.tables import read_feature_lists, read_flows, read_manifest, read_taxonomy

# Minimum flows per class: (critical below, warning below) for train and test.
GATE_THRESHOLDS = {"train": (20, 50), "test": (5, 15)}
EXPORT_LIST = "no_ports_v7"
#: Layouts of the analysis tool: the saved list of features, and the columns after these.
LAYOUTS = {"multiclass": (EXPORT_LIST, ["capture_id", "Label", "Attack_Type"]),
           "binary": (EXPORT_LIST, ["capture_id", "Attack_Type", "Label", "Binary_Class"]),
           "multiclass_top10": ("top10_v7", ["capture_id", "Label", "Attack_Type"])}
PROMOTION_RUN = "rf_d12_l3"


class DatasetError(RuntimeError):
    pass


def _truth(spark: SparkSession, data_dir: str) -> DataFrame:
    return capture_truth(read_manifest(spark, data_dir), read_taxonomy(spark, data_dir))


# ---------------------------------------------------------------- training set
def build_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, deduplicated labelled train and test rows with measures as one map."""
    return D.training_set(read_flows(spark, data_dir), _truth(spark, data_dir))


def training_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of `build_training_set` with measures as one array, for jobs that train on them."""
    return D.training_values(read_flows(spark, data_dir), _truth(spark, data_dir))


def check_splits(training: DataFrame) -> None:
    """Train or test empty is fatal."""
    present = {r["usage"] for r in training.select("usage").distinct().collect()}
    missing = [s for s in D.SPLITS if s not in present]
    if missing:
        raise DatasetError(f"empty split(s): {', '.join(missing)}")


def write_training_set(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Persist the training set and its side outputs; returns the written paths.

    Outputs: train/ and test/ tables, labelled_raw/ (partitioned by usage,
    one folder per capture), feature lists without and with ports, the leakage
    audit of the official list, the dataset gate report and the dropped columns.
    """
    flows = read_flows(spark, data_dir)
    truth = _truth(spark, data_dir)
    training = D.training_set(flows, truth)
    check_splits(training)
    paths = {k: os.path.join(out_dir, k) for k in
             ("train", "test", "labelled_raw", "rejects", "features_no_ports", "features_with_ports",
              "leakage_audit", "dataset_gate", "dropped_columns")}
    for split in D.SPLITS:
        training.where(F.col("usage") == split).write.mode("overwrite").parquet(paths[split])
    label_by_stem(flows, truth).write.mode("overwrite").partitionBy("usage", "capture_id").parquet(paths["labelled_raw"])
    unmatched_files_by_stem(flows, truth).write.mode("overwrite").parquet(paths["rejects"])
    dropped = {r["column_name"] for r in D.dropped_measures(flows, truth).collect()}
    no_ports = [n for n in MEASURES if n not in dropped]
    with_ports = [*PORTS, *no_ports]
    FT.write_feature_list(spark, no_ports, paths["features_no_ports"])
    FT.write_feature_list(spark, with_ports, paths["features_with_ports"])
    leaking = FT.audit_names(no_ports)
    spark.createDataFrame([("features_no_ports", len(no_ports), len(leaking), leaking,
                            "pass" if not leaking else "fail")],
                          "list_name string, n_features long, n_leaking long, leaking array<string>, verdict string"
                          ).write.mode("overwrite").parquet(paths["leakage_audit"])
    if leaking:
        raise DatasetError(f"official feature list leaks: {leaking}")
    gate_from_training(spark, training, data_dir).write.mode("overwrite").parquet(paths["dataset_gate"])
    spark.createDataFrame([(n,) for n in sorted(dropped)], "column_name string").write.mode("overwrite").parquet(
        paths["dropped_columns"])
    return paths


# ---------------------------------------------------------------- dataset gate
def gate_from_training(spark: SparkSession, training: DataFrame, data_dir: str) -> DataFrame:
    classes = load_taxonomy(read_taxonomy(spark, data_dir)).classes
    counts = training.groupBy("usage", F.col("Attack_Type").alias("attack_type")).agg(F.count(F.lit(1)).alias("rows"))
    grid = spark.createDataFrame([(u, c) for u in D.SPLITS for c in classes], "usage string, attack_type string")
    rows = grid.join(counts, ["usage", "attack_type"], "left").withColumn("rows", F.coalesce("rows", F.lit(0)).cast("bigint"))
    sev = None
    for usage, (critical, warning) in GATE_THRESHOLDS.items():
        u = F.col("usage") == usage
        branch = (F.when(F.col("rows") < critical, F.lit("critical"))
                  .when(F.col("rows") < warning, F.lit("warning")).otherwise(F.lit("ok")))
        sev = F.when(u, branch) if sev is None else sev.when(u, branch)
    rows = rows.withColumn("severity", sev)
    # One verdict for the whole gate, attached to every row as a scalar subquery.
    verdict = rows.agg(F.when(F.bool_or(F.col("severity") == "critical"), F.lit("rejected"))
                       .otherwise(F.lit("approved")))
    return rows.withColumn("verdict", verdict.scalar()).select("usage", "attack_type", "rows", "severity", "verdict")


def dataset_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per usage (train, test) and taxonomy class: rows, severity and the overall verdict."""
    return gate_from_training(spark, build_training_set(spark, data_dir), data_dir)


# ---------------------------------------------------------------- versions and promotion
def build_dataset_version(spark: SparkSession, data_dir: str, promoted=D.DEFAULT_PROMOTED) -> DataFrame:
    """Base, reinforcement and promoted blind rounds with lineage tag and round id."""
    return D.dataset_version(read_flows(spark, data_dir), read_manifest(spark, data_dir), _truth(spark, data_dir), promoted)


def write_dataset_version(spark: SparkSession, data_dir: str, out_dir: str, feature_list_name: str = EXPORT_LIST,
                          promoted: Sequence[str] | None = None) -> dict[str, str]:
    """Persist a dataset version with a copy of its feature list and the list's leakage audit.

    Unless `promoted` names them, the blind rounds that failed their gate join the version.
    """
    if promoted is None:
        promoted = sorted(r["manifest_name"] for r in failed_rounds(spark, data_dir).collect())  # a few rounds
    paths = {k: os.path.join(out_dir, k) for k in ("version", "features", "leakage_audit")}
    build_dataset_version(spark, data_dir, promoted).write.mode("overwrite").partitionBy("dataset_source").parquet(paths["version"])
    cleaned = FT.clean_lists(read_feature_lists(spark, data_dir))
    names = FT.feature_list(cleaned, feature_list_name)
    FT.write_feature_list(spark, names, paths["features"])
    FT.leakage_audit(cleaned.where(F.col("list_name") == feature_list_name)).write.mode("overwrite").parquet(paths["leakage_audit"])
    return paths


def failed_rounds(spark: SparkSession, data_dir: str, run: str = PROMOTION_RUN) -> DataFrame:
    return (evaluation.blind_report(spark, data_dir).where((F.col("run_id") == run) & (F.col("verdict") == "rejected"))
            .select(F.col("round").alias("manifest_name")))


def promote_blind_rounds(spark: SparkSession, data_dir: str, run: str = PROMOTION_RUN) -> DataFrame:
    """Flows of blind rounds rejected for ``run``, tagged '<round>_hardcase', as label_flows_by_stem rows."""
    flows = read_flows(spark, data_dir)
    truth = _truth(spark, data_dir)
    listed = manifest_entries(read_manifest(spark, data_dir)).select("capture_id", "manifest_name").distinct()
    rounds = listed.join(failed_rounds(spark, data_dir, run), "manifest_name", "inner")
    dim = (truth_dimension(truth).join(rounds, "capture_id", "inner")
           .select("capture_id", "Label", "Attack_Type", "usage",
                   F.concat(F.col("manifest_name"), F.lit("_hardcase")).alias("dataset_source")))
    rows = D.labelled_rows(flows, dim)
    numeric = [c for c in NUMERIC_MEASURES if c in set(flows.columns)]
    return rows.select(FILE_COLUMN, *FLOW_IDENTITY, *RATE_TEXT,
                       measures_map(numeric, lambda n: raw_measure(flows, n)).alias("measures"),
                       "Label", "Attack_Type", "capture_id", "usage", "dataset_source")


# ---------------------------------------------------------------- feature lists
def clean_feature_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved feature lists as ordered, trimmed names without blank lines."""
    return FT.clean_lists(read_feature_lists(spark, data_dir))


def feature_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per saved list: features whose names reveal ports, addresses, time, ids or labels, and a verdict."""
    return FT.leakage_audit(FT.clean_lists(read_feature_lists(spark, data_dir)))


# ---------------------------------------------------------------- analysis export
def analysis_export(spark: SparkSession, data_dir: str, list_name: str = EXPORT_LIST) -> DataFrame:
    """Training rows in the analysis layout: the saved list's features, then label and grouping columns."""
    names = FT.feature_list(FT.clean_lists(read_feature_lists(spark, data_dir)), list_name)
    training = build_training_set(spark, data_dir)
    wanted = F.array(*[F.lit(n) for n in names]) if names else F.array().cast("array<string>")
    measures = F.map_filter("measures", lambda k, v: F.array_contains(wanted, k))
    binary = F.when(F.col("Label") == 0, F.lit("benign")).when(F.col("Label") == 1, F.lit("malicious"))
    return training.select(measures.alias("measures"), "Label", "Attack_Type", binary.alias("Binary_Class"),
                           "capture_id", "usage")


def write_analysis_export(spark: SparkSession, data_dir: str, out_dir: str, list_name: str = EXPORT_LIST) -> str:
    """Write the export as CSV with one column per feature in saved-list order."""
    names = FT.feature_list(FT.clean_lists(read_feature_lists(spark, data_dir)), list_name)
    export = analysis_export(spark, data_dir, list_name)
    present = {r["k"] for r in export.select(F.explode(F.map_keys("measures")).alias("k")).distinct().collect()}
    cols = [F.col("measures")[n].alias(n) for n in names if n in present]
    path = os.path.join(out_dir, f"analysis_{list_name}")
    export.select(*cols, "Label", "Attack_Type", "Binary_Class", "capture_id", "usage").write.mode("overwrite") \
        .option("header", True).csv(path)
    return path


def write_analysis_layouts(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write the training set for an analysis tool in all `LAYOUTS`, as CSV files with a header, test rows apart from training rows.

    Features come in the order of the saved list, without those that are null everywhere, then the columns of the layout.
    """
    lists, training = FT.clean_lists(read_feature_lists(spark, data_dir)), build_training_set(spark, data_dir)
    binary = F.when(F.col("Label") == 0, "benign").when(F.col("Label") == 1, "malicious").alias("Binary_Class")
    first = training.select(F.map_keys("measures").alias("names")).first()
    present, paths = set(first["names"]) if first else set(), {}
    for layout, (list_name, columns) in LAYOUTS.items():
        features = [F.col("measures")[n].alias(n) for n in FT.feature_list(lists, list_name) if n in present]
        for split in D.SPLITS:
            paths[f"{layout}_{split}"] = path = os.path.join(out_dir, f"{layout}_{split}")
            rows = training.where(F.col("usage") == split)
            rows.select(*features, *[binary if c == "Binary_Class" else c for c in columns]).write.option("header", True).csv(path)
    return paths


# ---------------------------------------------------------------- reference SQL
_CLEAN_COLS = ",\n     ".join(f"{clean_sql('f.' + n, n in RATE_TEXT)} AS {n}" for n in MEASURES)
_IDS = ", ".join(f"f.{c}" for c in FLOW_IDENTITY)
_COALESCE_ALL = "coalesce(" + ", ".join(MEASURES) + ")"
_NULL_NAMES = "list_filter([" + ", ".join(f"CASE WHEN count({n}) = 0 THEN '{n}' END" for n in MEASURES) + "], lambda x: x IS NOT NULL)"
_ENTRIES = "[" + ", ".join(f"{{'key': '{n}', 'value': {n}}}" for n in MEASURES) + "]"

TRAINING_CTE = TRUTH_CTE + f""",
rows AS (
  SELECT DISTINCT f.source_csv, {_IDS},
     {_CLEAN_COLS},
     t.label AS "Label", t.class AS "Attack_Type", t.capture_id, t.usage
  FROM flow_records f JOIN truth t ON regexp_replace(f.source_csv, '\\.csv$', '') = t.capture_id
  WHERE t.usage IN ('train', 'test')
),
nn AS (SELECT {_NULL_NAMES} AS names FROM rows),
training AS (
  SELECT source_csv, src_ip, dst_ip, src_port, dst_port, timestamp,
         map_from_entries(list_filter({_ENTRIES}, lambda e: NOT list_contains(nn.names, e.key))) AS measures,
         "Label", "Attack_Type", capture_id, usage
  FROM rows, nn WHERE {_COALESCE_ALL} IS NOT NULL
)"""

BUILD_TRAINING_SET_SQL = "WITH " + TRAINING_CTE + "\nSELECT * FROM training\n"

DATASET_QUALITY_GATE_SQL = "WITH " + TRAINING_CTE + """,
c AS (SELECT usage, "Attack_Type" AS attack_type, count(*) AS n FROM training GROUP BY ALL),
g AS (SELECT u.usage, t.attack_type FROM (VALUES ('train'), ('test')) u(usage), attack_taxonomy t),
s AS (
  SELECT g.usage, g.attack_type, coalesce(c.n, 0)::BIGINT AS rows
  FROM g LEFT JOIN c ON g.usage = c.usage AND g.attack_type = c.attack_type
),
v AS (
  SELECT *, CASE WHEN usage = 'train' THEN (CASE WHEN rows < 20 THEN 'critical' WHEN rows < 50 THEN 'warning' ELSE 'ok' END)
                 ELSE (CASE WHEN rows < 5 THEN 'critical' WHEN rows < 15 THEN 'warning' ELSE 'ok' END) END AS severity
  FROM s
)
SELECT usage, attack_type, rows, severity,
       CASE WHEN bool_or(severity = 'critical') OVER () THEN 'rejected' ELSE 'approved' END AS verdict
FROM v
"""

_VERSION_ORDER = [("final", "base"), ("reinforce", "reforco"), ("reforco", "reforco"),
                  ("blind09", "blind09_hardcase"), ("blind14", "blind14_hardcase"),
                  ("blind15", "blind15_hardcase"), ("blind16", "blind16_hardcase")]
_PRIO = "CASE manifest_name " + " ".join(f"WHEN '{m}' THEN {i}" for i, (m, _) in enumerate(_VERSION_ORDER)) + " END"
_TAGS = "[" + ", ".join(f"'{t}'" for _, t in _VERSION_ORDER) + "]"

BUILD_DATASET_VERSION_SQL = "WITH " + TRUTH_CTE + f""",
src AS (
  SELECT capture_id, min(prio) AS prio
  FROM (SELECT capture_id, {_PRIO} AS prio FROM entries) WHERE prio IS NOT NULL GROUP BY capture_id
),
rows AS (
  SELECT f.source_csv, {_IDS},
     {_CLEAN_COLS},
     t.label AS "Label", t.class AS "Attack_Type", t.capture_id, t.usage,
     coalesce(nullif(regexp_extract(t.capture_id, '_(\\d+)$', 1), ''), 'unknown') AS round_id,
     {_TAGS}[s.prio + 1] AS dataset_source
  FROM flow_records f JOIN truth t ON regexp_replace(f.source_csv, '\\.csv$', '') = t.capture_id
  JOIN src s ON s.capture_id = t.capture_id
)
SELECT source_csv, src_ip, dst_ip, src_port, dst_port, timestamp,
       MAP([{', '.join(f"'{n}'" for n in MEASURES)}], [{', '.join(MEASURES)}]) AS measures,
       "Label", "Attack_Type", capture_id, usage, round_id, dataset_source
FROM rows WHERE {_COALESCE_ALL} IS NOT NULL
"""

PROMOTE_BLIND_ROUNDS_SQL = "WITH " + TRUTH_CTE + f""",
failed AS (
  SELECT round FROM (""" + evaluation.BLIND_REPORT_SQL + f""") br WHERE run_id = 'rf_d12_l3' AND verdict = 'rejected'
),
pairs AS (SELECT DISTINCT e.capture_id, e.manifest_name FROM entries e JOIN failed x ON e.manifest_name = x.round)
SELECT f.source_csv, {_IDS}, f.flow_byts_s, f.flow_pkts_s,
       {map_sql(NUMERIC_MEASURES, lambda n: f'f.{n}::DOUBLE')} AS measures,
       t.label AS "Label", t.class AS "Attack_Type", t.capture_id, t.usage, p.manifest_name || '_hardcase' AS dataset_source
FROM flow_records f JOIN truth t ON regexp_replace(f.source_csv, '\\.csv$', '') = t.capture_id
JOIN pairs p ON p.capture_id = t.capture_id
"""

CLEANED_LISTS_CTE = """
lines AS (
  SELECT DISTINCT list_name, line_no, regexp_replace(feature, '^\\s+|\\s+$', '', 'g') AS feature FROM feature_lists
),
cleaned AS (
  SELECT list_name, row_number() OVER (PARTITION BY list_name ORDER BY line_no)::INTEGER AS position, feature
  FROM lines WHERE feature <> ''
)"""

CLEAN_FEATURE_LIST_SQL = "WITH " + CLEANED_LISTS_CTE + "\nSELECT list_name, position, feature FROM cleaned\n"

_LEAK = " OR ".join(f"contains(lower(feature), '{m}')" for m in FT.LEAK_MARKERS)
FEATURE_LEAKAGE_AUDIT_SQL = "WITH " + CLEANED_LISTS_CTE + f"""
SELECT list_name, count(*) AS n_features, count(*) FILTER (WHERE {_LEAK}) AS n_leaking,
       coalesce(list(feature ORDER BY position) FILTER (WHERE {_LEAK}), []) AS leaking,
       CASE WHEN count(*) FILTER (WHERE {_LEAK}) = 0 THEN 'pass' ELSE 'fail' END AS verdict
FROM cleaned GROUP BY list_name
"""

ANALYSIS_EXPORT_SQL = "WITH " + TRAINING_CTE + "," + CLEANED_LISTS_CTE + """,
fl AS (SELECT coalesce(list(feature), []) AS names FROM cleaned WHERE list_name = 'no_ports_v7')
SELECT map_from_entries(list_filter(map_entries(measures), lambda e: list_contains(fl.names, e.key))) AS measures,
       "Label", "Attack_Type",
       CASE WHEN "Label" = 0 THEN 'benign' WHEN "Label" = 1 THEN 'malicious' END AS "Binary_Class", capture_id, usage
FROM training, fl
"""
