"""Jobs over raw flows and the capture manifest: coercion, cleaning checks, labelling and manifest checks."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.functions.columns import strip_space
from flowlab.functions.flow_schema import (EXTRACTOR_COLUMNS, EXTRACTOR_LABEL, FILE_COLUMN, FLOW_IDENTITY, MEASURES,
                                           NUMERIC_MEASURES, RATE_TEXT)
from flowlab.operators import flows as FL
from flowlab.operators import labelling as LB
from flowlab.operators.joins import join_dimension
from flowlab.operators.truth import (capture_rounds_of, capture_truth, class_set_check_of, manifest_rejects_of)
from flowlab.plans.oracle_sql import TRUTH_CTE, clean_sql, map_sql
from flowlab.sources.tables import read_flows, read_manifest, read_taxonomy

# Expected captures per manifest: exact names, then name prefixes; (count, severity when not met).
EXPECTED_CAPTURES = {"final": (28, "error")}
EXPECTED_CAPTURES_BY_PREFIX = {"blind": (7, "warning")}

# Network evidence predicates: MQTT broker port, command-and-control host and port, gateway host.
MQTT_PORT = 1883
C2_HOST = "172.30.0.66"
C2_PORT = 4444
GATEWAY_HOST = "172.30.0.10"


class NothingLabelled(RuntimeError):
    """No flow file belongs to a labelled capture."""


def _truth(spark: SparkSession, data_dir: str) -> DataFrame:
    return capture_truth(read_manifest(spark, data_dir), read_taxonomy(spark, data_dir))


def coerce_flow_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flow with its measures as clean doubles in one map (sentinels, NaN, infinities, bad text to null)."""
    return FL.coerce_flow_numbers_of(read_flows(spark, data_dir))


def all_null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures that are null in every row after coercion."""
    return FL.all_null_columns_of(read_flows(spark, data_dir))


def empty_flow_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file, rows whose features are all null after coercion, next to the file's row count."""
    return FL.empty_flow_rows_of(read_flows(spark, data_dir))


def exact_duplicate_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct flow rows over all columns with their copy counts."""
    return FL.exact_duplicates_of(read_flows(spark, data_dir))


def flow_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows checked and rows failing each arithmetic relation between measures."""
    return FL.consistency_of(read_flows(spark, data_dir))


def label_flows_by_stem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows labelled by equal file stem with class, binary label, usage and capture id."""
    return LB.label_by_stem(read_flows(spark, data_dir), _truth(spark, data_dir))


def label_flows_by_substring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows of files whose decorated name contains exactly one labelled capture id."""
    labelled, _ = LB.label_by_substring(read_flows(spark, data_dir), _truth(spark, data_dir))
    return labelled


def substring_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files with zero or several matching capture ids, with the count and the ids."""
    _, rejects = LB.label_by_substring(read_flows(spark, data_dir), _truth(spark, data_dir))
    return rejects


def write_labelled_flows(spark: SparkSession, data_dir: str, out_dir: str, by_stem: bool = True) -> dict[str, str]:
    """Write the labelled flows by usage, the files that got no label, and the captures without flows.

    Files are matched by equal stem, or else by the one capture id that their name contains. It is an error if none matches.
    """
    flows, truth = read_flows(spark, data_dir), _truth(spark, data_dir)
    labelled, rejects = (LB.label_by_stem(flows, truth), LB.unmatched_files_by_stem(flows, truth)) if by_stem else LB.label_by_substring(flows, truth)
    if labelled.isEmpty():
        raise NothingLabelled(f"no flow file of {data_dir} matches a labelled capture")
    paths = {k: f"{out_dir}/{k}" for k in ("flows", "rejects", "captures_without_flows")}
    labelled.write.partitionBy("usage").parquet(paths["flows"])
    rejects.write.parquet(paths["rejects"])
    missing = LB.manifest_missing(read_manifest(spark, data_dir), flows).where("side = 'manifest'")
    missing.select(F.col("name").alias("capture_id")).write.parquet(paths["captures_without_flows"])
    without = spark.read.parquet(paths["captures_without_flows"]).count()
    if without:
        warnings.warn(f"{without} captures have no flow file; they are listed in {paths['captures_without_flows']}", stacklevel=2)
    return paths


def manifest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest captures that cannot be labelled (unknown class or conflicting rows)."""
    return manifest_rejects_of(read_manifest(spark, data_dir), read_taxonomy(spark, data_dir))


def manifest_missing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captures without flow files and flow files without captures."""
    return LB.manifest_missing(read_manifest(spark, data_dir), read_flows(spark, data_dir))


def manifest_cardinality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per manifest: capture counts against the expected counts, with a status."""
    return LB.cardinality_check(read_manifest(spark, data_dir), read_flows(spark, data_dir),
                                EXPECTED_CAPTURES, EXPECTED_CAPTURES_BY_PREFIX)


def class_set_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest classes against taxonomy classes, both directions."""
    return class_set_check_of(read_manifest(spark, data_dir), read_taxonomy(spark, data_dir))


def capture_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round of every manifest capture from the digits at the end of its id."""
    return capture_rounds_of(read_manifest(spark, data_dir))


def flow_counts_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: rows, distinct rows and the capture id equal to its stem."""
    return LB.flow_counts_per_file_of(read_flows(spark, data_dir), read_manifest(spark, data_dir))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled flows counted by usage and class."""
    flows = read_flows(spark, data_dir).select(FILE_COLUMN)
    keyed = flows.withColumn("capture_id", F.regexp_replace(F.col(FILE_COLUMN), r"\.csv$", ""))
    dim = LB.truth_dimension(_truth(spark, data_dir)).select("capture_id", "usage", "Attack_Type")
    joined = join_dimension(keyed, dim, "capture_id", "inner")
    return joined.groupBy("usage", "Attack_Type").agg(F.count(F.lit(1)).alias("rows"))


def network_evidence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: flows touching the broker port, the command host and port, the gateway host, and all flows."""
    f = read_flows(spark, data_dir)
    src, dst = strip_space(F.col("src_ip")), strip_space(F.col("dst_ip"))
    mqtt = (F.col("src_port") == MQTT_PORT) | (F.col("dst_port") == MQTT_PORT)
    c2 = (((dst == C2_HOST) & (F.col("dst_port") == C2_PORT)) | ((src == C2_HOST) & (F.col("src_port") == C2_PORT)))
    gw = (src == GATEWAY_HOST) | (dst == GATEWAY_HOST)
    return f.groupBy(FILE_COLUMN).agg(F.count(F.when(mqtt, 1)).alias("mqtt"), F.count(F.when(c2, 1)).alias("c2"),
                                      F.count(F.when(gw, 1)).alias("gateway"), F.count(F.lit(1)).alias("total"))


# ---------------------------------------------------------------- reference SQL
def _clean(n: str) -> str:
    return clean_sql(n, n in RATE_TEXT)


_IDS = ", ".join(FLOW_IDENTITY)

COERCE_FLOW_NUMBERS_SQL = f"""
SELECT source_csv, {_IDS}, {map_sql(MEASURES, _clean)} AS measures FROM flow_records
"""

_NULL_COUNTS = ", ".join(f"count({_clean(n)}) AS \"{n}\"" for n in MEASURES)
ALL_NULL_COLUMNS_SQL = f"""
WITH c AS (SELECT count(*) AS n_rows, {_NULL_COUNTS} FROM flow_records),
u AS (UNPIVOT c ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE non_null)
SELECT column_name, n_rows FROM u WHERE non_null = 0
"""

EMPTY_FLOW_ROWS_SQL = f"""
SELECT source_csv, count(*) FILTER (WHERE coalesce({', '.join(_clean(n) for n in MEASURES)}) IS NULL) AS empty_rows,
       count(*) AS n_rows
FROM flow_records GROUP BY source_csv
HAVING count(*) FILTER (WHERE coalesce({', '.join(_clean(n) for n in MEASURES)}) IS NULL) > 0
"""

EXACT_DUPLICATE_FLOWS_SQL = f"""
SELECT source_csv, {_IDS}, {', '.join(RATE_TEXT)}, label,
       {map_sql(NUMERIC_MEASURES, lambda n: f'{n}::DOUBLE')} AS measures, count(*) AS copies
FROM flow_records GROUP BY ALL
"""

_REL_SQL = [
    ("flow_byts_s", "(lf + lb) / d", ["lf", "lb", "d"], "d"),
    ("flow_pkts_s", "(tf + tb) / d", ["tf", "tb", "d"], "d"),
    ("fwd_pkts_s", "tf / d", ["tf", "d"], "d"),
    ("bwd_pkts_s", "tb / d", ["tb", "d"], "d"),
    ("fwd_pkt_len_mean", "lf / tf", ["lf", "tf"], "tf"),
    ("pkt_len_mean", "(lf + lb) / (tf + tb)", ["lf", "lb", "tf", "tb"], "tf + tb"),
    ("pkt_len_var", "pkt_len_std * pkt_len_std", ["pkt_len_std"], None),
    ("down_up_ratio", "tb / tf", ["tb", "tf"], "tf"),
    ("pkt_size_avg", "pkt_len_mean", ["pkt_len_mean"], None),
    ("fwd_seg_size_avg", "fwd_pkt_len_mean", ["fwd_pkt_len_mean"], None),
    ("subflow_fwd_pkts", "tf", ["tf"], None),
    ("subflow_fwd_byts", "lf", ["lf"], None),
    ("flow_iat_mean", "d / (tf + tb - 1)", ["d", "tf", "tb"], "tf + tb - 1"),
    ("pkt_len_max", "greatest(fwd_pkt_len_max, bwd_pkt_len_max)", ["fwd_pkt_len_max", "bwd_pkt_len_max"], None),
]


def _rel_parts():
    out = []
    for left, rhs, ops, div in _REL_SQL:
        ok = " AND ".join([f"{left} IS NOT NULL"] + [f"{o} IS NOT NULL" for o in ops] + ([f"({div}) <> 0"] if div else []))
        bad = f"abs({left} - ({rhs})) > 1e-9 * greatest(abs({left}), abs({rhs}))"
        out.append(f"SELECT '{left}' AS relation, count(*) FILTER (WHERE {ok}) AS checked, "
                   f"count(*) FILTER (WHERE {ok} AND {bad}) AS failed FROM c")
    return "\nUNION ALL ".join(out)


FLOW_CONSISTENCY_CHECK_SQL = f"""
WITH c AS (
  SELECT {_clean('tot_fwd_pkts')} AS tf, {_clean('tot_bwd_pkts')} AS tb, {_clean('totlen_fwd_pkts')} AS lf,
         {_clean('totlen_bwd_pkts')} AS lb, {_clean('flow_duration')} AS d,
         {', '.join(f'{_clean(n)} AS {n}' for n in ['flow_byts_s', 'flow_pkts_s', 'fwd_pkts_s', 'bwd_pkts_s', 'fwd_pkt_len_mean', 'pkt_len_mean', 'pkt_len_var', 'pkt_len_std', 'down_up_ratio', 'pkt_size_avg', 'fwd_seg_size_avg', 'subflow_fwd_pkts', 'subflow_fwd_byts', 'flow_iat_mean', 'pkt_len_max', 'fwd_pkt_len_max', 'bwd_pkt_len_max'])}
  FROM flow_records
)
{_rel_parts()}
"""

_LABELLED_SELECT = f"""f.source_csv, {', '.join('f.' + c for c in FLOW_IDENTITY)}, f.flow_byts_s, f.flow_pkts_s,
       {map_sql(NUMERIC_MEASURES, lambda n: f'f.{n}::DOUBLE')} AS measures,
       t.label AS "Label", t.class AS "Attack_Type", t.capture_id, t.usage"""

LABEL_FLOWS_BY_STEM_SQL = "WITH " + TRUTH_CTE + f"""
SELECT {_LABELLED_SELECT}
FROM flow_records f JOIN truth t ON regexp_replace(f.source_csv, '\\.csv$', '') = t.capture_id
"""

LABEL_FLOWS_BY_SUBSTRING_SQL = "WITH " + TRUTH_CTE + f""",
files AS (SELECT DISTINCT source_csv FROM flow_records),
m AS (SELECT f.source_csv, t.capture_id FROM files f JOIN truth t ON contains(lower(f.source_csv), lower(t.capture_id))),
one AS (SELECT source_csv, min(capture_id) AS capture_id FROM m GROUP BY source_csv HAVING count(*) = 1)
SELECT {_LABELLED_SELECT}
FROM flow_records f JOIN one o ON f.source_csv = o.source_csv JOIN truth t ON o.capture_id = t.capture_id
"""

MANIFEST_REJECTS_SQL = "WITH " + TRUTH_CTE + """
SELECT capture_id, CASE WHEN NOT all_known THEN 'unknown_class' ELSE 'conflict' END AS reason, n_rows, classes
FROM status WHERE NOT all_known OR NOT agrees
"""

MANIFEST_MISSING_FILES_SQL = """
WITH caps AS (SELECT replace(filename, '.pcap', '') AS capture_id, count(*) AS n_rows FROM capture_manifest GROUP BY 1),
files AS (SELECT source_csv, regexp_replace(source_csv, '\\.csv$', '') AS stem, count(*) AS n_rows FROM flow_records GROUP BY 1, 2)
SELECT 'manifest' AS side, capture_id AS name, n_rows FROM caps WHERE capture_id NOT IN (SELECT stem FROM files)
UNION ALL
SELECT 'flows', source_csv, n_rows FROM files WHERE stem NOT IN (SELECT capture_id FROM caps)
"""

MANIFEST_CARDINALITY_CHECK_SQL = """
WITH e AS (SELECT manifest_name, replace(filename, '.pcap', '') AS capture_id FROM capture_manifest),
stems AS (SELECT DISTINCT regexp_replace(source_csv, '\\.csv$', '') AS stem FROM flow_records),
c AS (
  SELECT manifest_name, count(*) AS n_rows, count(DISTINCT capture_id) AS n_captures,
         count(DISTINCT capture_id) FILTER (WHERE capture_id IN (SELECT stem FROM stems)) AS n_found
  FROM e GROUP BY manifest_name
),
x AS (
  SELECT *, CASE WHEN manifest_name = 'final' THEN 28 WHEN starts_with(manifest_name, 'blind') THEN 7 END::INTEGER AS expected,
         CASE WHEN manifest_name = 'final' THEN 'error' WHEN starts_with(manifest_name, 'blind') THEN 'warning' END AS sev
  FROM c
)
SELECT manifest_name, n_rows, n_captures, n_found, expected,
       CASE WHEN expected IS NULL OR (n_captures = expected AND n_found = expected) THEN 'ok' ELSE sev END AS status
FROM x
"""

CLASS_SET_CHECK_SQL = """
WITH m AS (SELECT lower(trim(attack_type)) AS class, count(DISTINCT replace(filename, '.pcap', '')) AS n FROM capture_manifest GROUP BY 1),
t AS (SELECT DISTINCT attack_type AS class FROM attack_taxonomy)
SELECT coalesce(m.class, t.class) AS class, m.class IS NOT NULL AS in_manifest, t.class IS NOT NULL AS in_taxonomy,
       coalesce(m.n, 0) AS n_captures
FROM m FULL OUTER JOIN t ON m.class = t.class
"""

CAPTURE_ROUNDS_SQL = """
SELECT DISTINCT replace(filename, '.pcap', '') AS capture_id,
       coalesce(nullif(regexp_extract(replace(filename, '.pcap', ''), '_(\\d+)$', 1), ''), 'unknown') AS round_id
FROM capture_manifest
"""

_ALL_FLOW_COLUMNS = ", ".join([FILE_COLUMN, *EXTRACTOR_COLUMNS, EXTRACTOR_LABEL])

FLOW_COUNTS_PER_FILE_SQL = f"""
WITH d AS (SELECT source_csv, count(*) AS c FROM flow_records GROUP BY {_ALL_FLOW_COLUMNS}),
p AS (SELECT source_csv, sum(c)::BIGINT AS n_rows, count(*) AS n_distinct FROM d GROUP BY source_csv),
ids AS (SELECT DISTINCT replace(filename, '.pcap', '') AS capture_id FROM capture_manifest)
SELECT p.source_csv, p.n_rows, p.n_distinct, ids.capture_id
FROM p LEFT JOIN ids ON regexp_replace(p.source_csv, '\\.csv$', '') = ids.capture_id
"""

CLASS_DISTRIBUTION_SQL = "WITH " + TRUTH_CTE + """
SELECT t.usage, t.class AS "Attack_Type", count(*) AS rows
FROM flow_records f JOIN truth t ON regexp_replace(f.source_csv, '\\.csv$', '') = t.capture_id
GROUP BY ALL
"""

NETWORK_EVIDENCE_COUNTS_SQL = """
SELECT source_csv,
  count(*) FILTER (WHERE src_port = 1883 OR dst_port = 1883) AS mqtt,
  count(*) FILTER (WHERE (trim(dst_ip) = '172.30.0.66' AND dst_port = 4444) OR (trim(src_ip) = '172.30.0.66' AND src_port = 4444)) AS c2,
  count(*) FILTER (WHERE trim(src_ip) = '172.30.0.10' OR trim(dst_ip) = '172.30.0.10') AS gateway,
  count(*) AS total
FROM flow_records GROUP BY source_csv
"""
