"""Shared SQL building blocks for the reference SQL of each query (DuckDB dialect).

The tables are registered as views under their own names. These fragments
state capture truth and the per-class statistics the same way the Spark
operators define them, so each query's reference SQL reads as a full
definition of its result.
"""

from __future__ import annotations

# Capture truth: manifest rows per capture id agree on class, usage and label, and the class is a taxonomy class.
TRUTH_CTE = """
entries AS (
  SELECT replace(filename, '.pcap', '') AS capture_id,
         lower(trim(attack_type)) AS class,
         usage, CAST(label AS INTEGER) AS label, manifest_name
  FROM capture_manifest
),
status AS (
  SELECT e.capture_id,
         count(*) AS n_rows,
         bool_and(t.attack_type IS NOT NULL) AS all_known,
         (count(DISTINCT e.class) <= 1 AND (count(e.class) = 0 OR count(e.class) = count(*)))
         AND (count(DISTINCT e.usage) <= 1 AND (count(e.usage) = 0 OR count(e.usage) = count(*)))
         AND (count(DISTINCT e.label) <= 1 AND (count(e.label) = 0 OR count(e.label) = count(*))) AS agrees,
         min(e.class) AS class, min(e.usage) AS usage, min(e.label) AS label,
         list_sort(list_distinct(list(e.class))) AS classes
  FROM entries e LEFT JOIN attack_taxonomy t ON e.class = t.attack_type
  GROUP BY e.capture_id
),
truth AS (
  SELECT s.capture_id, s.class, s.usage, s.label, t.family, t.is_malicious,
         CASE WHEN t.is_malicious = 0 THEN 'benign' ELSE 'malicious' END AS truth_binary
  FROM status s JOIN attack_taxonomy t ON s.class = t.attack_type
  WHERE s.agrees AND s.all_known
)"""

# Distinct detector outputs of labelled captures with their truth.
SCORED_CTE = TRUTH_CTE + """,
outputs AS (SELECT DISTINCT ON (output_id) * FROM detector_outputs ORDER BY output_id),
scored AS (
  SELECT o.*, t.class AS truth, t.family AS truth_family, t.truth_binary
  FROM outputs o JOIN truth t ON o.capture_id = t.capture_id
)"""


def stats_cte(keys: str, source: str, truth: str = "truth", pred: str = "pred_subtype", name: str = "stats") -> str:
    """Per (keys, class) tp/support/predicted and precision/recall/f1 over labels in truth or prediction."""
    return f"""
{name}_t AS (
  SELECT {keys}, {truth} AS class, count(*) FILTER (WHERE {truth} = {pred}) AS tp, count(*) AS support
  FROM {source} GROUP BY ALL
),
{name}_p AS (SELECT {keys}, {pred} AS class, count(*) AS predicted FROM {source} GROUP BY ALL),
{name}_c AS (
  SELECT {', '.join(f'coalesce(a.{k.strip()}, b.{k.strip()}) AS {k.strip()}' for k in keys.split(','))},
         coalesce(a.class, b.class) AS class,
         coalesce(a.tp, 0) AS tp, coalesce(a.support, 0) AS support, coalesce(b.predicted, 0) AS predicted
  FROM {name}_t a FULL OUTER JOIN {name}_p b ON {' AND '.join(f'a.{k.strip()} = b.{k.strip()}' for k in keys.split(','))} AND a.class = b.class
),
{name}_r AS (
  SELECT *, CASE WHEN predicted > 0 THEN tp::DOUBLE / predicted ELSE 0 END AS precision,
            CASE WHEN support > 0 THEN tp::DOUBLE / support ELSE 0 END AS recall
  FROM {name}_c
),
{name} AS (
  SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1
  FROM {name}_r
)"""


def summary_select(keys: str, name: str = "stats") -> str:
    """Summary metrics per keys from a stats CTE (macro over the label set, min recall over truth classes)."""
    return f"""
SELECT {keys}, sum(support)::BIGINT AS n,
       sum(tp)::DOUBLE / sum(support) AS accuracy,
       avg(precision) AS macro_precision, avg(recall) AS macro_recall, avg(f1) AS macro_f1,
       sum(support * precision) / sum(support) AS weighted_precision,
       sum(support * recall) / sum(support) AS weighted_recall,
       sum(support * f1) / sum(support) AS weighted_f1,
       min(recall) FILTER (WHERE support > 0) AS min_recall
FROM {name} GROUP BY {keys}"""


NUMERIC_TEXT_SQL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def clean_sql(col: str, is_text: bool) -> str:
    """Clean double of a measure: guarded text parse, NaN/inf/overflow to null."""
    if is_text:
        t = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
        v = f"CASE WHEN regexp_full_match({t}, '{NUMERIC_TEXT_SQL}') THEN TRY_CAST({t} AS DOUBLE) END"
    else:
        v = f"{col}::DOUBLE"
    return f"(CASE WHEN isnan({v}) OR isinf({v}) THEN NULL ELSE {v} END)"


def map_sql(names, value) -> str:
    """MAP of measure name to value(name)."""
    keys = ", ".join(f"'{n}'" for n in names)
    vals = ", ".join(value(n) for n in names)
    return f"MAP([{keys}], [{vals}])"
