"""Triage jobs over stored detector outputs: per-flow table, shares, hypotheses, verdicts and capture reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.functions.columns import round_half_up
from flowlab.operators import triage as T
from flowlab.operators.joins import join_dimension
from flowlab.operators.scoring import distinct_outputs
from flowlab.operators.taxonomy import load_taxonomy
from flowlab.operators.truth import capture_truth
from flowlab.plans.oracle_sql import TRUTH_CTE
from flowlab.sources.tables import read_manifest, read_outputs, read_taxonomy

CAPTURE = T.CAPTURE
TRIAGE_INPUT = ["run_id", "capture_id", "pred_binary", "pred_family", "pred_subtype",
                "p_malicious", "p_subtype", "p_family", "p_focused"]
CELL_INPUT = ["run_id", "capture_id", "pred_binary", "pred_family", "pred_subtype",
              "p_subtype", "p_family", "p_focused"]

# Margin between the two leading hypotheses below which a capture needs focused analysis.
FOCUS_MARGIN = 0.10


def _cells(spark: SparkSession, data_dir: str):
    tax = load_taxonomy(read_taxonomy(spark, data_dir))
    rows = distinct_outputs(read_outputs(spark, data_dir), CELL_INPUT)
    return tax, T.triage_cells(rows, tax)


def triage_per_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct output: binary, family and subtype verdicts, top classes and the focused prediction."""
    tax = load_taxonomy(read_taxonomy(spark, data_dir))
    rows = distinct_outputs(read_outputs(spark, data_dir), TRIAGE_INPUT)
    return T.per_flow_fields(rows, tax).select(*T.PER_FLOW_COLUMNS)


def top_classes_per_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct output: top three subtypes and top two families as 'class:0.1234'."""
    return triage_per_flow(spark, data_dir).select("output_id", "detail_top1", "detail_top2", "detail_top3",
                                                   "macro_top1", "macro_top2")


def prediction_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and capture: count and share of flows by predicted family, subtype and focused subtype."""
    _, cells = _cells(spark, data_dir)
    return T.shares_from_cells(cells).select(*CAPTURE, "dimension", "value", "flows", "share")


def hypothesis_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six attack hypotheses per capture with malicious flows, scored and ranked."""
    tax, cells = _cells(spark, data_dir)
    return T.hypotheses_from_cells(cells, tax)


def capture_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and capture: flows, malicious flows and share, verdict at the 0.50 threshold."""
    _, cells = _cells(spark, data_dir)
    return T.verdicts_from_cells(cells)


def triage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and capture: verdict, dominant family and leading hypothesis."""
    tax, cells = _cells(spark, data_dir)
    return T.report_from_cells(cells, T.hypotheses_from_cells(cells, tax))


def capture_triage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per labelled capture: triage outcome against the true class, top hypotheses, margin and need for focus."""
    tax, cells = _cells(spark, data_dir)
    truth = capture_truth(read_manifest(spark, data_dir), read_taxonomy(spark, data_dir))
    hyp = T.hypotheses_from_cells(cells, tax)
    report = T.report_from_cells(cells, hyp)
    second = hyp.where(F.col("rank") == 2).select(*CAPTURE, F.col("hypothesis").alias("h2"), F.col("score").alias("s2"))
    focused = T.dominant(cells, "focused_prediction", where=F.col("pred_binary") == "malicious", drop_null=True)
    focused = focused.select(*CAPTURE, F.col("value").alias("focused_dominant"), F.col("share").alias("focused_share"))
    dim = truth.select("capture_id", F.col("class").alias("true_subtype"), F.col("family").alias("true_family"),
                       F.col("truth_binary"))
    joined = (join_dimension(report, dim, "capture_id", "inner")
              .join(second, CAPTURE, "left").join(focused, CAPTURE, "left"))
    malicious = F.col("malicious_share") >= T.MALICIOUS_THRESHOLD
    top1 = F.when(malicious, F.col("top_hypothesis")).otherwise(F.lit("benign"))
    s1 = F.when(malicious, F.col("top_score")).otherwise(F.lit(1.0))
    top2 = F.when(malicious, F.col("h2"))
    s2 = F.when(malicious, F.col("s2")).otherwise(F.lit(0.0))
    out = joined.select(
        *CAPTURE, "true_subtype", "true_family",
        F.when(malicious, F.lit("malicious")).otherwise(F.lit("benign")).alias("binary_result"),
        F.col("malicious_share").alias("malicious_ratio"),
        ((F.col("truth_binary") == "benign") | malicious).alias("detected"),
        F.col("top_family").alias("predicted_family"),
        F.col("top_family_share").alias("family_share"),
        F.col("top_family").eqNullSafe(F.col("true_family")).alias("family_correct"),
        top1.alias("top1"), s1.alias("score_top1"), top2.alias("top2"), s2.alias("score_top2"),
        round_half_up(s1.cast("decimal(20,10)") - s2.cast("decimal(20,10)")).cast("double").alias("margin"),
        top1.eqNullSafe(F.col("true_subtype")).alias("top1_correct"),
        "focused_dominant", "focused_share",
    )
    needs = (F.col("binary_result") == "malicious") & (
        (F.col("margin") < FOCUS_MARGIN) | ~F.col("focused_dominant").eqNullSafe(F.col("top1")))
    return out.withColumn("needs_focus", F.when(needs, F.lit("SIM")).otherwise(F.lit("NAO")))


def capture_level_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captures counted by true subtype and top-ranked hypothesis."""
    summary = capture_triage_summary(spark, data_dir)
    return summary.groupBy("run_id", "true_subtype", "top1").agg(F.count(F.lit(1)).alias("captures"))


def captures_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captures missed by the binary stage and captures whose hypotheses are too close."""
    s = capture_triage_summary(spark, data_dir)
    reasons = F.array(
        F.when(~F.col("detected"), F.lit("false_negative")),
        F.when(F.col("needs_focus") == "SIM", F.lit("ambiguous")))
    return (s.select(*CAPTURE, F.explode(reasons).alias("reason"), "true_subtype", "top1", "margin")
            .where(F.col("reason").isNotNull())
            .select(*CAPTURE, "reason", "true_subtype", "top1", "margin"))


# ---------------------------------------------------------------- reference SQL
_CLASSES = "['benign','bruteforce','c2_beacon','dos_flood','mqtt_abuse','scan','slow_dos']"
_FAMILIES = "['auth_control_repetition','availability_abuse','benign','recon_scan']"

PER_FLOW_CTE = f"""
o AS (SELECT DISTINCT ON (output_id) * FROM detector_outputs ORDER BY output_id),
s AS (
  SELECT o.*,
    list_sort(list_transform(range(1, 8), lambda i: {{'k': -p_subtype[i], 'name': {_CLASSES}[i]}})) AS sub,
    list_sort(list_transform(range(1, 5), lambda i: {{'k': -p_family[i], 'name': {_FAMILIES}[i]}})) AS fam,
    CASE WHEN p_focused IS NULL THEN NULL
         WHEN pred_family = 'auth_control_repetition'
           THEN list_sort(list_transform(range(1, 3), lambda i: {{'k': -p_focused[i], 'name': ['bruteforce','c2_beacon'][i]}}))
         WHEN pred_family = 'availability_abuse'
           THEN list_sort(list_transform(range(1, 4), lambda i: {{'k': -p_focused[i], 'name': ['dos_flood','mqtt_abuse','slow_dos'][i]}}))
    END AS foc
  FROM o
),
f AS (
  SELECT output_id, run_id, capture_id, pred_subtype, p_subtype, p_family,
    pred_binary AS binary_prediction, pred_family AS macro_prediction, pred_subtype AS detailed_prediction,
    1 - p_malicious AS p_benign, p_malicious,
    printf('%s:%.4f', fam[1].name, -fam[1].k) AS macro_top1,
    printf('%s:%.4f', fam[2].name, -fam[2].k) AS macro_top2,
    printf('%s:%.4f', sub[1].name, -sub[1].k) AS detail_top1,
    printf('%s:%.4f', sub[2].name, -sub[2].k) AS detail_top2,
    printf('%s:%.4f', sub[3].name, -sub[3].k) AS detail_top3,
    pred_family AS focused_family,
    CASE WHEN pred_family = 'benign' THEN 'benign' WHEN pred_family = 'recon_scan' THEN 'scan' ELSE foc[1].name END AS focused_prediction,
    CASE WHEN pred_family IN ('benign', 'recon_scan') THEN 1.0::DOUBLE ELSE -foc[1].k END AS focused_top1_prob,
    CASE WHEN pred_family = 'auth_control_repetition' THEN printf('%s:%.4f', foc[2].name, -foc[2].k)
         WHEN pred_family = 'availability_abuse'
           THEN printf('%s:%.4f', foc[2].name, -foc[2].k) || ' | ' || printf('%s:%.4f', foc[3].name, -foc[3].k)
    END AS focused_top2
  FROM s
)"""

TRIAGE_PER_FLOW_SQL = "WITH " + PER_FLOW_CTE + """
SELECT output_id, run_id, capture_id, binary_prediction, macro_prediction, detailed_prediction, p_benign, p_malicious,
       macro_top1, macro_top2, detail_top1, detail_top2, detail_top3, focused_family, focused_prediction,
       focused_top1_prob, focused_top2
FROM f
"""

TOP_CLASSES_PER_FLOW_SQL = "WITH " + PER_FLOW_CTE + """
SELECT output_id, detail_top1, detail_top2, detail_top3, macro_top1, macro_top2 FROM f
"""

PREDICTION_SHARES_SQL = "WITH " + PER_FLOW_CTE + """,
d AS (
  SELECT run_id, capture_id, 'macro' AS dimension, macro_prediction AS value FROM f
  UNION ALL SELECT run_id, capture_id, 'detailed', detailed_prediction FROM f
  UNION ALL SELECT run_id, capture_id, 'focused', focused_prediction FROM f
)
SELECT run_id, capture_id, dimension, value, count(*) AS flows,
       count(*) / sum(count(*)) OVER (PARTITION BY run_id, capture_id, dimension) AS share
FROM d GROUP BY run_id, capture_id, dimension, value
"""

HYPOTHESIS_CTE = PER_FLOW_CTE + f""",
mal AS (SELECT * FROM f WHERE binary_prediction = 'malicious'),
h AS (
  SELECT attack_type AS hypothesis, family, hypothesis_order,
         list_position({_CLASSES}, attack_type) AS ci, list_position({_FAMILIES}, family) AS fi
  FROM attack_taxonomy WHERE is_malicious = 1
),
parts AS (
  SELECT m.run_id, m.capture_id, h.hypothesis, h.family, h.hypothesis_order,
    avg(CASE WHEN m.focused_prediction = h.hypothesis THEN 1 ELSE 0 END)::DOUBLE AS vf,
    avg(CASE WHEN m.pred_subtype = h.hypothesis THEN 1 ELSE 0 END)::DOUBLE AS vd,
    avg(m.p_subtype[h.ci]) AS pd, avg(m.p_family[h.fi]) AS pf
  FROM mal m CROSS JOIN h GROUP BY ALL
),
hyp AS (
  SELECT run_id, capture_id, hypothesis, family, hypothesis_order,
         round((0.40 * vf + 0.25 * vd + 0.20 * pd + 0.15 * pf)::DECIMAL(38, 12), 4)::DOUBLE AS score,
         round(vf::DECIMAL(38, 12), 4)::DOUBLE AS vote_focused, round(vd::DECIMAL(38, 12), 4)::DOUBLE AS vote_detailed,
         round(pd::DECIMAL(38, 12), 4)::DOUBLE AS mean_p_detailed, round(pf::DECIMAL(38, 12), 4)::DOUBLE AS mean_p_family
  FROM parts
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, capture_id ORDER BY score DESC, hypothesis_order)::INTEGER AS rank
  FROM hyp
)"""

HYPOTHESIS_SCORES_SQL = "WITH " + HYPOTHESIS_CTE + """
SELECT run_id, capture_id, hypothesis, family, score, vote_focused, vote_detailed, mean_p_detailed, mean_p_family, rank
FROM ranked
"""

CAPTURE_VERDICTS_SQL = "WITH " + PER_FLOW_CTE + """
SELECT run_id, capture_id, count(*) AS flows,
       count(*) FILTER (WHERE binary_prediction = 'malicious') AS malicious_flows,
       (count(*) FILTER (WHERE binary_prediction = 'malicious'))::DOUBLE / count(*) AS malicious_share,
       CASE WHEN (count(*) FILTER (WHERE binary_prediction = 'malicious'))::DOUBLE / count(*) >= 0.5
            THEN 'malicioso_detectado' ELSE 'provavelmente_benigno' END AS verdict
FROM f GROUP BY run_id, capture_id
"""

REPORT_CTE = HYPOTHESIS_CTE + """,
v AS (
  SELECT run_id, capture_id, count(*) AS flows,
         (count(*) FILTER (WHERE binary_prediction = 'malicious'))::DOUBLE / count(*) AS malicious_share
  FROM f GROUP BY run_id, capture_id
),
fc AS (
  SELECT run_id, capture_id, macro_prediction AS fam, count(*) AS c,
         row_number() OVER (PARTITION BY run_id, capture_id ORDER BY count(*) DESC, macro_prediction) AS r
  FROM f GROUP BY run_id, capture_id, macro_prediction
),
report AS (
  SELECT v.run_id, v.capture_id, v.flows, v.malicious_share,
         CASE WHEN v.malicious_share >= 0.5 THEN 'malicioso_detectado' ELSE 'provavelmente_benigno' END AS verdict,
         fc.fam AS top_family, fc.c::DOUBLE / v.flows AS top_family_share,
         r1.hypothesis AS top_hypothesis, r1.score AS top_score
  FROM v JOIN fc ON v.run_id = fc.run_id AND v.capture_id = fc.capture_id AND fc.r = 1
  LEFT JOIN ranked r1 ON r1.run_id = v.run_id AND r1.capture_id = v.capture_id AND r1.rank = 1
)"""

TRIAGE_REPORT_SQL = "WITH " + REPORT_CTE + """
SELECT * FROM report
"""

SUMMARY_CTE = REPORT_CTE + """,
fd AS (
  SELECT run_id, capture_id, focused_prediction AS fp, count(*) AS c,
         row_number() OVER (PARTITION BY run_id, capture_id ORDER BY count(*) DESC, focused_prediction) AS r
  FROM mal WHERE focused_prediction IS NOT NULL GROUP BY run_id, capture_id, focused_prediction
),
mc AS (SELECT run_id, capture_id, count(*) AS m FROM mal GROUP BY run_id, capture_id),
""" + "__TRUTH__" + """,
summ AS (
  SELECT r.run_id, r.capture_id, t.class AS true_subtype, t.family AS true_family,
    CASE WHEN r.malicious_share >= 0.5 THEN 'malicious' ELSE 'benign' END AS binary_result,
    r.malicious_share AS malicious_ratio,
    (t.truth_binary = 'benign' OR r.malicious_share >= 0.5) AS detected,
    r.top_family AS predicted_family, r.top_family_share AS family_share,
    r.top_family IS NOT DISTINCT FROM t.family AS family_correct,
    CASE WHEN r.malicious_share >= 0.5 THEN r.top_hypothesis ELSE 'benign' END AS top1,
    CASE WHEN r.malicious_share >= 0.5 THEN r.top_score ELSE 1.0 END AS score_top1,
    CASE WHEN r.malicious_share >= 0.5 THEN r2.hypothesis END AS top2,
    CASE WHEN r.malicious_share >= 0.5 THEN r2.score ELSE 0.0 END AS score_top2,
    fd.fp AS focused_dominant, fd.c::DOUBLE / mc.m AS focused_share
  FROM report r JOIN truth t ON r.capture_id = t.capture_id
  LEFT JOIN ranked r2 ON r2.run_id = r.run_id AND r2.capture_id = r.capture_id AND r2.rank = 2
  LEFT JOIN fd ON fd.run_id = r.run_id AND fd.capture_id = r.capture_id AND fd.r = 1
  LEFT JOIN mc ON mc.run_id = r.run_id AND mc.capture_id = r.capture_id
),
summary AS (
  SELECT run_id, capture_id, true_subtype, true_family, binary_result, malicious_ratio, detected, predicted_family,
         family_share, family_correct, top1, score_top1::DOUBLE AS score_top1, top2, score_top2::DOUBLE AS score_top2,
         round((score_top1 - score_top2)::DECIMAL(38, 12), 4)::DOUBLE AS margin,
         top1 IS NOT DISTINCT FROM true_subtype AS top1_correct, focused_dominant, focused_share,
         CASE WHEN binary_result = 'malicious'
                   AND (round((score_top1 - score_top2)::DECIMAL(38, 12), 4) < 0.10 OR focused_dominant IS DISTINCT FROM top1)
              THEN 'SIM' ELSE 'NAO' END AS needs_focus
  FROM summ
)"""

SUMMARY_CTE = SUMMARY_CTE.replace("__TRUTH__", TRUTH_CTE.strip())

CAPTURE_TRIAGE_SUMMARY_SQL = "WITH " + SUMMARY_CTE + """
SELECT * FROM summary
"""

CAPTURE_LEVEL_CONFUSION_SQL = "WITH " + SUMMARY_CTE + """
SELECT run_id, true_subtype, top1, count(*) AS captures FROM summary GROUP BY ALL
"""

CAPTURES_FOR_REVIEW_SQL = "WITH " + SUMMARY_CTE + """
SELECT run_id, capture_id, 'false_negative' AS reason, true_subtype, top1, margin FROM summary
WHERE NOT detected
UNION ALL
SELECT run_id, capture_id, 'ambiguous', true_subtype, top1, margin FROM summary WHERE needs_focus = 'SIM'
"""
