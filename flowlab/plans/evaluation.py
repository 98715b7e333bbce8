"""Evaluation jobs over stored detector outputs.

Each job takes a session and the folder holding the tables and returns a
DataFrame. The scored rows (distinct outputs of labelled captures) are
aggregated once into a long confusion table; every report is computed from
that small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.functions.columns import round_half_up, safe_ratio
from flowlab.operators import metrics as M
from flowlab.operators.joins import join_dimension
from flowlab.operators.resampling import metric_ranges
from flowlab.operators.running import running_totals
from flowlab.operators.scoring import scored_rows, with_remap
from flowlab.operators.taxonomy import load_taxonomy
from flowlab.operators.truth import capture_manifests, capture_truth
from flowlab.plans.oracle_sql import SCORED_CTE, stats_cte, summary_select
from flowlab.sources.store import upsert
from flowlab.sources.tables import read_manifest, read_outputs, read_taxonomy

RUN_PHASE = ["run_id", "phase"]

# Classes whose lowest recall enters the selection score (the hard-to-separate attacks).
HARD_CLASSES = ["dos_flood", "c2_beacon", "mqtt_abuse", "slow_dos"]
# Class whose precision enters the v6/v7 gate and the selection score.
PRECISION_CLASS = "bruteforce"


def _inputs(spark: SparkSession, data_dir: str):
    manifest = read_manifest(spark, data_dir)
    taxonomy = read_taxonomy(spark, data_dir)
    return read_outputs(spark, data_dir), manifest, taxonomy, capture_truth(manifest, taxonomy)


def scored(spark: SparkSession, data_dir: str, columns=("run_id", "phase", "pred_subtype")) -> DataFrame:
    outputs, _, _, truth = _inputs(spark, data_dir)
    return scored_rows(outputs, truth, list(columns))


def subtype_confusion(spark: SparkSession, data_dir: str, by=RUN_PHASE) -> DataFrame:
    return M.confusion(scored(spark, data_dir, [*by, "pred_subtype"]), "truth", "pred_subtype", by)


# ---------------------------------------------------------------- confusion_long
def confusion_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and phase, counts for every (truth, pred) pair of the label set, zeros included."""
    cm = subtype_confusion(spark, data_dir)
    return M.complete_confusion(cm, RUN_PHASE)


CONFUSION_LONG_SQL = "WITH " + SCORED_CTE + """,
cm AS (SELECT run_id, phase, truth, pred_subtype AS pred, count(*) AS n FROM scored GROUP BY ALL),
labels AS (SELECT run_id, phase, truth AS label FROM cm UNION SELECT run_id, phase, pred FROM cm)
SELECT a.run_id, a.phase, a.label AS truth, b.label AS pred, coalesce(cm.n, 0)::BIGINT AS n
FROM labels a JOIN labels b ON a.run_id = b.run_id AND a.phase = b.phase
LEFT JOIN cm ON cm.run_id = a.run_id AND cm.phase = a.phase AND cm.truth = a.label AND cm.pred = b.label
"""


# ---------------------------------------------------------------- confusion_wide
def confusion_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, phase and true class ('Real'), one count column per taxonomy class."""
    tax = load_taxonomy(read_taxonomy(spark, data_dir))
    rows = scored(spark, data_dir)
    counts = [F.count(F.when(F.col("pred_subtype") == c, 1)).alias(c) for c in tax.classes]
    return rows.groupBy("run_id", "phase", F.col("truth").alias("Real")).agg(*counts)


CONFUSION_WIDE_SQL = "WITH " + SCORED_CTE + """
SELECT run_id, phase, truth AS "Real",
  count(*) FILTER (WHERE pred_subtype = 'benign') AS benign,
  count(*) FILTER (WHERE pred_subtype = 'bruteforce') AS bruteforce,
  count(*) FILTER (WHERE pred_subtype = 'c2_beacon') AS c2_beacon,
  count(*) FILTER (WHERE pred_subtype = 'dos_flood') AS dos_flood,
  count(*) FILTER (WHERE pred_subtype = 'mqtt_abuse') AS mqtt_abuse,
  count(*) FILTER (WHERE pred_subtype = 'scan') AS scan,
  count(*) FILTER (WHERE pred_subtype = 'slow_dos') AS slow_dos
FROM scored GROUP BY ALL
"""


# ---------------------------------------------------------------- class_report
def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, phase and class of the label set: precision, recall, f1, support and quality level."""
    stats = M.class_stats(subtype_confusion(spark, data_dir), RUN_PHASE, M.UNION)
    return stats.select(*RUN_PHASE, "class", "precision", "recall", "f1", "support",
                        M.quality_level(F.col("precision"), F.col("recall")).alias("level"))


CLASS_REPORT_SQL = "WITH " + SCORED_CTE + "," + stats_cte("run_id, phase", "scored") + """
SELECT run_id, phase, class, precision, recall, f1, support,
  CASE WHEN recall >= 0.90 AND precision >= 0.90 THEN 'Excelente'
       WHEN recall >= 0.70 THEN 'Bom'
       WHEN recall >= 0.60 THEN 'Aceitável mínimo'
       WHEN recall >= 0.40 THEN 'Baixo'
       ELSE 'Crítico' END AS level
FROM stats
"""


# ---------------------------------------------------------------- summary_metrics
def summary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and phase: n, accuracy, macro and weighted precision/recall/F1, lowest recall of a truth class."""
    stats = M.class_stats(subtype_confusion(spark, data_dir), RUN_PHASE, M.UNION)
    return M.summarize(stats, RUN_PHASE, M.TRUTH)


SUMMARY_METRICS_SQL = "WITH " + SCORED_CTE + "," + stats_cte("run_id, phase", "scored") + summary_select("run_id, phase")


# ---------------------------------------------------------------- metric_confidence
def metric_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, phase and metric: its value, and the range that it would mostly stay in with other captures."""
    by_capture = [*RUN_PHASE, "capture_id"]
    return metric_ranges(M.confusion(scored(spark, data_dir), "truth", "pred_subtype", by_capture), RUN_PHASE)


# ---------------------------------------------------------------- multi_level_metrics
def multi_level_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of one prediction table at four views: subtype, binary, family (remapped) and malicious-only.

    The subtype confusion is computed once over the scored rows; the other
    views re-aggregate that small table through the taxonomy.
    """
    taxonomy = read_taxonomy(spark, data_dir)
    cm = subtype_confusion(spark, data_dir)
    tax = taxonomy.select("attack_type", "family",
                          F.when(F.col("is_malicious") == 0, F.lit("benign")).otherwise(F.lit("malicious")).alias("binary"))
    t = F.broadcast(tax.select(F.col("attack_type").alias("truth"), F.col("family").alias("tf"), F.col("binary").alias("tb")))
    p = F.broadcast(tax.select(F.col("attack_type").alias("pred"), F.col("family").alias("pf"), F.col("binary").alias("pb")))
    mapped = cm.join(t, "truth", "left").join(p, "pred", "left")
    views = F.array(
        F.struct(F.lit("subtype").alias("view"), F.col("truth").alias("t"), F.col("pred").alias("p")),
        F.struct(F.lit("binary").alias("view"), F.col("tb").alias("t"), F.col("pb").alias("p")),
        F.struct(F.lit("family").alias("view"), F.col("tf").alias("t"), F.col("pf").alias("p")),
        F.when(F.col("tb") == "malicious",
               F.struct(F.lit("malicious_only").alias("view"), F.col("truth").alias("t"), F.col("pred").alias("p"))),
    )
    by = [*RUN_PHASE, "view"]
    long = (mapped.select(*RUN_PHASE, "n", F.explode(views).alias("v")).where(F.col("v").isNotNull())
            .groupBy(*RUN_PHASE, F.col("v.view").alias("view"), F.col("v.t").alias("truth"), F.col("v.p").alias("pred"))
            .agg(F.sum("n").alias("n")))
    summary = M.summarize(M.class_stats(long, by, M.UNION), by, M.TRUTH)
    return summary.select(*by, "n", "accuracy", "macro_f1", "weighted_f1")


MULTI_LEVEL_METRICS_SQL = "WITH " + SCORED_CTE + """,
mapped AS (
  SELECT s.run_id, s.phase, s.truth, s.pred_subtype, s.truth_family, s.truth_binary,
         t.family AS pred_family, CASE WHEN t.is_malicious = 0 THEN 'benign' WHEN t.is_malicious = 1 THEN 'malicious' END AS pred_binary_m
  FROM scored s LEFT JOIN attack_taxonomy t ON s.pred_subtype = t.attack_type
),
views AS (
  SELECT run_id, phase, 'subtype' AS view, truth AS t, pred_subtype AS p FROM mapped
  UNION ALL SELECT run_id, phase, 'binary', truth_binary, pred_binary_m FROM mapped
  UNION ALL SELECT run_id, phase, 'family', truth_family, pred_family FROM mapped
  UNION ALL SELECT run_id, phase, 'malicious_only', truth, pred_subtype FROM mapped WHERE truth_binary = 'malicious'
),""" + stats_cte("run_id, phase, view", "views", "t", "p") + """
SELECT run_id, phase, view, sum(support)::BIGINT AS n, sum(tp)::DOUBLE / sum(support) AS accuracy,
       avg(f1) AS macro_f1, sum(support * f1) / sum(support) AS weighted_f1
FROM stats GROUP BY ALL
"""


# ---------------------------------------------------------------- error_pairs
def error_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusions between true and predicted subtype ranked by how many flows they affect."""
    cm = subtype_confusion(spark, data_dir)
    return M.error_pairs_of(cm, RUN_PHASE).select(*RUN_PHASE, "truth", "pred", "n", "rank")


ERROR_PAIRS_SQL = "WITH " + SCORED_CTE + """
SELECT run_id, phase, truth, pred_subtype AS pred, count(*) AS n,
       row_number() OVER (PARTITION BY run_id, phase ORDER BY count(*) DESC, truth, pred_subtype)::INTEGER AS rank
FROM scored WHERE truth <> pred_subtype GROUP BY run_id, phase, truth, pred_subtype
"""


# ---------------------------------------------------------------- error_summary
def error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, phase and true class: total, hits, errors, error rate and recall (4 decimals)."""
    rows = scored(spark, data_dir)
    agg = rows.groupBy(*RUN_PHASE, F.col("truth").alias("class")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count(F.when(F.col("pred_subtype") == F.col("truth"), 1)).alias("hits"))
    return agg.select(*RUN_PHASE, "class", "total", "hits", (F.col("total") - F.col("hits")).alias("errors"),
                      round_half_up(safe_ratio(F.col("total") - F.col("hits"), F.col("total"))).alias("error_rate"),
                      round_half_up(safe_ratio(F.col("hits"), F.col("total"))).alias("recall"))


ERROR_SUMMARY_SQL = "WITH " + SCORED_CTE + """
SELECT run_id, phase, truth AS class, count(*) AS total,
       count(*) FILTER (WHERE pred_subtype = truth) AS hits,
       count(*) - count(*) FILTER (WHERE pred_subtype = truth) AS errors,
       round(((count(*) - count(*) FILTER (WHERE pred_subtype = truth))::DOUBLE / count(*))::DECIMAL(38, 12), 4)::DOUBLE AS error_rate,
       round(((count(*) FILTER (WHERE pred_subtype = truth))::DOUBLE / count(*))::DECIMAL(38, 12), 4)::DOUBLE AS recall
FROM scored GROUP BY ALL
"""


# ---------------------------------------------------------------- binary_errors
def binary_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored flows whose binary prediction is wrong: false negatives and false positives."""
    rows = scored(spark, data_dir, ["run_id", "phase", "pred_binary"])
    wrong = rows.where(~F.col("pred_binary").eqNullSafe(F.col("truth_binary")))
    kind = F.when((F.col("truth_binary") == "malicious") & (F.col("pred_binary") == "benign"),
                  F.lit("false_negative")).otherwise(F.lit("false_positive"))
    return wrong.select("output_id", "run_id", "phase", "capture_id", F.col("truth").alias("truth_subtype"),
                        "truth_binary", "pred_binary", kind.alias("kind"))


BINARY_ERRORS_SQL = "WITH " + SCORED_CTE + """
SELECT output_id, run_id, phase, capture_id, truth AS truth_subtype, truth_binary, pred_binary,
       CASE WHEN truth_binary = 'malicious' AND pred_binary = 'benign' THEN 'false_negative' ELSE 'false_positive' END AS kind
FROM scored WHERE pred_binary IS DISTINCT FROM truth_binary
"""


# ---------------------------------------------------------------- class_hierarchy_labels
def class_hierarchy_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truth and subtype prediction of every scored flow at family and binary level."""
    outputs, _, taxonomy, truth = _inputs(spark, data_dir)
    rows = with_remap(scored_rows(outputs, truth, ["run_id", "phase", "pred_subtype"]), taxonomy)
    return rows.select("output_id", "run_id", "phase", "capture_id", F.col("truth").alias("truth_subtype"),
                       "truth_family", "truth_binary", "pred_subtype", "pred_family_remap", "pred_binary_remap")


CLASS_HIERARCHY_LABELS_SQL = "WITH " + SCORED_CTE + """
SELECT s.output_id, s.run_id, s.phase, s.capture_id, s.truth AS truth_subtype, s.truth_family, s.truth_binary,
       s.pred_subtype, t.family AS pred_family_remap,
       CASE WHEN t.is_malicious = 0 THEN 'benign' WHEN t.is_malicious IS NOT NULL THEN 'malicious' END AS pred_binary_remap
FROM scored s LEFT JOIN attack_taxonomy t ON s.pred_subtype = t.attack_type
"""


# ---------------------------------------------------------------- result_gate
def _metrics_with_precision(stats: DataFrame, by) -> DataFrame:
    summary = M.summarize(stats, by, M.TRUTH)
    pb = (stats.where(F.col("class") == PRECISION_CLASS).select(*by, F.col("precision").alias("precision_bruteforce")))
    return (summary.join(pb, list(by), "left")
            .withColumn("precision_bruteforce", F.coalesce("precision_bruteforce", F.lit(0.0))))


def result_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of every gate policy (blind, v5, v6, v7) per run and phase."""
    stats = M.class_stats(subtype_confusion(spark, data_dir), RUN_PHASE, M.UNION)
    return M.gate_verdicts(_metrics_with_precision(stats, RUN_PHASE), RUN_PHASE)


RESULT_GATE_SQL = "WITH " + SCORED_CTE + "," + stats_cte("run_id, phase", "scored") + """,
summary AS (""" + summary_select("run_id, phase") + """),
pb AS (SELECT run_id, phase, precision AS pb FROM stats WHERE class = 'bruteforce'),
m AS (SELECT s.run_id, s.phase, s.macro_f1 AS f, s.min_recall AS r, coalesce(pb.pb, 0) AS pb
      FROM summary s LEFT JOIN pb ON s.run_id = pb.run_id AND s.phase = pb.phase)
SELECT run_id, phase, 'blind' AS policy, f AS macro_f1, r AS min_recall,
       CASE WHEN r < 0.70 OR f < 0.70 THEN 'rejected' ELSE 'approved' END AS verdict FROM m
UNION ALL SELECT run_id, phase, 'v5', f, r, CASE WHEN r >= 0.70 AND f >= 0.80 THEN 'pass' ELSE 'fail' END FROM m
UNION ALL SELECT run_id, phase, 'v6', f, r, CASE WHEN f >= 0.80 AND r >= 0.70 AND pb >= 0.60 THEN 'pass' ELSE 'fail' END FROM m
UNION ALL SELECT run_id, phase, 'v7', f, r, CASE WHEN f >= 0.70 AND r >= 0.50 THEN 'good' WHEN f >= 0.60 THEN 'acceptable' ELSE 'weak' END FROM m
"""


# ---------------------------------------------------------------- blind_report
def blind_round_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blind-phase scored rows with their round (manifest name); a capture in several manifests counts in each."""
    outputs, manifest, _, truth = _inputs(spark, data_dir)
    rows = scored_rows(outputs.where(F.col("phase") == "blind"), truth, ["run_id", "pred_subtype"])
    rounds = capture_manifests(manifest, truth).withColumnRenamed("manifest_name", "round")
    return join_dimension(rows, rounds, "capture_id", "inner")


def blind_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and blind round: n, accuracy, macro/weighted F1, lowest truth recall and the blind gate verdict."""
    by = ["run_id", "round"]
    cm = M.confusion(blind_round_rows(spark, data_dir), "truth", "pred_subtype", by)
    summary = M.summarize(M.class_stats(cm, by, M.UNION), by, M.TRUTH)
    verdict = F.when((F.col("min_recall") < 0.70) | (F.col("macro_f1") < 0.70), F.lit("rejected")).otherwise(F.lit("approved"))
    return summary.select(*by, "n", "accuracy", "macro_f1", "weighted_f1", "min_recall", verdict.alias("verdict"))


BLIND_REPORT_SQL = "WITH " + SCORED_CTE + """,
rounds AS (SELECT DISTINCT capture_id, manifest_name FROM entries),
brows AS (SELECT s.*, r.manifest_name AS round FROM scored s JOIN rounds r ON s.capture_id = r.capture_id WHERE s.phase = 'blind'),
""" + stats_cte("run_id, round", "brows") + """,
summary AS (""" + summary_select("run_id, round") + """)
SELECT run_id, round, n, accuracy, macro_f1, weighted_f1, min_recall,
       CASE WHEN min_recall < 0.70 OR macro_f1 < 0.70 THEN 'rejected' ELSE 'approved' END AS verdict
FROM summary
"""


# ---------------------------------------------------------------- cv_fold_metrics
def cv_fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and out-of-fold validation fold, metrics over the full class list (absent classes score 0)."""
    tax = load_taxonomy(read_taxonomy(spark, data_dir))
    by = ["run_id", "fold"]
    outputs, _, _, truth = _inputs(spark, data_dir)
    rows = scored_rows(outputs.where(F.col("phase") == "oof"), truth, ["run_id", "fold", "pred_subtype"])
    cm = M.confusion(rows, "truth", "pred_subtype", by)
    summary = M.summarize(M.class_stats(cm, by, tax.classes), by, min_recall_over="labels")
    return summary.select(*by, "n", "accuracy", "macro_f1", "weighted_f1", "min_recall")


CV_FOLD_METRICS_SQL = "WITH " + SCORED_CTE + """,
oof AS (SELECT * FROM scored WHERE phase = 'oof'),
groups AS (SELECT DISTINCT run_id, fold FROM oof),
grid AS (SELECT g.run_id, g.fold, t.attack_type AS class FROM groups g, attack_taxonomy t),
c AS (
  SELECT g.run_id, g.fold, g.class,
         count(o.output_id) FILTER (WHERE o.truth = g.class AND o.pred_subtype = g.class) AS tp,
         count(o.output_id) FILTER (WHERE o.truth = g.class) AS support,
         count(o.output_id) FILTER (WHERE o.pred_subtype = g.class) AS predicted
  FROM grid g LEFT JOIN oof o ON o.run_id = g.run_id AND o.fold IS NOT DISTINCT FROM g.fold
       AND (o.truth = g.class OR o.pred_subtype = g.class)
  GROUP BY ALL
),
r AS (SELECT *, CASE WHEN predicted > 0 THEN tp::DOUBLE / predicted ELSE 0 END AS precision,
                CASE WHEN support > 0 THEN tp::DOUBLE / support ELSE 0 END AS recall FROM c),
f AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1 FROM r)
SELECT run_id, fold, sum(support)::BIGINT AS n, sum(tp)::DOUBLE / sum(support) AS accuracy, avg(f1) AS macro_f1,
       sum(support * f1) / sum(support) AS weighted_f1, min(recall) AS min_recall
FROM f GROUP BY run_id, fold
"""


# ---------------------------------------------------------------- run_comparison / selection_scores / model_choice
def _pooled_oof_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    outputs, _, _, truth = _inputs(spark, data_dir)
    rows = scored_rows(outputs.where(F.col("phase") == "oof"), truth, ["run_id", "pred_subtype"])
    return M.class_stats(M.confusion(rows, "truth", "pred_subtype", ["run_id"]), ["run_id"], M.UNION)


def run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per run on pooled out-of-fold outputs: fixed metric columns and recall per class."""
    tax = load_taxonomy(read_taxonomy(spark, data_dir))
    stats = _pooled_oof_stats(spark, data_dir)
    summary = M.summarize(stats, ["run_id"], M.TRUTH)
    recalls = stats.groupBy("run_id").agg(
        *[F.coalesce(F.max(F.when((F.col("class") == c) & (F.col("support") > 0), F.col("recall"))), F.lit(0.0)).alias(f"recall_{c}")
          for c in tax.classes])
    return (summary.join(recalls, "run_id")
            .select("run_id", "n", "accuracy", "macro_f1", "weighted_f1", "min_recall", *[f"recall_{c}" for c in tax.classes]))


RUN_COMPARISON_SQL = "WITH " + SCORED_CTE + """,
oof AS (SELECT * FROM scored WHERE phase = 'oof'),""" + stats_cte("run_id", "oof") + """,
summary AS (""" + summary_select("run_id") + """)
SELECT s.run_id, s.n, s.accuracy, s.macro_f1, s.weighted_f1, s.min_recall,
  coalesce(max(recall) FILTER (WHERE class = 'benign' AND support > 0), 0) AS recall_benign,
  coalesce(max(recall) FILTER (WHERE class = 'bruteforce' AND support > 0), 0) AS recall_bruteforce,
  coalesce(max(recall) FILTER (WHERE class = 'c2_beacon' AND support > 0), 0) AS recall_c2_beacon,
  coalesce(max(recall) FILTER (WHERE class = 'dos_flood' AND support > 0), 0) AS recall_dos_flood,
  coalesce(max(recall) FILTER (WHERE class = 'mqtt_abuse' AND support > 0), 0) AS recall_mqtt_abuse,
  coalesce(max(recall) FILTER (WHERE class = 'scan' AND support > 0), 0) AS recall_scan,
  coalesce(max(recall) FILTER (WHERE class = 'slow_dos' AND support > 0), 0) AS recall_slow_dos
FROM summary s JOIN stats t ON s.run_id = t.run_id
GROUP BY s.run_id, s.n, s.accuracy, s.macro_f1, s.weighted_f1, s.min_recall
"""


def selection_scores_from_stats(stats: DataFrame, by) -> DataFrame:
    """Weighted model-selection scores (v6 and v7 weights) from per-class statistics."""
    summary = M.summarize(stats, by, M.TRUTH)
    extra = stats.groupBy(*by).agg(
        F.coalesce(F.max(F.when(F.col("class") == PRECISION_CLASS, F.col("precision"))), F.lit(0.0)).alias("precision_bruteforce"),
        *[F.coalesce(F.max(F.when((F.col("class") == c) & (F.col("support") > 0), F.col("recall"))), F.lit(0.0)).alias(f"_r_{c}")
          for c in HARD_CLASSES])
    joined = summary.join(extra, list(by))
    m = F.least(*[F.col(f"_r_{c}") for c in HARD_CLASSES])
    r, f, pb = F.col("min_recall"), F.col("macro_f1"), F.col("precision_bruteforce")
    return joined.select(*by, "min_recall", "macro_f1", "precision_bruteforce", m.alias("min_hard_recall"),
                         (0.40 * r + 0.30 * f + 0.15 * pb + 0.15 * m).alias("score_v6"),
                         (0.35 * r + 0.35 * f + 0.15 * pb + 0.15 * m).alias("score_v7"))


def selection_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selection scores per run from pooled out-of-fold metrics."""
    return selection_scores_from_stats(_pooled_oof_stats(spark, data_dir), ["run_id"])


SELECTION_SCORES_SQL = "WITH " + SCORED_CTE + """,
oof AS (SELECT * FROM scored WHERE phase = 'oof'),""" + stats_cte("run_id", "oof") + """,
summary AS (""" + summary_select("run_id") + """),
x AS (
  SELECT run_id,
    coalesce(max(precision) FILTER (WHERE class = 'bruteforce'), 0) AS pb,
    least(coalesce(max(recall) FILTER (WHERE class = 'dos_flood' AND support > 0), 0),
          coalesce(max(recall) FILTER (WHERE class = 'c2_beacon' AND support > 0), 0),
          coalesce(max(recall) FILTER (WHERE class = 'mqtt_abuse' AND support > 0), 0),
          coalesce(max(recall) FILTER (WHERE class = 'slow_dos' AND support > 0), 0)) AS m
  FROM stats GROUP BY run_id
)
SELECT s.run_id, s.min_recall, s.macro_f1, x.pb AS precision_bruteforce, x.m AS min_hard_recall,
       0.40 * s.min_recall + 0.30 * s.macro_f1 + 0.15 * x.pb + 0.15 * x.m AS score_v6,
       0.35 * s.min_recall + 0.35 * s.macro_f1 + 0.15 * x.pb + 0.15 * x.m AS score_v7
FROM summary s JOIN x ON s.run_id = x.run_id
"""


def rank_candidates(scores: DataFrame, key: str) -> DataFrame:
    """Rank by score_v7, min_recall, macro_f1, precision_bruteforce (all descending), then key ascending."""
    from pyspark.sql import Window
    w = Window.orderBy(F.desc("score_v7"), F.desc("min_recall"), F.desc("macro_f1"),
                       F.desc("precision_bruteforce"), F.asc(key))
    # One row per candidate run: the window sees a handful of rows.
    return scores.withColumn("rank", F.row_number().over(w)).withColumn("chosen", F.col("rank") == 1)


def model_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate runs ranked by selection score and tie-breaking metrics; rank 1 is chosen."""
    ranked = rank_candidates(selection_scores(spark, data_dir), "run_id")
    return ranked.select("run_id", "score_v7", "rank", "chosen")


MODEL_CHOICE_SQL = """
SELECT run_id, score_v7,
       row_number() OVER (ORDER BY score_v7 DESC, min_recall DESC, macro_f1 DESC, precision_bruteforce DESC, run_id)::INTEGER AS rank,
       row_number() OVER (ORDER BY score_v7 DESC, min_recall DESC, macro_f1 DESC, precision_bruteforce DESC, run_id) = 1 AS chosen
FROM (""" + SELECTION_SCORES_SQL + """) sel
"""


def upsert_detector_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The output store after the stored outputs are merged in twice (a retried write changes nothing)."""
    outputs = read_outputs(spark, data_dir)
    return upsert(upsert(None, outputs), outputs)


UPSERT_DETECTOR_OUTPUTS_SQL = """
SELECT o.* FROM detector_outputs o
QUALIFY row_number() OVER (
  PARTITION BY output_id
  ORDER BY scored_at DESC NULLS LAST, run_id DESC NULLS LAST, phase DESC NULLS LAST, fold DESC NULLS LAST,
           capture_id DESC NULLS LAST, pred_subtype DESC NULLS LAST, p_subtype DESC NULLS LAST,
           pred_family DESC NULLS LAST, p_family DESC NULLS LAST, p_malicious DESC NULLS LAST,
           pred_binary DESC NULLS LAST, p_focused DESC NULLS LAST) = 1
"""


# ---------------------------------------------------------------- detection_thresholds
def detection_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, phase and possible threshold on the malicious probability: what it would catch and miss.

    Rows without a usable probability are left out. Equal probabilities are counted first, and running totals
    are built in slices, so a run of any size is not sorted by one task.
    """
    rows = scored(spark, data_dir, [*RUN_PHASE, "p_malicious"]).where("not isnan(p_malicious)")
    bad = F.col("truth_binary") == "malicious"
    counts = (rows.groupBy(*RUN_PHASE, (F.col("p_malicious") + F.lit(0.0)).alias("threshold"))
              .agg(F.count(F.when(bad, 1)).alias("bad"), F.count(F.when(~bad, 1)).alias("good")))
    totals = running_totals(counts, RUN_PHASE, "threshold", ["bad", "good"]).select(
        *RUN_PHASE, "threshold", (F.col("bad_total") - F.col("bad_before")).alias("tp"),
        (F.col("good_total") - F.col("good_before")).alias("fp"), F.col("bad_before").alias("fn"), F.col("good_before").alias("tn"))
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return totals.select("*", safe_ratio(tp, tp + fp).alias("precision"), safe_ratio(tp, tp + fn).alias("recall"),
                         safe_ratio(fp, fp + tn).alias("false_positive_rate"))


DETECTION_THRESHOLDS_SQL = "WITH " + SCORED_CTE + """,
c AS (
  SELECT run_id, phase, p_malicious AS threshold, count(*) FILTER (WHERE truth_binary = 'malicious') AS bad,
         count(*) FILTER (WHERE truth_binary <> 'malicious') AS good
  FROM scored WHERE NOT isnan(p_malicious) GROUP BY ALL
),
s AS (
  SELECT run_id, phase, threshold, (sum(bad) OVER above)::BIGINT AS tp, (sum(good) OVER above)::BIGINT AS fp,
         (sum(bad) OVER whole - sum(bad) OVER above)::BIGINT AS fn, (sum(good) OVER whole - sum(good) OVER above)::BIGINT AS tn
  FROM c WINDOW above AS (PARTITION BY run_id, phase ORDER BY threshold DESC), whole AS (PARTITION BY run_id, phase)
)
SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(fp / nullif(fp + tn, 0), 0) AS false_positive_rate
FROM s
"""
