"""Classification metrics from a long confusion table.

Every metric is a function of ``cm(group..., truth, pred, n)``: one aggregate
over the scored rows (map-side partial counts absorb skewed groups), then a
handful of tiny aggregates over at most k*k rows per group. Nothing is
collected to the driver.

Formulas (per class c of a label set L): precision = tp / rows predicted c,
recall = tp / rows with truth c, f1 = 2PR/(P+R); each is 0 on a zero divisor.
macro = mean over L; weighted = sum(support * x) / n.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlab.functions.columns import safe_ratio

UNION = "union"    # labels occurring as truth or as prediction
TRUTH = "truth"    # labels occurring as truth


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join on key columns with null equal to null (a null fold or group is a group of its own)."""
    keys = list(keys)
    if not keys:
        raise ValueError("join keys are required")
    r = right.select(*[F.col(k).alias(f"_k_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_k_{k}"]) for k in keys]
    return left.join(r, cond, how).drop(*[f"_k_{k}" for k in keys])


def confusion(rows: DataFrame, truth: str, pred: str, by: Sequence[str] = ()) -> DataFrame:
    """Long confusion table: (by..., truth, pred, n) for observed pairs."""
    return (rows.groupBy(*by, F.col(truth).alias("truth"), F.col(pred).alias("pred"))
            .agg(F.count(F.lit(1)).alias("n")))


def complete_confusion(cm: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Every pair of the group's label set (truth or prediction), absent pairs with n = 0.

    The label set of a group is bounded by the number of classes, so the pairs
    are generated from a per-group array rather than joining rows with rows.
    """
    labels = (cm.select(*by, F.array("truth", "pred").alias("pair"))
              .groupBy(*by).agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("pair")))).alias("labels")))
    pairs = (labels.select(*by, F.explode("labels").alias("truth"), "labels")
             .select(*by, "truth", F.explode("labels").alias("pred")))
    return (join_on_keys(pairs, cm, [*by, "truth", "pred"], "left")
            .select(*by, "truth", "pred", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def class_stats(cm: DataFrame, by: Sequence[str] = (), labels: str | Sequence[str] = UNION) -> DataFrame:
    """Per (group, class): tp, support, predicted, precision, recall, f1.

    ``labels``: 'union' (truth or prediction), 'truth' (truth only), or an
    explicit class list (absent classes get zero counts).
    """
    is_hit = F.col("truth").eqNullSafe(F.col("pred"))
    truth_side = cm.select(*by, F.col("truth").alias("class"), F.col("n").alias("t"),
                           F.lit(0).cast("bigint").alias("p"),
                           F.when(is_hit, F.col("n")).otherwise(F.lit(0)).cast("bigint").alias("hit"))
    pred_side = cm.select(*by, F.col("pred").alias("class"), F.lit(0).cast("bigint").alias("t"),
                          F.col("n").alias("p"), F.lit(0).cast("bigint").alias("hit"))
    counts = (truth_side.unionByName(pred_side).groupBy(*by, "class")
              .agg(F.sum("hit").alias("tp"), F.sum("t").alias("support"), F.sum("p").alias("predicted")))
    if labels == TRUTH:
        counts = counts.where(F.col("support") > 0)
    elif labels != UNION:
        wanted = F.array(*[F.lit(c) for c in labels])
        groups = cm.select(*by).distinct().select(*by, F.explode(wanted).alias("class"))
        counts = (join_on_keys(groups, counts, [*by, "class"], "left")
                  .select(*by, "class", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                          for c in ("tp", "support", "predicted")]))
    precision = safe_ratio(F.col("tp"), F.col("predicted"))
    recall = safe_ratio(F.col("tp"), F.col("support"))
    stats = counts.select(*by, "class", "tp", "support", "predicted",
                          precision.alias("precision"), recall.alias("recall"))
    f1 = safe_ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return stats.withColumn("f1", f1)


def summarize(stats: DataFrame, by: Sequence[str] = (), min_recall_over: str = TRUTH) -> DataFrame:
    """Per group: n, accuracy, macro and weighted precision/recall/F1, min_recall.

    ``min_recall_over``: 'truth' = lowest recall among classes occurring as
    truth; 'labels' = lowest recall over the whole label set.
    """
    if min_recall_over == TRUTH:
        min_recall = F.min(F.when(F.col("support") > 0, F.col("recall")))
    else:
        min_recall = F.min("recall")
    n = F.sum("support")
    out = stats.groupBy(*by).agg(
        n.alias("n"),
        safe_ratio(F.sum("tp"), n).alias("accuracy"),
        F.avg("precision").alias("macro_precision"),
        F.avg("recall").alias("macro_recall"),
        F.avg("f1").alias("macro_f1"),
        safe_ratio(F.sum(F.col("support") * F.col("precision")), n).alias("weighted_precision"),
        safe_ratio(F.sum(F.col("support") * F.col("recall")), n).alias("weighted_recall"),
        safe_ratio(F.sum(F.col("support") * F.col("f1")), n).alias("weighted_f1"),
        F.coalesce(min_recall, F.lit(0.0)).alias("min_recall"),
    )
    return out.withColumn("n", F.col("n").cast("bigint"))


def quality_level(precision: F.Column, recall: F.Column) -> F.Column:
    """Per-class quality level used in the per-class reports."""
    return (F.when((recall >= 0.90) & (precision >= 0.90), F.lit("Excelente"))
            .when(recall >= 0.70, F.lit("Bom"))
            .when(recall >= 0.60, F.lit("Aceitável mínimo"))
            .when(recall >= 0.40, F.lit("Baixo"))
            .otherwise(F.lit("Crítico")))


def error_pairs_of(cm: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Confusions truth != pred ranked by count desc, then truth, then pred."""
    w = Window.partitionBy(*by).orderBy(F.desc("n"), F.asc("truth"), F.asc("pred"))
    errs = cm.where(~F.col("truth").eqNullSafe(F.col("pred")) & (F.col("n") > 0))
    return errs.withColumn("rank", F.row_number().over(w))


def gate_verdicts(metrics: DataFrame, by: Sequence[str]) -> DataFrame:
    """Result gate policies over (macro_f1, min_recall, precision_bruteforce) per group, one row per policy."""
    f, r, pb = F.col("macro_f1"), F.col("min_recall"), F.col("precision_bruteforce")
    policies = {
        "blind": F.when((r < 0.70) | (f < 0.70), F.lit("rejected")).otherwise(F.lit("approved")),
        "v5": F.when((r >= 0.70) & (f >= 0.80), F.lit("pass")).otherwise(F.lit("fail")),
        "v6": F.when((f >= 0.80) & (r >= 0.70) & (pb >= 0.60), F.lit("pass")).otherwise(F.lit("fail")),
        "v7": (F.when((f >= 0.70) & (r >= 0.50), F.lit("good"))
               .when(f >= 0.60, F.lit("acceptable")).otherwise(F.lit("weak"))),
    }
    entries = F.array(*[F.struct(F.lit(k).alias("policy"), v.alias("verdict")) for k, v in policies.items()])
    return (metrics.select(*by, "macro_f1", "min_recall", F.explode(entries).alias("g"))
            .select(*by, F.col("g.policy").alias("policy"), "macro_f1", "min_recall", F.col("g.verdict").alias("verdict")))
