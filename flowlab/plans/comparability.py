"""Checks of how far test and blind captures can be compared with the training captures.

A test flow that also occurs in training makes a score look too good, and a blind round whose features behave
differently explains why a detector fails there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.functions.flow_schema import MEASURES, RATE_TEXT
from flowlab.operators import datasets as D
from flowlab.operators.flows import clean_measure
from flowlab.operators.labelling import truth_dimension
from flowlab.operators.running import running_totals
from flowlab.operators.truth import capture_truth, manifest_entries
from flowlab.plans.oracle_sql import TRUTH_CTE, clean_sql
from flowlab.session import stored
from flowlab.sources.tables import read_flows, read_manifest, read_taxonomy

BLIND_PREFIX = "blind"


def _truth(spark: SparkSession, data_dir: str) -> DataFrame:
    return truth_dimension(capture_truth(read_manifest(spark, data_dir), read_taxonomy(spark, data_dir)))


def _blind_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """(round, capture_id) for every capture that a blind manifest lists."""
    return (manifest_entries(read_manifest(spark, data_dir)).where(F.col("manifest_name").startswith(BLIND_PREFIX))
            .select(F.col("manifest_name").alias("round"), "capture_id").distinct())


# ---------------------------------------------------------------- split_leakage_check
def split_leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per test or blind capture: its flows, and those whose measures all equal those of a training flow.

    ``conflicting`` counts flows that occur in training under another class. Flows are first counted per
    capture and set of measures, so copies are shuffled once and each set meets one training row.
    """
    flows = read_flows(spark, data_dir)
    blind = _blind_listings(spark, data_dir).select("capture_id").distinct().withColumn("blind", F.lit(True))
    training = F.col("usage").eqNullSafe("train")
    dim = (_truth(spark, data_dir).join(blind, "capture_id", "left")
           .select("capture_id", "Attack_Type", training.alias("training"))
           .where(training | (F.col("usage") == "test") | F.col("blind")))
    values = F.array(*[clean_measure(flows, n) + F.lit(0.0) for n in MEASURES])
    flows = (D.labelled_rows(flows, dim).select("capture_id", "Attack_Type", "training", values.alias("values"))
             .where(F.exists("values", lambda v: v.isNotNull()))
             .groupBy("capture_id", "Attack_Type", "training", "values").agg(F.count(F.lit(1)).alias("n")))
    flows = stored(flows, "flow-sets")
    known = (flows.where("training").groupBy(F.col("values").alias("known"))
             .agg(F.min("Attack_Type").alias("first_class"), F.max("Attack_Type").alias("last_class")))
    other = (F.col("first_class") != F.col("Attack_Type")) | (F.col("last_class") != F.col("Attack_Type"))
    counted = flows.where("not training").join(known, F.col("values").eqNullSafe(F.col("known")), "left")
    total = lambda which: F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0))
    return (counted.groupBy("capture_id", F.col("Attack_Type").alias("attack_type"))
            .agg(F.sum("n").alias("flows"), total(F.col("known").isNotNull()).alias("seen"), total(other).alias("conflicting"))
            .select("capture_id", "attack_type", "flows", "seen", (F.col("seen") / F.col("flows")).alias("seen_share"),
                    "conflicting"))


_VALUES_SQL = ", ".join(f"{clean_sql('f.' + n, n in RATE_TEXT)} + 0.0 AS {n}" for n in MEASURES)
_SAME_SQL = " AND ".join(f"a.{n} IS NOT DISTINCT FROM b.{n}" for n in MEASURES)

SPLIT_LEAKAGE_CHECK_SQL = "WITH " + TRUTH_CTE + f""",
flows AS (
  SELECT t.capture_id, t.class, t.usage, {_VALUES_SQL}
  FROM flow_records f JOIN truth t ON regexp_replace(f.source_csv, '\\.csv$', '') = t.capture_id
),
filled AS (SELECT * FROM flows WHERE coalesce({', '.join(MEASURES)}) IS NOT NULL),
known AS (SELECT DISTINCT * EXCLUDE (capture_id, usage) FROM filled WHERE usage = 'train'),
checked AS (
  SELECT row_number() OVER () AS row_id, * FROM filled
  WHERE usage IS DISTINCT FROM 'train'
    AND (usage = 'test' OR capture_id IN (SELECT capture_id FROM entries WHERE starts_with(manifest_name, 'blind')))
),
judged AS (
  SELECT a.row_id, a.capture_id, a.class, bool_or(b.class IS NOT NULL) AS seen,
         bool_or(b.class IS NOT NULL AND b.class <> a.class) AS conflicting
  FROM checked a LEFT JOIN known b ON {_SAME_SQL} GROUP BY ALL
)
SELECT capture_id, class AS attack_type, count(*) AS flows, count(*) FILTER (WHERE seen) AS seen,
       count(*) FILTER (WHERE seen) / count(*) AS seen_share, count(*) FILTER (WHERE conflicting) AS conflicting
FROM judged GROUP BY capture_id, class
"""


# ---------------------------------------------------------------- round_feature_shift
def round_feature_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per blind round and feature, the largest gap between the value distributions of training and the round.

    The gap is the two-sample Kolmogorov-Smirnov distance. A round consists of the captures that its manifest
    lists and the base dataset version does not hold. Equal values are counted before the shuffle, and between
    two values of a round the gap is largest at one of them, so training values are never copied per round.
    """
    manifest, flows = read_manifest(spark, data_dir), read_flows(spark, data_dir)
    truth = _truth(spark, data_dir)
    base = (D.version_dimension(manifest, capture_truth(manifest, read_taxonomy(spark, data_dir)), ())
            .select("capture_id", F.lit(None).cast("string").alias("round")))
    rounds = (_blind_listings(spark, data_dir).join(base.select("capture_id"), "capture_id", "left_anti")
              .join(truth.select("capture_id"), "capture_id", "left_semi").select("capture_id", "round"))
    sides = base.unionByName(rounds).groupBy("capture_id").agg(F.collect_list(F.struct("round")).alias("sides"))
    names = F.array(*[F.struct(F.lit(n).alias("feature"), (clean_measure(flows, n) + F.lit(0.0)).alias("value")) for n in MEASURES])
    values = (D.labelled_rows(flows, sides).select("sides", F.explode(names).alias("m"))
              .where("m.value is not null").select("m.*", F.explode("sides.round").alias("round")))
    counts = stored(values.groupBy("feature", "value", "round").agg(F.count(F.lit(1)).alias("n")), "value-counts")

    merged = counts.groupBy("feature", "value").agg(
        F.coalesce(F.sum(F.when(F.col("round").isNull(), F.col("n"))), F.lit(0)).alias("train"),
        F.collect_list(F.when(F.col("round").isNotNull(), F.struct("round", "n"))).alias("rounds"))  # one entry per round
    placed = running_totals(merged, ["feature"], "value", ["train"]).select("*", F.explode("rounds").alias("r"))
    placed = placed.select("feature", "value", "train", "train_before", "train_total", "r.*")
    placed = running_totals(placed, ["round", "feature"], "value", ["n"])
    gap = lambda train, n: F.abs(F.try_divide(train, "train_total") - n / F.col("n_total"))
    shift = F.greatest(gap(F.col("train_before"), F.col("n_before")),
                       gap(F.col("train_before") + F.col("train"), F.col("n_before") + F.col("n")))
    shifts = placed.groupBy("round", "feature").agg(F.max("n_total").alias("round_values"), F.max(shift).alias("shift"))

    features = F.explode(F.array(*[F.lit(n) for n in MEASURES])).alias("feature")
    every = counts.where("round is not null").select("round").distinct().select("round", features)
    train = counts.where("round is null").groupBy("feature").agg(F.sum("n").alias("train_values"))
    return (every.join(train, "feature", "left").join(shifts, ["round", "feature"], "left")
            .select("round", "feature", F.coalesce("train_values", F.lit(0)).alias("train_values"),
                    F.coalesce("round_values", F.lit(0)).alias("round_values"), "shift"))


ROUND_FEATURE_SHIFT_SQL = "WITH " + TRUTH_CTE + f""",
base AS (SELECT DISTINCT capture_id FROM entries WHERE manifest_name IN ('final', 'reinforce', 'reforco')),
sides AS (
  SELECT '' AS round, capture_id FROM base
  UNION ALL
  SELECT DISTINCT manifest_name, capture_id FROM entries
  WHERE starts_with(manifest_name, 'blind') AND capture_id NOT IN (SELECT capture_id FROM base WHERE capture_id IS NOT NULL)
),
flows AS (
  SELECT s.round, {_VALUES_SQL}
  FROM flow_records f JOIN truth t ON regexp_replace(f.source_csv, '\\.csv$', '') = t.capture_id
  JOIN sides s ON s.capture_id = t.capture_id
),
vals AS (UNPIVOT flows ON {', '.join(MEASURES)} INTO NAME feature VALUE value),
rounds AS (SELECT DISTINCT round FROM vals WHERE round <> ''),
points AS (
  SELECT r.round, v.feature, v.value, count(*) FILTER (WHERE v.round = '') AS t, count(*) FILTER (WHERE v.round = r.round) AS n
  FROM vals v, rounds r WHERE v.round IN ('', r.round) GROUP BY ALL
),
sums AS (
  SELECT round, feature, sum(t) OVER upto AS t, sum(n) OVER upto AS n, sum(t) OVER whole AS all_t, sum(n) OVER whole AS all_n
  FROM points
  WINDOW upto AS (PARTITION BY round, feature ORDER BY value), whole AS (PARTITION BY round, feature)
),
shifts AS (
  SELECT round, feature, max(all_t)::BIGINT AS train_values, max(all_n)::BIGINT AS round_values,
         CASE WHEN max(all_t) > 0 AND max(all_n) > 0 THEN max(abs(t / all_t - n / all_n)) END AS shift
  FROM sums GROUP BY round, feature
)
SELECT r.round, m.feature, coalesce(s.train_values, 0) AS train_values, coalesce(s.round_values, 0) AS round_values, s.shift
FROM rounds r CROSS JOIN (SELECT unnest({MEASURES}) AS feature) m LEFT JOIN shifts s ON s.round = r.round AND s.feature = m.feature
"""
