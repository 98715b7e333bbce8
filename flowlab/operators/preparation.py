"""Model input preparation: group folds, class weights, medians, constant features and scaling.

Per-feature statistics work on a long (feature, value) view of the training
measures. The view is produced row by row (no shuffle) and every statistic is
an aggregation with map-side partial results, so no task ever holds all
values of one feature.

Exact medians use a two-pass selection instead of a full per-feature sort:
``percentile_approx`` brackets the middle rank within a known rank error, one
aggregation counts the values below the bracket, and only the distinct values
inside the bracket (bounded by the rank error, ties collapsed into counts) are
ranked to find the exact middle value(s).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlab.functions.flow_schema import PORTS

# Relative rank error of the bracketing pass (1 / accuracy of percentile_approx).
BRACKET_ACCURACY = 10_000
# Most distinct values of one feature ranked in the final exact pass; wider brackets are narrowed first.
MAX_WINDOW_VALUES = 2_000_000
HISTOGRAM_BUCKETS = 4096
MAX_NARROWING_PASSES = 6
# Rank error allowed for approximate medians, as a fraction of the feature's non-null count.
APPROX_RANK_ERROR = 0.001


class PreparationError(RuntimeError):
    pass


def feature_values(training: DataFrame, usage: str = "train") -> DataFrame:
    """(feature, value) for every measure of every training row of ``usage``; ports excluded, nulls kept."""
    rows = training.where(F.col("usage") == usage)
    return (rows.select(F.explode("measures").alias("feature", "value"))
            .where(~F.col("feature").isin(*PORTS)))


def _window_counts(non_null: DataFrame, bracket: DataFrame) -> DataFrame:
    """Per feature: values below the bracket, values inside it and an estimate of the distinct values inside."""
    tagged = non_null.join(F.broadcast(bracket), "feature")
    inside = (F.col("value") >= F.col("lo")) & (F.col("value") <= F.col("hi"))
    return tagged.groupBy("feature").agg(
        F.count(F.when(F.col("value") < F.col("lo"), 1)).alias("below"),
        F.count(F.when(inside, 1)).alias("inside"),
        F.approx_count_distinct(F.when(inside, F.col("value"))).alias("distinct_inside"))


def _narrow(non_null: DataFrame, state: dict) -> dict:
    """One histogram pass: shrink each bracket to the equal-width buckets holding the middle ranks."""
    spark = non_null.sparkSession
    b = spark.createDataFrame([(f, v["lo"], v["hi"]) for f, v in state.items()], "feature string, lo double, hi double")
    width = (F.col("hi") - F.col("lo")) / HISTOGRAM_BUCKETS
    bucket = F.least(F.lit(HISTOGRAM_BUCKETS - 1),
                     F.when(width > 0, F.floor((F.col("value") - F.col("lo")) / width)).otherwise(F.lit(0))).cast("int")
    counts = (non_null.join(F.broadcast(b), "feature")
              .where((F.col("value") >= F.col("lo")) & (F.col("value") <= F.col("hi")))
              .groupBy("feature", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("c"),
                                                             F.min("value").alias("bmin"), F.max("value").alias("bmax"))
              .collect())
    per_feature: dict = {}
    for r in counts:
        per_feature.setdefault(r["feature"], []).append((r["bucket"], r["c"], r["bmin"], r["bmax"]))
    out = {}
    for f, v in state.items():
        upto = v["below"]
        lo = hi = None
        for _, c, bmin, bmax in sorted(per_feature.get(f, [])):
            if lo is None and upto + c >= v["k1"]:
                lo = bmin
            if hi is None and upto + c >= v["k2"]:
                hi = bmax
            upto += c
        out[f] = {**v, "lo": lo if lo is not None else v["lo"], "hi": hi if hi is not None else v["hi"]}
    return out


def _middle_pairs(window: DataFrame) -> DataFrame:
    """(feature, v1, v2): the values of ranks ``k1`` and ``k2``, from distinct values with counts ``c`` and the values ``below`` them."""
    w = Window.partitionBy("feature").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = window.withColumn("upto", F.col("below") + F.sum("c").over(w))
    return ranked.groupBy("feature").agg(
        F.min_by("value", F.when(F.col("upto") >= F.col("k1"), F.col("upto"))).alias("v1"),
        F.min_by("value", F.when(F.col("upto") >= F.col("k2"), F.col("upto"))).alias("v2"))


def placed_values(rows: DataFrame) -> DataFrame:
    """(place, value): every non-null value of the array ``values``, with its place."""
    return rows.select(F.posexplode("values").alias("place", "value")).where("value IS NOT NULL")


def _magnitude(value: Column) -> Column:
    """A whole number that never falls as `value` rises, eight for every doubling."""
    size = F.floor(F.log2(F.abs(value)) * 8) + 10_000  # above 0 for the smallest double, too
    return F.when(value == 0, 0).when(value > 0, size).otherwise(-size).cast("int")


def _middle_buckets(values: DataFrame, bucket: Column, known: dict[int, dict]) -> dict[int, dict]:
    """Per place: the middle ranks ``k1`` and ``k2``, the values ``low`` to ``high`` of the buckets that hold them, how many
    are ``inside`` and ``below``, and whether the place ``varies``.

    `known` has what an earlier pass found, if `values` are only those inside.
    """
    buckets: dict[int, list] = {}
    counts = values.groupBy("place", bucket.alias("bucket")).agg(F.count("value").alias("c"), F.min("value").alias("least"), F.max("value").alias("most"))
    for place, *counted in counts.collect():  # a row per place and bucket
        buckets.setdefault(place, []).append(counted)
    found = {}
    for place, counted in buckets.items():
        counted.sort()
        n = sum(c for _, c, _, _ in counted)
        state = known.get(place) or {"k1": (n + 1) // 2, "k2": n // 2 + 1, "below": 0, "varies": counted[0][2] != counted[-1][3]}
        upto, held = state["below"], []
        for _, c, least, most in counted:
            if upto < state["k2"] and upto + c >= state["k1"]:
                held.append((upto, c, least, most))
            upto += c
        found[place] = state | {"below": held[0][0], "inside": sum(h[1] for h in held), "low": held[0][2], "high": held[-1][3]}
    return found


def array_medians(rows: DataFrame, lower: bool = False) -> dict[int, tuple[float, bool]]:
    """For each place of the array ``values`` that has any: its median, as `exact_medians` gives it, and whether it varies.

    With `lower`, the median of an even count is the lower one of the middle pair. Values are counted by magnitude, which costs
    far less than quantiles, and only those as large as the middle ones are ranked.
    """
    values = placed_values(rows)
    found = _middle_buckets(values, _magnitude(F.col("value")), {})
    if not found:
        return {}
    at = lambda part, key: F.element_at(F.array(*[F.lit(part[i][key] if i in part else None).cast("double") for i in range(max(found) + 1)]), F.col("place") + 1)
    within = lambda part: values.where(F.col("place").isin(*part) & F.col("value").between(at(part, "low"), at(part, "high")))
    for _ in range(MAX_NARROWING_PASSES):
        wide = {i: s for i, s in found.items() if s["inside"] > MAX_WINDOW_VALUES and s["low"] < s["high"]}
        if not wide:
            break
        share = (F.col("value") - at(wide, "low")) / (at(wide, "high") - at(wide, "low"))
        found |= _middle_buckets(within(wide), F.floor(share * HISTOGRAM_BUCKETS), wide)
    medians = {i: s["low"] for i, s in found.items() if s["low"] == s["high"]}
    window = within({i: s for i, s in found.items() if i not in medians}).groupBy(F.col("place").alias("feature"), "value").agg(F.count(F.lit(1)).alias("c"))
    ranks = rows.sparkSession.createDataFrame([(i, s["below"], s["k1"], s["k2"]) for i, s in found.items()], "feature int, below long, k1 long, k2 long")
    for r in _middle_pairs(window.join(F.broadcast(ranks), "feature")).collect():
        medians[r["feature"]] = r["v1"] if lower else (r["v1"] + r["v2"]) / 2
    return {i: (medians[i], s["varies"]) for i, s in found.items()}


def exact_medians(values: DataFrame) -> DataFrame:
    """(feature, non_null, median): exact median of the non-null values, mean of the middle pair for even counts.

    The per-feature state kept on the driver is one small record per feature
    (counts and bracket bounds), bounded by the column count.
    """
    spark = values.sparkSession
    non_null = values.where(F.col("value").isNotNull())
    eps = 3.0 / BRACKET_ACCURACY
    first = non_null.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("vmin"), F.max("value").alias("vmax"),
        F.percentile_approx("value", F.array(F.lit(0.5 - eps), F.lit(0.5 + eps)), BRACKET_ACCURACY).alias("b")).collect()
    state = {r["feature"]: {"k1": (r["n"] + 1) // 2, "k2": r["n"] // 2 + 1, "vmin": r["vmin"], "vmax": r["vmax"],
                            "lo": r["b"][0], "hi": r["b"][1], "below": 0} for r in first}
    for attempt in range(MAX_NARROWING_PASSES + 1):
        if not state:
            break
        b = spark.createDataFrame([(f, v["lo"], v["hi"]) for f, v in state.items()], "feature string, lo double, hi double")
        wide = False
        for r in _window_counts(non_null, b).collect():
            v = state[r["feature"]]
            if r["below"] >= v["k1"] or r["below"] + r["inside"] < v["k2"]:
                # the bracket missed the middle ranks: fall back to the full value range
                v.update(lo=v["vmin"], hi=v["vmax"], below=0)
                wide = True
            else:
                v["below"] = r["below"]
                wide = wide or r["distinct_inside"] > MAX_WINDOW_VALUES
        if not wide or attempt == MAX_NARROWING_PASSES:
            break
        state = _narrow(non_null, state)
    bracket = spark.createDataFrame([(f, v["lo"], v["hi"], v["below"], v["k1"], v["k2"]) for f, v in state.items()],
                                    "feature string, lo double, hi double, below long, k1 long, k2 long")
    window = (non_null.join(F.broadcast(bracket), "feature")
              .where((F.col("value") >= F.col("lo")) & (F.col("value") <= F.col("hi")))
              .groupBy("feature", "below", "k1", "k2", "value").agg(F.count(F.lit(1)).alias("c")))
    pick = _middle_pairs(window)
    counts = spark.createDataFrame([(r["feature"], r["n"]) for r in first], "feature string, non_null long")
    medians = counts.join(pick, "feature", "left").select("feature", "non_null",
                                                         ((F.col("v1") + F.col("v2")) / 2).alias("median"))
    features = values.select("feature").distinct()
    return (features.join(F.broadcast(medians), "feature", "left")
            .select("feature", F.coalesce("non_null", F.lit(0)).cast("bigint").alias("non_null"), "median"))


def approx_medians(values: DataFrame, rank_error: float = APPROX_RANK_ERROR) -> DataFrame:
    """(feature, non_null, median) with the median's rank within ``rank_error * non_null`` of the middle."""
    accuracy = max(10_000, int(10 / rank_error))
    return (values.where(F.col("value").isNotNull()).groupBy("feature")
            .agg(F.count(F.lit(1)).cast("bigint").alias("non_null"),
                 F.percentile_approx("value", 0.5, accuracy).alias("median")))


def imputed_values(values: DataFrame, medians: DataFrame) -> DataFrame:
    """(feature, value) with nulls replaced by the feature's median; features without a median dropped."""
    known = F.broadcast(medians.where(F.col("median").isNotNull()).select("feature", "median"))
    return values.join(known, "feature").select("feature", F.coalesce("value", "median").alias("value"))


def impute(training: DataFrame, medians: DataFrame) -> DataFrame:
    """Training or test rows with each measure's nulls filled by its training median; measures without one dropped."""
    pairs = medians.where(F.col("median").isNotNull()).select("feature", "median").collect()
    fill = {r["feature"]: r["median"] for r in pairs}
    keys = F.array(*[F.lit(k) for k in fill]) if fill else F.array().cast("array<string>")
    lookup = F.create_map(*[x for k, v in fill.items() for x in (F.lit(k), F.lit(v))]) if fill \
        else F.create_map().cast("map<string,double>")
    kept = F.map_filter("measures", lambda k, v: F.array_contains(keys, k))
    filled = F.transform_values(kept, lambda k, v: F.coalesce(v, F.element_at(lookup, k)))
    return training.withColumn("measures", filled)


def constant_features(values: DataFrame, medians: DataFrame) -> DataFrame:
    """(feature, kept): kept is false when the imputed training values of the feature are all equal."""
    imp = imputed_values(values, medians)
    return imp.groupBy("feature").agg((F.min("value") != F.max("value")).alias("kept"))


def scaling(values: DataFrame, medians: DataFrame) -> DataFrame:
    """(feature, mean, std) of the imputed training values; std is the population standard deviation."""
    imp = imputed_values(values, medians)
    return imp.groupBy("feature").agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"))


def class_weights(training: DataFrame, usage: str = "train") -> DataFrame:
    """(Attack_Type, rows, weight) with weight = n / (k * rows) over the classes present."""
    per_class = training.where(F.col("usage") == usage).groupBy("Attack_Type").agg(F.count(F.lit(1)).alias("rows"))
    # per_class holds one row per class; the window over it is tiny.
    everything = Window.partitionBy()
    return per_class.select("Attack_Type", F.col("rows").cast("bigint").alias("rows"),
                            (F.sum("rows").over(everything) / (F.count(F.lit(1)).over(everything) * F.col("rows")))
                            .alias("weight"))


def group_folds(group_sizes: DataFrame, max_folds: int = 5) -> DataFrame:
    """(capture_id, rows, fold): greedy balanced assignment of whole groups to folds.

    Sizes are counted by Spark; the assignment walks one row per group (one
    per capture, bounded by the manifest), largest first, each to the
    currently smallest fold.
    """
    groups = sorted(((r["capture_id"], r["rows"]) for r in group_sizes.collect()), key=lambda g: (g[1], g[0]),
                    reverse=True)
    if len(groups) < 2:
        raise PreparationError(f"group folds need at least 2 groups, got {len(groups)}")
    k = min(max_folds, len(groups))
    totals = [0] * k
    out = []
    for cid, size in groups:
        fold = min(range(k), key=lambda i: (totals[i], i))
        totals[fold] += size
        out.append((cid, size, fold))
    spark = group_sizes.sparkSession
    return spark.createDataFrame(out, "capture_id string, rows bigint, fold int")
