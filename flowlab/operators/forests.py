"""Subtype forests: candidates, training on grouped rows, prediction with class probabilities, and saved models.

Rows carry their features as one array column, filled and in a fixed order, so that every fit and every
prediction reads a ready input.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil
from multiprocessing.pool import ThreadPool

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.functions.flow_schema import MEASURES
from flowlab.operators import preparation as P
from flowlab.session import stored

TREES, SEED, MAX_BINS = 30, 42, 64
#: Forests trained at the same time; each one is a series of short Spark jobs.
PARALLEL_FITS = 4
#: Largest part of the training rows that one task holds, at 4 bytes per model input and tree.
PART_BYTES = 128 << 20


class MissingFeatures(ValueError):
    pass


@dataclass(frozen=True)
class Candidate:
    """A forest configuration: tree depth, fewest rows in a leaf, and whether splits fall at random places.

    For random splits, each feature has a pool of `copies` times `cuts` random places. Trees without `bootstrap` see all rows.
    """

    name: str
    depth: int
    leaf: int
    random_cuts: bool = False
    trees: int = TREES
    bootstrap: bool = True
    copies: int = 4
    cuts: int = 3


CANDIDATES = (Candidate("rf_d12_l3", 12, 3), Candidate("rf_d10_l3", 10, 3), Candidate("rf_d8_l5", 8, 5),
              Candidate("rf_d6_l10", 6, 10), Candidate("random_splits_d12_l3", 12, 3, True))


@dataclass(frozen=True)
class Inputs:
    """The features of a model in order, and the training medians that fill their gaps."""

    names: list[str]
    medians: list[float]

    def array(self, value: Callable[[str], Column]) -> Column:
        return F.array(*[F.coalesce(value(n), F.lit(m)) for n, m in zip(self.names, self.medians)])

    def from_values(self) -> Column:
        """The features, gaps filled, from the array ``values`` that `measure_values` makes. They must be in the order of `MEASURES`."""
        kept = F.array(*[F.lit(n in self.names) for n in MEASURES])
        return F.zip_with(F.filter("values", lambda _, i: kept[i]), F.array(*[F.lit(m) for m in self.medians]),
                          lambda v, median: F.coalesce(v, median))

    def require(self, columns: Sequence[str]) -> None:
        missing = [n for n in self.names if n not in set(columns)]
        if missing:
            raise MissingFeatures(f"the model needs {len(missing)} features that the flows lack: {', '.join(missing)}")


def fit_inputs(training: DataFrame, measures: Sequence[str] = MEASURES) -> Inputs:
    """Medians of the rows of usage 'train', and those of `measures` that still vary once these fill the gaps.

    Rows have their measures in ``values``, as `measure_values` makes it.
    """
    return _inputs(P.array_medians(training.where("usage = 'train'")), measures)


def _inputs(found: dict[int, tuple[float, bool]], measures: Sequence[str]) -> Inputs:
    kept = [(n, found[i][0]) for i, n in enumerate(MEASURES) if n in measures and i in found and found[i][1]]
    return Inputs([n for n, _ in kept], [median for _, median in kept])


def fit_inputs_once(rows: DataFrame, measures: Sequence[str] = MEASURES) -> Inputs:
    """As `fit_inputs`, over all `rows`; of an even count, the median is the lower one of the middle pair."""
    return _inputs(P.array_medians(rows, lower=True), measures)


@dataclass(frozen=True)
class Forest:
    """A fitted forest. `classes` is the order of its probabilities."""

    model: RandomForestClassificationModel
    inputs: Inputs
    classes: list[str]
    cuts: list[list[float]]

    def predict(self, rows: DataFrame) -> DataFrame:
        """Every row with ``probabilities`` and ``prediction``, the first class with the largest one."""
        scored = self.model.transform(rows.withColumn("_vector", _vector(self.cuts, len(self.inputs.names))))
        scored = scored.select(*rows.columns, vector_to_array("_probability").alias("probabilities"))
        best = F.array_position("probabilities", F.array_max("probabilities"))
        return scored.withColumn("prediction", F.element_at(F.lit(self.classes), best.cast("int")))

    def importances(self) -> list[tuple[str, float]]:
        """Each feature's share of the impurity that the trees remove."""
        shares, n = self.model.featureImportances.toArray(), len(self.inputs.names)
        total = float(shares.sum()) or 1.0
        return [(name, float(shares[i::n].sum()) / total) for i, name in enumerate(self.inputs.names)]

    def save(self, spark: SparkSession, path: str) -> None:
        self.model.write().save(f"{path}/forest")
        spark.createDataFrame([(self.inputs.names, self.inputs.medians, self.classes, self.cuts)], "names array<string>, "
                              "medians array<double>, classes array<string>, cuts array<array<double>>"
                              ).write.parquet(f"{path}/settings")


def load_forest(spark: SparkSession, path: str) -> Forest:
    """A forest that `Forest.save` wrote."""
    row = spark.read.parquet(f"{path}/settings").first()
    return Forest(RandomForestClassificationModel.load(f"{path}/forest"), Inputs(list(row["names"]), list(row["medians"])),
                  list(row["classes"]), [list(c) for c in row["cuts"]])


def fit_forest(rows: DataFrame, inputs: Inputs, classes: Sequence[str], candidate: Candidate, label: str = "Attack_Type") -> Forest:
    """Train on ``features`` and `label`; each class weighs the same in total."""
    counts = rows.groupBy(label).count().collect()  # a row per class
    weight = {r[label]: sum(c["count"] for c in counts) / (len(counts) * r["count"]) for r in counts}
    weights = F.create_map(*[F.lit(x) for pair in weight.items() for x in pair])
    cuts = _random_cuts(rows, len(inputs.names), candidate) if candidate.random_cuts else []
    rows = _in_parts(rows.select(label, "features"),
                     sum(r["count"] for r in counts) * 4 * ((len(cuts) or len(inputs.names)) + candidate.trees))
    rows = rows.select(label, _vector(cuts, len(inputs.names)).alias("_vector"), weights[F.col(label)].alias("_weight"))
    rows = StringIndexerModel.from_labels(list(classes), label, "_label").transform(rows)
    forest = RandomForestClassifier(featuresCol="_vector", labelCol="_label", weightCol="_weight", probabilityCol="_probability",
                                    predictionCol="_prediction", rawPredictionCol="_raw", numTrees=candidate.trees, seed=SEED, bootstrap=candidate.bootstrap,
                                    maxDepth=candidate.depth, minInstancesPerNode=candidate.leaf, maxBins=MAX_BINS,
                                    cacheNodeIds=True, checkpointInterval=-1)
    return Forest(forest.fit(rows), inputs, list(classes), cuts)


def cross_fits(rows: DataFrame, inputs: Inputs, classes: Sequence[str], candidates: Sequence[Candidate], fold: str,
               use: Callable[[Forest, Column], DataFrame]) -> DataFrame:
    """Train each candidate once per fold, without the fold's rows, and collect what `use` makes of each forest.

    `use` gets the forest and the condition that tells the left-out rows. The result has ``candidate`` and `fold`, too.
    """
    folds = [r[fold] for r in rows.select(fold).distinct().collect()]  # a few folds

    def work(task: tuple[Candidate, object]) -> DataFrame:
        candidate, value = task
        forest = fit_forest(rows.where(F.col(fold) != value), inputs, classes, candidate)
        return use(forest, F.col(fold) == value).withColumns({"candidate": F.lit(candidate.name), fold: F.lit(value)})

    with ThreadPool(PARALLEL_FITS) as pool:
        tasks = [(c, f) for c in candidates for f in folds]
        parts = pool.map(inheritable_thread_target(rows.sparkSession)(work), tasks, chunksize=1)
    return stored(reduce(DataFrame.unionByName, parts), "cross-fits")


def cross_predictions(rows: DataFrame, inputs: Inputs, classes: Sequence[str], candidates: Sequence[Candidate],
                      fold: str = "fold") -> DataFrame:
    """Every row once per candidate, predicted by a forest that was trained on the other folds only."""
    return cross_fits(rows, inputs, classes, candidates, fold,
                      lambda forest, left_out: forest.predict(rows.where(left_out)).drop("features"))


def _in_parts(rows: DataFrame, size: int) -> DataFrame:
    """Rows that take `size` bytes in training, dealt out anew if their partitions are too few for `PART_BYTES`."""
    parts = ceil(size / PART_BYTES)
    return rows.repartition(parts) if parts > 1 and parts > rows.rdd.getNumPartitions() else rows


def _vector(cuts: list[list[float]], n_features: int) -> Column:
    """The model's input: the features, or for each copy of a feature how many of its cut points lie below the value."""
    if not cuts:
        return array_to_vector("features")
    places = np.array(cuts).reshape(-1, n_features, len(cuts[0]))  # copies, features, cut points

    @F.arrow_udf("array<smallint>")
    def below(features: pa.Array) -> pa.Array:
        values = np.asarray(features.flatten()).reshape(len(features), 1, n_features)
        found = np.zeros((len(features), *places.shape[:2]), "int16")
        for i in range(places.shape[2]):
            found += ~(values <= places[:, :, i])  # NaN is above all
        return pa.ListArray.from_arrays(np.arange(len(features) + 1, dtype="int32") * len(cuts), found.ravel())

    return array_to_vector(below("features").cast("array<double>"))


def _random_cuts(rows: DataFrame, n_features: int, candidate: Candidate) -> list[list[float]]:
    """Random cut points for every copy of every feature, drawn from its quantiles."""
    levels = [i / 64 for i in range(64)]
    quantiles = (rows.select(F.posexplode("features").alias("place", "value")).groupBy("place")
                 .agg(F.percentile_approx("value", levels, 1000).alias("q")).collect())  # a row per feature
    quantiles, draw = {r["place"]: r["q"] for r in quantiles}, random.Random(SEED)
    return [sorted(draw.sample(quantiles[i], candidate.cuts)) for _ in range(candidate.copies) for i in range(n_features)]
