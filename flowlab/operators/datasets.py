"""Training datasets: the clean labelled train/test table, versioned datasets and promoted hard cases."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlab.functions.columns import round_of_capture, stem_of_csv
from flowlab.functions.flow_schema import EXTRACTOR_LABEL, FILE_COLUMN, FLOW_IDENTITY, MEASURES, measures_of
from flowlab.operators.flows import clean_measure, measure_values
from flowlab.operators.joins import join_dimension
from flowlab.operators.labelling import truth_dimension
from flowlab.operators.preparation import placed_values
from flowlab.operators.truth import manifest_entries
from flowlab.session import stored

TRAINING_COLUMNS = [FILE_COLUMN, *FLOW_IDENTITY, "measures", "Label", "Attack_Type", "capture_id", "usage"]
SPLITS = ["train", "test"]


def labelled_rows(flows: DataFrame, dim: DataFrame) -> DataFrame:
    """Flow rows joined to a per-capture dimension by equal file stem (the extractor label dropped)."""
    keyed = flows.drop(EXTRACTOR_LABEL).withColumn("capture_id", stem_of_csv(F.col(FILE_COLUMN)))
    return join_dimension(keyed, dim, "capture_id", "inner")


def training_values(flows: DataFrame, truth: DataFrame, splits: Sequence[str] = SPLITS) -> DataFrame:
    """The rows of `training_set` with ``values``, an array of all `MEASURES`, in place of the map. For jobs that compute with them.

    The deduplicated rows are stored, so that the raw flows are read once however often the result is used.
    """
    dim = truth_dimension(truth).where(F.col("usage").isin(*splits))
    labelled = labelled_rows(flows, dim).select(FILE_COLUMN, *FLOW_IDENTITY, measure_values(flows).alias("values"),
                                                "Label", "Attack_Type", "capture_id", "usage")
    return stored(labelled.dropDuplicates(), "training-rows").where(_any_value())


def _any_value() -> Column:
    return F.exists("values", lambda v: v.isNotNull())


def with_measures(rows: DataFrame, names: Sequence[str] = MEASURES) -> DataFrame:
    """Rows with a map ``measures`` of the named measures in place of ``values``, in the order of `MEASURES`."""
    kept = F.array(*[F.lit(n in names) for n in MEASURES])
    measures = F.map_from_arrays(F.array(*[F.lit(n) for n in names]), F.filter("values", lambda _, i: kept[i])) \
        if names else F.create_map().cast("map<string,double>")
    return rows.select(*[measures.alias("measures") if c == "values" else F.col(c) for c in rows.columns])


def training_set(flows: DataFrame, truth: DataFrame, splits: Sequence[str] = SPLITS) -> DataFrame:
    """Clean, deduplicated labelled rows of the given usages.

    Steps: label by stem, keep the usages, parse every measure to a clean
    double, remove exact repeated rows, drop measures null in every kept row,
    drop rows whose measures are all null. The measures travel as one array
    column through the deduplicating shuffle, so the plan stays narrow however
    many measures a file has. Which measures are null everywhere is column
    metadata: one aggregate names the others, and the map is built from these.
    """
    rows = training_values(flows, truth, splits)
    found = {r["place"] for r in placed_values(rows).select("place").distinct().collect()}  # a row per measure
    return with_measures(rows, [n for i, n in enumerate(MEASURES) if i in found])


def dropped_measures(flows: DataFrame, truth: DataFrame, splits: Sequence[str] = SPLITS) -> DataFrame:
    """Measures null in every kept training row (one aggregate)."""
    names = measures_of(flows)
    dim = truth_dimension(truth).where(F.col("usage").isin(*splits))
    rows = labelled_rows(flows, dim).select(*[clean_measure(flows, n).alias(n) for n in names])
    agg = rows.agg(*[F.count(n).alias(n) for n in names])
    entries = F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(n).alias("non_null")) for n in names])
    return agg.select(F.explode(entries).alias("e")).select("e.*").where(F.col("non_null") == 0).select("column_name")


# Manifests whose captures make up a dataset version, with their lineage tag, in priority order.
VERSION_SOURCES = [("final", "base"), ("reinforce", "reforco"), ("reforco", "reforco")]
DEFAULT_PROMOTED = ["blind09", "blind14", "blind15", "blind16"]


def version_dimension(manifest: DataFrame, truth: DataFrame, promoted: Sequence[str]) -> DataFrame:
    """Per labelled capture listed in a version manifest: truth columns, lineage tag (first listing wins), round id."""
    order = [(name, tag) for name, tag in VERSION_SOURCES] + [(p, f"{p}_hardcase") for p in promoted]
    prio = None
    for i, (name, _) in enumerate(order):
        cond = F.col("manifest_name") == name
        prio = F.when(cond, F.lit(i)) if prio is None else prio.when(cond, F.lit(i))
    tags = F.array(*[F.lit(tag) for _, tag in order])
    listed = (manifest_entries(manifest).select("capture_id", prio.alias("prio")).where(F.col("prio").isNotNull())
              .groupBy("capture_id").agg(F.min("prio").alias("prio")))
    src = listed.select("capture_id", F.element_at(tags, F.col("prio") + 1).alias("dataset_source"),
                        round_of_capture(F.col("capture_id")).alias("round_id"))
    return truth_dimension(truth).join(src, "capture_id", "inner")


def version_values(flows: DataFrame, manifest: DataFrame, truth: DataFrame, promoted: Sequence[str] = DEFAULT_PROMOTED) -> DataFrame:
    """The rows of `dataset_version` with ``values``, an array of all `MEASURES`, in place of the map."""
    rows = labelled_rows(flows, version_dimension(manifest, truth, promoted))
    return rows.select(FILE_COLUMN, *FLOW_IDENTITY, measure_values(flows).alias("values"),
                       "Label", "Attack_Type", "capture_id", "usage", "round_id", "dataset_source").where(_any_value())


def dataset_version(flows: DataFrame, manifest: DataFrame, truth: DataFrame,
                    promoted: Sequence[str] = DEFAULT_PROMOTED) -> DataFrame:
    """Union of base, reinforcement and promoted rounds with lineage tag and round id; repeats stay.

    Every measure name is present; measures absent from a round's files are null.
    """
    return with_measures(version_values(flows, manifest, truth, promoted))
