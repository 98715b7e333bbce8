"""Models judged on test captures, and the checks of what their quality rests on."""

from __future__ import annotations

import pytest

from flowlab.operators import forests as FO
from flowlab.plans.datasets import build_training_set

SMALL = FO.Candidate("small", 5, 1, trees=10)


def test_rows_with_unseen_or_null_labels_are_scored(spark):
    train = spark.createDataFrame([([float(i)], "high" if i > 5 else "low") for i in range(12)], "features array<double>, kind string")
    new = spark.createDataFrame([([1.0], "low"), ([9.0], "other"), ([9.0], None)], "features array<double>, kind string")
    forest = FO.fit_forest(train, FO.Inputs(["x"], [0.0]), ["high", "low"], SMALL, "kind")
    assert sorted((r.features[0], r.prediction) for r in forest.predict(new).collect()) == [(1.0, "low"), (9.0, "high"), (9.0, "high")]
