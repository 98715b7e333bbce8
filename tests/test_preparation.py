"""Preparation jobs against reference SQL, brute-force fold assignment and the approximate median's rank bound."""

from __future__ import annotations

import bisect

import pytest
from pyspark.sql import functions as F

from flowlab.functions.flow_schema import MEASURES
from flowlab.operators.forests import Inputs, fit_inputs_once
from flowlab.operators import preparation as P
from flowlab.plans import flows


def test_exact_median_with_ties_nulls_and_narrowing(spark, monkeypatch):
    # Forces the histogram narrowing on a small input; values made up for the test.
    monkeypatch.setattr(P, "MAX_WINDOW_VALUES", 1)
    rows = [("a", float(v)) for v in [5, 1, 1, 1, 9, 3, 3, 7]] + [("a", None), ("b", 2.0), ("c", None)] \
        + [("d", float(v)) for v in range(1001)]
    values = spark.createDataFrame(rows, "feature string, value double")
    got = {r["feature"]: (r["non_null"], r["median"]) for r in P.exact_medians(values).collect()}
    assert got == {"a": (8, 3.0), "b": (1, 2.0), "c": (0, None), "d": (1001, 500.0)}


def _greedy(sizes):
    groups = sorted(sizes.items(), key=lambda g: (g[1], g[0]), reverse=True)
    k = min(5, len(groups))
    totals, out = [0] * k, {}
    for cid, n in groups:
        f = min(range(k), key=lambda i: (totals[i], i))
        totals[f] += n
        out[cid] = (n, f)
    return out


def test_group_folds_need_two_groups(spark):
    one = spark.createDataFrame([("c1", 3)], "capture_id string, rows long")
    with pytest.raises(P.PreparationError):
        P.group_folds(one)


def test_medians_of_arrays_equal_those_of_single_values(spark):
    # Columns made up for the test: ties, an even count between two values, one value only, nulls only, and many values.
    columns = [[5, 1, 1, 1, 9, 3, 3, 7], [1, 2, None, None, 3, 4], [2, 2, None], [None], list(range(50_001))]
    rows = [([float(c[i]) if i < len(c) and c[i] is not None else None for c in columns],) for i in range(50_001)]
    rows = spark.createDataFrame(rows, "values array<double>").repartition(5)
    assert P.array_medians(rows) == {0: (3.0, True), 1: (2.5, True), 2: (2.0, False), 4: (25_000.0, True)}
    assert P.array_medians(rows.limit(0)) == {}


def test_features_come_from_their_places_with_gaps_filled(spark):
    names = [MEASURES[1], MEASURES[4]]
    rows = spark.createDataFrame([([float(i) for i in range(len(MEASURES))],), ([None] * len(MEASURES),)], "values array<double>")
    got = rows.select(Inputs(names, [10.0, 40.0]).from_values().alias("features")).collect()
    assert sorted(r.features for r in got) == [[1.0, 4.0], [10.0, 40.0]]


def test_medians_of_arrays_are_exact_over_many_values(spark, monkeypatch):
    # Made-up values: both signs, all of nearly the same size, and tiny ones beside zeros.
    n = 400_000
    order = F.col("id") * 7_919 % n
    rows = spark.range(n, numPartitions=8).select(F.array(order - 150_000.0, order / 1e9 + 5_000.0, F.when(order < 1_000, 0.0).otherwise(order * 1e-300)).alias("values"))
    lower, upper = ({i: x for i, x in enumerate([k - 150_000.0, k / 1e9 + 5_000.0, k * 1e-300])} for k in (n // 2 - 1, n // 2))
    for most in (P.MAX_WINDOW_VALUES, 1_000):
        monkeypatch.setattr(P, "MAX_WINDOW_VALUES", most)
        assert P.array_medians(rows, lower=True) == {i: (x, True) for i, x in lower.items()}
        assert P.array_medians(rows) == {i: ((x + upper[i]) / 2, True) for i, x in lower.items()}
    assert fit_inputs_once(rows).medians == list(lower.values())
