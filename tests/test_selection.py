"""Forest candidates on small made-up rows: honest folds, random splits, saved models and missing features."""

from __future__ import annotations

import pytest

from flowlab.operators import forests as FO

INPUTS = FO.Inputs(["flow_duration", "pkt_len_mean"], [1.0, 2.0])
SPLITS = FO.Candidate("random", 6, 1, random_cuts=True)
PLAIN = FO.Candidate("plain", 6, 1)


def _rows(spark, rows):
    return spark.createDataFrame(rows, "fold int, Attack_Type string, features array<double>")


def test_no_row_is_predicted_by_a_forest_that_saw_its_fold(spark):
    # each class occurs in one fold only, so a forest can name it only if it saw that fold
    rows = _rows(spark, [(i % 3, "abc"[i % 3], [float(i % 3), float(i)]) for i in range(60)])
    out = FO.cross_predictions(rows, INPUTS, ["a", "b", "c"], [PLAIN, SPLITS]).collect()
    assert len(out) == 120
    assert all(r.prediction != r.Attack_Type for r in out)


@pytest.mark.parametrize("candidate", [PLAIN, SPLITS], ids=lambda c: c.name)
def test_saved_forest_predicts_alike(spark, scratch_dir, candidate):
    rows = _rows(spark, [(0, "low" if i < 50 else "high", [float(i), float(i % 5)]) for i in range(100)])
    forest = FO.fit_forest(rows, INPUTS, ["high", "low", "never"], candidate)
    forest.save(spark, f"{scratch_dir}/model")
    before, after = (f.predict(rows).collect() for f in (forest, FO.load_forest(spark, f"{scratch_dir}/model")))
    assert before == after
    assert sum(r.prediction == r.Attack_Type for r in before) >= 90
    assert all(len(r.probabilities) == 3 and abs(sum(r.probabilities) - 1) < 1e-9 for r in before)
    shares = dict(forest.importances())
    assert abs(sum(shares.values()) - 1) < 1e-9 and shares["flow_duration"] > shares["pkt_len_mean"]


def test_training_keeps_the_place_of_each_row(spark):
    rows = _rows(spark, [(0, "low" if i < 50 else "high", [float(i), 0.0]) for i in range(100)])
    assert FO.fit_forest(rows, INPUTS, ["high", "low"], PLAIN).model.getCacheNodeIds()


def test_random_splits_are_counted_by_block(spark):
    rows = _rows(spark, [(0, "a", [1.0, 5.0]), (0, "a", [2.5, float("nan")]), (0, "a", [-1.0, 6.0])]).coalesce(1)
    made = rows.select(FO._vector([[0.0, 1.0], [5.0, 5.5], [2.0, 3.0], [7.0, 8.0]], 2).alias("v"))
    assert [list(r.v) for r in made.collect()] == [[1, 0, 0, 0], [2, 2, 1, 2], [0, 2, 0, 0]]
    assert "ArrowEvalPython" in made._jdf.queryExecution().executedPlan().toString()


def test_training_rows_are_held_in_bounded_parts(spark, monkeypatch):
    monkeypatch.setattr(FO, "PART_BYTES", 1000)
    rows = spark.range(100).coalesce(2)
    assert [FO._in_parts(rows, size).rdd.getNumPartitions() for size in (0, 1500, 4001)] == [2, 2, 5]
    assert FO._in_parts(rows, 4001).count() == 100
