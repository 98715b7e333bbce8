"""Metric ranges against all resamples of a few captures, and draws over several chunks."""

from __future__ import annotations

from itertools import product

import pytest

from flowlab.operators import resampling as R
from flowlab.plans import evaluation as E
from tests.conftest import data_dir

# confusion counts made up for the test: capture, truth, prediction, rows
CELLS = [("c1", "a", "a", 8), ("c1", "a", "b", 2), ("c2", "b", "b", 5), ("c2", "b", "a", 5), ("c3", "a", "a", 1), ("c4", "c", "c", 3), ("c4", "c", "b", 9)]


def metrics(cells):
    total = sum(n for _, _, n in cells)
    labels = {x for t, p, _ in cells for x in (t, p)}
    f1, recalls = [], []
    for c in labels:
        tp = sum(n for t, p, n in cells if t == p == c)
        true, predicted = sum(n for t, _, n in cells if t == c), sum(n for _, p, n in cells if p == c)
        f1.append(2 * tp / (true + predicted))
        recalls += [tp / true] if true else []
    return {"accuracy": sum(n for t, p, n in cells if t == p) / total, "macro_f1": sum(f1) / len(f1), "min_recall": min(recalls)}


def test_ranges_hold_for_all_resamples(spark):
    rows = [("r", *c) for c in CELLS] + [(None, "only", "a", "a", 3), (None, "only", "a", "b", 4)]
    df = spark.createDataFrame(rows, "run string, capture_id string, truth string, pred string, n long")
    names = sorted({c[0] for c in CELLS})
    every = [metrics([c[1:] for name in drawn for c in CELLS if c[0] == name]) for drawn in product(names, repeat=len(names))]
    got = R.metric_ranges(df, ["run"]).collect()
    assert len(got) == 6 and sorted(map(str, got)) == sorted(map(str, R.metric_ranges(df, ["run"]).collect()))
    for r in got:
        if r.run is None:
            assert r.low == r.value == r.high and r.captures == 1
            continue
        values = [e[r.metric] for e in every]
        share = lambda test: sum(map(test, values)) / len(values)
        assert r.captures == 4 and r.value == pytest.approx(metrics([c[1:] for c in CELLS])[r.metric])
        assert share(lambda v: v < r.low - 1e-9) <= 0.035 and share(lambda v: v <= r.low + 1e-9) >= 0.015
        assert share(lambda v: v > r.high + 1e-9) <= 0.035 and share(lambda v: v >= r.high - 1e-9) >= 0.015


def test_every_resample_draws_as_many_captures(spark, monkeypatch):
    monkeypatch.setattr(R, "CHUNK", 10)
    df = spark.range(95).selectExpr("'r' AS run", "string(id) AS capture_id", "'a' AS truth", "'a' AS pred", "1L AS n")
    drawn = R.resampled_confusions(df, ["run"], 200)
    assert drawn.count() > 200  # several chunks
    assert {r["n"] for r in drawn.groupBy("resample").agg({"n": "sum"}).withColumnRenamed("sum(n)", "n").collect()} == {95}


def test_ranges_hold_the_summary(spark):
    summary = {(r.run_id, r.phase): r for r in E.summary_metrics(spark, data_dir("sf0.001")).collect()}
    rows = E.metric_confidence(spark, data_dir("sf0.001")).collect()
    assert len(rows) == 3 * len(summary)
    for r in rows:
        assert r.value == pytest.approx(summary[r.run_id, r.phase][r.metric]) and 0 <= r.low <= r.high <= 1
