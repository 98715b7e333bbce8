"""Evaluation jobs against their reference SQL on the scale-0.01 tables and on the odd-rows tables."""

from __future__ import annotations

import pytest

from flowlab.plans import evaluation as E
from tests.conftest import assert_rows_match, data_dir, duckdb_rows

CASES = [
    (E.confusion_long, E.CONFUSION_LONG_SQL),
    (E.confusion_wide, E.CONFUSION_WIDE_SQL),
    (E.class_report, E.CLASS_REPORT_SQL),
    (E.summary_metrics, E.SUMMARY_METRICS_SQL),
    (E.multi_level_metrics, E.MULTI_LEVEL_METRICS_SQL),
    (E.error_pairs, E.ERROR_PAIRS_SQL),
    (E.error_summary, E.ERROR_SUMMARY_SQL),
    (E.binary_errors, E.BINARY_ERRORS_SQL),
    (E.class_hierarchy_labels, E.CLASS_HIERARCHY_LABELS_SQL),
    (E.result_gate, E.RESULT_GATE_SQL),
    (E.blind_report, E.BLIND_REPORT_SQL),
    (E.cv_fold_metrics, E.CV_FOLD_METRICS_SQL),
    (E.run_comparison, E.RUN_COMPARISON_SQL),
    (E.selection_scores, E.SELECTION_SCORES_SQL),
    (E.model_choice, E.MODEL_CHOICE_SQL),
    (E.detection_thresholds, E.DETECTION_THRESHOLDS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, folder):
    d = data_dir(folder)
    df = job(spark, d)
    cols, expected = duckdb_rows(d, sql)
    assert df.columns == cols
    assert_rows_match(df.collect(), expected)


def test_summary_laws(spark):
    rows = E.summary_metrics(spark, data_dir("sf0.01")).collect()
    assert rows
    for r in rows:
        assert abs(r["accuracy"] - r["weighted_recall"]) < 1e-12
        assert 0.0 <= r["macro_f1"] <= 1.0


def test_confusion_sums_to_rows(spark):
    d = data_dir("sf0.01")
    long = E.confusion_long(spark, d).groupBy("run_id", "phase").sum("n").collect()
    summary = {(r["run_id"], r["phase"]): r["n"] for r in E.summary_metrics(spark, d).collect()}
    for r in long:
        assert r["sum(n)"] == summary[(r["run_id"], r["phase"])]
