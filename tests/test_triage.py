"""Triage jobs against their reference SQL on the scale-0.01 tables and on the odd-rows tables."""

from __future__ import annotations

import pytest

from flowlab.plans import triage as T
from tests.conftest import assert_rows_match, data_dir, duckdb_rows

CASES = [
    (T.triage_per_flow, T.TRIAGE_PER_FLOW_SQL),
    (T.top_classes_per_flow, T.TOP_CLASSES_PER_FLOW_SQL),
    (T.prediction_shares, T.PREDICTION_SHARES_SQL),
    (T.hypothesis_scores, T.HYPOTHESIS_SCORES_SQL),
    (T.capture_verdicts, T.CAPTURE_VERDICTS_SQL),
    (T.triage_report, T.TRIAGE_REPORT_SQL),
    (T.capture_triage_summary, T.CAPTURE_TRIAGE_SUMMARY_SQL),
    (T.capture_level_confusion, T.CAPTURE_LEVEL_CONFUSION_SQL),
    (T.captures_for_review, T.CAPTURES_FOR_REVIEW_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, folder):
    d = data_dir(folder)
    df = job(spark, d)
    cols, expected = duckdb_rows(d, sql)
    assert df.columns == cols
    assert_rows_match(df.collect(), expected)


def test_shares_sum_to_one(spark):
    rows = T.prediction_shares(spark, data_dir("sf0.01")).groupBy("run_id", "capture_id", "dimension").sum("share").collect()
    assert rows and all(abs(r["sum(share)"] - 1.0) < 1e-9 for r in rows)


def test_focused_prediction_in_family(spark):
    from flowlab.sources.tables import read_taxonomy
    fam = {r["attack_type"]: r["family"] for r in read_taxonomy(spark, data_dir("sf0.01")).collect()}
    for r in T.triage_per_flow(spark, data_dir("sf0.01")).collect():
        if r["focused_prediction"] is not None:
            assert fam[r["focused_prediction"]] == r["macro_prediction"]
