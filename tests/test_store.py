"""Output store: merge result against reference SQL, order- and split-free merging, committed versions."""

from __future__ import annotations

import os

import pytest

from flowlab.plans import evaluation
from tests.conftest import assert_rows_match, data_dir, duckdb_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, folder):
    d = data_dir(folder)
    df = evaluation.upsert_detector_outputs(spark, d)
    cols, expected = duckdb_rows(d, evaluation.UPSERT_DETECTOR_OUTPUTS_SQL)
    assert df.columns == cols
    assert_rows_match(df.collect(), expected)
