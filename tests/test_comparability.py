"""Comparisons of test and blind captures with training, against their reference SQL and on small made-up rows."""

from __future__ import annotations

import pytest

from flowlab.operators.running import running_totals
from flowlab.plans import comparability as C
from tests.conftest import assert_rows_match, data_dir, duckdb_rows

CASES = [
    (C.split_leakage_check, C.SPLIT_LEAKAGE_CHECK_SQL),
    (C.round_feature_shift, C.ROUND_FEATURE_SHIFT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, folder):
    d = data_dir(folder)
    df = job(spark, d)
    cols, expected = duckdb_rows(d, sql)
    assert df.columns == cols
    assert_rows_match(df.collect(), expected)


def test_running_totals_over_slices(spark):
    rows = [("a", i, i % 7) for i in range(500)] + [(None, i, 1) for i in range(20)]
    df = running_totals(spark.createDataFrame(rows, "k string, at long, n long").repartition(6), ["k"], "at", ["n"])
    for r in df.collect():
        group = [(at, n) for k, at, n in rows if k == r.k]
        assert r.n_total == sum(n for _, n in group)
        assert r.n_before == sum(n for at, n in group if at < r["at"])
