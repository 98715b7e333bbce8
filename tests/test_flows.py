"""Flow and manifest jobs against their reference SQL on the scale-0.01 tables and on the odd-rows tables."""

from __future__ import annotations

import pytest

from flowlab.operators.labelling import label_by_stem
from flowlab.plans import flows as FJ
from tests.conftest import assert_rows_match, data_dir, duckdb_rows

CASES = [
    (FJ.coerce_flow_numbers, FJ.COERCE_FLOW_NUMBERS_SQL),
    (FJ.all_null_columns, FJ.ALL_NULL_COLUMNS_SQL),
    (FJ.empty_flow_rows, FJ.EMPTY_FLOW_ROWS_SQL),
    (FJ.exact_duplicate_flows, FJ.EXACT_DUPLICATE_FLOWS_SQL),
    (FJ.flow_consistency_check, FJ.FLOW_CONSISTENCY_CHECK_SQL),
    (FJ.label_flows_by_stem, FJ.LABEL_FLOWS_BY_STEM_SQL),
    (FJ.label_flows_by_substring, FJ.LABEL_FLOWS_BY_SUBSTRING_SQL),
    (FJ.manifest_rejects, FJ.MANIFEST_REJECTS_SQL),
    (FJ.manifest_missing_files, FJ.MANIFEST_MISSING_FILES_SQL),
    (FJ.manifest_cardinality_check, FJ.MANIFEST_CARDINALITY_CHECK_SQL),
    (FJ.class_set_check, FJ.CLASS_SET_CHECK_SQL),
    (FJ.capture_rounds, FJ.CAPTURE_ROUNDS_SQL),
    (FJ.flow_counts_per_file, FJ.FLOW_COUNTS_PER_FILE_SQL),
    (FJ.class_distribution, FJ.CLASS_DISTRIBUTION_SQL),
    (FJ.network_evidence_counts, FJ.NETWORK_EVIDENCE_COUNTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, folder):
    d = data_dir(folder)
    df = job(spark, d)
    cols, expected = duckdb_rows(d, sql)
    assert df.columns == cols
    assert_rows_match(df.collect(), expected)


def test_labelling_joins_one_map_of_measures(spark):
    d = data_dir("odd")
    truth = spark.createDataFrame([("a", 1, "scan", "train")], "capture_id string, label int, class string, usage string")
    plan = label_by_stem(FJ.read_flows(spark, d), truth)._jdf.queryExecution().optimizedPlan().toString()
    above, below = plan.split("Join Inner", 1)
    assert "map_from_arrays" not in above and "map_from_arrays" in below


def test_no_nan_or_inf_after_coercion(spark):
    import math
    for r in FJ.coerce_flow_numbers(spark, data_dir("odd")).collect():
        for v in r["measures"].values():
            assert v is None or math.isfinite(v)
