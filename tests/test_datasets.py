"""Dataset jobs against their reference SQL on the scale-0.01 tables and on the odd-rows tables."""

from __future__ import annotations

import pytest

from flowlab.plans import datasets as DS
from tests.conftest import assert_rows_match, data_dir, duckdb_rows

CASES = [
    (DS.build_training_set, DS.BUILD_TRAINING_SET_SQL),
    (DS.dataset_quality_gate, DS.DATASET_QUALITY_GATE_SQL),
    (DS.build_dataset_version, DS.BUILD_DATASET_VERSION_SQL),
    (DS.promote_blind_rounds, DS.PROMOTE_BLIND_ROUNDS_SQL),
    (DS.clean_feature_list, DS.CLEAN_FEATURE_LIST_SQL),
    (DS.feature_leakage_audit, DS.FEATURE_LEAKAGE_AUDIT_SQL),
    (DS.analysis_export, DS.ANALYSIS_EXPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, folder):
    d = data_dir(folder)
    df = job(spark, d)
    cols, expected = duckdb_rows(d, sql)
    assert df.columns == cols
    assert_rows_match(df.collect(), expected)


def test_training_set_has_no_duplicates_or_empty_rows(spark):
    df = DS.build_training_set(spark, data_dir("odd"))
    rows = df.collect()
    keys = [tuple(sorted(r["measures"].items())) + (r["source_csv"], r["src_ip"], r["dst_ip"], r["src_port"],
                                                     r["dst_port"], r["timestamp"], r["capture_id"]) for r in rows]
    assert len(keys) == len(set(keys))
    assert all(any(v is not None for v in r["measures"].values()) for r in rows)


def test_missing_test_split_is_fatal(spark):
    training = DS.build_training_set(spark, data_dir("sf0.01"))
    if training.where("usage = 'test'").count() == 0:
        with pytest.raises(DS.DatasetError):
            DS.check_splits(training)


def test_rounds_that_failed_join_the_next_version(spark, scratch_dir):
    d = data_dir("sf0.01")
    paths = DS.write_dataset_version(spark, d, f"{scratch_dir}/version")
    failed = {r["manifest_name"] for r in DS.failed_rounds(spark, d).collect()}
    tags = {r["dataset_source"] for r in spark.read.parquet(paths["version"]).select("dataset_source").distinct().collect()}
    assert failed and {t.removesuffix("_hardcase") for t in tags if t.endswith("_hardcase")} <= failed
    assert spark.read.parquet(paths["version"]).count() == DS.build_dataset_version(spark, d, sorted(failed)).count()
