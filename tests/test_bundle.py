"""Result bundle: every table written with a header and the index counts match a round trip of each table."""

from __future__ import annotations

import os

from flowlab.plans import bundle
from tests.conftest import data_dir


def test_bundle_round_trip(spark, scratch_dir):
    d = data_dir("odd")
    out = os.path.join(scratch_dir, "bundle")
    index = {r["table_no"]: r for r in bundle.write_bundle(spark, d, out).collect()}
    assert sorted(index) == list(range(1, len(bundle.BUNDLE_TABLES) + 1))
    assert os.path.isdir(os.path.join(out, "00_index"))
    for no, (name, job) in enumerate(bundle.BUNDLE_TABLES, start=1):
        r = index[no]
        assert r["table_name"] == name and os.path.basename(r["path"]) == f"{no:02d}_{name}"
        assert r["rows"] == job(spark, d).count()
        header = spark.read.option("header", True).csv(r["path"]).columns
        assert header == job(spark, d).columns
