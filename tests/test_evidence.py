"""Checksum and evidence jobs against their reference SQL, plus the audit's failure path."""

from __future__ import annotations

import pytest

from flowlab.operators import evidence as E
from flowlab.plans import evidence as EV
from tests.conftest import assert_rows_match, data_dir, duckdb_rows

CASES = [
    (EV.read_checksum_lines, EV.READ_CHECKSUM_LINES_SQL),
    (EV.capture_hashes, EV.CAPTURE_HASHES_SQL),
    (EV.checksum_audit, EV.CHECKSUM_AUDIT_SQL),
    (EV.evidence_summary, EV.EVIDENCE_SUMMARY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, folder):
    d = data_dir(folder)
    df = job(spark, d)
    cols, expected = duckdb_rows(d, sql)
    assert df.columns == cols
    assert_rows_match(df.collect(), expected)


def test_audit_flags_every_problem(spark):
    # Hashes and file names are made up for the test.
    listed = spark.createDataFrame([(1, "aa", "x/a.pcap", "a.pcap"), (2, "bb", "b.pcap", "b.pcap"),
                                    (3, "cc", "c.pcap", "c.pcap")], "line_id long, hash string, path string, name string")
    files = spark.createDataFrame([("captures/a.pcap", 1, "aa"), ("captures/b.pcap", 1, "zz"),
                                   ("captures/d.pcap", 1, "dd")], "blob_path string, bytes long, sha256 string")
    rows = {r["name"]: (r["status"], r["ok"]) for r in E.audit(listed, files).collect()}
    assert rows == {"a.pcap": ("ok", False), "b.pcap": ("mismatch", False), "c.pcap": ("missing", False),
                    "d.pcap": ("unlisted", False)}
    with pytest.raises(E.ChecksumError):
        E.require_all_ok(E.audit(listed, files))
    only_ok = E.audit(listed.where("name = 'a.pcap'"), files.where("sha256 = 'aa'"))
    assert [r["ok"] for r in E.require_all_ok(only_ok).collect()] == [True]
