"""Flow assembly against its reference SQL and on hand-built packets with edge cases."""

from __future__ import annotations

import datetime as dt

import pytest

from flowlab.operators.assembly import FLOW_COLUMNS, assemble
from flowlab.plans import packets as PK
from tests.conftest import assert_rows_match, data_dir, duckdb_rows

SCHEMA = ("packet_id long, capture_id string, ts timestamp_ntz, src_ip string, dst_ip string, src_port int, "
          "dst_port int, proto int, length int, tcp_flags int, arrival_ts timestamp_ntz")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, folder):
    d = data_dir(folder)
    df = PK.assemble_flows(spark, d)
    cols, expected = duckdb_rows(d, PK.ASSEMBLE_FLOWS_SQL)
    assert df.columns == cols
    assert_rows_match(df.collect(), expected)


def test_timeout_boundary_direction_and_duplicates(spark):
    # Addresses and timings are made up for the test.
    t0 = dt.datetime(2026, 1, 1, 0, 0, 0)
    s = dt.timedelta(seconds=1)
    rows = [
        (1, "c", t0, "10.0.0.9", "10.0.0.1", 5000, 80, 6, 100, 2, t0),
        (2, "c", t0 + 2 * s, "10.0.0.1", "10.0.0.9", 80, 5000, 6, 60, 18, t0),
        (2, "c", t0 + 2 * s, "10.0.0.1", "10.0.0.9", 80, 5000, 6, 60, 18, t0),
        (3, "c", t0 + 122 * s, "10.0.0.9", "10.0.0.1", 5000, 80, 6, 40, 16, t0),
        (4, "c", t0 + 242 * s + dt.timedelta(microseconds=1), "10.0.0.1", "10.0.0.9", 80, 5000, 6, 10, 0, t0),
        (5, "c", t0, "10.0.0.9", "10.0.0.1", 5000, 80, 1, 10, 0, t0),
    ]
    got = sorted((tuple(r) for r in assemble(spark.createDataFrame(rows, SCHEMA)).select(*FLOW_COLUMNS).collect()),
                 key=lambda r: r[6])
    assert len(got) == 2
    first, second = got
    assert first[1:5] == ("10.0.0.9", 5000, "10.0.0.1", 80)
    assert first[7:13] == (122.0, 2, 1, 140, 60, 100)
    assert first[16] == 2
    assert second[1:5] == ("10.0.0.1", 80, "10.0.0.9", 5000)
    assert second[7] == 0.0 and second[14] is None and second[15] is None
