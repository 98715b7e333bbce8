"""Recent flows against reference SQL and counting by hand; attack episodes against a plain walk over the flows."""

from __future__ import annotations

import random

import pytest
from flowlab.operators.recent import with_recent_flows
from flowlab.plans import context as C
from tests.conftest import assert_rows_match, data_dir, duckdb_rows

DAY = "2026-05-01"


def clock(second: int) -> str:
    return f"{DAY} {second // 3600:02}:{second // 60 % 60:02}:{second % 60:02}"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_context_matches_reference_sql(spark, folder):
    df = C.flow_context(spark, data_dir(folder))
    cols, expected = duckdb_rows(data_dir(folder), C.FLOW_CONTEXT_SQL)
    assert df.columns == cols
    assert_rows_match(df.collect(), expected)


@pytest.mark.parametrize("window", [0, 60, 3000])
def test_busy_hosts_around_full_hours(spark, window):
    # flows made up for the test; many share a second, and windows reach over several full hours
    draw = random.Random(7)
    flows = [("a.csv", f"s{draw.randrange(2)}", f"d{draw.randrange(3)}", draw.randrange(3), draw.choice([3590, 3599, 3600, 3601, 7200]) + draw.randrange(70))
             for _ in range(300)]
    rows = [(f, s, d, p, clock(at)) for f, s, d, p, at in flows]
    odd = [("a.csv", "s0", "d0", 1, t) for t in (None, "", "2026-02-30 00:00:00", "2026-05-01 24:00:00", "2026-05-01T01:00:00")]
    df = spark.createDataFrame(rows + odd, "source_csv string, src_ip string, dst_ip string, dst_port int, timestamp string")
    expected = [(*o, *[None] * 6) for o in odd]
    for row, (f, s, d, p, at) in zip(rows, flows):
        recent = [x for x in flows if at - window <= x[4] <= at]
        own = [x for x in recent if x[1] == s]
        before = [x[4] for x in flows if x[1:4] == (s, d, p) and x[4] < at]
        expected.append((*row, len(own), len({x[2] for x in own}), len({x[3] for x in own}), sum(x[2:4] == (d, p) for x in own),
                         sum(x[2] == d for x in recent), at - max(before) if before else None))
    assert_rows_match(with_recent_flows(df, window).collect(), expected)
