"""Streaming jobs: final tables equal the batch jobs, restarts add no duplicates, alerts match reference SQL."""

from __future__ import annotations

import glob
import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from flowlab.plans import flows, packets, triage
from flowlab.streaming import jobs as J
from tests.conftest import assert_rows_match, data_dir, duckdb_rows


def _rows(df):
    return df.collect()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_triage_equals_batch(spark, folder):
    d = data_dir(folder)
    assert_rows_match(_rows(J.stream_triage(spark, d)), _rows(triage.triage_per_flow(spark, d).select(*J.TRIAGE_COLUMNS)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_label_flows_equals_batch(spark, folder):
    d = data_dir(folder)
    got = J.stream_label_flows(spark, d)
    want = flows.label_flows_by_stem(spark, d)
    assert got.columns == want.columns
    assert_rows_match(_rows(got), _rows(want))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_alerts_match_reference_sql(spark, folder):
    d = data_dir(folder)
    df = J.stream_alerts(spark, d)
    cols, expected = duckdb_rows(d, J.STREAM_ALERTS_SQL)
    assert df.columns == cols
    assert_rows_match(_rows(df), expected)


def test_restart_with_new_file_keeps_each_output_once(spark, scratch_dir):
    """Outputs land in two files (the second re-sends part of the first); the job is run, stopped and run again."""
    src = os.path.join(data_dir("odd"), "detector_outputs.parquet")
    table = pq.read_table(src)
    half = table.num_rows // 2
    land = os.path.join(scratch_dir, "landing")
    os.makedirs(land)
    for f in os.listdir(data_dir("odd")):
        if f != "detector_outputs.parquet":
            os.symlink(os.path.join(data_dir("odd"), f), os.path.join(land, f))
    parts = os.path.join(land, "detector_outputs.parquet")  # a table that grows is a folder of part files
    os.makedirs(parts)
    pq.write_table(table.slice(0, half), os.path.join(parts, "part-1.parquet"))
    run_dir = os.path.join(scratch_dir, "run")
    J.start_triage(spark, land, run_dir)
    pq.write_table(table.slice(max(0, half - 5)), os.path.join(parts, "part-2.parquet"))
    J.start_triage(spark, land, run_dir)
    J.start_triage(spark, land, run_dir)
    got = spark.read.parquet(os.path.join(run_dir, "triage"))
    assert got.count() == got.select("output_id").distinct().count()
    assert_rows_match(_rows(got.select(*J.T.PER_FLOW_COLUMNS)), _rows(triage.triage_per_flow(spark, data_dir("odd"))))


def test_packets_that_land_late_and_twice_join_their_flows(spark, scratch_dir):
    """Packets land in any order in four files, some twice; the job is stopped and run again between them."""
    table = pq.read_table(os.path.join(data_dir("odd"), "packet_records.parquet"))
    order = np.random.default_rng(3).permutation(table.num_rows)
    land, run_dir = os.path.join(scratch_dir, "packet_records.parquet"), os.path.join(scratch_dir, "run")
    os.makedirs(land)
    for i, part in enumerate(np.array_split(order, 4)):
        pq.write_table(table.take(np.concatenate([part, order[:50]])), os.path.join(land, f"part-{i}.parquet"))
        if i != 1:
            J.start_assemble_flows(spark, scratch_dir, run_dir)
    J.start_assemble_flows(spark, scratch_dir, run_dir)
    assert_rows_match(_rows(J.assembled_flows(spark, run_dir)), _rows(packets.assemble_flows(spark, data_dir("odd"))))


@pytest.mark.parametrize("start,name", [
    (J.start_alerts, "detector_outputs"),
    (J.start_triage, "detector_outputs"),
    (J.start_assemble_flows, "packet_records"),
    (J.start_label_flows, "flow_records"),
])
def test_waiting_files_are_taken_together(spark, scratch_dir, start, name):
    for f in os.listdir(data_dir("odd")):
        if f != f"{name}.parquet":
            os.symlink(os.path.join(data_dir("odd"), f), os.path.join(scratch_dir, f))
    table, parts = pq.read_table(os.path.join(data_dir("odd"), f"{name}.parquet")), os.path.join(scratch_dir, f"{name}.parquet")
    os.makedirs(parts)
    for i, at in enumerate(np.array_split(np.arange(table.num_rows), 3)):
        pq.write_table(table.take(at), os.path.join(parts, f"part-{i}.parquet"))
    run_dir = os.path.join(scratch_dir, "run")
    start(spark, scratch_dir, run_dir)
    assert {os.path.basename(f) for f in glob.glob(f"{run_dir}/*_checkpoint/commits/[0-9]*")} == {"0"}
