"""Flow files with columns in any order."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlab.functions.columns import coerce_double, coerce_texts
from flowlab.functions.flow_schema import MEASURES
from flowlab.sources.flow_files import NoFlows, read_flow_files


def write(folder: str, name: str, *lines: str) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w") as file:
        file.write("".join(line + "\n" for line in lines))


def test_columns_are_found_by_name(spark, scratch_dir):
    # flows made up for the test
    write(scratch_dir, "a 1.csv", " src_ip ,dst_port,flow_duration,\tflow_byts_s,label,timestamp", '10.0.0.1,80,1.5,Infinity,x,"2026-01-01, noon"',
          "10.0.0.1,80,1.5,1d,x,", "", "10.0.0.1,80,1.5,1d,x,")
    write(scratch_dir, "b.csv", "flow_byts_s,src_port,extra,flow_duration,dst_ip", " 7 , 99,z,,::1", "flow_byts_s,src_port,extra,flow_duration,dst_ip", "8")
    write(scratch_dir, "header.csv", ",".join(["src_ip", "dst_ip", "src_port", "dst_port", "timestamp", *MEASURES]))
    write(scratch_dir, "empty.csv")
    write(scratch_dir, "notes.txt", "src_ip", "10.0.0.2")
    found = read_flow_files(spark, scratch_dir)
    rows = sorted(((r.source_csv, r.src_ip, r.dst_ip, r.src_port, r.dst_port, r.timestamp, r.measures["flow_duration"], r.measures["flow_byts_s"])
                   for r in found.flows.collect()), key=str)
    assert rows == [("a 1.csv", "10.0.0.1", None, None, 80, "2026-01-01, noon", 1.5, None), *[("a 1.csv", "10.0.0.1", None, None, 80, None, 1.5, None)] * 2,
                    ("b.csv", None, "::1", 99, None, None, None, 7.0), ("b.csv", None, None, None, None, None, None, 8.0)]
    assert all(set(r.measures) == set(MEASURES) for r in found.flows.collect())
    files = {r.source_csv: (r.flows, len(r.missing_columns)) for r in found.files.collect()}
    assert files == {"a 1.csv": (3, 77), "b.csv": (2, 78), "header.csv": (0, 0), "empty.csv": (0, 82)}


def test_no_flow_at_all_is_an_error(spark, scratch_dir):
    write(scratch_dir, "a.csv", "src_ip,dst_ip")
    with pytest.raises(NoFlows):
        read_flow_files(spark, scratch_dir)


def test_an_array_of_texts_gives_the_numbers_of_single_texts(spark):
    # Texts made up for the test.
    texts = [" 1.5\t", "-2e3", ".5", "1d", "NaN", "inf", "1e999", "", "N/A", None]
    rows = spark.createDataFrame([(texts,)], "texts array<string>")
    single = [coerce_double(F.col("texts")[i], T.StringType()) for i in range(len(texts))]
    got = rows.select(coerce_texts(F.col("texts")).alias("all"), F.array(*single).alias("each")).first()
    assert got["all"] == got["each"] == [1.5, -2000.0, 0.5] + [None] * 7
