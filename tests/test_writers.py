"""Written datasets, lists and reports are read back and compared with the jobs that they come from."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from flowlab.plans import datasets as DS
from flowlab.plans import evaluation, evidence
from flowlab.plans import flows as FJ
from flowlab.sources.tables import FEATURE_LISTS, FLOWS, MANIFEST, TAXONOMY, read_manifest, read_table, table_path
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def tables(spark):
    """The small tables, with captures whose id ends in an odd digit made test captures for the test."""
    folder, source = tempfile.mkdtemp(prefix="flowlab-tables-"), data_dir("sf0.001")
    for name in (FLOWS, TAXONOMY, FEATURE_LISTS):
        read_table(spark, source, name).write.parquet(table_path(folder, name))
    odd = F.col("filename").rlike(r"[13579]\.pcap$")
    read_manifest(spark, source).withColumn("usage", F.when(odd, "test").otherwise("train")).write.parquet(table_path(folder, MANIFEST))
    return folder


def lines(spark, path):
    return [r.value for r in spark.read.text(path).collect()]


def test_training_set_is_written_whole(spark, tables, scratch_dir):
    paths, training = DS.write_training_set(spark, tables, scratch_dir), DS.build_training_set(spark, tables)
    for split in ("train", "test"):
        written = spark.read.parquet(paths[split])
        assert written.count() == training.where(F.col("usage") == split).count() > 0
    assert spark.read.parquet(paths["labelled_raw"]).count() == FJ.label_flows_by_stem(spark, tables).count()
    captures = {r.capture_id for r in training.select("capture_id").distinct().collect()}
    folders = {f.removeprefix("capture_id=") for u in ("train", "test") for f in os.listdir(f"{paths['labelled_raw']}/usage={u}")}
    assert captures <= folders
    names = lines(spark, paths["features_no_ports"])
    assert set(names) == set(training.first()["measures"]) and lines(spark, paths["features_with_ports"]) == ["src_port", "dst_port", *names]
    assert spark.read.parquet(paths["leakage_audit"]).first()["verdict"] == "pass"
    assert not set(names) & {r.column_name for r in spark.read.parquet(paths["dropped_columns"]).collect()}


def test_analysis_layouts(spark, tables, scratch_dir):
    paths, training = DS.write_analysis_layouts(spark, tables, scratch_dir), DS.build_training_set(spark, tables)
    rows = {split: training.where(F.col("usage") == split).count() for split in ("train", "test")}
    assert len(paths) == 6
    for name, path in paths.items():
        written = spark.read.option("header", True).csv(path)
        assert written.count() == rows[name.rsplit("_", 1)[1]]
        end = ["capture_id", "Attack_Type", "Label", "Binary_Class"] if "binary" in name else ["capture_id", "Label", "Attack_Type"]
        assert written.columns[-len(end):] == end and (len(written.columns) - len(end) <= 10) == ("top10" in name)
    kinds = spark.read.option("header", True).csv(paths["binary_train"]).select("Label", "Binary_Class").distinct().collect()
    assert {tuple(r) for r in kinds} <= {("0", "benign"), ("1", "malicious")}


@pytest.mark.parametrize("by_stem", [True, False])
def test_labelled_flows_and_what_got_no_label(spark, tables, scratch_dir, by_stem):
    with pytest.warns(UserWarning, match="captures have no flow file"):
        paths = FJ.write_labelled_flows(spark, tables, f"{scratch_dir}/labelled", by_stem)
    written, job = spark.read.parquet(paths["flows"]), FJ.label_flows_by_stem if by_stem else FJ.label_flows_by_substring
    assert written.count() == job(spark, tables).count()
    name = "file_name" if by_stem else "source_csv"
    files = {r.source_csv for r in written.select("source_csv").distinct().collect()}
    rejected = {r[name] for r in spark.read.parquet(paths["rejects"]).collect()}
    assert not files & rejected and files | rejected == {r.source_csv for r in read_table(spark, tables, FLOWS).select("source_csv").distinct().collect()}


def test_no_matching_file_is_an_error(spark, tables, scratch_dir):
    for name in (FLOWS, TAXONOMY, MANIFEST):
        rows = read_table(spark, tables, name)
        (rows.withColumn("filename", F.lit("other.pcap")) if name == MANIFEST else rows).write.parquet(table_path(scratch_dir, name))
    with pytest.raises(FJ.NothingLabelled):
        FJ.write_labelled_flows(spark, scratch_dir, f"{scratch_dir}/labelled")


def test_evidence_pack_holds_the_errors(spark, scratch_dir):
    paths, source = evidence.write_evidence_pack(spark, data_dir("sf0.001"), scratch_dir), data_dir("sf0.001")
    errors = {r.kind: r["count"] for r in evaluation.binary_errors(spark, source).groupBy("kind").count().collect()}
    for kind in ("false_negative", "false_positive"):
        assert spark.read.parquet(paths[f"{kind}s"]).count() == errors.get(kind, 0)
    assert spark.read.parquet(paths["summary"]).count() == evidence.evidence_summary(spark, source).count()
