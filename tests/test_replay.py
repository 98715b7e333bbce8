"""Blind rounds replayed on made-up flows."""

from __future__ import annotations

from flowlab.operators import forests as FO
from flowlab.plans.replay import write_replay


def test_rejected_rounds_are_learned_before_the_next(spark, scratch_dir):
    # a first round with an attack that training has not seen, a second one with the same attack, a third one already known
    captures = {"a_01": ("final", "benign", 1.0), "b_01": ("final", "scan", 5.0), "c_02": ("blind1", "dos", 9.0), "d_03": ("blind2", "dos", 9.0),
                "e_04": ("blind3", "scan", 5.0), "f_05": ("blind4", "scan", 5.0)}
    flows = [(f"{c}.csv", x + i / 99, float(i % 3)) for c, (_, _, x) in captures.items() if c != "f_05" for i in range(30)] + [("c_02.csv", None, None)]
    flows = spark.createDataFrame(flows, "source_csv string, flow_duration double, pkt_len_mean double").selectExpr(
        "*", "'h' AS src_ip", "'h' AS dst_ip", "1 AS src_port", "2 AS dst_port", "'t' AS timestamp", "'' AS label")
    manifest = [(name, f"{c}.pcap", "train", int(kind != "benign"), kind) for c, (name, kind, _) in captures.items()]
    manifest += [("blind3", "c_02.pcap", "train", 1, "dos"), ("blind1", "a_01.pcap", "train", 0, "benign")]
    manifest = spark.createDataFrame(manifest, "manifest_name string, filename string, usage string, label int, attack_type string")
    taxonomy = spark.createDataFrame([("benign", "benign", 0, 0), ("scan", "recon", 1, 1), ("dos", "availability", 1, 2)],
                                     "attack_type string, family string, is_malicious int, hypothesis_order int")
    paths = write_replay(spark, flows, manifest, taxonomy, f"{scratch_dir}/replay", FO.Candidate("small", 4, 1))
    rounds = [tuple(r)[:3] + (r.verdict,) for r in spark.read.parquet(paths["rounds"]).orderBy("round").collect()]
    assert rounds == [("blind1", 60, 30, "rejected"), ("blind2", 90, 30, "approved"), ("blind3", 90, 30, "approved")]
    version = {r.dataset_source: r["count"] for r in spark.read.parquet(paths["version"]).groupBy("dataset_source").count().collect()}
    assert version == {"base": 60, "blind1_hardcase": 30}
    wrong = spark.read.parquet(f"{paths['predictions']}/blind1")
    assert wrong.where("correct").isEmpty() and FO.load_forest(spark, f"{paths['models']}/blind3").classes == ["benign", "dos", "scan"]
