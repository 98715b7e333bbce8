"""Packets to bidirectional flows.

A flow key is the capture, the protocol and the unordered pair of endpoints.
Packets of one key form one flow until a gap longer than the idle timeout.

Flows are built in two steps. Any set of packets gives partial flows, with
statistics that can be added up: those of both directions, since the flow's
first packet, which decides what is forward, may be in another set. Partial
flows of one key that come within the timeout of each other are then merged.
So packets can be taken in any portions, by hour or as they land, and neither
a busy pair of endpoints nor a late packet needs special care.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

IDLE_TIMEOUT_SECONDS = 120
# Session windows merge a packet that starts exactly where the previous session ends, so packets
# exactly one timeout apart stay in one flow.
SESSION_GAP = f"{IDLE_TIMEOUT_SECONDS} seconds"
FLOW_PROTOCOLS = [6, 17]
SYN_BIT = 2

KEY = ["capture_id", "proto", "lo", "hi"]
FLOW_COLUMNS = ["capture_id", "src_ip", "src_port", "dst_ip", "dst_port", "proto", "start_ts", "flow_duration",
                "tot_fwd_pkts", "tot_bwd_pkts", "totlen_fwd_pkts", "totlen_bwd_pkts", "fwd_pkt_len_max",
                "pkt_len_mean", "flow_byts_s", "flow_iat_mean", "syn_flag_cnt"]


def keyed_packets(packets: DataFrame) -> DataFrame:
    """Flow-protocol packets with the ordered endpoint pair (lo, hi) and whether the packet goes lo -> hi."""
    src = F.struct(F.col("src_ip").alias("ip"), F.col("src_port").alias("port"))
    dst = F.struct(F.col("dst_ip").alias("ip"), F.col("dst_port").alias("port"))
    lo = F.when(src <= dst, src).otherwise(dst)
    hi = F.when(src <= dst, dst).otherwise(src)
    return (packets.where(F.col("proto").isin(*FLOW_PROTOCOLS))
            .select("capture_id", "proto", lo.alias("lo"), hi.alias("hi"), "ts", "packet_id", "length", "tcp_flags",
                    F.coalesce(src <= dst, F.lit(True)).alias("lo_to_hi")))


def _side(cond: Column) -> list[Column]:
    return [F.count(F.when(cond, 1)), F.sum(F.when(cond, F.col("length"))), F.max(F.when(cond, F.col("length")))]


def flow_aggregates() -> list[Column]:
    a = F.col("lo_to_hi")
    first = F.min_by(F.col("lo_to_hi"), F.struct("ts", "packet_id"))
    parts = [first.alias("first_lo_to_hi"), F.min_by("packet_id", F.struct("ts", "packet_id")).alias("first_packet"),
             F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
             F.count(F.lit(1)).alias("packets"), F.sum("length").alias("bytes"),
             F.count(F.when((F.col("tcp_flags").bitwiseAND(SYN_BIT)) != 0, 1)).alias("syn_flag_cnt")]
    names = ["n", "b", "m"]
    parts += [c.alias(f"ab_{n}") for c, n in zip(_side(a), names)]
    parts += [c.alias(f"ba_{n}") for c, n in zip(_side(~a), names)]
    return parts


def flow_fields(agg: DataFrame) -> DataFrame:
    """Final flow columns from the per-session aggregate."""
    fwd_ab = F.col("first_lo_to_hi")

    def pick(ab: str, ba: str) -> Column:
        return F.when(fwd_ab, F.col(ab)).otherwise(F.col(ba))

    src = F.when(fwd_ab, F.col("lo")).otherwise(F.col("hi"))
    dst = F.when(fwd_ab, F.col("hi")).otherwise(F.col("lo"))
    duration = F.timestamp_diff("MICROSECOND", F.col("first_ts"), F.col("last_ts")) / F.lit(1_000_000.0)
    packets = F.col("packets")
    return agg.select(
        "capture_id", src["ip"].alias("src_ip"), src["port"].alias("src_port"), dst["ip"].alias("dst_ip"),
        dst["port"].alias("dst_port"), "proto", F.col("first_ts").alias("start_ts"), duration.alias("flow_duration"),
        pick("ab_n", "ba_n").cast("bigint").alias("tot_fwd_pkts"), pick("ba_n", "ab_n").cast("bigint").alias("tot_bwd_pkts"),
        F.coalesce(pick("ab_b", "ba_b"), F.lit(0)).cast("bigint").alias("totlen_fwd_pkts"),
        F.coalesce(pick("ba_b", "ab_b"), F.lit(0)).cast("bigint").alias("totlen_bwd_pkts"),
        pick("ab_m", "ba_m").cast("int").alias("fwd_pkt_len_max"),
        (F.col("bytes") / packets).alias("pkt_len_mean"),
        F.when(duration > 0, F.col("bytes") / duration).alias("flow_byts_s"),
        F.when(packets > 1, duration / (packets - 1)).alias("flow_iat_mean"),
        F.col("syn_flag_cnt").cast("bigint").alias("syn_flag_cnt"))


def partial_flows(packets: DataFrame) -> DataFrame:
    """Partial flows of a set of packets without repeats; a key's packets are dealt out by hour."""
    return (keyed_packets(packets)
            .groupBy(*KEY, F.date_trunc("hour", "ts").alias("hour"), F.session_window("ts", SESSION_GAP).alias("session"))
            .agg(*flow_aggregates()).drop("hour", "session"))


def merged_flows(partial: DataFrame) -> DataFrame:
    """One row per flow, from partial flows of any sets of packets that have none in common."""
    in_order = Window.partitionBy(*KEY).orderBy("first_ts")
    reach = F.max("last_ts").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = reach.isNull() | (F.col("first_ts") > reach + F.make_dt_interval(secs=F.lit(IDLE_TIMEOUT_SECONDS)))
    numbered = partial.withColumn("starts", starts.cast("int")).withColumn("flow", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    first = F.struct("first_ts", "first_packet")
    sums = [F.sum(c).alias(c) for c in ("packets", "bytes", "syn_flag_cnt", "ab_n", "ab_b", "ba_n", "ba_b")]
    return flow_fields(numbered.groupBy(*KEY, "flow").agg(
        F.min_by("first_lo_to_hi", first).alias("first_lo_to_hi"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
        *sums, F.max("ab_m").alias("ab_m"), F.max("ba_m").alias("ba_m")))


def assemble(packets: DataFrame) -> DataFrame:
    """One row per flow of a packet table; repeats of a packet_id count once."""
    return merged_flows(partial_flows(packets.where(F.col("proto").isin(*FLOW_PROTOCOLS)).dropDuplicates(["packet_id"])))
