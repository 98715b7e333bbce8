"""Packet jobs: assemble bidirectional flows from raw packet records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlab.operators.assembly import FLOW_COLUMNS, assemble
from flowlab.sources.tables import read_packets


def assemble_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per TCP/UDP flow: endpoints, start, duration, per-direction counts and bytes, rates, SYN count."""
    return assemble(read_packets(spark, data_dir)).select(*FLOW_COLUMNS)


# ---------------------------------------------------------------- reference SQL
# Flows by gaps: a packet more than 120 seconds after the previous one of its key starts a new flow.
ASSEMBLE_FLOWS_SQL = """
WITH p AS (
  SELECT DISTINCT ON (packet_id) * FROM packet_records WHERE proto IN (6, 17) ORDER BY packet_id
),
k AS (
  SELECT *,
    CASE WHEN (src_ip, src_port) <= (dst_ip, dst_port) THEN src_ip ELSE dst_ip END AS a_ip,
    CASE WHEN (src_ip, src_port) <= (dst_ip, dst_port) THEN src_port ELSE dst_port END AS a_port,
    CASE WHEN (src_ip, src_port) <= (dst_ip, dst_port) THEN dst_ip ELSE src_ip END AS b_ip,
    CASE WHEN (src_ip, src_port) <= (dst_ip, dst_port) THEN dst_port ELSE src_port END AS b_port
  FROM p
),
g AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 120 SECOND THEN 1 ELSE 0 END AS new_flow
  FROM k WINDOW w AS (PARTITION BY capture_id, proto, a_ip, a_port, b_ip, b_port ORDER BY ts, packet_id)
),
f AS (
  SELECT *, sum(new_flow) OVER (PARTITION BY capture_id, proto, a_ip, a_port, b_ip, b_port ORDER BY ts, packet_id
                                ROWS UNBOUNDED PRECEDING) AS flow_no
  FROM g
),
d AS (
  SELECT *, first_value(src_ip) OVER fw AS f_ip, first_value(src_port) OVER fw AS f_port,
         first_value(dst_ip) OVER fw AS t_ip, first_value(dst_port) OVER fw AS t_port
  FROM f WINDOW fw AS (PARTITION BY capture_id, proto, a_ip, a_port, b_ip, b_port, flow_no ORDER BY ts, packet_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
),
agg AS (
  SELECT capture_id, f_ip AS src_ip, f_port AS src_port, t_ip AS dst_ip, t_port AS dst_port, proto,
         min(ts) AS start_ts, (epoch_us(max(ts)) - epoch_us(min(ts))) / 1000000.0 AS dur,
         count(*) FILTER (WHERE src_ip = f_ip AND src_port IS NOT DISTINCT FROM f_port) AS fwd_n,
         count(*) FILTER (WHERE NOT (src_ip = f_ip AND src_port IS NOT DISTINCT FROM f_port)) AS bwd_n,
         coalesce(sum(length) FILTER (WHERE src_ip = f_ip AND src_port IS NOT DISTINCT FROM f_port), 0) AS fwd_b,
         coalesce(sum(length) FILTER (WHERE NOT (src_ip = f_ip AND src_port IS NOT DISTINCT FROM f_port)), 0) AS bwd_b,
         max(length) FILTER (WHERE src_ip = f_ip AND src_port IS NOT DISTINCT FROM f_port) AS fwd_max,
         count(*) AS n, sum(length) AS bytes, count(*) FILTER (WHERE (tcp_flags & 2) <> 0) AS syn
  FROM d GROUP BY capture_id, proto, a_ip, a_port, b_ip, b_port, flow_no, f_ip, f_port, t_ip, t_port
)
SELECT capture_id, src_ip, src_port, dst_ip, dst_port, proto, start_ts, dur::DOUBLE AS flow_duration,
       fwd_n AS tot_fwd_pkts, bwd_n AS tot_bwd_pkts, fwd_b::BIGINT AS totlen_fwd_pkts, bwd_b::BIGINT AS totlen_bwd_pkts,
       fwd_max AS fwd_pkt_len_max, bytes / n AS pkt_len_mean,
       CASE WHEN dur > 0 THEN bytes / dur END AS flow_byts_s, CASE WHEN n > 1 THEN dur / (n - 1) END AS flow_iat_mean,
       syn AS syn_flag_cnt
FROM agg
"""
