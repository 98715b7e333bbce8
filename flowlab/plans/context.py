"""Flows seen in the context of what their hosts did just before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlab.functions.flow_schema import FILE_COLUMN, FLOW_IDENTITY
from flowlab.operators.recent import with_recent_flows
from flowlab.sources.tables import read_flows


def flow_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flow with the recent flows of its source and target, so that attacks whose single flows look alike can be told apart."""
    return with_recent_flows(read_flows(spark, data_dir).select(FILE_COLUMN, *FLOW_IDENTITY))


FLOW_CONTEXT_SQL = r"""
WITH flows AS (
  SELECT source_csv, src_ip, dst_ip, src_port, dst_port, timestamp,
         CASE WHEN regexp_full_match(timestamp, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') THEN epoch(try_cast(timestamp AS TIMESTAMP))::BIGINT END AS sec
  FROM flow_records
), earlier AS (
  SELECT source_csv, src_ip, dst_ip, dst_port, sec,
         sec - lag(sec) OVER (PARTITION BY source_csv, src_ip, dst_ip, dst_port ORDER BY sec) AS pair_gap
  FROM (SELECT DISTINCT source_csv, src_ip, dst_ip, dst_port, sec FROM flows WHERE sec IS NOT NULL)
), counted AS (
  SELECT *, count(*) OVER s AS src_flows, count(DISTINCT dst_ip) OVER s AS src_hosts, count(DISTINCT dst_port) OVER s AS src_ports,
         count(*) OVER (PARTITION BY source_csv, src_ip, dst_ip, dst_port ORDER BY sec RANGE BETWEEN 60 PRECEDING AND CURRENT ROW) AS pair_flows,
         count(*) OVER (PARTITION BY source_csv, dst_ip ORDER BY sec RANGE BETWEEN 60 PRECEDING AND CURRENT ROW) AS dst_flows
  FROM flows WHERE sec IS NOT NULL
  WINDOW s AS (PARTITION BY source_csv, src_ip ORDER BY sec RANGE BETWEEN 60 PRECEDING AND CURRENT ROW)
)
SELECT source_csv, src_ip, dst_ip, src_port, dst_port, timestamp, src_flows, src_hosts, src_ports, pair_flows, dst_flows, pair_gap
FROM counted JOIN earlier USING (source_csv, src_ip, dst_ip, dst_port, sec)
UNION ALL
SELECT source_csv, src_ip, dst_ip, src_port, dst_port, timestamp, NULL, NULL, NULL, NULL, NULL, NULL FROM flows WHERE sec IS NULL
"""
