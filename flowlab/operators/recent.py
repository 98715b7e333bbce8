"""What the hosts of a flow did just before it.

All counts are numbers of spans that cover a second. A flow is recent from its own second until the window has passed, and a
host or port counts from the second of a flow until the next one with the same host or port takes over. Spans start
and end at seconds, so groups of any size shrink to one row per second before anything is ordered, and each hour is
added up by itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlab.functions.columns import seconds_of
from flowlab.functions.flow_schema import FILE_COLUMN

RECENT_SECONDS = 60
#: Seconds that are added up together; a span may reach into the next slice, but not beyond it.
SLICE_SECONDS = 3600


def covering(spans: DataFrame, keys: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Per `keys` and ``second``, the sums of `names` over the spans that cover it.

    A span covers the seconds from ``second`` until before ``until``, at most `SLICE_SECONDS`. The result has every
    second at which a span starts, and may have others.
    """
    slice_of = lambda second: F.floor(second / SLICE_SECONDS)
    change = lambda second, at, sign: F.struct(second.alias("second"), at.alias("slice"), F.lit(sign).alias("sign"))
    begin, end = F.col("second"), F.col("until")
    own, last = slice_of(begin), slice_of(end)
    changes = F.when(own == last, F.array(change(begin, own, 1), change(end, own, -1))).otherwise(
        F.array(change(begin, own, 1), change(last * SLICE_SECONDS, last, 1), change(end, last, -1)))
    steps = (spans.select(*keys, *names, F.explode(changes).alias("at")).groupBy(*keys, "at.slice", "at.second")
             .agg(*[F.sum(F.col(n) * F.col("at.sign")).alias(n) for n in names]))
    so_far = Window.partitionBy(*keys, "slice").orderBy("second").rowsBetween(Window.unboundedPreceding, 0)
    return steps.select(*keys, "second", *[F.sum(n).over(so_far).alias(n) for n in names])


def with_recent_flows(flows: DataFrame, window: int = RECENT_SECONDS) -> DataFrame:
    """Every flow with what its hosts did in the same file in the `window` seconds up to its own time, that included.

    Adds ``src_flows``, ``src_hosts`` and ``src_ports`` (flows of its source, and their distinct targets and target ports),
    ``pair_flows`` (those to the same target and port), ``dst_flows`` (flows to its target from any source) and ``pair_gap``
    (seconds since the last earlier time of the same source, target and port, however long ago). Flows without a readable
    time have nulls there and count nowhere; so does a count whose own address or port is null. `window` must be less than an hour.
    """
    if not 0 <= window < SLICE_SECONDS - 1:
        raise ValueError(f"the window must have 0 to {SLICE_SECONDS - 2} seconds, not {window}")
    timed = flows.withColumn("second", seconds_of(F.col("timestamp")))
    source, target, pair = [FILE_COLUMN, "src_ip"], [FILE_COLUMN, "dst_ip"], [FILE_COLUMN, "src_ip", "dst_ip", "dst_port"]
    cells = timed.where("second IS NOT NULL").groupBy(*pair, "second").agg(F.count("*").alias("n"))
    passed = F.col("second") + window + 1

    def flows_of(keys: Sequence[str], name: str) -> DataFrame:
        return cells.groupBy(*keys, "second").agg(F.sum("n").alias(name)).withColumn("until", passed)

    def distinct_of(item: str, name: str) -> DataFrame:
        following = F.lead("second").over(Window.partitionBy(*source, item).orderBy("second"))
        seen = cells.where(F.col(item).isNotNull()).select(*source, item, "second").distinct()
        return seen.select(*source, "second", F.least(following, passed).alias("until"), F.lit(1).cast("long").alias(name))

    names = ["src_flows", "src_hosts", "src_ports"]
    spans = flows_of(source, names[0])
    for part in (distinct_of("dst_ip", names[1]), distinct_of("dst_port", names[2])):
        spans = spans.unionByName(part, allowMissingColumns=True)
    of_source = covering(spans.fillna(0, names), source, names)
    of_target = covering(flows_of(target, "dst_flows"), target, ["dst_flows"])
    gap = F.col("second") - F.lag("second").over(Window.partitionBy(*pair).orderBy("second"))
    of_pair = covering(flows_of(pair, "pair_flows"), pair, ["pair_flows"]).join(
        cells.select(*pair, "second", gap.alias("pair_gap")), [*pair, "second"])
    for keys, counts in ((source, of_source), (pair, of_pair), (target, of_target)):
        timed = timed.join(counts, [*keys, "second"], "left")
    return timed.select(*flows.columns, *names, "pair_flows", "dst_flows", "pair_gap")
