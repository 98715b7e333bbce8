"""Running totals along a sort order, for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlab.session import stored


def running_totals(rows: DataFrame, keys: Sequence[str], order: str, values: Sequence[str]) -> DataFrame:
    """Adds, for each of ``values``, ``<value>_before`` (its sum over the group's rows with a smaller ``order``)
    and ``<value>_total`` (its sum over the whole group).

    ``order`` must not repeat within a group. A plain window would sort each group in one task. Here rows are
    dealt into slices by ranges of (keys, order), each slice is summed by itself, and the totals of the slices
    (one row per task and group) say where each one starts. The dealt rows are stored, because a range
    partitioning may fall differently when it is computed again.
    """
    dealt = stored(rows.repartitionByRange(*keys, order).withColumn("slice", F.spark_partition_id()), "slices")
    group, within = Window.partitionBy(*keys), Window.partitionBy(*keys, "slice")
    sums = dealt.groupBy(*keys, "slice").agg(*[F.sum(v).alias(v) for v in values])
    starts = sums.select(*[F.col(k).alias(f"of_{k}") for k in (*keys, "slice")],
                         *[(F.sum(v).over(group.orderBy("slice")) - F.col(v)).alias(f"{v}_start") for v in values],
                         *[F.sum(v).over(group).alias(f"{v}_total") for v in values])
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in (*keys, "slice")])
    before = [(F.col(f"{v}_start") + F.sum(v).over(within.orderBy(order)) - F.col(v)).alias(f"{v}_before") for v in values]
    return dealt.join(starts, same).select(*rows.columns, *before, *[f"{v}_total" for v in values])
