"""Quality metrics under resampling: what they would be, had other captures been recorded."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlab.operators import metrics as M
from flowlab.session import stored

#: At 10,000 resamples, the share below a 2.5% point is off by less than 0.8 points in all but one of a million cases.
RESAMPLES = 10_000
#: Captures that one task draws from.
CHUNK = 1_000
METRICS = ["accuracy", "macro_f1", "min_recall"]


def resampled_confusions(cells: DataFrame, by: Sequence[str], resamples: int = RESAMPLES) -> DataFrame:
    """Confusion counts ``n`` per `by`, ``resample``, truth and pred, in parts that are still to be added up.

    `cells` has `by`, ``capture_id, truth, pred, n``. Each resample draws as many captures as the group has, with
    replacement. A group's captures are dealt into chunks of about `CHUNK`. How many draws fall on each chunk is drawn first,
    from a seed that all tasks of the group share, so any number of captures can be drawn from in parallel. Seeds depend
    on names only, so a rerun draws the same.
    """
    largest = cells.groupBy(*by).agg(F.count_distinct("capture_id").alias("n")).agg(F.max("n")).first()[0] or 1
    chunks = math.ceil(largest / CHUNK)
    captures = (cells.groupBy(*by, "capture_id").agg(F.collect_list(F.struct("truth", "pred", "n")).alias("cells"))  # a few pairs of classes
                .withColumn("chunk", F.pmod(F.crc32(F.col("capture_id").cast("binary")), F.lit(chunks)).cast("int")))
    sizes = captures.groupBy(*by, "chunk").agg(F.collect_list(F.struct("capture_id", "cells")).alias("captures"))
    size = F.struct("chunk", F.size("captures").alias("captures"))
    sizes = sizes.withColumn("sizes", F.array_sort(F.collect_list(size).over(Window.partitionBy(*by))))
    sizes = sizes.withColumn("group", F.to_json(F.struct(*by)))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in cells.select(*by, "truth", "pred").schema)

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                yield from _drawn(row, list(by), resamples)

    dealt = sizes.repartition(sizes.sparkSession.sparkContext.defaultParallelism, *by, "chunk")
    return dealt.mapInPandas(draw, f"{schema}, resample int, n long")


def _drawn(row: tuple, by: list[str], resamples: int) -> Iterator[pd.DataFrame]:
    """The counts that one chunk adds to every resample of its group, one table per pair of classes."""
    seed = zlib.crc32(row.group.encode())
    sizes = np.array([s["captures"] for s in row.sizes])
    place = [s["chunk"] for s in row.sizes].index(row.chunk)
    shares = np.random.default_rng(seed).multinomial(sizes.sum(), sizes / sizes.sum(), size=resamples)[:, place]
    captures = sorted(row.captures, key=lambda c: c["capture_id"])
    times = np.random.default_rng([seed, row.chunk + 1]).multinomial(shares, np.full(len(captures), 1 / len(captures)))
    counts: dict[tuple, np.ndarray] = {}
    for i, capture in enumerate(captures):
        for cell in capture["cells"]:
            pair = cell["truth"], cell["pred"]
            counts[pair] = counts.get(pair, 0) + times[:, i] * cell["n"]
    for (truth, pred), n in counts.items():
        drawn = np.flatnonzero(n)
        yield pd.DataFrame({**{k: [getattr(row, k)] * len(drawn) for k in by}, "truth": truth, "pred": pred, "resample": drawn, "n": n[drawn]})


def _by_metric(stats: DataFrame, by: Sequence[str]) -> DataFrame:
    values = F.array(*[F.struct(F.lit(m).alias("metric"), F.round(m, 12).alias("value")) for m in METRICS])
    return M.summarize(stats, by).select(*by, F.explode(values).alias("m")).select(*by, "m.*")


def metric_ranges(cells: DataFrame, by: Sequence[str], resamples: int = RESAMPLES) -> DataFrame:
    """Per `by` and metric: its ``value``, and ``low`` and ``high``, between which 95% of the resamples lie."""
    by = list(by)
    cells = stored(cells, "capture-confusion")
    drawn = stored(resampled_confusions(cells, by, resamples), "resamples")
    spread = _by_metric(M.class_stats(drawn, [*by, "resample"]), [*by, "resample"]).groupBy(*by, "metric").agg(
        F.expr("percentile_disc(0.025) WITHIN GROUP (ORDER BY value)").alias("low"),
        F.expr("percentile_disc(0.975) WITHIN GROUP (ORDER BY value)").alias("high"))
    captures = cells.groupBy(*by).agg(F.count_distinct("capture_id").alias("captures"))
    values = _by_metric(M.class_stats(cells, by), by)
    return (M.join_on_keys(M.join_on_keys(values, spread, [*by, "metric"], "inner"), captures, by, "inner")
            .select(*by, "metric", "captures", "value", "low", "high"))
