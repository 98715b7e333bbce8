"""Mix document sources to target weights by hash thresholds, with DataFrame operations only."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlab.session import stored

#: Each histogram splits a range of hash values into this many buckets (a power of two), this many times over.
BUCKET_BITS, LEVELS = 10, 3


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, repeats: int = 2) -> DataFrame:
    """Decide how often a mix takes each document, so that the sources' word counts come near target weights.

    `docs` needs ``doc_id, text, source``. Sources in code-point order, null last, weigh `weights`, starting
    over when these run out. Together they get `share` times the words of all documents. No source gets more
    than `repeats` times its own words; what it leaves is shared among the others by weight.

    Returns one row per row of `docs`: ``doc_id, size`` (words), ``source_size, target`` (words of its source,
    and those the source should give), ``copies`` (how often the mix takes the document) and ``taken``
    (``size * copies``). Other columns of `docs` are ignored.

    All documents of a source are taken equally often, or once more if their hash is below the source's
    threshold. The threshold comes from a histogram of words by source and hash bucket: whole buckets are
    taken while they fit, and the bucket where the budget ends is split again, `LEVELS` times in all. Nothing
    is sorted, and the same rows always give the same mix. A source ends up beside its target by about half
    the words of one smallest bucket, which is mostly a single document.

    Null and empty texts have no words. Rows that share a doc_id are taken or left together. Without rows the
    result is empty.
    """
    sizes = _sizes(docs)
    return (sizes.join(_plan(sizes, weights, share, repeats), _same_source())
            .select("doc_id", "size", "source_size", "target", _copies().alias("copies"))
            .withColumn("taken", F.col("size") * F.col("copies")))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, repeats: int = 2) -> DataFrame:
    """The mix that `mix_sources` decides on: each row of `docs`, with all its columns, as often as the mix takes it."""
    plan = _plan(_sizes(docs), weights, share, repeats)
    rows = docs.select(F.struct("*").alias("doc"), "source", _place().alias("place")).join(plan, _same_source())
    return rows.select("doc", F.explode(F.array_repeat(F.lit(0), _copies().cast("int")))).select("doc.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a mix of all documents takes each, and how many words that gives."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))


def _place() -> Column:
    return F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - BUCKET_BITS * LEVELS)


def _copies() -> Column:
    return F.col("whole") + F.when(F.col("place") < F.col("bound"), 1).otherwise(0)


def _same_source() -> Column:
    return F.col("source").eqNullSafe(F.col("of"))


def _sizes(docs: DataFrame) -> DataFrame:
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    return stored(docs.select("doc_id", "source", words.cast("long").alias("size"), _place().alias("place")), "sizes")


def _plan(sizes: DataFrame, weights: tuple[int, ...], share: float, repeats: int) -> DataFrame:
    """One row per source (column ``of``): its words, its target, and which documents it gives how often."""
    sources = stored(_targets(sizes, weights, share, repeats), "sources")
    bounds = sources.select(F.col("source").alias("of"), F.lit(0).cast("long").alias("bound"),
                            (F.col("target") - F.col("whole") * F.col("source_size")).alias("budget"))
    for level in range(1, LEVELS + 1):
        bounds = stored(_narrowed(sizes, bounds, level), "bounds")
    # a source that gives nothing beyond whole times takes no document once more, not even one without words
    bound = F.when(F.col("target") > F.col("whole") * F.col("source_size"), F.col("bound")).otherwise(0)
    return stored(sources.join(bounds, _same_source()).drop("source", "budget").withColumn("bound", bound), "plan")


def _targets(sizes: DataFrame, weights: tuple[int, ...], share: float, repeats: int) -> DataFrame:
    """One row per source: its words, its target and how many whole times all its documents fit in it."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # the windows below hold one row per source
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weight = reduce(lambda rest, k: F.when(turn == k, float(weights[k])).otherwise(rest), range(1, len(weights)), F.lit(float(weights[0])))
    sources = sources.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(repeats))
    everything = Window.partitionBy()
    fullest_first = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    # words per unit of weight, if just the sources before this one stop at their limit; the true level is the largest
    level = ((share * F.sum("source_size").over(everything) - (F.sum("most").over(fullest_first) - F.col("most")))
             / (F.sum("weight").over(everything) - (F.sum("weight").over(fullest_first) - F.col("weight"))))
    return (sources.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least("most", F.col("weight") * F.col("level")))
            .withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
            .select("source", "source_size", "target", "whole"))


def _narrowed(sizes: DataFrame, bounds: DataFrame, level: int) -> DataFrame:
    """Move each source's bound up over the buckets of this level that fit in its budget.

    The last level also takes the bucket that does not fit if that comes nearer to the budget.
    """
    width = 1 << BUCKET_BITS * (LEVELS - level)
    inside = _same_source() & (F.col("place") >= F.col("bound"))
    inside &= F.col("place") < F.col("bound") + (width << BUCKET_BITS)
    buckets = (sizes.join(bounds, inside)
               .groupBy("source", "bound", "budget", F.floor((F.col("place") - F.col("bound")) / width).alias("bucket"))
               .agg(F.sum("size").alias("words")))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))  # at most 2 ** BUCKET_BITS rows
    room = F.col("budget") - F.col("upto") + (F.col("words") / 2 if level == LEVELS else 0)
    passed = buckets.withColumn("upto", upto).withColumn("fits", room >= 0)
    moved = passed.groupBy("source").agg(
        F.max(F.when(F.col("fits"), F.col("upto"))).alias("spent"),
        F.min(F.when(~F.col("fits"), F.col("bucket"))).alias("first_out"))
    return (bounds.join(moved, _same_source(), "left")
            .select("of", (F.col("bound") + width * F.coalesce("first_out", F.lit(1 << BUCKET_BITS))).alias("bound"),
                    (F.col("budget") - F.coalesce("spent", F.lit(0))).alias("budget")))
