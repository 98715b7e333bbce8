"""Find benchmark items inside documents: MinHash containment search, confirmed on exact shingle containment."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.llm.shingles import shingle_hashes, text_chunks, word_bounds, word_hashes
from flowlab.session import stored

#: The bit maps that preselect shingles have this many bits, whatever the number of items (4 MB each).
MAP_BITS = 1 << 25


def find_items(docs: DataFrame, items: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Find every item of which a document contains `percent` or more of the `words`-word shingles.

    `docs` needs ``doc_id`` and ``text``, `items` needs ``item_id`` and ``text``; other columns are ignored.
    Returns one row per document and item found in it: ``doc_id, item_id, n_shingles`` (of the item),
    ``n_found`` and ``containment``.

    A short item inside a long document has a tiny Jaccard similarity, so comparing one sketch of each side
    would miss it. Here only the items have MinHash sketches: the smallest hash values of their shingles.
    Items are partitioned by size, and each partition's sketch is just long enough that a document which
    contains the wanted share of an item must contain one of the sketch's values. Each document looks up all
    its shingles, so its length does not matter and no item is missed. Documents with a sketch value are then
    judged by all shingles of the item.

    Within a task, fixed-size bit maps decide which shingles can belong to an item at all. Only those leave
    the task and are joined to the items, so neither side is ever held whole.

    Texts that are null or have no words contain nothing. An item with fewer than `words` words is found where a
    document contains its whole word sequence. Repeated rows change nothing; rows that share an id count as one document,
    and rows without an id count as one more. Items with equal ids but different texts are searched apart,
    and the best match is returned.
    """
    items = items.select(F.col("item_id"), F.col("text").cast("string").alias("text")).distinct()
    items = items.select(F.struct("item_id", F.xxhash64("text").alias("version")).alias("item"), "text")
    shingles = items.mapInArrow(_item_shingles(words), f"item {items.schema['item'].dataType.simpleString()}, "
                                "length long, n_shingles long, place long, value long")
    largest = F.pow(F.lit(2), F.floor(F.log2("n_shingles")) + 1) - 1  # of the items in the same size partition
    may_miss = F.floor(largest * (100 - percent) / 100)
    shingles = stored(shingles.withColumn("in_sketch", F.col("place") <= may_miss), "item-shingles")
    lengths = [row.length for row in shingles.select("length").distinct().collect()]  # at most `words`
    sketch_map, item_map = _bit_map(shingles.where("in_sketch")), _bit_map(shingles)

    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    found = docs.mapInArrow(_probe(lengths, sketch_map, item_map), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                            "value long").distinct()
    return (found.join(shingles, "value").groupBy("doc_id", "item")
            .agg(F.first("n_shingles").alias("n_shingles"), F.count("*").alias("n_found"), F.max("in_sketch").alias("candidate"))
            .where(F.col("candidate") & (100 * F.col("n_found") >= percent * F.col("n_shingles")))
            .withColumn("containment", F.col("n_found") / F.col("n_shingles"))
            .groupBy("doc_id", "item.item_id")
            .agg(F.max(F.struct("containment", "n_shingles", "n_found")).alias("best"))
            .select("doc_id", "item_id", "best.n_shingles", "best.n_found", "best.containment"))


def without_items(docs: DataFrame, items: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents in which `find_items` finds no item, with all their columns.

    Rows without a doc_id are judged one by one, each by its own text.
    """
    own = F.when(docs["doc_id"].isNull(), F.sha2(docs["text"].cast("string"), 256))
    named = docs.select(F.struct(docs["doc_id"].alias("id"), own.alias("own")).alias("doc_id"), "text")
    found = stored(find_items(named, items, words, percent)
                   .select(F.col("doc_id.id").alias("found_id"), F.col("doc_id.own").alias("found_own")).distinct(), "leaks")
    return docs.join(found, docs["doc_id"].eqNullSafe(found["found_id"]) & own.eqNullSafe(found["found_own"]), "left_anti")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All benchmark items found in all documents."""
    return find_items(spark.read.parquet(f"{data_dir}/documents.parquet"),
                      spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def _bit_map(shingles: DataFrame) -> np.ndarray:
    """A bit map with the places of the given values set. Its size is fixed; Spark sets the bits."""
    at = F.pmod("value", F.lit(MAP_BITS)) + 1  # Spark counts bits from 1 and its parts of 32768 bits, too
    parts = (shingles.select(F.bitmap_bucket_number(at).alias("part"), F.bitmap_bit_position(at).alias("bit"))
             .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).collect())
    bits = np.zeros((MAP_BITS // 32768, 4096), dtype=np.uint8)
    for part, packed in parts:
        bits[part - 1] = np.frombuffer(packed, dtype=np.uint8)
    return bits.reshape(-1)


def _in_map(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    at = values & (MAP_BITS - 1)
    return (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1


def _shingles(texts: pa.Array, lengths: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each chunk and shingle length: the shingle values, the row of each and that row's number of words.

    A row with fewer words has its whole word sequence as one shingle.
    """
    for first, _, data, offsets in text_chunks(texts):
        starts, ends, rows = word_bounds(data, offsets)
        hashes = word_hashes(data, starts, ends)
        for length in lengths:
            values, bounds = shingle_hashes(hashes, rows, length)
            owner = np.repeat(np.arange(len(rows) - 1), np.diff(bounds))
            yield values.view(np.int64), owner + first, np.diff(rows)[owner]


def _item_shingles(words: int) -> Callable:
    """Each item's distinct shingles, with their place in ascending order."""
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for values, owner, n_words in _shingles(batch.column("text"), [words]):
                owner, values, length = (np.unique(np.stack([owner, values, np.minimum(n_words, words)]), axis=1)
                                         if len(values) else (owner, values, n_words))
                firsts = np.searchsorted(owner, owner)
                n = np.searchsorted(owner, owner, side="right") - firsts
                yield pa.RecordBatch.from_arrays(
                    [batch.column("item").take(pa.array(owner)), pa.array(length), pa.array(n), pa.array(np.arange(len(owner)) - firsts),
                     pa.array(values)], ["item", "length", "n_shingles", "place", "value"])
    return make


def _probe(lengths: list[int], sketch_map: np.ndarray, item_map: np.ndarray) -> Callable:
    """The shingles of each document that may belong to an item, for documents that may hold a sketch value."""
    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for values, owner, _ in _shingles(batch.column("text"), lengths):
                known = _in_map(item_map, values)
                values, owner = values[known], owner[known]
                hit = np.isin(owner, owner[_in_map(sketch_map, values)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(owner[hit])), pa.array(values[hit])], ["doc_id", "value"])
    return probe
