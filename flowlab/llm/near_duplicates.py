"""Near-duplicate documents by bottom-k sketches of word shingles, confirmed on the full shingle sets."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.llm.components import connected_components
from flowlab.llm.shingles import shingle_hashes, text_chunks, word_bounds, word_hashes
from flowlab.session import stored

RETAINED = 32
LEAST_ESTIMATE = 50


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of `words`-word shingles have a Jaccard similarity of `percent` or more.

    `docs` needs ``doc_id`` (an integer) and ``text``; other columns are ignored. Returns one row per row of
    `docs`: ``doc_id``, ``n_shingles`` (size of the shingle set), ``component_id`` (the smallest doc_id that
    can be reached over links) and ``kept`` (whether this is the document that its group keeps).

    How it works:

    1. Documents with equal shingle sets form a class, and only one document of a class goes on.
    2. Each set is hashed once, and its `RETAINED` smallest values are its sketch. Sketches that are similar
       enough have `LEAST_ESTIMATE` percent of their values in common, so they also meet in one of their rarest
       values. Only those have lists of the documents that retain them.
    3. Each list first pairs its members with the one whose retained values are the most widespread, which for a
       family of edited copies is the version closest to all. This joins most of a family with one pair per member.
       Pairs are filtered by size and by the similarity estimated from the sketch of their union, then confirmed
       on the full sets.
    4. Where a list still has members in different groups, these get lists for the rarest values of their full
       sets. Members are again compared with the most widespread one, which joins most of them, and then every two
       members of a list that are still in different groups are compared, so no link is left out.

    Texts that are null or have no words have an empty set and are linked with nothing. A text of fewer than
    `words` words is one shingle. Rows that share a doc_id count as one document. Rows without a doc_id are
    returned with a null component_id and are kept.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signatures = stored(docs.mapInArrow(_signer(words, RETAINED), "doc_id long, n_shingles long, set_key binary, "
                                        "retained array<long>"), "signatures")
    first = F.min(F.struct("doc_id", "n_shingles", "retained")).alias("first")
    classes = stored(signatures.where("n_shingles > 0 and doc_id is not null").groupBy("set_key").agg(first)
                     .select("set_key", F.col("first.doc_id").alias("id"), F.col("first.n_shingles").alias("n"),
                             "first.retained"), "classes")
    lists = stored(_value_lists(classes.select("id", "n", F.col("retained").alias("values")), LEAST_ESTIMATE), "lists")
    near = _similar(_hub_pairs(lists, percent), classes)
    links = _confirmed(near, _full_sets(docs, near.select(F.explode(F.array("a", "b")).alias("doc_id")), words), percent)
    names = connected_components(links, "a", "b")

    sets = _full_sets(docs, _mixed_lists(lists, names).select(F.col("id").alias("doc_id")), words)
    lists = _value_lists(sets.select("id", "n", F.col("shingles").alias("values")), percent)
    for pairs in (_hub_pairs, _pairs_apart):
        lists = _mixed_lists(lists, names)
        links = links.unionByName(_confirmed(stored(pairs(lists, percent), "pairs"), sets, percent))
        names = connected_components(links, "a", "b")

    groups = (classes.join(names, "id", "left")
              .select("set_key", F.coalesce("component", "id").alias("component_id")))
    return (signatures.select("doc_id", "n_shingles", "set_key").join(groups, "set_key", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents that their groups keep, with all their columns."""
    copies = near_duplicates(docs, words, percent).where("not kept").select(F.col("doc_id").alias("copy_id"))
    copies = stored(copies.distinct(), "copies")
    return docs.join(copies, docs["doc_id"] == copies["copy_id"], "left_anti")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on four-word shingles."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), words=4)


def _value_lists(documents: DataFrame, common: int) -> DataFrame:
    """The documents that hold a value, for each document's rarest values.

    Two documents that have `common` percent of either's values in common share at least one of these.
    """
    values = documents.select("id", "n", F.size("values").alias("k"), F.explode("values").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("holders")).where("holders > 1")
    held = (values.join(shared, "value").groupBy("id", "n", "k")
            .agg((F.sum(F.log("holders")) / F.first("k")).alias("spread"),
                 F.sort_array(F.collect_list(F.struct("holders", "value"))).alias("held")))
    # with c values in common, one of them is outside the c - 1 most frequent values of each
    rarest = F.size("held") + 1 - F.ceil(common * F.col("k") / 100).cast("int")
    return (held.where(rarest > 0)
            .select("id", "n", "spread", F.size("held").alias("size"), F.posexplode(F.slice("held", 1, rarest)).alias("place", "of"))
            .select("id", "n", "spread", "of.value", (F.col("size") - F.col("place")).alias("left"), F.col("id").alias("component")))


def _similar_size(n: Column, m: Column, percent: int) -> Column:
    return 100 * F.least(n, m) >= percent * F.greatest(n, m)


def _hub_pairs(lists: DataFrame, percent: int) -> DataFrame:
    """Pairs (a < b) of each list's most widespread member with those of other components."""
    hubs = lists.groupBy("value").agg(F.max(F.struct("spread", "id", "n", "component")).alias("hub"))
    return (lists.join(hubs, "value")
            .where((F.col("component") != F.col("hub.component")) & _similar_size(F.col("n"), F.col("hub.n"), percent))
            .select(F.least("id", "hub.id").alias("a"), F.greatest("id", "hub.id").alias("b")).distinct())


def _mixed_lists(lists: DataFrame, named: DataFrame) -> DataFrame:
    """The lists with members in different components."""
    lists = (lists.drop("component").join(named, "id", "left")
             .withColumn("component", F.coalesce("component", "id")))
    lists = stored(lists, "named-lists")
    mixed = (lists.groupBy("value").agg(F.min("component").alias("least"), F.max("component").alias("most"))
             .where("least < most").select("value"))
    return stored(lists.join(mixed, "value"), "mixed-lists")


def _pairs_apart(lists: DataFrame, percent: int) -> DataFrame:
    """All pairs (a < b) of a list's members that are in different components and can be similar.

    A pair's rarest common value has all others after it, so enough values must be left from there on in both sets.
    """
    a, b = lists.alias("a"), lists.alias("b")
    enough = (100 + percent) * F.least("a.left", "b.left") >= percent * (F.col("a.n") + F.col("b.n"))
    pairs = a.join(b, (F.col("a.value") == F.col("b.value")) & (F.col("a.id") < F.col("b.id"))
                   & (F.col("a.component") != F.col("b.component")) & enough)
    return pairs.select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()


def _similar(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs that look similar by their sketches."""
    of = lambda end: sketches.select(F.col("id").alias(end), F.col("retained").alias(f"of_{end}"))
    pairs = pairs.join(of("a"), "a").join(of("b"), "b")
    union = F.slice(F.array_sort(F.array_union("of_a", "of_b")), 1, RETAINED)
    both = F.size(F.array_intersect(F.array_intersect("of_a", "of_b"), "of_union"))
    return stored(pairs.withColumn("of_union", union).where(100 * both >= LEAST_ESTIMATE * F.size("of_union"))
                  .select("a", "b"), "near")


def _full_sets(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    return stored(docs.join(stored(ids.distinct(), "close"), "doc_id", "left_semi")
                  .mapInArrow(_setter(words), "id long, n long, shingles array<long>"), "sets")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    of = lambda end: sets.select(F.col("id").alias(end), F.col("n").alias(f"n_{end}"), F.col("shingles").alias(f"of_{end}"))
    pairs = pairs.join(of("a"), "a").join(of("b"), "b")
    both = F.size(F.array_intersect("of_a", "of_b"))
    return stored(pairs.select("a", "b", "n_a", "n_b", both.alias("both"))
                  .where(100 * F.col("both") >= percent * (F.col("n_a") + F.col("n_b") - F.col("both")))
                  .select("a", "b"), "links")


def _shingle_sets(batch: pa.RecordBatch, words: int) -> Iterator[np.ndarray]:
    """Each row's distinct shingle fingerprints, in ascending order as signed integers."""
    for first, end, data, offsets in text_chunks(batch.column("text")):
        starts, ends, rows = word_bounds(data, offsets)
        values, bounds = shingle_hashes(word_hashes(data, starts, ends), rows, words)
        values = values.view(np.int64)
        for i in range(end - first):
            yield np.unique(values[bounds[i]:bounds[i + 1]])


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*arrays, np.empty(0, np.int64)])))


def _signer(words: int, retained: int) -> Callable:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, sketches = [], [], []
            for values in _shingle_sets(batch, words):
                sizes.append(len(values))
                keys.append(hashlib.blake2b(values, digest_size=16).digest())
                sketches.append(values[:retained].copy())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), _lists(sketches)],
                ["doc_id", "n_shingles", "set_key", "retained"])
    return sign


def _setter(words: int) -> Callable:
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, held, total = 0, [], 0
            for values in _shingle_sets(batch, words):
                held.append(values)
                total += len(values)
                if total > 1_000_000:
                    yield _set_batch(batch, at, held)
                    at, held, total = at + len(held), [], 0
            yield _set_batch(batch, at, held)
    return make


def _set_batch(batch: pa.RecordBatch, at: int, held: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id").slice(at, len(held)), pa.array([len(v) for v in held], pa.int64()), _lists(held)],
        ["id", "n", "shingles"])
