"""Exact top-k search by inner product, with a KD-tree in every shard of the vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlab.session import stored

#: Vectors in a shard, queries in a block (both on average) and the most vectors in a leaf.
SHARD, BLOCK, LEAF = 4096, 1024, 256
#: Blocks whose best matches a task holds before it passes them on.
HELD_BLOCKS = 200


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """For each query vector, the `k` others with the largest inner product, exactly.

    Both tables need ``vec_id`` (an integer) and ``embedding`` (an array of numbers); other columns are ignored.
    Components are turned into the integers ``floor(scale * x)``, so scores are exact and the same everywhere.
    Returns ``query_id, rank`` (from 1), ``vec_id, score``: `k` rows per query, or as many as there are
    candidates. Equal scores are ranked by the smaller vec_id. A query never matches vectors with its own id.

    Vectors are dealt to shards at random. Each shard is split at the median of its widest component, and the
    halves again, down to leaves with tight bounding boxes. A block of queries visits a shard's leaves in the
    order of the best score that their boxes allow, and leaves out those that cannot reach the k-th best score
    so far. A task carries that score from shard to shard.

    Rows without an id, null vectors, and vectors with a null or non-finite component take no part. A shorter
    vector counts as if zeros followed. Rows that repeat an id and a vector count once. Scaled components and
    scores must fit in 64 bits; the job fails if one does not, rather than rank it wrongly.
    """
    shards = stored(_packed(_scaled(vectors, scale), SHARD, _shard), "vector-shards")
    blocks = stored(_packed(_scaled(queries, scale), BLOCK, _block), "query-blocks")
    pairs = shards.select(F.struct("*").alias("shard")).crossJoin(blocks.select(F.struct("*").alias("block")))
    found = pairs.mapInArrow(_searcher(k), "query_id long, vec_id long, score long")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))


def _scaled(vectors: DataFrame, scale: int) -> DataFrame:
    def whole(x: Column) -> Column:
        y = scale * x.cast("double")
        return F.when(F.abs(y) < 2.0 ** 63, F.floor(y)).otherwise(F.raise_error(F.lit("a vector's component exceeds 64 bits")).cast("long"))

    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return (vectors.where(F.col("vec_id").isNotNull() & usable)
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", whole).alias("v"))
            .distinct())


def _packed(vectors: DataFrame, size: int, pack: Callable) -> DataFrame:
    """One row per group of about `size` vectors."""
    groups = vectors.count() // size + 1
    return (vectors.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(groups)).alias("part"))
            .applyInArrow(pack, "part long, width int, bytes int, ids binary, v binary, leaves binary, low binary, high binary"))


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids, column = table.column("vec_id").to_numpy(), table.column("v").combine_chunks()
    lengths = np.asarray(column.value_lengths())
    out = np.zeros((len(ids), int(lengths.max())), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = column.flatten().to_numpy()
    return ids, out


def _largest(v: np.ndarray) -> int:
    return max(int(v.max(initial=0)), -int(v.min(initial=0)))


def _row(ids: np.ndarray, v: np.ndarray, leaves: list[int], low: list, high: list) -> pa.Table:
    size = 4 if _largest(v) < 1 << 31 else 8
    data = [np.asarray(x, kind).tobytes() for x, kind in
            ((ids, np.int64), (v, f"i{size}"), (leaves, np.int32), (low, f"i{size}"), (high, f"i{size}"))]
    return pa.table({"part": pa.array([int(ids.min())]), "width": pa.array([v.shape[1]], pa.int32()),
                     "bytes": pa.array([size], pa.int32())}
                    | {name: pa.array([x], pa.binary()) for name, x in zip(("ids", "v", "leaves", "low", "high"), data)})


def _block(table: pa.Table) -> pa.Table:
    ids, v = _matrix(table)
    return _row(ids, v, [], [], [])


def _shard(table: pa.Table) -> pa.Table:
    """A shard's vectors in the order of its tree's leaves, with each leaf's end and bounding box."""
    ids, v = _matrix(table)
    leaves, left = [], [np.arange(len(ids))]
    while left:
        rows = left.pop()
        if len(rows) <= LEAF or not v.shape[1]:
            leaves.append(rows)
            continue
        widest = int(np.argmax(v[rows].max(0) - v[rows].min(0)))
        rows = rows[np.argsort(v[rows, widest], kind="stable")]
        left += [rows[:len(rows) // 2], rows[len(rows) // 2:]]
    order = np.concatenate(leaves)
    return _row(ids[order], v[order], np.cumsum([len(r) for r in leaves]).tolist(),
                [v[r].min(0) for r in leaves], [v[r].max(0) for r in leaves])


class _Best:
    """The best matches so far of a block of queries."""

    def __init__(self, ids: np.ndarray, v: np.ndarray, k: int):
        self.ids, self.v, self.k = ids, v, k
        self.limit = np.full(len(ids), np.iinfo(np.int64).min)  # the k-th best score
        self.found = np.empty((3, 0), np.int64)  # query's row, score, vec_id

    def visit(self, ids: np.ndarray, v: np.ndarray, ends: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        width = min(v.shape[1], self.v.shape[1])
        # floats are fast and exact up to 2 ** 53; larger sums need integers, and beyond 64 bits those of Python
        most = _largest(self.v) * _largest(v) * width
        kind = np.float64 if most < 1 << 53 else np.int64 if most < 1 << 63 else object
        q, v, low, high = (x[:, :width].astype(kind) for x in (self.v, v, low, high))
        reach = np.maximum(q, 0) @ high.T + np.minimum(q, 0) @ low.T
        reach = np.maximum(reach, np.iinfo(np.int64).min)
        order = np.argsort(-reach, axis=1)
        for turn in range(len(ends)):  # each query's next best leaf
            leaf = order[:, turn]
            open_ = reach[np.arange(len(q)), leaf] >= self.limit
            if not open_.any():
                return
            for at in np.unique(leaf[open_]):
                rows = np.flatnonzero(open_ & (leaf == at))
                span = slice(ends[at - 1] if at else 0, ends[at])
                scores = q[rows] @ v[span].T
                self._take(rows, scores.astype(np.int64) if kind is object else scores, ids[span])  # fails beyond 64 bits

    def _take(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        query, column = np.nonzero((scores >= self.limit[rows, None]) & (self.ids[rows, None] != ids))
        new = np.stack([rows[query], scores[query, column].astype(np.int64), ids[column]])
        found = np.concatenate([self.found, new], axis=1)
        found = found[:, np.lexsort((found[2], -found[1], found[0]))]
        place = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
        self.found = found[:, place < self.k]
        last = found[:, place == self.k - 1]
        self.limit[last[0]] = last[1]

    def batch(self) -> pa.RecordBatch:
        rows, scores, ids = self.found
        return pa.RecordBatch.from_arrays([pa.array(self.ids[rows]), pa.array(ids), pa.array(scores)],
                                          ["query_id", "vec_id", "score"])


def _searcher(k: int) -> Callable:
    def read(row: dict, width: int, *of: str) -> list[np.ndarray]:
        return [np.frombuffer(row[name], f"i{row['bytes']}").reshape(-1, width) for name in of]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, _Best] = {}
        for batch in batches:
            for i in range(len(batch)):
                shard, block = (column[i].as_py() for column in batch.columns)
                if not shard["width"] or not block["width"]:
                    continue
                if block["part"] not in held:
                    if len(held) >= HELD_BLOCKS:
                        yield held.pop(next(iter(held))).batch()
                    held[block["part"]] = _Best(np.frombuffer(block["ids"], np.int64), *read(block, block["width"], "v"), k)
                v, low, high = read(shard, shard["width"], "v", "low", "high")
                held[block["part"]].visit(np.frombuffer(shard["ids"], np.int64), v,
                                          np.frombuffer(shard["leaves"], np.int32), low, high)
        for best in held.values():
            yield best.batch()
    return search
