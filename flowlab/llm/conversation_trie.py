"""What conversations have in common at their start: a prefix trie, encoded as balanced parentheses in sorted shards."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlab.llm.shingles import mix, powers
from flowlab.session import stored

#: A shard is closed once it holds so many turns and sequences; a task handles several shards.
SHARD_TURNS, SHARD_SEQUENCES, SHARDS_PER_TASK = 200_000, 16, 8
NONE = (1 << 63) - 1
_BASE = 0x9FB21C651E98DF25
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

#: What a sequence of turns says about each of its nodes. Sums leave out what deeper nodes of the same sequence say.
SEQUENCE = ("keys array<long>, chars array<long>, n array<long>, least array<long>, ends array<long>, children array<long>, "
            "leaves array<long>, saved array<long>")
SUMS = ("n", "children", "leaves", "saved")
NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
        "ends_as long, node_key long, parent_key long")


@dataclass(frozen=True)
class Trie:
    """``nodes``: ``conv_id`` (the smallest conversation that starts this way), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves``, ``saved_tokens`` and ``ends_as``, the smallest conversation that ends here, if any does.

    ``members``: ``conv_id`` and ``ends_as``, the smallest conversation with the same turns.
    """

    nodes: DataFrame
    members: DataFrame


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """Build the trie of all conversations: a node for each distinct sequence of first turns, from the empty one on.

    `turns` needs ``conv_id`` (an integer), ``turn, role, text``; other columns are ignored. A conversation's turns are
    ordered by ``turn``, null first, and of equal ones by role and then in an order that their texts fix. Turns are equal
    if role and text are; null counts as empty. Repeated rows are turns of their own, and rows without a conv_id belong to
    no conversation. `conversations` may name conversations (``conv_id``) without turns; these end at the root. Without
    any conversation there are no nodes. A node's own saving is the length of its last text for every conversation but
    the first; ``saved_tokens`` and ``n_leaves`` add up a node's whole subtree.

    How it works: equal conversations are counted together, and their sequences are sorted and dealt into shards. A shard
    is a sequence of parentheses, one pair per node. The minima of its excess over blocks of doubling size find where each
    pair closes, which delimits the subtree; leaf pairs, conversations and savings are then differences of running sums.
    Only the first and the last sequence of a shard, its spines, can have nodes in common with other shards. They are
    sorted and merged in the same way, until one shard is left. Memory is bounded by the size of a shard, or by
    `SHARD_SEQUENCES` conversations if these are longer.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", role, F.xxhash64(role, text).alias("key"), F.length(text).cast("long").alias("chars"))
    sequences = (turns.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id"))
                 .agg(F.sort_array(F.collect_list(turn)).alias("turns")))
    if conversations is not None:
        sequences = (conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
                     .join(sequences, "conv_id", "full"))
    turns_of = F.coalesce("turns", F.array().cast(sequences.schema["turns"].dataType))
    sequences = stored(sequences.select("conv_id", turns_of["key"].alias("keys"), turns_of["chars"].alias("chars")), "sequences")
    distinct = stored(sequences.groupBy("keys").agg(F.min("conv_id").alias("id"), F.count("*").alias("n"),
                                                    F.first("chars").alias("chars")), "distinct-sequences")
    members = sequences.join(distinct.select("keys", F.col("id").alias("ends_as")), "keys").select("conv_id", "ends_as")
    return Trie(_nodes(distinct), members)


def _nodes(distinct: DataFrame) -> DataFrame:
    at_end = lambda value, before: F.concat(F.array_repeat(F.lit(before).cast("long"), F.size("keys")), F.array(value))
    nothing = at_end(F.lit(0).cast("long"), 0)
    root = F.array(F.lit(0).cast("long"))
    left = distinct.select(F.concat(root, "keys").alias("keys"), F.concat(root, "chars").alias("chars"), at_end(F.col("n"), 0).alias("n"),
                           F.array_repeat("id", F.size("keys") + 1).alias("least"), at_end(F.col("id"), NONE).alias("ends"),
                           *[nothing.alias(name) for name in SUMS[1:]])
    levels: list[DataFrame] = []
    while True:
        n, total = left.agg(F.count("*"), F.coalesce(F.sum(F.size("keys")), F.lit(0))).first()
        last = total <= SHARD_TURNS or n <= SHARD_SEQUENCES
        tasks = math.ceil(min(total / SHARD_TURNS, n / SHARD_SEQUENCES) / SHARDS_PER_TASK)
        dealt = left.coalesce(1) if last else left.repartitionByRange(tasks, "keys")
        found = stored(dealt.sortWithinPartitions("keys").mapInArrow(_shards(last), f"{NODE}, spine struct<{_fields(SEQUENCE)}>"), "trie")
        levels.append(found.where("spine is null").drop("spine"))
        if last:
            break
        left = found.where("spine is not null").select("spine.*")
    nodes = reduce(DataFrame.unionByName, levels)
    merged = reduce(DataFrame.unionByName, levels[1:], levels[-1].limit(0))
    above = merged.select((F.col("depth") + 1).alias("depth"), F.col("node_key").alias("parent_key"), F.col("conv_id").alias("above"))
    on_spine = nodes.where("parent_key is not null").join(above, ["depth", "parent_key"]).withColumn("parent_conv_id", F.col("above"))
    return (nodes.where("parent_key is null").unionByName(on_spine.drop("above")).drop("node_key", "parent_key"))


def _fields(schema: str) -> str:
    return ", ".join(field.replace(" ", ": ", 1) for field in schema.split(", "))


def _shards(last: bool) -> Callable:
    """Cut a task's sorted sequences into shards and build each one; the `last` shard has no neighbours to share nodes with."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        n = turns = 0
        for batch in batches:
            begin = 0
            for at, size in enumerate(pa.compute.list_value_length(batch.column("keys")).to_pylist(), 1):
                n, turns = n + 1, turns + size
                if not last and n >= SHARD_SEQUENCES and turns >= SHARD_TURNS:
                    yield from _shard([*held, batch.slice(begin, at - begin)], last)
                    held, begin, n, turns = [], at, 0, 0
            held.append(batch.slice(begin))
        if n:
            yield from _shard(held, last)
    return build


class Minima:
    """Minima of an array over blocks of 1, 2, 4, ... values from every place on."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 << (len(self.levels) - 1) <= len(values):
            below, half = self.levels[-1], 1 << (len(self.levels) - 1)
            self.levels.append(np.minimum(below[:-half], below[half:]))

    def first_below(self, start: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """The first place from `start` on with a value below `limit`."""
        at = start.copy()
        for k in reversed(range(len(self.levels))):
            level = self.levels[k]
            skip = (at < len(level)) & (level[np.minimum(at, len(level) - 1)] >= limit)
            at[skip] += 1 << k
        return at

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The smallest value of each non-empty range."""
        out = np.empty(len(start), np.int64)
        power = np.frexp((end - start).astype(np.float64))[1] - 1
        for k, level in enumerate(self.levels):
            own = power == k
            out[own] = np.minimum(level[start[own]], level[end[own] - (1 << k)])
        return out


def _shard(held: list[pa.RecordBatch], last: bool) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(held).combine_chunks()
    size = pa.compute.list_value_length(table["keys"]).to_numpy().astype(np.int64)
    flat = {name: pa.compute.list_flatten(table[name]).to_numpy() for name in table.column_names}
    keys, start = flat["keys"], np.cumsum(size) - size
    depth = np.arange(len(keys)) - np.repeat(start, size)

    # a sequence adds nodes from the first turn on that it does not share with the one before it
    both = np.minimum(size[1:], size[:-1])
    begin = np.cumsum(both) - both
    inner = np.arange(both.sum()) - np.repeat(begin, both)
    unequal = np.flatnonzero(keys[np.repeat(start[1:], both) + inner] != keys[np.repeat(start[:-1], both) + inner])
    unequal = np.append(unequal, NONE)
    shared = np.concatenate([[0], np.minimum(unequal[np.searchsorted(unequal, begin)] - begin, both)])
    new = depth >= np.repeat(shared, size)
    turn = np.flatnonzero(new)  # of each node
    by_depth = np.argsort(depth, kind="stable")
    node = np.empty(len(keys), np.int64)  # of each turn: the newest one of its depth
    above = depth[by_depth] * len(keys)
    node[by_depth] = np.maximum.accumulate(np.where(new, np.cumsum(new) - 1, 0)[by_depth] + above) - above
    parent = node[turn[1:] - 1]

    closing, opening = np.append(np.concatenate([[0], size[:-1]]) - shared, size[-1:]), np.append(size - shared, 0)
    closing[0] = 0
    opens = np.repeat(np.tile([False, True], len(closing)), np.stack([closing, opening], axis=1).ravel())
    excess = np.cumsum(np.where(opens, 1, -1)).astype(np.int32)
    at = np.flatnonzero(opens)
    first = np.arange(len(at))
    end = first + (Minima(excess).first_below(at, excess[at]) - at + 1) // 2  # of each subtree, in the order of the nodes

    def within(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[end] - sums[first]

    told = {name: np.zeros(len(at), np.int64) for name in SUMS}
    for name in SUMS:
        np.add.at(told[name], node, flat[name])
    least, ends = np.full(len(at), NONE), np.full(len(at), NONE)
    np.minimum.at(least, node, flat["least"])
    np.minimum.at(ends, node, flat["ends"])
    least = Minima(least).between(first, end)

    spines = [] if last else [node[:size[0]], node[start[-1]:]][:len(size)]
    on_spine = np.zeros(len(at), bool)
    for spine in spines:
        on_spine[spine] = True
    n = within(told["n"])
    is_leaf = ~on_spine & (end - first == 1) & (told["children"] == 0)
    chars = flat["chars"][turn]
    totals = {"n": n, "leaves": within(told["leaves"] + is_leaf), "saved": within(told["saved"] + np.where(on_spine, 0, (n - 1) * chars))}
    children = told["children"] + np.bincount(parent[~on_spine[1:]], minlength=len(at))

    prefix = _prefix_keys(keys, start, size)[turn]
    done = np.flatnonzero(~on_spine)
    if len(done):
        of = np.concatenate([[0], parent])[done]
        known, top = ~on_spine[of], done == 0
        if last:
            children = told["children"] + np.bincount(parent, minlength=len(at))
        columns = [least[done], depth[turn][done], pa.array(least[of], mask=~known | top), n[done], children[done],
                   totals["leaves"][done], totals["saved"][done], pa.array(ends[done], mask=ends[done] == NONE), prefix[done],
                   pa.array(prefix[of], mask=known)]
        yield _batch(columns, pa.nulls(len(done), _spine_type()))
    if spines:
        lower = np.flatnonzero(on_spine[1:]) + 1
        for values in totals.values():  # leave to the nodes further down what they say themselves
            np.subtract.at(values, parent[lower - 1], values[lower].copy())
        rows, told_already = [], np.zeros(len(at), bool)
        for spine in spines:
            row = {"keys": keys[turn[spine]], "chars": chars[spine], "least": least[spine], "ends": ends[spine]}
            row |= {name: np.where(told_already[spine], 0, values[spine]) for name, values in (totals | {"children": children}).items()}
            rows.append(row)
            told_already[spine] = True
        yield _batch([pa.nulls(len(rows), pa.int64())] * 10, pa.array(rows, _spine_type()))


def _prefix_keys(keys: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A fingerprint of each turn together with all before it."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(keys.view(np.uint64)) * powers(_BASE, len(keys)))])
    return mix((sums[1:] - np.repeat(sums[start], size)) * np.repeat(powers(_BASE_INVERSE, len(keys))[start], size)).view(np.int64)


def _spine_type() -> pa.DataType:
    return pa.struct([(field.split()[0], pa.list_(pa.int64())) for field in SEQUENCE.split(", ")])


def _batch(columns: list, spine: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*[pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], spine],
                                      [field.split()[0] for field in NODE.split(", ")] + ["spine"])
