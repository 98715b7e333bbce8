"""Remove passages that documents repeat from earlier ones: seeds from winnowed anchors, extended to maximal repeats."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.llm.shingles import mix, powers, text_chunks, word_bounds, word_hashes
from flowlab.session import stored

ANCHOR_WORDS = 6
WHITE_SPACE = [9, 10, 11, 12, 13, 32]
_BASE = 0xD6E8FEB86659FD93
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def without_repeats(docs: DataFrame, words: int = 20) -> DataFrame:
    """Remove every word that lies in a passage of at least `words` words which also starts earlier.

    Earlier means in a document with a smaller doc_id, or further up in the same one. `docs` needs ``doc_id`` (an
    integer) and ``text``; other columns are ignored. Returns one row per row of `docs`: ``doc_id, n_words, n_removed``,
    ``text`` (the words that stay, joined by single spaces) and ``repeats``, the removed passages as ranges of words
    (``first, last``, counted from 0). What counts as a repeat is decided on the whole input, not on what is left of it.

    How it works:

    1. Among the runs of `ANCHOR_WORDS` words in any `words` successive words, the one with the smallest hash is their
       anchor, so equal windows have equal anchors. A seed is an anchor with all the windows it stands for.
    2. Seeds are joined on their anchors. One that equals an earlier document's seed to both ends is a repeat as a whole.
    3. Where an anchor's seeds differ, repeats start or end. The first document with each of these seeds extends them
       window by window.
    4. Windows of repeats that touch or overlap make up one maximal repeat.

    Only seeds with an anchor in common meet, no pairs of documents are formed, and a document gets back one row per
    seed at most. Words lie between ASCII white space and are compared as they are written. Null and empty texts, and
    texts without words, have none. Rows that share a doc_id are equally early, so they do not remove each other's
    passages, and rows without a doc_id are later than all others.
    """
    if words < ANCHOR_WORDS:
        raise ValueError(f"repeats need at least {ANCHOR_WORDS} words")
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("at"), F.col("doc_id").cast("long"),
                       F.col("text").cast("string"))
    seeds = stored(docs.select("at", "text").mapInArrow(_seeds(words), "at long, anchor long, seed long"), "seeds")
    # stored, as adaptive execution splits a frequent anchor's seeds only if the join reads both sides anew
    shared = stored(seeds.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "shared-anchors")
    seeds = stored(seeds.join(shared, "anchor", "left_semi"), "shared-seeds")
    firsts = stored(seeds.groupBy("anchor", "seed").agg(F.min("at").alias("first"), F.max("at").alias("last")), "first-seeds")
    repeats = (seeds.join(firsts.where("first < last").select("anchor", "seed", "first"), ["anchor", "seed"])
               .where("first < at").groupBy("at").agg(F.collect_set("seed").alias("seeds")))

    mixed = firsts.groupBy("anchor").agg(F.min("seed").alias("a"), F.max("seed").alias("b")).where("a < b").select("anchor")
    ends = firsts.join(mixed, "anchor", "left_semi").groupBy(F.col("first").alias("at")).agg(F.collect_set("seed").alias("seeds"))
    windows = stored(docs.select("at", "text").join(ends, "at").mapInArrow(_windows(words), "at long, window long"), "windows")
    firsts = windows.groupBy("window").agg(F.min("at").alias("first"), F.max("at").alias("last")).where("first < last")
    firsts = stored(firsts, "first-windows")
    extended = (windows.join(firsts, "window").where("first < at")
                .groupBy("at").agg(F.collect_set("window").alias("windows")))

    found = stored(repeats.join(extended, "at", "full"), "repeats")
    return docs.join(found, "at", "left").drop("at").mapInArrow(
        _remover(words), "doc_id long, n_words long, n_removed long, text string, repeats array<struct<first:long,last:long>>")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages of 20 words or more that they repeat, as counts and a checksum."""
    kept = without_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


@dataclass(frozen=True)
class _Seeds:
    """The seeds of some texts, in order: the row each lies in, its first window, and how many windows it stands for."""

    row: np.ndarray
    first: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    value: np.ndarray
    window: Callable[[np.ndarray], np.ndarray]  # fingerprints of the windows that start at given words

    @classmethod
    def of(cls, words: np.ndarray, rows: np.ndarray, length: int) -> _Seeds:
        """`words` are fingerprints and `rows` the first word of each text, with one more for the end."""
        up, down = powers(_BASE, len(words) + 1), powers(_BASE_INVERSE, len(words) + 1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up[:-1])])

        def passage(first: np.ndarray, end: np.ndarray) -> np.ndarray:
            return mix((sums[end] - sums[first]) * down[first])

        runs = mix((sums[ANCHOR_WORDS:] - sums[:-ANCHOR_WORDS]) * down[:-ANCHOR_WORDS])
        n = max(0, len(words) - length + 1)
        least, ahead = runs[:n].copy(), np.zeros(n, np.int64)
        for i in range(1, length - ANCHOR_WORDS + 1):
            smaller = runs[i:i + n] <= least
            np.copyto(least, runs[i:i + n], where=smaller)
            ahead[smaller] = i
        counts = np.maximum(np.diff(rows) - length + 1, 0)  # windows lie within one text
        row = np.repeat(np.arange(len(counts)), counts)
        window = np.arange(len(row)) + np.repeat(rows[:-1] - np.cumsum(counts) + counts, counts)
        anchor = window + ahead[window]
        starts = np.flatnonzero(np.diff(anchor, prepend=-1))  # anchors of different texts are different places
        count = np.diff(starts, append=len(anchor))
        first = window[starts]
        return cls(row[starts], first, count, runs[anchor[starts]], passage(first, first + count + length - 1),
                   lambda at: passage(at, at + length))

    def windows(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first word of each window of the chosen seeds, and the row it lies in."""
        count = self.count[chosen]
        inner = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return np.repeat(self.first[chosen], count) + inner, np.repeat(self.row[chosen], count)


def _chunks(batch: pa.RecordBatch, length: int) -> Iterator[tuple]:
    """The texts of a batch in parts: first and end row, bytes, start and end of each word, each row's first word, seeds."""
    for first, end, data, offsets in text_chunks(batch.column("text")):
        starts, ends, rows = word_bounds(data, offsets)
        yield first, end, data, starts, ends, rows, _Seeds.of(word_hashes(data, starts, ends, cased=True), rows, length)


def _members(column: pa.Array, first: int, end: int, row: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each value is in the list of its row; null lists are empty."""
    lists = column.slice(first, end - first)
    owner = pa.compute.list_parent_indices(lists).to_numpy()
    listed = pa.compute.list_flatten(lists).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    return np.isin(_of_row(row, values), _of_row(owner, listed))


def _of_row(row: np.ndarray, values: np.ndarray) -> np.ndarray:
    return mix(values + mix(row.astype(np.uint64) + np.uint64(1)))


def _seeds(length: int) -> Callable:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, *_, seeds in _chunks(batch, length):
                at = batch.column("at").slice(first, end - first).take(pa.array(seeds.row))
                yield pa.RecordBatch.from_arrays([at, pa.array(seeds.anchor.view(np.int64)), pa.array(seeds.value.view(np.int64))],
                                                 ["at", "anchor", "seed"])
    return find


def _windows(length: int) -> Callable:
    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, *_, seeds in _chunks(batch, length):
                places, row = seeds.windows(_members(batch.column("seeds"), first, end, seeds.row, seeds.value))
                at = batch.column("at").slice(first, end - first).take(pa.array(row))
                yield pa.RecordBatch.from_arrays([at, pa.array(seeds.window(places).view(np.int64))], ["at", "window"])
    return extend


def _remover(length: int) -> Callable:
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, starts, ends, rows, seeds in _chunks(batch, length):
                n_rows = end - first
                repeated = [seeds.windows(_members(batch.column("seeds"), first, end, seeds.row, seeds.value))[0]]
                listed = batch.column("windows").slice(first, n_rows).is_valid().to_numpy(zero_copy_only=False)
                places, row = seeds.windows(listed[seeds.row])
                repeated.append(places[_members(batch.column("windows"), first, end, row, seeds.window(places))])
                repeated.append(_again_in_row(seeds))
                change = np.zeros(len(starts) + 1, np.int64)
                for at in repeated:
                    np.add.at(change, at, 1)
                    np.add.at(change, at + length, -1)
                gone = np.cumsum(change)[:-1] > 0
                yield _result(batch.column("doc_id").slice(first, n_rows), data, starts, ends, rows, gone)
    return remove


def _again_in_row(seeds: _Seeds) -> np.ndarray:
    """The windows that also start earlier in the same text. They can only be where an anchor occurs again in it."""
    _, of, n = np.unique(_of_row(seeds.row, seeds.anchor), return_inverse=True, return_counts=True)
    places, row = seeds.windows(n[of] > 1)
    _, first = np.unique(_of_row(row, seeds.window(places)), return_index=True)
    return np.delete(places, first)


def _result(ids: pa.Array, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray, gone: np.ndarray) -> pa.RecordBatch:
    removed = np.concatenate([[0], np.cumsum(gone)])
    edge = np.diff(np.concatenate([[0], gone.astype(np.int8), [0]]))
    inner = rows[1:-1][(rows[1:-1] > 0) & (rows[1:-1] < len(gone))]
    across = np.unique(inner[gone[inner] & gone[inner - 1]]) if len(gone) else inner  # repeats end with their text
    first = np.sort(np.concatenate([np.flatnonzero(edge > 0), across]))
    last = np.sort(np.concatenate([np.flatnonzero(edge < 0), across])) - 1
    at = np.searchsorted(first, rows)
    own = np.repeat(rows[:-1], np.diff(at))
    repeats = pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.StructArray.from_arrays(
        [pa.array(first - own), pa.array(last - own)], ["first", "last"]))
    # words that stay keep the one space before them, but for the first word of a text
    begin = starts - 1
    begin[rows[:-1][np.diff(rows) > 0]] += 1
    stays = np.zeros(len(data) + 1, np.int8)
    stays[begin[~gone]] += 1
    stays[ends[~gone]] -= 1
    text = data[np.cumsum(stays[:-1], dtype=np.int8).view(bool)]
    text[np.isin(text, WHITE_SPACE)] = 32
    bounds = np.concatenate([[0], np.cumsum(np.where(gone, 0, ends - begin))])[rows].tolist()
    text = text.tobytes()
    kept = [text[a:b].decode().removeprefix(" ") for a, b in zip(bounds[:-1], bounds[1:])]
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(np.diff(rows)), pa.array(np.diff(removed[rows])), pa.array(kept, pa.string()), repeats],
        ["doc_id", "n_words", "n_removed", "text", "repeats"])
