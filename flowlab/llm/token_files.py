"""Token ids of documents in compact, indexed files: patched frame-of-reference blocks in Parquet rows."""

from __future__ import annotations

import json
import os
import re
import struct
import uuid
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flowlab.llm.shingles import text_chunks
from flowlab.session import checkpoint_root

BLOCK = 4096
#: A block is packed at the width that this percentage of its values needs; the rest are exceptions.
PERCENTILE = 95
#: Bound on the words whose ids a Python worker remembers, half of them from before the last change of generation.
REMEMBERED = 800_000

_SPACE = r"\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LATIN = r"A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f"
_NOT_PLAIN = re.compile(f"[^\\x00-\\x7f{_LATIN}]")


def _split(letter: str, digit: str) -> str:
    """The rule by which byte-level models split texts before they merge bytes."""
    rest = f"[^{_SPACE}{letter}{digit}]"
    return f"'(?:[sdmt]|ll|re|ve)| ?[{letter}]+| ?[{digit}]+| ?{rest}+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"


_PLAIN_UNITS, _UNITS = re.compile(_split(_LATIN, "0-9")), regex.compile(_split(r"\p{L}", r"\p{N}"))
#: Byte-level models write a byte as a visible character: itself, or the next one from 256 on if it has no shape.
_SHOWN = {byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])}
_HEAD = struct.Struct("<IHBH")


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = 2) -> None:
    """Encode every whole text and write the ids to a new folder `path`, in ascending order of doc_id.

    `docs` needs ``doc_id`` and ``text``; other columns are ignored. `tokenizer` is the path of a
    tokenizers-library file that the calling process can read. Each document's ids end with `end_id`; null
    and empty texts have just that one. Rows without a doc_id come first, and rows that share one stand side
    by side in the order of their texts.

    Layout of `path`:

    * ``documents``: a row per document with ``shard``, ``doc_id``, ``offset`` (ids before it in its shard),
      ``n_tokens`` and ``blocks``. A shard is a range of doc_ids written by one task.
    * ``shards``: ``shard`` and ``start``, the number of ids before the shard.

    ``blocks`` holds the number of blocks, the byte position of each block, then the blocks of up to `BLOCK`
    ids. A block stores its smallest id, the width in bits and the packed differences to the smallest id.
    Differences that need more bits follow in a list of exceptions. Any block can be decoded alone. Eight zero
    bytes end the value, so that readers may load whole machine words.
    """
    with open(tokenizer, encoding="utf-8") as file:
        model = file.read()
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(
        _encoder(model, end_id), "shard int, doc_id long, offset long, n_tokens long, blocks binary")
    rows.write.option("compression", "none").parquet(f"{path}/documents")
    sizes = docs.sparkSession.read.parquet(f"{path}/documents").groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("shard")) - F.col("n")  # one row per shard
    sizes.select("shard", before.alias("start")).write.parquet(f"{path}/shards")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a folder that `write_token_files` wrote: ``doc_id, start, n_tokens, ids``.

    ``start`` is the number of ids of all documents before this one.
    """
    rows = _with_starts(spark, path).select("doc_id", "start", "n_tokens", "blocks")
    return rows.mapInArrow(_decoder(pa.list_(pa.int32()), lambda ids: ids.astype(np.int32)),
                           "doc_id long, start long, n_tokens long, ids array<int>")


def read_token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Like `read_token_files`, with ``ids_crc32`` in place of the ids: the checksum of their 32-bit little-endian form."""
    rows = _with_starts(spark, path).select("doc_id", "start", "n_tokens", "blocks")
    return rows.mapInArrow(_decoder(pa.int64(), lambda ids: zlib.crc32(ids.astype("<u4"))),
                           "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token files of all documents to the shared folder, and return what they hold per document."""
    path = f"{checkpoint_root(spark)}/tokens-{uuid.uuid4().hex}"
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer, path)
    return read_token_checksums(spark, path)


def pack(ids: np.ndarray) -> bytes:
    """The ``blocks`` value of one document's ids."""
    blocks = [_pack_block(ids[at:at + BLOCK]) for at in range(0, len(ids), BLOCK)]
    index = np.cumsum([4 + 4 * len(blocks), *map(len, blocks)])[:-1] if blocks else []
    return b"".join([struct.pack("<I", len(blocks)), np.asarray(index, "<u4").tobytes(), *blocks, bytes(8)])


def unpack(data: bytes) -> np.ndarray:
    """The ids that `pack` was given."""
    count = struct.unpack_from("<I", data)[0]
    starts = np.frombuffer(data, "<u4", count, 4)
    return np.concatenate([_unpack_block(data, at) for at in starts.tolist()]) if count else np.empty(0, np.uint32)


def _pack_block(ids: np.ndarray) -> bytes:
    least = int(ids.min())
    rest = (ids - least).astype("<u4")
    usual = np.partition(rest, k := (len(rest) - 1) * PERCENTILE // 100)[k]
    width = int(usual).bit_length()
    odd = np.flatnonzero(rest >> np.uint32(width)) if width < 32 else np.empty(0, np.int64)
    bits = np.unpackbits(rest.view(np.uint8).reshape(-1, 4), axis=1, count=width, bitorder="little") if width else rest[:0].view(np.uint8)
    return b"".join([_HEAD.pack(least, len(ids), width, len(odd)), np.packbits(bits, bitorder="little").tobytes(),
                     odd.astype("<u2").tobytes(), rest[odd].tobytes()])


def _unpack_block(data: bytes, at: int) -> np.ndarray:
    least, n, width, n_odd = _HEAD.unpack_from(data, at)
    at += _HEAD.size
    size = (n * width + 7) // 8
    bits = np.arange(n) * width
    windows = np.ndarray(max(size, 1), "<u8", data, at, (1,))  # the eight bytes from each byte on
    rest = (windows[bits >> 3] >> (bits & 7).astype(np.uint64) & np.uint64((1 << width) - 1)).astype("<u4")
    places = np.frombuffer(data, "<u2", n_odd, at + size)
    rest[places] = np.frombuffer(data, "<u4", n_odd, at + size + 2 * n_odd)
    return rest + np.uint32(least)


class Encoder:
    """Encode whole texts with a tokenizers-library model, running it once for each distinct word.

    A byte-level model splits a text into words, numbers and marks before it does anything else, so each of
    these has the same ids in every text. Texts with a special token, and all texts of other kinds of models,
    are encoded in one piece.
    """

    def __init__(self, model: str):
        self.tokenizer = Tokenizer.from_str(model)
        settings = json.loads(model)
        split = settings.get("pre_tokenizer") or {}
        self.by_unit = (split.get("type") == "ByteLevel" and not split.get("add_prefix_space")
                        and split.get("use_regex", True) and not settings.get("normalizer"))
        self.special = [token["content"] for token in settings.get("added_tokens") or []]
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """The text's ids as 32-bit little-endian integers."""
        if not self.by_unit or any(token in text for token in self.special):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        units = (_PLAIN_UNITS if text.isascii() or not _NOT_PLAIN.search(text) else _UNITS).findall(text)
        ids = list(map(self.known.get, units))
        if None in ids:
            if len(self.known) > REMEMBERED // 2:  # words that come back move to the new generation
                self.before, self.known = self.known, {}
            ids = [self._learned(unit) if found is None else found for unit, found in zip(units, ids)]
        return b"".join(ids)

    def _learned(self, unit: str) -> bytes:
        ids = self.known.get(unit) or self.before.get(unit)
        if ids is None:
            tokens = self.tokenizer.model.tokenize(unit.encode().decode("latin-1").translate(_SHOWN))
            ids = array("I", [token.id for token in tokens]).tobytes()
        self.known[unit] = ids
        return ids


@lru_cache(maxsize=1)
def _shared_encoder(model: str) -> Encoder:
    return Encoder(model)


def _encoder(model: str, end_id: int) -> Callable:
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each task its core
        pa.default_memory_pool().release_unused()  # what earlier jobs of this worker left
        encoder, shard, total = _shared_encoder(model), TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, stop, _, _ in text_chunks(batch.column("text")):
                packed, sizes = [], []
                for text in batch.column("text").slice(first, stop - first).to_pylist():
                    ids = np.frombuffer(encoder.encode(text) + end, "<u4")
                    packed.append(pack(ids))
                    sizes.append(len(ids))
                offsets = total + np.cumsum([0, *sizes])
                total = int(offsets[-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard] * len(sizes), pa.int32()), batch.column("doc_id").slice(first, stop - first),
                     pa.array(offsets[:-1]), pa.array(sizes, pa.int64()), pa.array(packed, pa.binary())],
                    ["shard", "doc_id", "offset", "n_tokens", "blocks"])
    return encode


def _with_starts(spark: SparkSession, path: str) -> DataFrame:
    shards = spark.read.parquet(f"{path}/shards")
    return (spark.read.parquet(f"{path}/documents").join(shards, "shard")
            .withColumn("start", F.col("start") + F.col("offset")))


def _decoder(kind: pa.DataType, of_ids: Callable) -> Callable:
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                values = [of_ids(unpack(data)) for data in part.column("blocks").to_pylist()]
                name = "ids_crc32" if kind == pa.int64() else "ids"
                yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array(values, kind)], [*part.schema.names[:3], name])
    return decode
