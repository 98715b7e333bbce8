"""Fingerprints against plain Python words, and their independence of chunks and blocks."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from flowlab.llm import shingles
from flowlab.llm.shingles import shingle_hashes, text_chunks, word_bounds, word_hashes

LETTERS = "aAbBé \n\t- "


def plain_words(text: str | None) -> list[str]:
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


def fingerprints(texts: list[str | None], size: int, limit: int = shingles.CHUNK_BYTES) -> list[list[int]]:
    out = []
    for first, end, data, offsets in text_chunks(pa.array(texts, pa.string()), limit):
        starts, ends, rows = word_bounds(data, offsets)
        values, bounds = shingle_hashes(word_hashes(data, starts, ends), rows, size)
        out += [values[bounds[i]:bounds[i + 1]].tolist() for i in range(end - first)]
    return out


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(LETTERS, max_size=40)), max_size=8), st.integers(1, 5), st.integers(1, 60))
def test_shingles_equal_exactly_when_their_words_are_equal(texts, size, limit):
    wanted = []
    for text in texts:
        words = plain_words(text)
        n = max(len(words) - size + 1, min(len(words), 1))
        wanted.append([tuple(words[i:i + size]) for i in range(n)])
    got = fingerprints(texts, size, limit)
    assert [len(x) for x in got] == [len(x) for x in wanted]
    pairs = {(g, w) for gs, ws in zip(got, wanted) for g, w in zip(gs, ws)}
    assert len(pairs) == len({g for g, _ in pairs}) == len({w for _, w in pairs})


def test_words_over_block_edges_keep_their_fingerprint():
    long_word = "x" * (shingles._BLOCK * 2 + 17)
    texts = ["a" * (shingles._BLOCK - 3) + " bcdefgh", "bcdefgh", long_word, " " * 900_000 + long_word]
    a, b, c, d = fingerprints(texts, 1, 1 << 30)
    assert a[1:] == b and c == d
    assert fingerprints(texts, 1, 1) == [a, b, c, d]


def test_slices_of_a_column_read_their_own_rows():
    column = pa.array(["one two", None, "three", ""], pa.string())
    rows = [word_bounds(data, offsets)[2] for _, _, data, offsets in text_chunks(column.slice(1))]
    assert [np.diff(r).tolist() for r in rows] == [[0, 1, 0]]
