"""Passages that documents repeat, against a brute-force version on made-up texts."""

from __future__ import annotations

import random

import pytest

from flowlab.llm import repeated_passages


def brute_force(rows: list[tuple[int | None, str | None]], length: int) -> list[set[int]]:
    """For each row, the words that lie in a window which also starts earlier."""
    texts = [(text or "").split() for _, text in rows]
    windows: dict[tuple, list[tuple[float, int, int]]] = {}
    for row, words in enumerate(texts):
        for i in range(len(words) - length + 1):
            windows.setdefault(tuple(words[i:i + length]), []).append((float("inf") if rows[row][0] is None else rows[row][0], row, i))
    gone: list[set[int]] = [set() for _ in rows]
    for places in windows.values():
        for at, row, i in places:
            if any(a < at or r == row and j < i for a, r, j in places):
                gone[row].update(range(i, i + length))
    return gone


def made_up_rows(seed: int) -> list[tuple[int | None, str | None]]:
    rng = random.Random(seed)

    def words(n: int, of: int = 300) -> list[str]:
        return [f"W{rng.randrange(of)}" for _ in range(n)]
    passages = [words(n) for n in (19, 20, 21, 35, 60)]
    rows: list[tuple[int | None, str | None]] = [(1000, None), (1001, ""), (1002, " \n "), (1003, "one"), (1004, "é " * 50), (1005, "é")]
    for i in range(60):
        text: list[str] = []
        for _ in range(rng.randrange(5)):
            text += words(rng.randrange(30)) + rng.choice(passages)[rng.randrange(3):]
        rows.append((i, rng.choice(["  ", "\n", " "]).join(text)))
    rows += [(7, rows[10][1]), (7, rows[10][1]), (None, rows[12][1]), (None, rows[12][1]), (2000, " ".join(words(9000, 3)))]
    rows += [(3000 + i, " ".join(["x"] * (18 + i))) for i in range(5)]
    return rows


@pytest.mark.parametrize("seed, length", [(1, 20), (2, 20), (3, 6)])
def test_repeats_equal_brute_force(spark, seed, length):
    rows = made_up_rows(seed)
    table = spark.createDataFrame([(*r, i, "x") for i, r in enumerate(rows)], "doc_id long, text string, at long, seeds string")
    wanted = []
    for (at, text), gone in zip(rows, brute_force(rows, length)):
        words = (text or "").split()
        wanted.append((str(at), len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    got = repeated_passages.without_repeats(table, length).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.text) for r in got) == sorted(wanted)
    assert all(sum(x.last - x.first + 1 for x in r.repeats) == r.n_removed for r in got)


def test_no_documents_give_no_rows(spark):
    assert repeated_passages.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
