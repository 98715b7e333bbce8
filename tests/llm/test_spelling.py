"""Spelling variants against a brute-force version on made-up words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from flowlab.llm import spelling


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(texts: list[str | None], least_length: int, least_count: int, ratio: int) -> set[tuple]:
    runs = re.findall("[a-zA-ZÀ-ÿ]+", "\n".join(t or "" for t in texts))
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    n = {w: c for w, c in Counter(r.translate(lower) for r in runs).items() if len(w) >= least_length and c >= least_count}
    near = {w: sorted((-n[v], v) for v in n if one_edit_apart(w, v)) for w in n}
    form = {w: near[w][0][1] if near[w] and -near[w][0][0] >= ratio * n[w] else None for w in n}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word
    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


@pytest.mark.parametrize("seed, least_length, letters", [(1, 6, "abÉé"), (2, 1, "ab"), (3, 5, "aBcdß÷")])
def test_variants_equal_brute_force(spark, monkeypatch, seed, least_length, letters):
    monkeypatch.setattr(spelling, "COUNTED", 50)
    rng = random.Random(seed)
    words = ["".join(rng.choices(letters, k=rng.randint(1, 9))) for _ in range(400)]
    words += [w * 40 for w in ("ab", "ba", "aab")] + ["ab" * 40 + "a"]
    texts: list[str | None] = [None, "", "1 2"]
    for _ in range(150):  # few words are very frequent, most are rare
        texts.append(" ".join(words[int(len(words) * rng.random() ** 4)] for _ in range(60)) + "1" + words[-rng.randint(1, 4)])
    table = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n long, word string")
    got = {tuple(r) for r in spelling.spelling_variants(table, least_length, 2, 2).collect()}
    assert got == brute_force(texts, least_length, 2, 2)


def test_forms_are_followed_to_the_root(spark):
    counts = {"colours": 200, "colors": 40, "colorz": 8, "kolorz": 1, "other": 9}
    table = spark.createDataFrame([(f"{word} " * n,) for word, n in counts.items()], "text string")
    got = {r.word: (r.form, r.root) for r in spelling.spelling_variants(table, least_count=1).collect()}
    assert got == {"colours": (None, "colours"), "colors": ("colours", "colours"), "colorz": ("colors", "colours"),
                   "kolorz": ("colorz", "colours")}


def test_lists_are_scanned_in_parts_of_any_size(spark, monkeypatch):
    rng = random.Random(4)
    texts = [" ".join("".join(rng.choices("abc", k=rng.randint(4, 7))) for _ in range(3000))]
    monkeypatch.setattr(spelling, "SCANNED", 1)
    got = spelling.spelling_variants(spark.createDataFrame([(t,) for t in texts], "text string"), 4, 1, 5).collect()
    assert {tuple(r) for r in got} == brute_force(texts, 4, 1, 5)


def test_no_words_give_no_rows(spark):
    assert spelling.spelling_variants(spark.createDataFrame([(None,), ("",)], "text string")).count() == 0
