"""The prefix trie of made-up conversations against a brute-force version."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from flowlab.llm import conversation_trie

TURNS = "conv_id long, turn long, role string, text string, keys string, n long"


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> dict[tuple[int, int], tuple]:
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)

    def totals(path: tuple) -> tuple[int, int]:
        below = [totals(c) for c in children[path]]
        own = (len(members[path]) - 1) * len(path[-1][1]) if path else 0
        return (sum(b[0] for b in below) or 1, own + sum(b[1] for b in below))
    return {(min(members[p]), len(p)): (min(members[p[:-1]]) if p else None, len(members[p]), len(children[p]), *totals(p),
                                        min((c for c in members[p] if len(conversations[c]) == len(p)), default=None)) for p in members}


@pytest.mark.parametrize("turns, sequences", [(200_000, 16), (40, 3), (1, 4)])
def test_trie_equals_brute_force(spark, monkeypatch, turns, sequences):
    monkeypatch.setattr(conversation_trie, "SHARD_TURNS", turns)
    monkeypatch.setattr(conversation_trie, "SHARD_SEQUENCES", sequences)
    rng = random.Random(turns)
    made: dict[int, list[tuple[str, str]]] = {}
    for conv in rng.sample(range(-50, 1000), 300):  # made-up conversations, many with the same start
        made[conv] = [(rng.choice(["user", ""]), rng.choice(["", "é", "hello", "b"])) for _ in range(rng.randrange(7))]
    made[2000], made[2001] = made[conv] + [("user", "x")] * 60, made[conv] + [("user", "x")] * 59 + [("user", "y")]
    rows = [(conv, i or None, role or None, text or None, "k", 1) for conv, c in made.items() for i, (role, text) in enumerate(c)]
    rng.shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 1, "user", "lost", "k", 1)], TURNS)
    ids = spark.createDataFrame([(c,) for c in made], "conv_id long")
    trie = conversation_trie.prefix_trie(table, ids)
    got = trie.nodes.collect()
    wanted = brute_force(made)
    assert len(got) == len(wanted)
    assert {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_as) for r in got} == wanted
    same = {r.conv_id: r.ends_as for r in trie.members.collect()}
    assert same == {c: min(d for d in made if made[d] == made[c]) for c in made}


def test_equal_turn_numbers_and_repeated_rows_stay(spark):
    rows = [(1, 0, "user", "b"), (1, 0, "assistant", "c"), (1, 0, "user", "b"), (1, None, None, None)]
    nodes = conversation_trie.prefix_trie(spark.createDataFrame(rows, TURNS.split(", keys")[0])).nodes.orderBy("depth").collect()
    assert [(r.depth, r.n_convs, r.n_leaves, r.ends_as) for r in nodes] == [(d, 1, 1, None) for d in range(4)] + [(4, 1, 1, 1)]


def test_no_conversations_give_no_nodes(spark):
    trie = conversation_trie.prefix_trie(spark.createDataFrame([], TURNS))
    assert trie.nodes.count() == trie.members.count() == 0
