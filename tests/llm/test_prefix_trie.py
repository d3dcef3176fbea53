"""The prefix trie against one built from dictionaries."""

import hashlib
import random
from collections import defaultdict

import pytest

from erario.llm import prefix_trie
from erario.llm.prefix_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth int"


def expected(conversations):
    """Rows by (smallest conversation, depth) from ``{conv_id: [(role, text), ...]}``."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children, out = defaultdict(list), {}
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        last = len(node[-1][1].encode()) if node else 0
        saved[node] = (len(members[node]) - 1) * last + sum(saved[c] for c in children[node])
        ends = ",".join(map(str, sorted(c for c in members[node] if len(conversations[c]) == len(node))))
        out[min(members[node]), len(node)] = (
            min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]), leaves[node], saved[node],
            hashlib.sha256(ends.encode()).hexdigest())
    return out


# Made-up conversations: short turns from a small stock, so that many share their beginnings.
@pytest.mark.parametrize("band,block", [(16, 512), (2, 4)])
def test_trie_matches_brute_force(spark, monkeypatch, band, block):
    monkeypatch.setattr(prefix_trie, "BAND", band)
    monkeypatch.setattr(prefix_trie, "BLOCK_TURNS", block)
    numbers = random.Random(3)
    made = {c: [("user" if i % 2 else None, numbers.choice(["é", "b", None])) for i in range(numbers.choice([1, 2, 4, 9, 40]))]
            for c in range(-30, 60)}
    made |= {c: made[5] for c in range(5000, 5040)} | {70: [("a", "b:c")], 71: [("a:b", "c")], 72: [("ab", ":c")]}
    rows = [(c, i - 1 if i else None, *t, "n", 1) for c, turns in made.items() for i, t in enumerate(turns)]
    numbers.shuffle(rows)
    empty = spark.createDataFrame([(c,) for c in [80, 81, 5, 5, None]], "conv_id long")
    out = conversation_trie(spark.createDataFrame([*rows, (None, 1, "x", "y", "n", 1)], SCHEMA), empty).collect()
    clean = {c: [(r or "", t or "") for r, t in turns] for c, turns in made.items()} | {80: [], 81: []}
    got = {(r.conv_id, r.depth): tuple(r)[2:] for r in out}
    assert len(got) == len(out) and got == expected(clean)


def test_repeated_rows_and_equal_numbers(spark):
    rows = [(1, 0, "user", "a"), (1, 0, "user", "a"), (1, 0, "user", "b"), (2, 0, "user", "b"), (2, 0, "user", "a"), (2, 0, "user", "a")]
    out = conversation_trie(spark.createDataFrame([(*r, "n", 1) for r in rows], SCHEMA)).collect()
    assert sorted((r.depth, r.n_convs) for r in out) == [(0, 2), (1, 2), (2, 2), (3, 2)]


def test_no_conversations(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0
