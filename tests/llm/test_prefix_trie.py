"""The prefix trie against a plain one built in memory."""

from __future__ import annotations

import hashlib
import random

import pytest

from tillroll.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force(chats: dict[int, list[tuple[str, str]]]) -> dict:
    nodes = {}
    for c, turns in chats.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(c)
    found = {}
    for path, members in nodes.items():
        below = [p for p in nodes if p[: len(path)] == path]
        parent = min(nodes[path[:-1]]) if path else None
        ends = ",".join(str(c) for c in sorted(members) if len(chats[c]) == len(path))
        leaves = sum(not any(q[: len(p)] == p and len(q) > len(p) for q in below) for p in below)
        saved = sum((len(nodes[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        children = sum(len(p) == len(path) + 1 for p in below)
        found[min(members), len(path)] = (parent, len(members), children, leaves, saved, hashlib.sha256(ends.encode()).hexdigest())
    return found


@pytest.mark.parametrize("band", [None, 1, 2, 3])
def test_trie_matches_brute_force(spark, band):
    rng = random.Random(9)
    # made up: few different texts, so that many conversations share a beginning
    chats = {c: [(rng.choice("ua"), rng.choice(["", "é", "hi"])) for _ in range(rng.choice((0, 1, 2, 3, 9)))] for c in range(-3, 60)}
    chats[60] = chats[61] = chats[70_000] = [("u", "hi")] * 12
    rows = [(c, i, r, t or None) for c, turns in chats.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    got = prefix_trie(spark.createDataFrame([*rows, (None, 0, "u", "lost")], SCHEMA), ids, band).collect()
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in got} == brute_force(chats) and len(got) == len(brute_force(chats))


def test_no_turns_give_no_nodes_and_repeats_are_turns(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
    got = prefix_trie(spark.createDataFrame([(1, None, None, None), (1, 3, "u", "x"), (1, 3, "u", "x")], SCHEMA)).collect()
    assert sorted(r.depth for r in got) == [0, 1, 2, 3]
