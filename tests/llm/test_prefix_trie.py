"""The tree of shared turns against a plain one built in memory."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from learnview.llm.prefix_trie import TRIE_TURNS, TURN, DoubleArrayTrie, _partition_nodes, prefix_nodes, turn_keys

TURNS = "conv_id long, turn long, role string, text string, key string"


def _tree(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends, children = defaultdict(set), defaultdict(list), defaultdict(set)
    for i, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(i)
            if d:
                children[tuple(turns[: d - 1])].add(tuple(turns[:d]))
        ends[tuple(turns)].append(i)
    leaves, saved, rows = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[c] for c in below) or 1
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in below)
    for node, who in members.items():
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(who), len(node), parent, len(who), len(children[node]), leaves[node], saved[node], digest))
    return rows


def _check(spark, conversations, ranges, trie_turns=TRIE_TURNS):
    # Made-up turns, written in mixed order beside columns with the operator's own names.
    rows = [(i, t, r, x, "clash") for i, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    keyed = turn_keys(spark.createDataFrame(rows, TURNS))
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    got = [tuple(r) for r in prefix_nodes(keyed, ids.unionByName(ids), ranges, trie_turns).collect()]
    expected = _tree({i: [(r or "", x or "") for r, x in turns] for i, turns in conversations.items()})
    assert len(got) == len(set(got)) and set(got) == expected


@pytest.mark.parametrize("ranges", [None, 1, 3, 23])
def test_tree_matches_plain_one(spark, ranges):
    rng = random.Random(3)
    made = {}
    for i in range(-5, 250):
        made[i] = [(rng.choice("ua"), rng.choice(["x", "y z", "", "w\x1cw  v\n"])) for _ in range(rng.randrange(5))]
    long = [("u", f"t{k}") for k in range(300)]
    made |= {1000: long, 1001: long[:299], 1002: long[:150] + [("a", "é")], 1003: long, 1004: [(None, None)], 1005: [("", "")]}
    # Copies whose ids lie in several blocks, and many ends below one long beginning.
    made |= {10_000 * k: [("u", "same"), ("a", "answer")] for k in range(1, 40)}
    made |= {2000 + k: long[:40] + [("a", f"own {k}")] for k in range(40)}
    _check(spark, made, ranges)


def test_nested_beginnings_across_ranges(spark):
    chain = [("u", f"t{k}") for k in range(12)]
    for ranges in (2, 5, 12):
        _check(spark, {k: chain[:k] for k in range(13)}, ranges)


@pytest.mark.parametrize("trie_turns", [1, 7, 40])
def test_many_tries_in_one_partition(spark, trie_turns):
    rng = random.Random(5)
    made = {i: [("u", rng.choice("xyz")) for _ in range(rng.randrange(6))] for i in range(200)}
    made |= {300 + k: [("u", f"t{i}") for i in range(k)] for k in range(12)}
    for ranges in (1, 3):
        _check(spark, made, ranges, trie_turns)


def test_a_task_holds_a_bounded_number_of_turns():
    turns = np.zeros((5000, 4), TURN)
    turns["digest"] = np.char.zfill(np.arange(20_000).astype("S16"), 16).reshape(5000, 4)
    rows = pd.DataFrame({"seq": [t.tobytes() for t in turns], "n": 1, "first": range(5000), "ids": "1", "range": 0})
    sizes = [len(nodes) for nodes in _partition_nodes(iter([rows]), {0: (-1, False, -1)}, 1000)]
    assert max(sizes) <= 1010 and sum(sizes) >= 20_001


def test_arrays_stay_small_when_siblings_lie_far_apart():
    trie, rng = DoubleArrayTrie(5000), np.random.default_rng(2)
    trie.grow(np.zeros(5000, np.int64), np.arange(5000))
    states = np.repeat(trie.step(np.zeros(1000, np.int64), np.arange(1000)), 5)
    trie.grow(states, rng.integers(0, 5000, 5000))
    assert len(trie.check) < 100_000


def test_turn_order_and_empty_table(spark):
    rows = [(1, None, "u", "first"), (1, -1, "u", "second"), (1, 7, "u", "third"), (2, 0, "u", "first"), (2, 0, "u", "first")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {tuple(r)[:5] for r in prefix_nodes(turn_keys(turns), turns).collect()}
    assert got == {(1, 0, None, 2, 1), (1, 1, 1, 2, 2), (1, 2, 1, 1, 1), (1, 3, 1, 1, 0), (2, 2, 1, 1, 0)}
    assert prefix_nodes(turn_keys(turns.limit(0)), turns.limit(0)).count() == 0


@settings(max_examples=100, deadline=None)
@given(st.sets(st.lists(st.integers(0, 30), max_size=5).map(tuple), min_size=1, max_size=60))
def test_double_array_holds_exactly_its_sequences(sequences):
    trie, prefixes = DoubleArrayTrie(31), {s[:d] for s in sequences for d in range(len(s) + 1)}
    slots = {(): 0}
    for d in range(1, 6):
        level = sorted(p for p in prefixes if len(p) == d)
        if level:
            states, turns = np.array([slots[p[:-1]] for p in level]), np.array([p[-1] for p in level])
            trie.grow(states, turns)
            slots |= dict(zip(level, trie.step(states, turns).tolist(), strict=True))
    assert len(set(slots.values())) == len(prefixes) and -1 not in slots.values()
    for p, slot in slots.items():
        after = trie.step(np.full(31, slot), np.arange(31))
        assert {t for t in range(31) if after[t] >= 0} == {q[-1] for q in prefixes if q[:-1] == p and q}
