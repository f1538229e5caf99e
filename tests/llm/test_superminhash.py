"""SuperMinHash groups against comparing every pair of documents."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from learnview.llm import superminhash
from learnview.llm.superminhash import near_duplicates, shingle_set, signature

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _plain_set(text, size):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    size = min(size, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()


def _groups(rows, size, percent):
    """Smallest id reachable for every document, from all pairs."""
    sets = {i: _plain_set(t, size) for i, t in rows}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def _check(spark, rows, size=4, percent=80):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, node string").repartition(4)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates(docs, size, percent).collect()}
    assert got == _groups(rows, size, percent)


def _copies(rng, words, n, most):
    """Texts with up to ``most`` words replaced."""
    out = []
    for _ in range(n):
        w = list(words)
        for _ in range(rng.randrange(most + 1)):
            w[rng.randrange(len(w))] = f"x{rng.randrange(10**6)}"
        out.append(" ".join(w))
    return out


@pytest.mark.parametrize("few", [0, 10**6])
def test_groups_match_all_pairs(spark, monkeypatch, few):
    monkeypatch.setattr(superminhash, "FEW_IDS", few)
    rng = random.Random(5)
    texts = [None, "", " \t\n", "one", "ONE", "one two", "one two three", "É é", "é é", "a b c d", "a b c d", "a\x1cb c d", "a " * 50_000]
    base = [f"w{rng.randrange(300)}" for _ in range(120)]
    # Around the threshold, linked in chains, in one large group and beside texts that share half of it.
    texts += _copies(rng, base, 60, 5) + _copies(rng, base[:60] + [f"v{i}" for i in range(60)], 40, 4)
    chain = [f"c{i}" for i in range(200)]
    texts += [" ".join(chain[i : i + 100]) for i in range(0, 100, 7)]
    texts += _copies(rng, [f"s{i}" for i in range(9)], 15, 1)
    rng.shuffle(texts)
    _check(spark, list(enumerate(texts, -3)))


def test_large_clusters_meet_in_blocks(spark, monkeypatch):
    # One band of one row puts nearly unrelated texts into the same bucket.
    monkeypatch.setattr(superminhash, "_bands", lambda values: np.array([7], np.int64))
    monkeypatch.setattr(superminhash, "UNLIKE", 128)
    monkeypatch.setattr(superminhash, "BLOCK", 20)
    rng = random.Random(8)
    texts = [t for k in range(12) for t in _copies(rng, [f"{k // 3}w{i}" for i in range(60)] + [f"{k}v{i}" for i in range(60)], 8, 6)]
    _check(spark, list(enumerate(texts)))


def test_rows_without_id_and_empty_tables(spark):
    rows = [(None, "a b c"), (5, "a b c"), (None, "x y"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((tuple(r) for r in near_duplicates(docs).collect()), key=repr)
    assert got == [(5, 1, 5, True), (None, 0, None, None), (None, 1, 5, None), (None, 1, None, None)]
    assert near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("n", [3, 40, 2000])
def test_signatures_estimate_similarity_and_ignore_order(n):
    rng = np.random.default_rng(n)
    errors = []
    for _ in range(60):
        s = rng.integers(0, 2**63, 3 * n, dtype=np.uint64)
        a, b = signature(s[: 2 * n], 128), signature(rng.permutation(s[n:]), 128)
        errors.append((a == b).mean() - 1 / 3)
    assert abs(np.mean(errors)) < 0.02
    assert np.std(errors) < 1.1 * (2 / 9 / 128) ** 0.5  # not worse than independent minima
    assert len(shingle_set("a b c " * n, 4)) == 3


def test_early_stop_changes_nothing():
    s = np.random.default_rng(1).integers(0, 2**63, 500, dtype=np.uint64)
    halves = np.minimum(signature(s[:250], 64), signature(s[250:], 64))
    assert (halves == signature(s, 64)).all()
