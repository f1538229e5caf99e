"""Conversations that begin alike, as a tree of shared turns.

Every distinct beginning of a conversation is a node.  Equal conversations are one
sequence of turns; the sorted sequences are cut into ranges of bounded size, and each
range packs its turns into a double-array trie: the child of a state ``s`` over turn ``t``
is the slot ``base[s] + t``, which is ``s``'s own if ``check`` there says so.  Ranges cut
through the beginnings that neighbours share, so those few upper nodes come from
several tries and are merged in the end.  All their figures are sums or minima.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnview.session import checkpoint_root

#: A turn: a digest of its role and text, and its number of words.
TURN = np.dtype([("digest", "S16"), ("words", ">u4")])
_WORD = r"[^\x20\x09-\x0D]+"
#: About how many turns one trie holds; a task builds one after the other.
TRIE_TURNS = 200_000
_TRIES = 16  # of the lowest free slots, and of all, tried for a state with several children before the end is used
_FIGURES = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_EMPTY_HASH = hashlib.sha256().hexdigest()


class DoubleArrayTrie:
    """A trie over sequences of dense turn numbers; slot 0 is the root."""

    def __init__(self, turns: int) -> None:
        self.base = np.zeros(turns + 2, np.int64)
        self.check = np.full(turns + 2, -1, np.int64)
        self.check[0] = 0
        self._low = 1  # no slot below is free
        self._end = 1  # all slots from here on are free

    def _room(self, upto: int) -> None:
        if upto >= len(self.check):
            more = max(upto + 1 - len(self.check), len(self.check) // 2)
            self.base = np.append(self.base, np.zeros(more, np.int64))
            self.check = np.append(self.check, np.full(more, -1, np.int64))

    def _free(self, n: int) -> np.ndarray:
        """The ``n`` lowest free slots."""
        self._room(self._end + n)
        width = 4 * n
        while len(free := np.flatnonzero(self.check[self._low : self._low + width] < 0)) < n:
            width *= 4
        free = free[:n] + self._low
        self._low = free[0]
        return free

    def _place(self, state: int, turns: np.ndarray) -> None:
        """Find a base where the slots of all ``turns`` (ascending) are free."""
        places = turns - turns[0]
        spread = np.linspace(self._low, self._end, _TRIES, dtype=np.int64)  # gaps at the start may be too small
        for slot in (*self._free(_TRIES), *spread, self._end):
            self._room(slot + places[-1])
            if (self.check[slot + places] < 0).all():
                break
        self.base[state] = slot - turns[0]
        self.check[slot + places] = state
        self._end = max(self._end, slot + places[-1] + 1)

    def grow(self, states: np.ndarray, turns: np.ndarray) -> None:
        """Give every distinct pair of a childless state and a turn its slot."""
        states, turns = np.unique(np.stack([states, turns]), axis=1)
        parents, start, n = np.unique(states, return_index=True, return_counts=True)
        for i in np.flatnonzero(n > 1):
            self._place(parents[i], turns[start[i] : start[i] + n[i]])
        single = n == 1
        if single.any():  # one child fits anywhere
            slots = self._free(single.sum())
            self.base[parents[single]] = slots - turns[start[single]]
            self.check[slots] = parents[single]
            self._low, self._end = slots[-1] + 1, max(self._end, slots[-1] + 1)

    def step(self, states: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The states after one more turn, -1 where there is none."""
        slots = self.base[states] + turns
        inside = (slots > 0) & (slots < len(self.check))
        slots = np.where(inside, slots, 0)
        return np.where(inside & (self.check[slots] == states), slots, -1)


def turn_keys(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, key`` of ``conv_id, turn, role, text``; equal keys mean equal roles and texts.

    Null roles and texts count as empty.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    words = F.lpad(F.hex(F.regexp_count(text, F.lit(_WORD))), 8, "0")
    return turns.select(F.col("conv_id").cast("long"), "turn", F.unhex(F.concat(digest, words)).alias("key"))


def _sequences(keyed: DataFrame, conversations: DataFrame) -> DataFrame:
    """``seq, block, n, first, ids``: equal conversations together, their ids in ascending blocks of bounded size."""
    ordered = F.sort_array(F.collect_list(F.struct("turn", F.hex("key").alias("key"))))["key"]
    texts = keyed.groupBy("conv_id").agg(F.unhex(F.array_join(ordered, "")).alias("seq"))
    ids = conversations.select(F.col("conv_id").cast("long")).where("conv_id IS NOT NULL").distinct()
    every = ids.join(texts, "conv_id", "left").select("conv_id", F.coalesce("seq", F.lit(b"")).alias("seq"))
    return every.groupBy("seq", F.shiftright("conv_id", 12).alias("block")).agg(
        F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("first"),
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"),
    )


def _in_common(before: bytes, after: bytes) -> tuple[int, bool]:
    """How many first turns two sequences share, and whether that is all of ``before``."""
    x, y = np.frombuffer(before, TURN), np.frombuffer(after, TURN)
    n = min(len(x), len(y))
    differ = np.flatnonzero(x[:n] != y[:n])
    n = int(differ[0]) if len(differ) else n
    return n, n == len(x)


def _cuts(dealt: DataFrame) -> dict[int, tuple[int, bool, int]]:
    """What every partition shares with its neighbours; a few numbers each.

    ``{partition: (turns in common with the last sequence before, whether that
    sequence is wholly in common, turns in common with the first one after)}``;
    -1 where there is no neighbour.
    """

    @F.pandas_udf("common int, whole boolean")
    def compare(before: pd.Series, after: pd.Series) -> pd.DataFrame:
        out = [(-1, False) if a is None else _in_common(a, b) for a, b in zip(before, after, strict=True)]
        return pd.DataFrame(out, columns=["common", "whole"])

    ends = dealt.groupBy("range").agg(F.min("seq").alias("low"), F.max("seq").alias("high"))
    before = ends.withColumn("before", F.lag("high").over(Window.orderBy("range")))
    rows = before.select("range", compare("before", "low").alias("c")).orderBy("range").collect()
    following = [*(r["c"]["common"] for r in rows[1:]), -1][: len(rows)]
    return {r["range"]: (r["c"]["common"], r["c"]["whole"], after) for r, after in zip(rows, following, strict=True)}


def _turn_numbers(digests: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """Dense numbers of the turns by where they first occur, level by level, so that siblings lie close together."""
    order = np.argsort(depth, kind="stable")
    _, first, found = np.unique(digests[order], return_index=True, return_inverse=True)
    number = np.empty(len(first), np.int64)
    number[np.argsort(first)] = np.arange(len(first))
    code = np.empty(len(digests), np.int64)
    code[order] = number[found]
    return code


def _range_nodes(seqs: list[bytes], n: np.ndarray, first: np.ndarray, ends: list[str], cut: tuple[int, bool, int]) -> pd.DataFrame:
    """All nodes of one range of distinct, sorted sequences, each with ``n`` conversations.

    Nodes that other ranges have too carry a digest of their turns in ``node``
    and only this range's part of every figure.
    """
    lengths = np.array([len(s) // TURN.itemsize for s in seqs])
    all_turns = np.frombuffer(b"".join(seqs), TURN)
    offset = np.cumsum(lengths) - lengths
    code = _turn_numbers(all_turns["digest"], np.arange(len(all_turns)) - np.repeat(offset, lengths))
    trie = DoubleArrayTrie(int(code.max(initial=0)) + 1)
    state, levels = np.zeros(len(seqs), np.int64), [np.zeros(1, np.int64)]
    alive = np.flatnonzero(lengths > 0)
    while len(alive):
        turns = code[offset[alive] + len(levels) - 1]
        trie.grow(state[alive], turns)
        state[alive] = trie.step(state[alive], turns)
        levels.append(np.unique(state[alive]))
        alive = alive[lengths[alive] > len(levels) - 1]

    # Walk all sequences through the finished arrays.
    size = len(trie.check)
    convs, smallest = np.zeros(size, np.int64), np.full(size, np.iinfo(np.int64).max)
    words, depth = np.zeros(size, np.int64), np.zeros(size, np.int64)
    state, paths = np.zeros(len(seqs), np.int64), {0: [0], len(seqs) - 1: [0]}
    alive = np.arange(len(seqs))
    for level in range(len(levels)):
        np.add.at(convs, state[alive], n[alive])
        np.minimum.at(smallest, state[alive], first[alive])
        alive = alive[lengths[alive] > level]
        at = offset[alive] + level
        state[alive] = trie.step(state[alive], code[at])
        words[state[alive]], depth[state[alive]] = all_turns["words"][at], level + 1
        for row, path in paths.items():
            if lengths[row] > level:
                path.append(int(state[row]))

    common, whole, after = cut
    left, right = paths[0], paths[len(seqs) - 1]
    own = np.ones(size, np.int64)  # nodes that no range before has
    own[left[: common + 1]] = 0
    below, children = np.zeros(size, np.int64), np.zeros(size, np.int64)
    for nodes in levels[1:]:
        np.add.at(below, trie.check[nodes], 1)
        np.add.at(children, trie.check[nodes], own[nodes])
    leaves = (below == 0).astype(np.int64)
    if whole:  # the last conversation before goes on here, so it was no leaf
        leaves[left[common]] -= 1
    saved = words * (convs - own)
    for nodes in reversed(levels[1:]):
        np.add.at(leaves, trie.check[nodes], leaves[nodes])
        np.add.at(saved, trie.check[nodes], saved[nodes])

    names = np.full(size, None, object)
    for row, path, upto in ((0, left, common), (len(seqs) - 1, right, after)):
        so_far = hashlib.sha256()
        for level in range(upto + 1):
            so_far.update(seqs[row][(level - 1) * TURN.itemsize : level * TURN.itemsize] if level else b"")
            names[path[level]] = so_far.copy().digest()
    hashes = np.full(size, None, object)
    hashes[state] = ends
    slots = np.concatenate(levels)
    parents = trie.check[slots]
    closed = np.array([name is None for name in names[parents]]) & (slots > 0)
    return pd.DataFrame({
        "conv_id": smallest[slots], "depth": depth[slots], "parent_conv_id": pd.Series(smallest[parents], dtype="Int64").where(closed),
        "n_convs": convs[slots], "n_children": children[slots], "n_leaves": leaves[slots], "saved_tokens": saved[slots],
        "ends_sha256": hashes[slots], "node": names[slots], "parent": np.where(slots > 0, names[parents], None),
    })


def _partition_nodes(batches: Iterator[pd.DataFrame], cuts: dict[int, tuple[int, bool, int]], trie_turns: int) -> Iterator[pd.DataFrame]:
    """The nodes of one partition of sorted sequences, a range of about ``trie_turns`` turns at a time."""
    seqs, n, first, ends, turns, before, where = [], [], [], [], 0, None, 0

    def nodes(after: int) -> pd.DataFrame:
        return _range_nodes(seqs, np.array(n), np.array(first), [h.hexdigest() for h in ends], (*before, after))

    for batch in batches:
        for seq, count, smallest, ids, where in batch.itertuples(index=False):
            if seqs and seq == seqs[-1]:
                ends[-1].update(b"," + ids.encode())
                n[-1] += count
                continue
            before = before or cuts[where][:2]
            if turns >= trie_turns:
                shared = _in_common(seqs[-1], seq)
                yield nodes(shared[0])
                seqs, n, first, ends, turns, before = [], [], [], [], 0, shared
            seqs.append(seq)
            n.append(count)
            first.append(smallest)
            ends.append(hashlib.sha256(ids.encode()))
            turns += 1 + len(seq) // TURN.itemsize
    if seqs:
        yield nodes(cuts[where][2])


def prefix_nodes(keyed: DataFrame, conversations: DataFrame, ranges: int | None = None, trie_turns: int = TRIE_TURNS) -> DataFrame:
    """One row per distinct beginning of the conversations, from the empty one on.

    ``keyed`` holds the turns as :func:`turn_keys` gives them, ordered by ``turn``
    (null first, ties by key); ``conversations`` lists every ``conv_id``, also those
    without turns.  Null ids and repeated ones of ``conversations`` are ignored;
    without any there are no rows.  A conversation has to fit into one task, at 20
    bytes a turn.

    Columns: ``conv_id`` (smallest member), ``depth`` (turns), ``parent_conv_id``,
    ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes below, itself
    included), ``saved_tokens`` (words that need no second processing at or below:
    for every node its last turn's words for each member but one) and
    ``ends_sha256`` (of the ids of members that end here).
    """
    checkpoint_root(keyed.sparkSession)
    rows = _sequences(keyed, conversations)
    dealt = rows.repartitionByRange(ranges, "seq") if ranges else rows.repartitionByRange("seq")
    dealt = dealt.sortWithinPartitions("seq", "block").withColumn("range", F.spark_partition_id()).checkpoint()
    cuts = _cuts(dealt)

    def nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _partition_nodes(batches, cuts, trie_turns)

    found = dealt.select("seq", "n", "first", "ids", "range").mapInPandas(
        nodes, "conv_id long, depth long, parent_conv_id long, " + "".join(f"{c} long, " for c in _FIGURES)
        + "ends_sha256 string, node binary, parent binary",
    ).checkpoint()
    shared = found.where("node IS NOT NULL").groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.max("ends_sha256").alias("ends_sha256"), *[F.sum(c).alias(c) for c in _FIGURES]
    ).checkpoint()
    every = found.where("node IS NULL").drop("node").unionByName(
        shared.withColumn("parent_conv_id", F.lit(None).cast("long")).drop("node")
    )
    above = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("_above"))
    return every.join(above, "parent", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "_above").alias("parent_conv_id"), *_FIGURES,
        F.coalesce("ends_sha256", F.lit(_EMPTY_HASH)).alias("ends_sha256"),
    )
