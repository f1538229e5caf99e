"""Find passages that an earlier document has too, small edits included.

1. Every document gives seeds: hashes of ``SEED`` words in a row, the smallest of
   each ``WINDOW`` neighbours, so any run of ``SEED + WINDOW - 1`` equal words has one.
   Hashes of several seeds in a row are seeds too.  Copies of a whole text are set
   aside first: they repeat all of the first document that has it.
2. Seeds link each document with the first one that has the same seed.  Where phrases
   of a passage occur one by one in still earlier documents, the longer seeds
   lead to the document that has them together.
3. Linked documents are compared on all runs of ``MATCH`` words that both have.  These
   matches are chained in order.  A match adds its words and pays for
   the gap before it; a Fenwick tree over the positions in the earlier document finds
   the best chain to continue.
4. The words between and around chained matches are aligned, and passages alike
   enough are reported.  A chain of too little identity is cut at its widest gap.

Linking to the first holder only keeps the links of a passage that thousands
of documents share at one per document.  The busiest seeds, found in a sample, are
spread over all tasks; their first holders are few enough to send to each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnview.llm.word_hashes import shingle_hashes, word_hashes

SEED, WINDOW = 4, 5
RUNS = 4, 8  # seeds in a row that make a longer one
PLACE_BITS = 11
MATCH = 3
LEAST_WORDS = 40
LEAST_IDENTITY = 0.8
_GAP = 0.25  # cost of a skipped word on either side
_EDIT = LEAST_IDENTITY / (1 - LEAST_IDENTITY)  # equal words that make up for an edited one
_REACH = 4  # edited words in a row that an alignment goes on after
#: Seeds that are spread; any other holds at most about this fraction of all rows.
BUSIEST = 1000
_SAMPLED = 64  # one document in so many is searched for them
_LEAST_SPAN = 9  # words between the first and last link of documents that are compared

Match = tuple[int, int]


def seeds(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the seeds that some window of neighbours selects."""
    hashes = shingle_hashes(words, SEED)
    if not len(hashes):
        return np.zeros(0, np.int64), hashes
    width = min(WINDOW, len(hashes))
    at = _smallest(hashes, width)
    return at, hashes[at]


def _smallest(hashes: np.ndarray, width: int) -> np.ndarray:
    """Positions of the smallest hash of every ``width`` neighbours."""
    n = len(hashes) - width + 1
    least, at = hashes[:n].copy(), np.arange(n)
    for k in range(1, width):
        smaller = hashes[k : k + n] < least
        np.copyto(least, hashes[k : k + n], where=smaller)
        np.copyto(at, np.arange(k, k + n), where=smaller)
    chosen = np.zeros(len(hashes), bool)
    chosen[at] = True
    return np.flatnonzero(chosen)


def all_seeds(words: np.ndarray) -> np.ndarray:
    """Single seeds and several in a row, each hash once.

    The lowest bit tells those in a row, the next ``PLACE_BITS`` the place (from
    zero again every 2048 words), the others are the hash.  One number takes half the room of two.
    """
    at, hashes = seeds(words)
    places, found = [at << 1], [hashes]
    for n in RUNS:
        if len(hashes) >= n:
            longer = shingle_hashes(hashes, n) + np.uint64(n)
            chosen = _smallest(longer, min(n, len(longer)))
            places.append(at[chosen] << 1 | 1)
            found.append(longer[chosen])
    low = PLACE_BITS + 1
    different, first = np.unique(np.concatenate(found) >> np.uint64(low), return_index=True)
    return different << np.uint64(low) | (np.concatenate(places)[first] & (1 << low) - 1).astype(np.uint64)


class _Fenwick:
    """Largest value among positions up to a limit."""

    def __init__(self, size: int):
        self.best: list[tuple[float, int]] = [(0.0, -1)] * (size + 1)

    def put(self, at: int, value: tuple[float, int]) -> None:
        at, best, size = at + 1, self.best, len(self.best)
        while at < size and best[at] < value:  # every later entry covers this one
            best[at] = value
            at += at & -at

    def up_to(self, at: int) -> tuple[float, int]:
        found = (0.0, -1)
        while at > 0:
            found = max(found, self.best[at])
            at &= at - 1
        return found


def chains(matches: list[Match]) -> list[list[Match]]:
    """Cut the matches of two documents into collinear chains, best first.

    Positions ascend on both sides within a chain.  The score is ``MATCH`` per
    match less ``_GAP`` for each word skipped on either side.  Since that cost
    is a difference of positions, a prefix maximum over the second side suffices.
    """
    matches = sorted(set(matches))
    order = {j: r for r, j in enumerate(sorted({j for _, j in matches}))}
    tree, score, before = _Fenwick(len(order)), [0.0] * len(matches), [-1] * len(matches)
    at = 0
    while at < len(matches):
        end = at
        while end < len(matches) and matches[end][0] == matches[at][0]:
            i, j = matches[end]
            value, previous = tree.up_to(order[j])
            gained = value - _GAP * (i + j)
            score[end], before[end] = (MATCH + gained, previous) if previous >= 0 and gained > 0 else (MATCH, -1)
            end += 1
        for n in range(at, end):  # matches at one position cannot follow each other
            i, j = matches[n]
            tree.put(order[j], (score[n] + _GAP * (i + j), n))
        at = end
    found, used = [], [False] * len(matches)
    for n in sorted(range(len(matches)), key=lambda n: (-score[n], n)):
        chain = []
        while n >= 0 and not used[n]:
            used[n] = True
            chain.append(matches[n])
            n = before[n]
        if chain:
            found.append(chain[::-1])
    return found


def _common(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, a row of the table at a time in the bits of an integer."""
    places: dict[int, int] = {}
    for n, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << n
    every = (1 << len(a)) - 1
    row = every
    for y in b:
        here = row & places.get(y, 0)
        row = (row + here | row - here) & every
    return len(a) - row.bit_count()


def _further(a: list[int], b: list[int], i: int, j: int, step: int) -> tuple[int, int, int]:
    """Where an alignment that has reached ``i, j`` ends, and the equal words it gains.

    It goes on after edits that the equal words behind them make up for.
    """
    steps = sorted(((x, y) for x in range(_REACH + 1) for y in range(_REACH + 1)), key=lambda e: (max(e), e[0] != e[1], e))
    inside = lambda i, j: 0 <= i < len(a) and 0 <= j < len(b)
    best, best_score, equal, score = (i, j, 0), 0.0, 0, 0.0
    while True:
        while inside(i, j) and a[i] == b[j]:
            i, j, equal, score = i + step, j + step, equal + 1, score + 1
        if score >= best_score:
            best, best_score = (i, j, equal), score
        for x, y in steps[1:]:
            k, l = i + x * step, j + y * step
            if inside(k, l) and inside(k + step, l + step) and a[k] == b[l] and a[k + step] == b[l + step]:
                i, j, score = k, l, score - _EDIT * max(x, y)
                break
        else:
            return best
        if score < best_score - _EDIT * _REACH:
            return best


def align(a: list[int], b: list[int], chain: list[Match]) -> tuple[int, int, int, int, int]:
    """``(a_start, a_stop, b_start, b_stop, equal)`` of the passages around a chain, ``equal`` words matching."""
    i, j = chain[0]
    start_i, start_j, equal = _further(a, b, i - 1, j - 1, -1)
    for next_i, next_j in chain:
        if next_i > i and next_j > j:
            between = a[i:next_i], b[j:next_j]
            equal += len(between[0]) if between[0] == between[1] else _common(*between)
            i, j = next_i, next_j
        while i < len(a) and j < len(b) and a[i] == b[j]:
            i, j, equal = i + 1, j + 1, equal + 1
    i, j, more = _further(a, b, i, j, 1)
    return start_i + 1, i, start_j + 1, j, equal + more


def shared_runs(a: np.ndarray, b: np.ndarray) -> list[Match]:
    """Runs of ``MATCH`` words of ``a`` with their first place in ``b``; of overlapping ones, every ``MATCH``-th and the last."""
    here, there = shingle_hashes(a, MATCH), shingle_hashes(b, MATCH)
    if not len(here) or not len(there):
        return []
    known, first = np.unique(there, return_index=True)
    at = np.minimum(np.searchsorted(known, here), len(known) - 1)
    i = np.flatnonzero(known[at] == here)
    j = first[at[i]]
    begins = np.ones(len(i) + 1, bool)
    begins[1:-1] = (np.diff(i) != 1) | (np.diff(j) != 1)
    since = np.arange(len(i)) - np.maximum.accumulate(np.where(begins[:-1], np.arange(len(i)), 0))
    kept = (since % MATCH == 0) | begins[1:]
    return list(zip(i[kept].tolist(), j[kept].tolist(), strict=True))


def passages(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int, int, int, int, float]]:
    """``(start, stop, source_start, source_stop, equal, identity)`` of the passages of ``a`` that ``b`` has too."""
    words, source = a.tolist(), b.tolist()
    found: list[tuple[int, int, int, int, int, float]] = []
    waiting = chains(shared_runs(a, b))[::-1]
    while waiting:
        chain = waiting.pop()
        (i, j), (k, l) = chain[0], chain[-1]
        if min(k - i, l - j) < _LEAST_SPAN or any(p[0] <= i < p[1] and p[2] <= j < p[3] for p in found):
            continue
        start, stop, source_start, source_stop, equal = align(words, source, chain)
        if equal < LEAST_WORDS:
            continue
        identity = equal / max(stop - start, source_stop - source_start)
        if identity >= LEAST_IDENTITY:
            found.append((start, stop, source_start, source_stop, equal, identity))
        else:
            gaps = [max(y[0] - x[0], y[1] - x[1]) for x, y in zip(chain, chain[1:])]
            cut = gaps.index(max(gaps)) + 1
            waiting += [chain[cut:], chain[:cut]]
    return found


_SEED = "seed long, doc_id long, spread long"
_PASSAGE = (
    "doc_id long, start int, stop int, source_id long, source_start int, source_stop int, equal_words int, identity double"
)


def _hash(seed: str) -> Column:
    return F.shiftright(seed, PLACE_BITS + 1)


def _seed_rows(busy: np.ndarray) -> Callable:
    """Seeds of each document; those whose hash is in ``busy`` have the document's id as ``spread``, others null."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [all_seeds(word_hashes(t)) for t in batch["text"]]
            seed = np.concatenate([*found, np.zeros(0, np.uint64)]).view(np.int64)
            doc_id = pd.Series(np.repeat(batch["doc_id"].to_numpy(), [len(h) for h in found]), dtype="Int64")
            yield pd.DataFrame({"seed": seed, "doc_id": doc_id, "spread": doc_id.where(np.isin(seed >> PLACE_BITS + 1, busy))})

    return rows


def _busiest(texts: DataFrame) -> np.ndarray:
    """The most frequent seeds of a sample.  They only balance the work: every seed is matched the same way."""
    sample = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(_SAMPLED)) == 0)
    counts = sample.mapInPandas(_seed_rows(np.zeros(0, np.int64)), _SEED).groupBy(_hash("seed").alias("hash")).count().where("count > 1")
    return np.array([r["hash"] for r in counts.orderBy(F.desc("count"), "hash").limit(BUSIEST).collect()], np.int64)


def _linked(texts: DataFrame) -> DataFrame:
    """``doc_id, source_id``: documents with the first ones that have seeds of theirs, if these may be part of a passage."""
    rows = texts.mapInPandas(_seed_rows(_busiest(texts)), _SEED).repartition(_hash("seed"), "spread")
    # Both branches read this exchange, since a key that is never null adds no filter below it.
    here, is_busy = F.struct("doc_id", "seed"), F.col("spread").isNotNull()
    key = F.coalesce(F.when(is_busy, _hash("seed")), F.lit(0)).alias("hash")
    busy = rows.groupBy(key).agg(F.min(F.when(is_busy, here)).alias("busy_first"))
    first = rows.withColumn("first", F.min(here).over(Window.partitionBy(_hash("seed"), "spread")))
    first = first.join(F.broadcast(busy), _hash("seed") == F.col("hash"), "left")
    first = first.withColumn("first", F.when(is_busy, F.col("busy_first")).otherwise(F.col("first"))).where("first.doc_id < doc_id")
    i, j = (F.shiftright(seed, 1).bitwiseAND((1 << PLACE_BITS) - 1) for seed in ("seed", "first.seed"))
    pairs = first.groupBy("doc_id", F.col("first.doc_id").alias("source_id")).agg(
        F.max(F.col("seed").bitwiseAND(1)).alias("longer"), F.least(F.max(i) - F.min(i), F.max(j) - F.min(j)).alias("span")
    )
    # Most pairs share a phrase only; their few links lie too close for a passage.
    return pairs.where((F.col("longer") == 1) | (F.col("span") >= _LEAST_SPAN)).select("doc_id", "source_id")


def _passage_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows, last, source = [], None, None
        for r in batch.itertuples():
            if r.there != last:  # documents with the same source mostly follow each other
                last, source = r.there, word_hashes(r.there)
            for start, stop, source_start, source_stop, equal, identity in passages(word_hashes(r.here), source):
                rows.append((r.doc_id, start, stop, r.source_id, source_start, source_stop, equal, identity))
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in _PASSAGE.split(", ")])


def _whole_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Passages that are whole texts, of documents that copy the one named ``copied``."""
    for batch in batches:
        n = batch["text"].map(lambda t: len(word_hashes(t))).astype(int)
        rows = {"doc_id": batch["doc_id"], "start": 0, "stop": n, "source_id": batch["copied"]}
        found = pd.DataFrame(rows | {"source_start": 0, "source_stop": n, "equal_words": n, "identity": 1.0})
        yield found[n >= LEAST_WORDS]


def fuzzy_passages(docs: DataFrame) -> DataFrame:
    """Passages of at least ``LEAST_WORDS`` equal words that an earlier document has too.

    ``doc_id, start, stop`` is the passage in words (lower-cased runs of letters,
    digits and underscores), ``source_id, source_start, source_stop`` the one it
    repeats in a document with a smaller id, ``identity`` the equal words' share of
    the longer side.  Null and short texts have none.  Rows without an id are
    skipped, and rows that repeat an id count as one document.  A copy of a whole
    text has one passage, all of it, from the first document with that text.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")
    whole = texts.select("doc_id", F.md5("text").alias("digest"), F.octet_length("text").alias("size"))
    first = whole.groupBy("digest", "size").agg(F.min("doc_id").alias("copied"), F.max("doc_id").alias("last"))
    copies = whole.join(first.where("copied < last"), ["digest", "size"]).where("copied < doc_id").select("doc_id", "copied")
    pairs = _linked(texts.join(copies, "doc_id", "left_anti"))

    sides = pairs.join(texts, "doc_id").withColumnRenamed("text", "here")
    # The same exchange of the texts serves both joins.
    sides = sides.alias("p").join(texts.alias("s"), F.col("p.source_id") == F.col("s.doc_id")).select("p.*", F.col("s.text").alias("there"))
    copied = texts.join(copies, "doc_id").mapInPandas(_whole_rows, _PASSAGE)
    return sides.mapInPandas(_passage_rows, _PASSAGE).unionByName(copied).distinct()
