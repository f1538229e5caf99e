"""Find benchmark items inside documents, also when their parts are reordered.

Greedy string tiling compares one document with one item: the longest run of
words that both have and neither has used yet is marked as a tile, again and
again until no run of ``SHORTEST`` words is left.  The share of the item's words
under tiles decides.  Tiles may come in any order, so shuffled sentences count.

Only pairs that share a seed, ``SHORTEST`` words in a row, can have a tile.  A
bitmap of fixed size tells each task which seeds may belong to an item; the
stretches of a document around them are joined with the items on the seeds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnview.llm.word_hashes import shingle_hashes, word_hashes
from learnview.session import checkpoint_root

SHORTEST = 5
COVERAGE = 0.6

#: Bits of the seed bitmap that every task gets (8 MB).  More seeds than bits
#: make it less selective, never wrong.
_BITS = 26
_TILES = "array<struct<item_start:int,doc_start:int,length:int>>"
_BASE = np.uint64(0x9E3779B97F4A7C15)


class _Run:
    """Karp-Rabin hashes of a word array whose marked words no longer match."""

    def __init__(self, words: np.ndarray):
        self.words, self.free = words, words != 0
        powers = np.full(len(words) + 1, _BASE)
        powers[0] = 1
        self.powers = np.multiply.accumulate(powers)
        # hash(i, n) * powers[i] == sums[i + n] - sums[i]; shifted to the last power instead of divided.
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * self.powers[:-1], dtype=np.uint64)])

    def hashes(self, length: int, top: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of free runs of ``length`` words, and their hashes."""
        marked = np.concatenate([[0], np.cumsum(~self.free)])
        at = np.flatnonzero(marked[length:] == marked[:-length])
        return at, (self.sums[at + length] - self.sums[at]) * top[len(top) - 1 - at]


def tiles(doc: np.ndarray, item: np.ndarray, shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """``(item_start, doc_start, length)`` of greedy tiles; word 0 matches nothing."""
    a, b = _Run(item), _Run(doc)
    top = max(a.powers, b.powers, key=len)
    found, longest = [], min(len(item), len(doc))

    def match(length: int) -> tuple[int, int] | None:
        at_a, hash_a = a.hashes(length, top)
        at_b, hash_b = b.hashes(length, top)
        for i in np.flatnonzero(np.isin(hash_a, hash_b)):
            j = at_b[(hash_b == hash_a[i]).argmax()]
            if (item[at_a[i] : at_a[i] + length] == doc[j : j + length]).all():
                return int(at_a[i]), int(j)
        return None

    while longest >= shortest:
        # A free run that matches contains shorter ones that do, so the longest is found by bisection.
        low, high, best = shortest, longest, None
        while low <= high:
            middle = (low + high) // 2
            if (here := match(middle)) is not None:
                best, low = (*here, middle), middle + 1
            else:
                high = middle - 1
        if best is None:
            break
        i, j, longest = best
        a.free[i : i + longest] = b.free[j : j + longest] = False
        found.append(best)
    return found


def _items(benchmark: DataFrame) -> DataFrame:
    """``item_id, words, seeds`` of the items with at least ``SHORTEST`` words."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = batch["text"].map(word_hashes)
            seeds = words.map(lambda w: np.unique(shingle_hashes(w, SHORTEST)).view(np.int64))
            yield pd.DataFrame({"item_id": batch["item_id"], "words": words.map(lambda w: w.view(np.int64)), "seeds": seeds})

    rows = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null")
    return rows.mapInPandas(hashed, "item_id long, words array<long>, seeds array<long>").where(F.size("seeds") > 0)


def _bitmap(items: DataFrame) -> np.ndarray:
    """One bit for the leading ``_BITS`` bits of every seed; at most ``2**(_BITS - 6)`` rows reach the driver."""
    seeds = items.select(F.explode("seeds").alias("seed"))
    places = seeds.select(F.shiftrightunsigned("seed", 64 - _BITS).alias("place"))
    bits = places.groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits"))
    bitmap = np.zeros(1 << _BITS - 6, np.int64)
    for row in bits.collect():
        bitmap[row["word"]] = row["bits"]
    return bitmap.view(np.uint64)


def _stretches(docs: DataFrame, bitmap: np.ndarray) -> DataFrame:
    """``doc_id, seeds, words, places``: possible seeds of each document and the words under them.

    ``places`` are the words' positions; a word 0 stands where others were left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = shared.value
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                words = word_hashes(text)
                seeds = shingle_hashes(words, SHORTEST)
                place = seeds >> np.uint64(64 - _BITS)
                at = np.flatnonzero(bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1))
                if len(at):
                    kept = np.unique(at[:, None] + np.arange(SHORTEST))
                    gaps = np.flatnonzero(np.diff(kept) > 1) + 1
                    rows.append(
                        (
                            doc_id,
                            np.unique(seeds[at]).view(np.int64),
                            np.insert(words[kept], gaps, 0).view(np.int64),
                            np.insert(kept, gaps, -1).astype(np.int32),
                        )
                    )
            yield pd.DataFrame(rows, columns=["doc_id", "seeds", "words", "places"])

    texts = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")
    return texts.mapInPandas(stretches, "doc_id long, seeds array<long>, words array<long>, places array<int>")


def contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """``doc_id, item_id, coverage, tiles`` for every document that holds most of a benchmark item.

    ``coverage`` is the share of the item's words under tiles; pairs reaching
    the threshold are returned.  Words are compared in lower case, without
    punctuation.  Items with fewer than five words are not searched for, and
    rows without an id or text are skipped.  Repeated documents are reported once.
    """
    checkpoint_root(docs.sparkSession)
    items = _items(benchmark)
    found = _stretches(docs, _bitmap(items)).checkpoint()
    seeds = items.select("item_id", F.explode("seeds").alias("seed"))
    pairs = found.select("doc_id", F.explode("seeds").alias("seed")).join(seeds, "seed").select("doc_id", "item_id").distinct()
    wanted = pairs.join(found.select("doc_id", "words", "places"), "doc_id").join(
        items.select("item_id", F.col("words").alias("item")), "item_id"
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for r in batch.itertuples():
                item = r.item.view(np.uint64)
                marked = tiles(r.words.view(np.uint64), item)
                share = sum(n for *_, n in marked) / len(item)
                if share >= coverage:
                    where = [{"item_start": i, "doc_start": int(r.places[j]), "length": n} for i, j, n in marked]
                    rows.append((r.doc_id, r.item_id, share, where))
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "coverage", "tiles"])

    return wanted.mapInPandas(compare, f"doc_id long, item_id long, coverage double, tiles {_TILES}").dropDuplicates(
        ["doc_id", "item_id"]
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item; rows without an id stay."""
    leaks = contaminated(docs, benchmark, coverage).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)
