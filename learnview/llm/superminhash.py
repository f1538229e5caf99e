"""Near-duplicate documents by SuperMinHash signatures.

A document is its set of word shingles.  Every shingle draws a random permutation
of the signature's places and leaves its j-th rank, plus a random fraction, at the
j-th of them; each place keeps the smallest value.  Ranks of one shingle differ, so
signatures vary less than independent minima, and a document with many shingles is
done after the first few ranks.

Documents that agree on a whole band of the signature, and on most of one bit from
each of its places, may be similar.  Such pairs are never listed: a spanning forest
of them says which documents belong to one cluster, and the full sets of a cluster
meet once.  There a forest of the truly similar ones is grown, in which a document
is compared only with those not yet reached.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnview.llm.components import connected_components
from learnview.llm.tokens import _Remembered
from learnview.llm.word_hashes import shingle_hashes
from learnview.session import checkpoint_root

#: Two sets with a similarity of 0.8 share no band with a probability of 5e-8.
BANDS, ROWS = 32, 4
#: Nor do they differ in more bits of their sketches, with a probability of 3e-7.
UNLIKE = 32
#: Sets of one cluster that are compared in one task; larger clusters meet in pairs of such blocks.
BLOCK = 2_000
#: Ids that are sent to every task to pick texts; more are joined by a shuffle.
FEW_IDS = 2_000_000
_word_hash = _Remembered(xxhash.xxh64_intdigest)
_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)


def _mixed(x: np.ndarray) -> np.ndarray:
    """64 well-mixed bits for every number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles of ``size`` words, A-Z lower-cased.

    A text with fewer words is one shingle; one without words has none.
    """
    _word_hash.trim()
    words = np.array(list(map(_word_hash.__getitem__, (text or "").encode().lower().split())), np.uint64)
    return np.unique(shingle_hashes(words, min(size, len(words)) or 1))


def signature(shingles: np.ndarray, places: int) -> np.ndarray:
    """The SuperMinHash signature: for each place a rank (upper half) and a random fraction (lower half)."""
    best = np.full(places, np.iinfo(np.uint64).max, np.uint64)
    each, order = np.arange(len(shingles)), None
    for rank in range(places if len(shingles) else 0):
        drawn = _mixed(shingles + np.uint64((rank + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        at = rank + ((drawn & _LOW) % np.uint64(places - rank)).astype(np.int64)
        if rank == 0:
            place, first = at, at
        else:
            if order is None:  # only now does the permutation matter
                order = np.empty((len(shingles), places), np.int16)
                order[:] = np.arange(places)
                order[each, 0], order[each, first] = first, 0
            place = order[each, at]
            order[each, at] = order[each, rank]
        np.minimum.at(best, place, (np.uint64(rank) << _HALF) | (drawn >> _HALF))
        if best.max() >> _HALF <= rank:
            break
    return best


def _bands(values: np.ndarray) -> np.ndarray:
    """One hash for every band of a signature."""
    rows = values.reshape(BANDS, ROWS)
    h = np.arange(1, BANDS + 1, dtype=np.uint64)
    for i in range(ROWS):
        h = _mixed(h * np.uint64(0x9E3779B97F4A7C15) + rows[:, i])
    return h.view(np.int64)


def _sketch(values: np.ndarray) -> np.ndarray:
    """One bit of every place of a signature, as two integers."""
    return np.packbits((values & np.uint64(1)).astype(bool)).view(np.int64)


def _summaries(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, n, node, bands, sketch``: ``node`` names the set, whoever has it."""

    @F.pandas_udf("n long, node binary, bands array<long>, sketch array<long>")
    def of(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            s = shingle_set(text, size)
            values = signature(s, BANDS * ROWS)
            out.append((len(s), xxhash.xxh3_128_digest(s.tobytes()), _bands(values), _sketch(values)))
        return pd.DataFrame(out, columns=["n", "node", "bands", "sketch"])

    return docs.select(F.col("doc_id").cast("long"), of(F.coalesce("text", F.lit(""))).alias("s")).select("doc_id", "s.*")


def _sets(docs: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """``node, shingles`` of the wanted ``nodes`` (``node, doc_id`` of one document that has the set)."""

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shingle_set(t, size) for t in batch["text"]]
            names = [xxhash.xxh3_128_digest(s.tobytes()) for s in found]
            yield pd.DataFrame({"node": names, "shingles": [s.view(np.int64) for s in found]})

    ids = nodes.select("doc_id").distinct().checkpoint()
    ids = F.broadcast(ids) if ids.count() <= FEW_IDS else ids
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(ids, "doc_id", "left_semi").select("text")
    found = texts.mapInPandas(sets, "node binary, shingles array<long>")
    return found.join(nodes.select("node"), "node", "left_semi").dropDuplicates(["node"])


def _forest(n: int, like: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Edges that join ``0 .. n - 1`` exactly as all pairs would for which ``like(i, others)`` holds."""
    edges, queue, rest = [], [], np.arange(n)
    while len(rest):
        if not queue:
            queue, rest = [int(rest[0])], rest[1:]
        i = queue.pop()
        found = like(i, rest)
        edges += [(i, int(j)) for j in rest[found]]
        queue += rest[found].tolist()
        rest = rest[~found]
    return edges


def _clusters(sets: DataFrame) -> DataFrame:
    """``node, component`` of sets that are joined by shared bands and like sketches."""

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([b for b in batches if len(b)] or [pd.DataFrame(columns=["bucket", "node", "sketch"])])
        nodes, edges = rows["node"].to_numpy(), []
        # Unsigned, as the bits of a negative number are counted without its sign.
        sketches = np.array(rows["sketch"].tolist(), np.int64).reshape(-1, 2).view(np.uint64)
        cuts = [0, *(np.flatnonzero(np.diff(rows["bucket"].to_numpy(np.int64))) + 1), len(rows)]
        for start, end in zip(cuts, cuts[1:], strict=False):
            some = sketches[start:end]
            near = _forest(end - start, lambda i, others: np.bitwise_count(some[others] ^ some[i]).sum(1) <= UNLIKE)
            edges += [(nodes[start + i], nodes[start + j]) for i, j in near]
        yield pd.DataFrame(edges, columns=["a", "b"])

    dealt = sets.select(F.explode("bands").alias("bucket"), "node", "sketch")
    shared = dealt.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("bucket"))).where("_n > 1")
    # The window leaves the rows of a bucket together.
    edges = shared.select("bucket", "node", "sketch").mapInPandas(join, "a binary, b binary").distinct()
    return connected_components(edges, "a", "b")


def _links(clustered: DataFrame, percent: int) -> DataFrame:
    """``a, b``: links between the documents ``first`` that join the similar sets of every cluster.

    ``clustered`` holds ``component, first, shingles``.
    """

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        sizes = rows["shingles"].map(len).to_numpy()
        values, number = np.unique(np.concatenate(rows["shingles"].to_list()), return_inverse=True)
        held, ids = np.split(number, np.cumsum(sizes)[:-1]), rows["first"].to_numpy()

        def like(i: int, others: np.ndarray) -> np.ndarray:
            smaller, larger = np.minimum(sizes[others], sizes[i]), np.maximum(sizes[others], sizes[i])
            found = 100 * smaller >= percent * larger
            if found.any():
                there = np.zeros(len(values), np.int64)
                there[held[i]] = 1
                some = others[found]
                starts = np.cumsum(sizes[some]) - sizes[some]
                shared = np.add.reduceat(there[np.concatenate([held[j] for j in some])], starts)
                found[found] = 100 * shared >= percent * (sizes[some] + sizes[i] - shared)
            return found

        return pd.DataFrame([(ids[i], ids[j]) for i, j in _forest(len(rows), like)], columns=["a", "b"], dtype="int64")

    blocks = clustered.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("first"), F.col("blocks")).cast("int")
    # Block i meets every other block j in the task (i, j) with i < j; a single block has the task (0, 0).
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    tasks = F.transform(others, lambda j: F.struct(F.least(own, j).alias("i"), F.greatest(own, j).alias("j")))
    met = clustered.join(blocks, "component").select(
        "component", "first", "shingles", F.explode(F.filter(tasks, lambda t: (F.col("blocks") == 1) | (t["i"] < t["j"]))).alias("task")
    )
    return met.groupBy("component", "task").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Documents are linked when their sets of ``size``-word shingles have at least
    ``percent`` percent of their union in common, which is checked on the full
    sets.  ``component_id`` is the smallest ``doc_id`` reachable over links, the
    row's own included, and ``kept`` marks that document.  Texts without words
    are linked with nothing.  A row without a ``doc_id`` takes the component of
    documents with the same set, else null.
    """
    checkpoint_root(docs.sparkSession)
    rows = _summaries(docs, size).checkpoint()
    named = rows.where("n > 0 AND doc_id IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("first"), *[F.first(c).alias(c) for c in ("bands", "sketch")]
    )
    named = named.checkpoint()
    clusters = _clusters(named)
    clustered = clusters.join(named.select("node", "first"), "node").checkpoint()
    sets = _sets(docs, clustered.select("node", F.col("first").alias("doc_id")), size)
    links = _links(clustered.join(sets, "node").select("component", "first", "shingles"), percent)
    joined = connected_components(links, "a", "b").withColumnRenamed("node", "first")
    components = named.select("node", "first").join(joined, "first", "left").select(
        "node", F.coalesce("component", "first").alias("component")
    )
    own = F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("doc_id"))
    grouped = rows.select("doc_id", "n", "node").join(components, "node", "left")
    return grouped.select("doc_id", F.col("n").alias("n_shingles"), own.alias("component_id")).withColumn(
        "kept", F.col("doc_id") == F.col("component_id")
    )
