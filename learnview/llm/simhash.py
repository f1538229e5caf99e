"""Near-duplicate documents by SimHash fingerprints.

Two 64-bit fingerprints that differ in at most ``d`` bits differ in at most
``d`` of their eight bytes, so they share at least ``8 - d`` bytes at the same
positions.  The inverted index is keyed by every choice of ``8 - d`` positions
with their bytes: a posting list holds exactly the fingerprints that reach the
guaranteed count of shared bytes, without tallying pairs that share fewer.  Its
length is bounded too, since only ``d`` bytes are free.  Inside a list the bit
distance is verified by looking up the few fingerprints half-way, so a large
group of near copies costs no quadratic pairing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnview.llm.components import connected_components
from learnview.session import checkpoint_root

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_CHUNK = 1 << 14  # shingles whose bits are counted at a time


def simhash(text: str | None, size: int = 3) -> int:
    """The signed 64-bit fingerprint of a text's shingles of ``size`` words.

    A bit is set when more than half of the shingle hashes (repeats included)
    have it.  A shorter text is one shingle; a text without words gives 0.
    """
    words = _WORD.findall((text or "").translate(_LOWER))
    size = min(size, len(words)) or 1
    n = len(words) - size + 1 if words else 0
    counts = np.zeros(64, np.int64)
    for at in range(0, n, _CHUNK):
        some = words[at : at + _CHUNK + size - 1]
        shingles = map(" ".join, zip(*(some[i:] for i in range(size)), strict=False))
        hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, size: int = 3) -> Column:
    """:func:`simhash` of a text column."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: simhash(t, size)).astype("int64")

    return of(F.coalesce(text, F.lit("")))


def _postings(fingerprints: DataFrame, bits: int) -> DataFrame:
    """``(positions, shared, members)`` of every posting list with at least two fingerprints."""
    keys = []
    for free in combinations(range(8), bits):
        mask = ~sum(0xFF << 8 * i for i in free)
        mask = (mask & (1 << 64) - 1) - (1 << 64 if mask & 1 << 63 else 0)
        keys.append(F.struct(F.lit(sum(1 << i for i in free)).alias("free"), F.col("fp").bitwiseAND(F.lit(mask)).alias("shared")))
    listed = fingerprints.select("fp", "node", F.explode(F.array(*keys)).alias("key"))
    lists = listed.groupBy("key.free", "key.shared").agg(F.collect_list(F.struct("fp", "node")).alias("members"))
    return lists.where(F.size("members") > 1)


def _links(members: list[tuple[int, int]], free: int, bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect exactly the members within ``bits`` bits of each other, directly or through others.

    Flipping half the allowed bits (rounded up) in one and the rest in the
    other makes two such fingerprints meet, so each member is linked to the
    first one seen at every fingerprint it reaches that way.
    """
    places = [1 << 8 * i + b for i in range(8) if free >> i & 1 for b in range(8)]
    reach = [[sum(c) for n in range(k + 1) for c in combinations(places, n)] for k in ((bits + 1) // 2, bits // 2)]
    near: dict[int, list[int]] = {}
    found = set()
    if reach[0] == reach[1]:  # an even distance: everyone who reaches a point is within it of everyone else
        first: dict[int, int] = {}
        for fp, node in members:
            found |= {(node, first.setdefault(fp ^ flip, node)) for flip in reach[0]}
    else:
        for fp, node in members:
            for flip in reach[1]:
                near.setdefault(fp ^ flip, []).append(node)
        for fp, node in members:
            found |= {(node, other) for flip in reach[0] for other in near.get(fp ^ flip, ())}
    return ((a, b) for a, b in found if a != b)


def near_duplicates(docs: DataFrame, size: int = 3, bits: int = 2) -> DataFrame:
    """``doc_id, fp, component_id`` per row: documents linked by fingerprints at most ``bits`` bits apart.

    ``component_id`` is the smallest ``doc_id`` reachable over such links, the
    row's own included.  Null and empty texts have fingerprint 0 and are
    linked like any other.  Rows with a null ``doc_id`` get a component only
    from other rows with their fingerprint's links, else null.
    """
    checkpoint_root(docs.sparkSession)
    prints = docs.select(F.col("doc_id").cast("long"), fingerprint(F.col("text"), size).alias("fp")).checkpoint()
    # Equal fingerprints are one node, named by its smallest document.
    nodes = prints.groupBy("fp").agg(F.min("doc_id").alias("node")).where("node is not null")

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = set()
            for free, members in zip(batch["free"], batch["members"], strict=True):
                found.update(_links([(m["fp"], m["node"]) for m in members], free, bits))
            yield pd.DataFrame(list(found), columns=["a", "b"], dtype="int64")

    edges = _postings(nodes, bits).select("free", "members").mapInPandas(link, "a long, b long")
    components = connected_components(edges, "a", "b")
    named = nodes.join(components, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fp", "left").select("doc_id", "fp", "component_id")


def fingerprint_hex(fp: Column) -> Column:
    """A fingerprint as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fp), 16, "0"))
