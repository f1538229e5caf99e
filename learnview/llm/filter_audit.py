"""What a chain of document filters removes, in every order of the filters.

Five filters are judged on every document: too few words (A), too few different
words (B), too many capitals (C), markup characters (D) and copies of an earlier
text (E).  Their results are a mask of five bits, and the documents per mask answer
for all 120 orders at once.

Copies are found in radix tries of whole texts, which keep the smallest id at the
end of each text.  A trie per batch of rows settles copies that lie close together;
one text of each kind goes on to a trie that covers a range of beginnings.  The
ranges adapt to the texts: they are cut where samples of them lie dense, and by a
hash where more texts share a beginning than fit into one range.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTERS = "ABCDE"
_COPY = 1 << FILTERS.index("E")
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_MARKUP = b"#$%&*|"
#: Characters of a text that decide on its range.
BEGINNING = 64


def _shared(a: bytes, b: bytes) -> int:
    """How many bytes two texts begin with in common."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


class TextTrie:
    """A radix trie of byte strings with the smallest id at the end of each.

    A node is ``[smallest id or None, edges]``; ``edges`` maps the first byte of
    an edge to its whole label and the node below.
    """

    def __init__(self) -> None:
        self.root: list = [None, {}]

    def add(self, text: bytes, number: int) -> list:
        """Add a text; the node at its end, whose first item is the smallest id so far."""
        node, at = self.root, 0
        while at < len(text):
            edge = node[1].get(text[at])
            if edge is None:
                label, below = text[at:], [None, {}]
                node[1][text[at]] = label, below
            else:
                label, below = edge
                if not text.startswith(label, at):
                    n = _shared(label, text[at : at + len(label)])
                    below = [None, {label[n]: (label[n:], below)}]
                    label = label[:n]
                    node[1][text[at]] = label, below
            node, at = below, at + len(label)
        if node[0] is None or number < node[0]:
            node[0] = number
        return node


def failed_filters(text: str) -> int:
    """The mask of filters A to D that a text fails; bit 0 is filter A."""
    raw = text.encode()
    words = raw.split()  # at exactly the six ASCII white-space characters
    capitals = len(raw) - len(raw.translate(None, _CAPITALS))
    failed = (
        len(words) < 200,
        100 * len(set(words)) < 50 * len(words),
        100 * capitals > 2 * len(text),
        len(raw.translate(None, _MARKUP)) < len(raw),
    )
    return sum(1 << i for i, fails in enumerate(failed) if fails)


def _judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Masks of all rows; ``text`` is kept only where a smaller id may still have it elsewhere."""
    for batch in batches:
        trie = TextTrie()
        masks = batch["text"].map(failed_filters).to_numpy(np.int64)
        ends = [None if pd.isna(i) else trie.add(t.encode(), int(i)) for t, i in zip(batch["text"], batch["doc_id"], strict=True)]
        kept = []
        for row, (end, number) in enumerate(zip(ends, batch["doc_id"], strict=True)):
            copy = end is not None and end[0] < number
            masks[row] += _COPY * copy
            kept.append(end is not None and not copy)
        yield batch.assign(mask=masks, text=batch["text"].where(kept, None))


def _settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Masks with the copies among the texts of one range; memory holds the trie, not the rows."""
    trie, rows, ends = TextTrie(), [], []
    for batch in batches:
        ends += [None if t is None else trie.add(t.encode(), int(i)) for t, i in zip(batch["text"], batch["doc_id"], strict=True)]
        rows.append(batch[["doc_id", "part", "mask"]])
    if rows:
        there = pd.concat(rows)
        copies = [end is not None and end[0] < number for end, number in zip(ends, there["doc_id"], strict=True)]
        yield there.assign(mask=there["mask"] + _COPY * np.array(copies, np.int64))


def failed_masks(docs: DataFrame) -> DataFrame:
    """``doc_id, part, mask``: the filters that each row of ``docs`` fails; bit 0 of ``mask`` is filter A.

    ``docs`` holds ``doc_id``, ``text`` and ``source``, which becomes ``part``;
    other columns are ignored.  A null text or source counts as empty.  A row is
    a copy if a smaller ``doc_id`` has the same text: rows without an id are
    none and make none, nor do repeated rows with the same id.
    """
    text, part = F.coalesce("text", F.lit("")), F.coalesce(F.col("source").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), part.alias("part"), text.alias("text"))
    judged = rows.mapInPandas(_judge, "doc_id long, part string, text string, mask long")
    # Rows that are settled have no text and go anywhere.
    begins = F.coalesce(F.substring("text", 1, BEGINNING), F.hex(F.xxhash64("doc_id", "part")))
    dealt = judged.repartitionByRange(begins, F.xxhash64("text"))
    return dealt.mapInPandas(_settle, "doc_id long, part string, mask long")


_COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def _orders(counts: pd.DataFrame) -> pd.DataFrame:
    """Every step of every order for one part, from its few masks and their documents."""
    masks, n, good, toxic = (counts[c].to_numpy(np.int64) for c in ("mask", "n", "good", "toxic"))
    failures = np.array([int(m).bit_count() for m in masks])
    out = []
    orders = list(permutations(range(len(FILTERS))))
    for order in orders:
        earlier = 0
        for step, i in enumerate(order, 1):
            fails, gone = masks >> i & 1 == 1, masks & earlier != 0
            removed = fails & ~gone
            # Of all orders, each of k failed filters comes first in one out of k.
            share = (n[fails] * (len(orders) // failures[fails])).sum()
            earlier |= 1 << i
            out.append((
                "".join(FILTERS[j] for j in order), step, n[masks & earlier == 0].sum(), n[removed].sum(), n[fails & gone].sum(),
                n[masks == 1 << i].sum(), good[removed].sum(), toxic[removed].sum(), share,
            ))
    found = pd.DataFrame(out, columns=["filter_order", "step", *_COUNTS])
    found.insert(0, "part", counts["part"].iloc[0])
    return found


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of the five filters and step, with the documents it keeps and removes.

    ``kept`` and ``removed`` follow this step; ``redundant`` fail its filter but
    were removed earlier; ``unique_fails`` fail no other filter; ``good_lost`` and
    ``toxic_lost`` are removed here and labelled ``quality`` 1 or ``toxic`` 1;
    ``shapley`` adds up what the filter removes over all orders.  Documents
    without a label count as neither; of repeated labels the largest counts.
    An empty table gives no rows.
    """
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"),
        F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"),
    )
    counted = failed_masks(docs).join(known, "doc_id", "left").groupBy("part", "mask").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")
    )
    numbers = ", ".join(f"{c} long" for c in _COUNTS)
    return counted.groupBy("part").applyInPandas(_orders, f"part string, filter_order string, step int, {numbers}")
