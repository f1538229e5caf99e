"""The filter audit against running every order of filters on every document."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import permutations

from hypothesis import given, settings
from hypothesis import strategies as st

from learnview.llm.filter_audit import TextTrie, failed_masks, filter_interactions

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string, mask string"


def _fails(rows):
    """Letters of the filters that each row fails, by the plain definitions."""
    smallest = {}
    for i, t, *_ in rows:
        if i is not None:
            smallest[t or ""] = min(smallest.get(t or "", i), i)
    out = []
    for i, t, *_ in rows:
        t = t or ""
        words = WORD.findall(t)
        out.append({
            c for c, fails in {
                "A": len(words) < 200,
                "B": 100 * len(set(words)) < 50 * len(words),
                "C": 100 * len(re.findall("[A-Z]", t)) > 2 * len(t),
                "D": re.search(r"[#$%&*|]", t),
                "E": i is not None and smallest[t] < i,
            }.items() if fails
        })
    return out


def _audit(rows, labels):
    quality, toxic = ({r[0] for r in labels if r[n] == 1} for n in (1, 2))
    fails, found = _fails(rows), defaultdict(lambda: [0] * 7)
    shapley = defaultdict(int)
    for order in map("".join, permutations("ABCDE")):
        for (i, _, source, *_), bad in zip(rows, fails):
            gone = False
            for step, c in enumerate(order, 1):
                row = found[source or "", order, step]
                removed = c in bad and not gone
                row[2] += c in bad and gone
                gone |= removed
                row[0] += not gone
                row[1] += removed
                row[3] += bad == {c}
                row[4] += removed and i in quality
                row[5] += removed and i in toxic
                shapley[source or "", c] += removed
    return {(p, o, s, *row[:6], shapley[p, o[s - 1]]) for (p, o, s), row in found.items()}


def _text(seed, n, end=""):
    return " ".join(f"w{seed * k % 997}" for k in range(1, n + 1)) + end


ODD = [
    (1, None, None), (2, "", ""), (None, "", "a"), (3, "\x1c x", "a"), (9, _text(7, 200), "a"), (4, _text(7, 200), "b"), (4, _text(7, 200), "b"),
    (5, _text(7, 200, " #"), "b"), (6, _text(7, 199, " ABCDEFGHIJKLMNOPQRSTUVWXYZ"), "a"), (7, "a " * 30_000, "a"), (8, "a " * 30_000, None),
    (-3, _text(5, 400), "a"), (10, _text(5, 400), "a"), (11, _text(5, 400)[:-1], "a"), (12, "É" * 300, "a"), (13, "x\x00y", "a"), (14, "x\x00y", "b"),
]


def test_every_order_matches_filtering_each_document(spark):
    docs = spark.createDataFrame([(*r, "clash") for r in ODD], DOCS).repartition(5)
    known = [(4, 1, 0), (9, 1, 1), (8, None, 1), (10, 0, None), (99, 1, 1), (None, 1, 1)]
    labels = spark.createDataFrame(known, "doc_id long, quality int, toxic int")
    got = [tuple(r) for r in filter_interactions(docs, labels).collect()]
    assert len(got) == len(set(got)) == 600 * 3
    assert set(got) == _audit(ODD, [k for k in known if k[0] is not None])


def test_copies_in_other_batches_and_shared_beginnings(spark):
    same = _text(3, 250)
    rows = [(i, same if i % 3 else same + str(i // 6), "s", None) for i in range(3000)]
    docs = spark.createDataFrame(rows, DOCS).repartition(16)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        got = {r["doc_id"]: r["mask"] >> 4 for r in failed_masks(docs).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == {i: "E" in bad for (i, *_), bad in zip(rows, _fails(rows))}


def test_empty_table(spark):
    empty = spark.createDataFrame([], DOCS)
    assert filter_interactions(empty, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.text("ab", max_size=9), st.integers(-5, 5)), max_size=30))
def test_trie_keeps_the_smallest_id_of_each_text(texts):
    trie = TextTrie()
    ends = [trie.add(t.encode(), i) for t, i in texts]
    assert [e[0] for e in ends] == [min(i for u, i in texts if u == t) for t, _ in texts]
