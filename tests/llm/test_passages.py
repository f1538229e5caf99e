"""Benchmark leaks, fuzzy repeats and the quality classifier on rows built here."""

from __future__ import annotations

import random

import numpy as np
import pytest

from learnview.llm.decontaminate import contaminated, tiles, without_contaminated
from learnview.llm.fuzzy_passages import LEAST_IDENTITY, LEAST_WORDS, _busiest, _common, align, chains, fuzzy_passages
from learnview.llm.quality import good_documents, posteriors, train


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randint(2, 6))) for _ in range(n))


def plain_tiles(doc: list[int], item: list[int], shortest: int) -> list[int]:
    """Lengths of greedy tiles by trying every pair of positions."""
    used_d, used_i, out = set(), set(), []
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(doc)):
                n = 0
                while i + n < len(item) and j + n < len(doc) and item[i + n] == doc[j + n] and item[i + n] and not {i + n} & used_i and not {j + n} & used_d:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < shortest:
            return out
        used_i |= set(range(i, i + n))
        used_d |= set(range(j, j + n))
        out.append(n)


def test_tiles_equal_plain_search():
    rng = random.Random(6)
    for _ in range(60):
        item = [rng.randint(1, 4) for _ in range(rng.randint(0, 25))]
        doc = [rng.randint(0, 4) for _ in range(rng.randint(0, 40))]
        found = tiles(np.array(doc, np.uint64), np.array(item, np.uint64), 3)
        assert sorted(n for *_, n in found)[-1:] == sorted(plain_tiles(doc, item, 3))[-1:]
        covered_i = [i + k for i, _, n in found for k in range(n)]
        covered_j = [j + k for _, j, n in found for k in range(n)]
        assert len(set(covered_i)) == len(covered_i) and len(set(covered_j)) == len(covered_j)
        assert all(item[i] == doc[j] for i, j in zip(covered_i, covered_j))


def test_contaminated_documents_are_found_and_others_kept(spark):
    rng = random.Random(7)
    items = [prose(rng, n) for n in (20, 30, 40, 12)] + [None, "", "only four words here", prose(rng, 2000)]
    halves = items[2].split()
    texts = {
        1: prose(rng, 300) + " " + items[0].upper() + ". " + prose(rng, 50),
        2: " ".join(halves[20:]) + " " + prose(rng, 9) + " " + " ".join(halves[:20]),  # reordered
        3: prose(rng, 100) + " " + " ".join(items[1].split()[:8]),  # too little of it
        4: prose(rng, 500),
        5: items[7] + " " + items[3],
        6: None, 7: "", 8: "only four words here",
    }
    docs = spark.createDataFrame([*((i, t, "x") for i, t in texts.items()), (1, texts[1], "y"), (None, items[0], "z")], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([*enumerate(items), (None, items[0])], "item_id long, text string")
    got = contaminated(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(1, 0), (2, 2), (5, 3), (5, 7)]
    assert next(r for r in got if r.doc_id == 1).tiles[0]["doc_start"] == 300
    kept = without_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 3, 4, 6, 7, 8]
    assert contaminated(docs.limit(0), benchmark).count() == 0 and contaminated(docs, benchmark.limit(0)).count() == 0


def test_chains_follow_order_and_avoid_gaps():
    run = [(i, 100 + i) for i in range(0, 40, 4)]
    crossing = [(10, 500), (20, 3)]
    assert chains([*run, *crossing, *run])[0] == run
    far = [(i + 1000, 1100 + i) for i in range(0, 20, 4)]
    assert chains([*run, *far])[:2] == [run, far]
    assert chains([]) == []


def test_alignment_counts_equal_words():
    a, b = [1, 2, 3, 4, 5, 6, 7, 8, 9], [0, 2, 3, 4, 9, 6, 7, 8, 9, 9]
    assert align(a, b, [(1, 1), (6, 6)]) == (1, 9, 1, 9, 7)


def test_fuzzy_passages(spark):
    rng = random.Random(3)
    passage = prose(rng, 80).split()
    edited = list(passage)
    for i in (15, 33, 34, 60):
        edited[i] = "changed"
    del edited[50]
    texts = {
        10: prose(rng, 60) + " " + " ".join(passage) + " " + prose(rng, 30),
        11: prose(rng, 20) + " " + " ".join(edited),
        12: prose(rng, 200) + " " + " ".join(passage[:30]),  # too short a repeat
        13: " ".join(passage), 14: None, 15: "", 16: prose(rng, 400), 17: "again " * 500, 18: "again " * 300,
    }
    docs = spark.createDataFrame([*((i, t, 1) for i, t in texts.items()), (None, texts[13], 1)], "doc_id long, text string, start int")
    got = {r.doc_id: r for r in fuzzy_passages(docs).collect()}
    assert set(got) == {11, 13} and {r.source_id for r in got.values()} == {10}
    assert (got[13].start, got[13].stop, got[13].source_start, got[13].source_stop) == (0, 80, 60, 140)
    assert (got[11].start, got[11].stop, got[11].source_start, got[11].source_stop) == (20, 99, 60, 140)
    assert got[11].equal_words == 75 and got[11].identity == 75 / 80
    assert fuzzy_passages(docs.limit(0)).count() == 0


def test_passage_that_all_documents_share_is_linked_to_the_first(spark):
    shared = " ".join(f"common{i}" for i in range(60))
    rows = [(n, f"own{n} {shared} end{n}") for n in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert len(_busiest(docs))
    got = fuzzy_passages(docs).select("doc_id", "source_id", "equal_words").collect()
    assert sorted(map(tuple, got)) == [(n, 0, 60) for n in range(1, 400)]


def test_passage_whose_phrases_occur_earlier_one_by_one(spark):
    rng = random.Random(4)
    phrases = [prose(rng, 12) for _ in range(5)]
    texts = [f"{prose(rng, 30)} {p} {prose(rng, 30)}" for p in phrases]
    texts += [f"{prose(rng, 50)} {' '.join(phrases)} {prose(rng, 20)}", f"{prose(rng, 9)} {' '.join(phrases)} {prose(rng, 70)}"]
    got = fuzzy_passages(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    assert [(r.doc_id, r.start, r.stop, r.source_id, r.source_start) for r in got] == [(6, 9, 69, 5, 50)]


@pytest.mark.parametrize("every, least", [(10, 0.98), (8, 0.98), (6, 0.95), (5, 0.9)])
def test_passages_near_the_least_identity(spark, every, least):
    rng = random.Random(every)
    rows, wanted = [], set()
    for n in range(200):
        passage = prose(rng, 80).split()
        edited = [prose(rng, 1) + "x" if rng.random() < 1 / every else w for w in passage]
        rows += [(n, f"{prose(rng, 40)} {' '.join(passage)} {prose(rng, 40)}"), (1000 + n, f"{prose(rng, 30)} {' '.join(edited)} {prose(rng, 30)}")]
        # Compared with every part of the passage, which is alike enough if one is.
        same = np.cumsum([0, *(a == b for a, b in zip(passage, edited))])
        if any(same[j] - same[i] >= max(LEAST_WORDS, LEAST_IDENTITY * (j - i)) for i in range(80) for j in range(i + 1, 81)):
            wanted.add((1000 + n, n))
    got = {(r.doc_id, r.source_id) for r in fuzzy_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got <= wanted and len(got) >= least * len(wanted)


def test_common_words_equal_plain_table():
    rng = random.Random(5)
    for _ in range(100):
        a, b = ([rng.randint(0, 4) for _ in range(rng.randint(0, 20))] for _ in "ab")
        row = [0] * (len(b) + 1)
        for x in a:
            row = _next_row(row, x, b)
        assert _common(a, b) == row[-1]


def _next_row(row: list[int], x: int, b: list[int]) -> list[int]:
    out = [0]
    for n, y in enumerate(b):
        out.append(row[n] + 1 if x == y else max(row[n + 1], out[n]))
    return out


def test_posteriors_recover_labels_from_noisy_votes():
    rng = np.random.default_rng(0)
    bad = rng.random(3000) < 0.3
    votes = np.stack([rng.random(3000) < np.where(bad, hit, false) for hit, false in ((0.8, 0.02), (0.6, 0.05), (0.7, 0.1), (0.5, 0.01))], 1)
    assert ((posteriors(votes.astype(float)) > 0.5) == bad).mean() > 0.93
    assert len(posteriors(np.zeros((0, 3)))) == 0


@pytest.mark.parametrize("labelled", [True, False])
def test_classifier_on_documents_it_has_not_seen(spark, labelled):
    rng = random.Random(1)

    def bad(n):  # faulty texts made up for the test
        base = prose(rng, 120)
        return [base.upper() + "!!", " $$$ | ".join(base.split()), " ".join(w for w in base.split()[:9] for _ in range(12)), base + " idiotic scummy"][n % 4]

    texts = [(i, bad(i) if i % 3 == 0 else prose(rng, 150)) for i in range(900)]
    docs = spark.createDataFrame([*((i, t, "x") for i, t in texts), (None, None, None), (901, "", "x")], "doc_id long, text string, badness string")
    labels = spark.createDataFrame([(i, 1, int(i % 12 == 3)) for i in range(400)] + [(None, None, None), (5000, None, None)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in good_documents(docs, labels if labelled else labels.limit(0)).collect()}
    unseen = range(400, 900)
    wrong = [i for i in unseen if (i in kept) == (i % 3 == 0)]
    if labelled:
        assert len(wrong) < 15
        assert {None, 901} <= kept
    else:
        assert len(wrong) <= len(unseen) / 3 + 15  # nothing to train on: everything is kept


def test_training_without_texts():
    assert not train([], np.zeros(0, bool)).abusive
