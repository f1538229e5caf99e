"""Search results and spelling corrections against plain versions that look at every pair."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter, defaultdict

import pytest
from learnview.plans.corrections import SHORT, search_words, word_corrections
from learnview.sources import schemas
from learnview.sources.tables import read_table


def _words(text: str) -> list[str]:
    """Runs of letters and decimal digits in order, lower-cased."""
    kept = (c if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd" else " " for c in text.lower())
    return "".join(kept).split()


def _objects(spark, texts, status="released"):
    rows = [(i.to_bytes(12, "big"), f"c{i}", 1, name, status, None, None, None, description, None, None)
            for i, (name, description) in enumerate(texts)]
    return spark.createDataFrame(rows, schemas.OBJECTS)


def one_edit(a: str, b: str) -> bool:
    """Whether inserting, deleting, replacing one character or swapping two neighbours turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) + 1 == len(b):
        return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))
    differ = [i for i in range(len(a)) if a[i] != b[i]] if len(a) == len(b) else []
    swapped = len(differ) == 2 and differ[1] == differ[0] + 1 and a[differ[0]] == b[differ[1]] and a[differ[1]] == b[differ[0]]
    return len(differ) == 1 or swapped


def test_corrections_match_every_pair(spark):
    # Made-up words around one another, short ones and ones past the list of rests.
    base = ["ab", "abc", "kryptologie", "安全性", "a", "aab", "q" * SHORT, "q" * (SHORT + 1), "xy" * SHORT, "𝒳bcd"]
    base += ["z" * 30 + "mn" + "w" * 30, "".join(chr(97 + i * 7 % 26) for i in range(2000))]
    known = base[::2] + ["abcd", "ba", "bac"]
    asked = set()
    for w in base:
        for i in range(0, len(w), max(len(w) // 6, 1)):
            asked |= {w[:i] + w[i + 1 :], w[:i] + "k" + w[i:], w[:i] + "k" + w[i + 1 :], w[:i] + w[i + 1 : i + 2] + w[i : i + 1] + w[i + 2 :]}
    asked = {w for w in asked if w}
    words = spark.createDataFrame([(w, 2) for w in asked] + [("abx", 3), ("abx", 4), (None, 1)], "word string, visits long")
    objects = _objects(spark, [(w, None) for w in known] + [(None, "abcd ABCD"), (None, None)])
    got = {(r["word"], r["correction"]): (r["visits"], r["objects"]) for r in word_corrections(words, objects).collect()}
    expected = {(a, k) for a in asked | {"abx"} for k in known if a not in known and one_edit(a, k)}
    assert set(got) == expected
    assert got["abx", "abc"][0] == 7 + 2 * ("abx" in asked) if ("abx", "abc") in expected else True
    assert {n for (_, k), (_, n) in got.items() if k == "abcd"} == {2}


def test_corrections_of_all_search_words(spark, odd):
    views, objects = read_table(spark, odd, "page_views"), read_table(spark, odd, "objects")
    words = search_words(views)
    cut = words.where("length(word) >= 5").selectExpr("concat(substr(word, 1, 2), substr(word, 4)) AS word", "visits")
    visits = Counter()
    for r in words.unionByName(cut).collect():
        visits[r["word"]] += r["visits"]
    held = defaultdict(set)
    for r in objects.where("status = 'released' AND cuid IS NOT NULL").collect():
        for w in _words(f"{r['name'] or ''} {r['description'] or ''}".lower()):
            held[w].add(r["cuid"])
    expected = {(a, n, k, len(held[k])) for a, n in visits.items() if a not in held for k in held if one_edit(a, k)}
    assert {tuple(r) for r in word_corrections(words.unionByName(cut), objects).collect()} == expected and expected


def _ranked(terms, texts, k=10):
    """BM25 by looking at every text for every term."""
    n, mean = len(texts), sum(len(w) for _, w in texts.values()) / max(len(texts), 1)
    holders = Counter(w for _, words in texts.values() for w in set(words))
    counts = {cuid: Counter(words) for cuid, (_, words) in texts.items()}
    rows = set()
    for term in terms:
        scores = {}
        for cuid, (_, words) in texts.items():
            parts = [
                math.log(1 + (n - holders[w] + 0.5) / (holders[w] + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len(words) / mean))
                for w in sorted(set(_words(term))) if (f := counts[cuid][w])
            ]
            if parts:
                scores[cuid] = round(sum(parts), 6)
        best = sorted(scores, key=lambda c: (-scores[c], c))[:k]
        rows |= {(term, i + 1, c, texts[c][0], scores[c]) for i, c in enumerate(best)}
    return rows
