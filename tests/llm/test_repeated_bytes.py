"""Repeated bytes are exactly those a comparison of all windows finds."""

from __future__ import annotations

import hashlib
import random

import pytest

from learnview.llm import repeated_bytes
from learnview.llm.repeated_bytes import remove_repeats, repeat_report


def plain(texts: dict[int, bytes], window: int = 50) -> dict[int, tuple]:
    seen: dict[bytes, int] = {}
    out = {}
    for doc_id in sorted(texts):
        text = texts[doc_id]
        gone = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if seen.setdefault(text[i : i + window], doc_id) < doc_id:
                gone[i : i + window] = b"\1" * window
        kept = bytes(c for c, g in zip(text, gone) if not g)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc_id] = (len(text), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return out


def corpus() -> list[str | None]:
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdeéü") for _ in range(rng.randint(1, 6)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passages = [prose(n) for n in (8, 12, 14, 20, 60)] + ["ab" * 60, "z" * 70, "é" * 40]
    texts: list[str | None] = [None, "", "short", "x" * 49, "x" * 50, "x" * 51, "x" * 300]
    for _ in range(150):
        parts = [prose(rng.randint(0, 40)) if rng.random() < 0.6 else rng.choice(passages) for _ in range(rng.randint(1, 5))]
        texts.append(" ".join(parts))
    for base in rng.sample(texts[7:], 30):
        at = rng.randrange(len(base) + 1)
        texts += [base, base[:at] + "!" + base[at:], base[at:]]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("batch", [10_000, 7])
def test_report_equals_comparison_of_all_windows(spark, batch):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        texts = corpus()
        docs = spark.createDataFrame([(3 * i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, start string")
        got = {r.doc_id: tuple(r)[1:] for r in repeat_report(docs.repartition(6)).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == plain({3 * i: (t or "").encode() for i, t in enumerate(texts)})


def test_many_windows_around_one_anchor_are_not_compared_in_one_task(spark, monkeypatch):
    compare = repeated_bytes._repeats

    def limited(window):
        def repeats(batches):
            def counted():
                for batch in batches:
                    assert not len(batch) or batch["key"].value_counts().max() <= 20
                    yield batch

            yield from compare(window)(counted())

        return repeats

    monkeypatch.setattr(repeated_bytes, "BUSY", 20, raising=False)
    monkeypatch.setattr(repeated_bytes, "_repeats", limited)
    rng = random.Random(9)
    other = lambda: "".join(rng.choice("abcdefgh") for _ in range(60))
    phrases = ["a phrase of many documents, forty bytes.", "one that is longer than a window, so that some windows are equal in all"]
    texts = [other() + rng.choice("xy") + rng.choice(phrases) + rng.choice("xyz") * 12 + other() for _ in range(300)]
    texts += [t[40:150] + t[40:150] for t in texts[::7]] + corpus()
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:] for r in repeat_report(docs).collect()}
    assert got == plain({i: (t or "").encode() for i, t in enumerate(texts)})


def test_removal_keeps_rows_columns_and_whole_characters(spark):
    passage = "é" * 30
    rows = [(1, "a" + passage, "s", None), (2, passage + "b", None, 5), (None, passage, "t", 1), (3, None, "u", 2), (3, None, "u", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string, stop int")
    out = remove_repeats(docs)
    assert out.columns == docs.columns
    got = {(r.doc_id, r.start): r.text for r in out.collect()}
    assert out.count() == 5
    assert got == {(1, "s"): "a" + passage, (2, None): "b", (None, "t"): passage, (3, "u"): ""}
    assert remove_repeats(docs.limit(0)).count() == 0 and repeat_report(docs.limit(0)).count() == 0
