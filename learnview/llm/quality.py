"""A quality classifier trained on weak labels.

Several heuristic labellers look at a text, each for one fault.  They overlap,
miss cases and err, so none is trusted outright: expectation-maximisation
estimates how often each speaks up for good and for bad documents, and from that the
probability that a document is bad.  These posteriors, not hand labels, train a
linear scorer over hashed word beginnings, which then judges every document.

Hand labels serve twice, both on a bounded sample: to collect the word
beginnings that abusive documents use, and to measure accuracy in the tests.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from operator import eq
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnview.llm.tokens import _Remembered

#: At most this many labelled documents are brought to the driver for training,
#: chosen by a hash of their id; longer texts than this are not used for it.
TRAINING_DOCUMENTS = 4000
TRAINING_CHARACTERS = 50_000
_BUCKETS = 1 << 16
_STEM = 4
N_LABELLERS = 8
_LEAST_WEIGHT = 1.0
_WORD = re.compile(r"\w+")
_ODD_MARK = re.compile(r"[^\w\s.,;:?'\"()\-]")


def stems(words: list[str]) -> set[str]:
    """The beginnings of the distinct lower-cased words of at least that length."""
    return {w[:_STEM] for w in words if len(w) >= _STEM}


def faults(text: str, found: set[str], abusive: frozenset[str]) -> list[bool]:
    """What each labeller says; ``found`` holds the text's stems.

    Every fault has two labellers, since only votes that overlap tell how
    accurate they are.
    """
    words = text.split()
    n = max(len(words), 1)
    marks = len(_ODD_MARK.findall(text))
    return [
        sum(map(str.isupper, words)) > 0.5 * n,  # shouting
        n > 5 and sum(map(str.islower, words)) < 0.2 * n,  # hardly a word in lower case
        marks > 0.3 * n,  # symbols instead of prose
        marks > 0.1 * n and len(set(words)) < 0.9 * n,  # tables and decoration
        sum(map(eq, words, words[1:])) > 0.2 * n,  # one word over and over
        n > 20 and len(set(words)) < 0.25 * n,  # very few different words
        not abusive.isdisjoint(found),
        len(abusive & found) > 1,
    ]


def abusive_stems(texts: list[str], toxic: np.ndarray) -> frozenset[str]:
    """Word beginnings at least 20 times as common in toxic documents as in others."""
    bad, good = Counter(), Counter()
    for text, flag in zip(texts, toxic, strict=True):
        (bad if flag else good).update(stems(_WORD.findall(text.lower())))
    n_bad, n_good = max(int(toxic.sum()), 1), max(int((~toxic).sum()), 1)
    least = max(3, 0.03 * n_bad)
    return frozenset(s for s, n in bad.items() if n >= least and n / n_bad > 20 * (good[s] + 0.5) / n_good)


def posteriors(votes: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability of each row to be bad, from the votes of labellers of unknown accuracy.

    The labellers are taken as independent given the truth.  The first guess is
    that any vote means bad.
    """
    bad = votes.any(1).astype(float)
    for _ in range(rounds):
        prior = (bad.sum() + 1) / (len(bad) + 2)
        logs = np.full(len(votes), np.log(prior / (1 - prior)))
        for weight, sign in ((bad, 1), (1 - bad, -1)):
            rate = (weight @ votes + 0.5) / (weight.sum() + 1)
            rate = np.clip(rate, 1e-4, 1 - 1e-4)
            logs += sign * (votes @ np.log(rate) + (1 - votes) @ np.log(1 - rate))
        bad = 1 / (1 + np.exp(-np.clip(logs, -50, 50)))
    return bad


class Scorer(NamedTuple):
    """A linear model over hashed features; a positive score means bad."""

    weights: np.ndarray
    abusive: frozenset[str]

    @staticmethod
    def bucket(feature: str) -> int:
        return zlib.crc32(feature.encode()) % _BUCKETS

    def features(self, text: str) -> list[str]:
        """Stems, labeller names and a constant, each once."""
        found = stems(_WORD.findall(text.lower()))
        return ["", *(f"<{i}>" for i, on in enumerate(faults(text, found, self.abusive)) if on), *found]


def train(texts: list[str], toxic: np.ndarray, steps: int = 32_000) -> Scorer:
    """Fit a scorer to the posteriors of the labellers' votes by logistic regression.

    Without texts it finds nothing bad.
    """
    scorer = Scorer(np.zeros(_BUCKETS), abusive_stems(texts, toxic))
    rows = [scorer.features(t) for t in texts]
    votes = np.array([faults(t, stems(_WORD.findall(t.lower())), scorer.abusive) for t in texts], float).reshape(len(texts), N_LABELLERS)
    target = posteriors(votes)
    weights, squares = scorer.weights, np.full(_BUCKETS, 1e-3)
    buckets = [np.array(sorted({Scorer.bucket(f) for f in r})) for r in rows]
    order = np.random.default_rng(0)
    for _ in range(-(-steps // max(len(texts), 1))):
        for i in order.permutation(len(texts)):
            at = buckets[i]
            score = np.clip(weights[at].sum(), -30, 30)
            # Shared over the features, so that a long text moves each of its words less.
            step = (target[i] - 1 / (1 + np.exp(-score))) / np.sqrt(len(at))
            squares[at] += step * step
            weights[at] += 0.3 * step / np.sqrt(squares[at])
    # Hundreds of slightly leaning words must not outvote one clear fault;
    # a text without any is good.
    usual = weights[Scorer.bucket("")]
    weights[np.abs(weights) < _LEAST_WEIGHT] = 0
    weights[Scorer.bucket("")] = min(usual, -0.1)
    return scorer


def training_rows(docs: DataFrame, labels: DataFrame) -> tuple[list[str], np.ndarray]:
    """A bounded sample of labelled texts and whether each is toxic (null: not)."""
    some = labels.where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    toxic = {r["doc_id"]: r["toxic"] == 1 for r in some.select("doc_id", "toxic").collect()}
    short = docs.where(F.col("doc_id").isin(list(toxic)) & (F.length("text") <= TRAINING_CHARACTERS))
    rows = short.select("doc_id", "text").dropDuplicates(["doc_id"]).limit(TRAINING_DOCUMENTS).collect()
    rows.sort(key=lambda r: r["doc_id"])
    return [r["text"] for r in rows], np.array([toxic[r["doc_id"]] for r in rows], bool)


def badness(text: Column, scorer: Scorer) -> Column:
    """The scorer's probability that a text is bad; null counts as empty."""
    weights, abusive = scorer.weights.astype(np.float32), scorer.abusive

    @F.pandas_udf("double")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = Scorer(weights, abusive)
        weight_of = _Remembered(lambda f: float(weights[Scorer.bucket(f)]))
        for texts in batches:
            weight_of.trim()
            scores = texts.map(lambda t: sum(map(weight_of.__getitem__, own.features(t)))).astype(float)
            yield 1 / (1 + np.exp(-scores.clip(-50, 50)))

    return judge(F.coalesce(text, F.lit("")))


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that the classifier accepts, with ``badness`` below ``threshold`` added.

    Every whole text is judged.  Without labelled documents there is nothing to
    train on, and every row is kept.  A column named ``badness`` in ``docs`` is replaced.
    """
    scorer = train(*training_rows(docs, labels))
    return docs.withColumn("badness", badness(F.col("text"), scorer)).where(F.col("badness") < threshold)


def only_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows that :func:`good_documents` keeps, with the columns of ``docs`` as they are."""
    return docs.where(badness(F.col("text"), train(*training_rows(docs, labels))) < threshold)
