"""Catalogue words one edit away from search words that match nothing.

An edit inserts, deletes or replaces one character, or swaps two neighbours.
Words are found through what is left when one character is taken out: two words
one edit apart share such a rest, or one is a rest of the other.  Words too long
for that list are found through their unharmed half.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnview.functions.text import distinct_words
from learnview.plans.search import search_term_visits
from learnview.plans.term_matches import released_versions

#: Catalogue words of up to so many characters are found through their rests.
SHORT = 40


def search_words(page_views: DataFrame) -> DataFrame:
    """``(word, visits)`` of every word of a search term; each term counts once for each of its words."""
    held = search_term_visits(page_views).select(F.explode(distinct_words("term")).alias("word"), "visits")
    return held.groupBy("word").agg(F.sum("visits").alias("visits"))


def catalogue_words(objects: DataFrame) -> DataFrame:
    """``(word, objects)``: words of released learning objects and how many of them hold each."""
    held = released_versions(objects).select("cuid", F.explode(distinct_words("name", "description")).alias("word"))
    return held.groupBy("word").agg(F.count_distinct("cuid").alias("objects"))


def _rests(word: Column) -> Column:
    """The word itself (``at`` 0) and what each deletion leaves: ``array<struct<rest, at, gone>>``."""
    whole = F.struct(word.alias("rest"), F.lit(0).alias("at"), F.lit("").alias("gone"))

    def without(i: Column) -> Column:
        rest = F.concat(F.substr(word, F.lit(1), i - 1), F.substr(word, i + 1))
        return F.struct(rest.alias("rest"), i.alias("at"), F.substr(word, i, F.lit(1)).alias("gone"))

    return F.concat(F.array(whole), F.transform(F.sequence(F.lit(1), F.length(word)), without))


def _short_pairs(asked: DataFrame, known: DataFrame) -> DataFrame:
    a = asked.where(F.length("word") <= SHORT + 1).select("word", F.explode(_rests(F.col("word"))).alias("a"))
    b = known.where(F.length("word") <= SHORT).select(F.col("word").alias("correction"), F.explode(_rests(F.col("word"))).alias("b"))
    i, j = F.col("a.at"), F.col("b.at")
    replaced = i == j
    swapped = (F.abs(i - j) == 1) & (F.col("a.gone") == F.col("b.gone"))
    one_edit = F.when((i == 0) | (j == 0), i != j).otherwise(replaced | swapped)
    return a.join(b, (F.col("a.rest") == F.col("b.rest")) & one_edit).select("word", "correction")


def _halves(word: Column, length: Column) -> Column:
    """Both ends of a word, as they survive in a word of ``length`` characters with an edit at the other end."""
    n = F.floor(length / 2).cast("int") - 1
    return F.array(*[F.struct(length.alias("length"), F.lit(end).alias("end"), part.alias("part"))
                     for end, part in (("first", F.substr(word, F.lit(1), n)), ("last", F.substr(word, F.length(word) - n + 1)))])


def _is_one_edit(a: Column, b: Column) -> Column:
    """Whether two different words are one edit apart: what lies between their common ends shows it."""
    def common(x: Column, y: Column) -> Column:
        shorter = F.least(F.length(x), F.length(y))
        differs = F.filter(F.sequence(F.lit(1), shorter + 1), lambda i: (i > shorter) | (F.substr(x, i, F.lit(1)) != F.substr(y, i, F.lit(1))))
        return F.element_at(differs, 1) - 1

    start = common(a, b)
    x, y = F.substr(a, start + 1), F.substr(b, start + 1)
    rest = F.when(F.length(a) == F.length(b), F.substr(x, F.lit(2)) == F.substr(y, F.lit(2))).otherwise(
        (F.substr(x, F.lit(2)) == y) | (x == F.substr(y, F.lit(2)))
    )
    swapped = F.concat(F.substr(x, F.lit(2), F.lit(1)), F.substr(x, F.lit(1), F.lit(1)), F.substr(x, F.lit(3))) == y
    return rest | swapped


def _long_pairs(asked: DataFrame, known: DataFrame) -> DataFrame:
    n = F.length("word")
    lengths = F.explode(F.array(n - 1, n, n + 1)).alias("length")
    a = asked.where(n >= SHORT).select("word", lengths).where(F.col("length") > SHORT)
    a = a.select("word", F.explode(_halves(F.col("word"), F.col("length"))).alias("half"))
    b = known.where(n > SHORT).select(F.col("word").alias("correction"), F.explode(_halves(F.col("word"), n)).alias("half"))
    met = a.join(b, "half").select("word", "correction").distinct()
    return met.where(_is_one_edit(F.col("word"), F.col("correction")))


def word_corrections(words: DataFrame, objects: DataFrame) -> DataFrame:
    """``(word, visits, correction, objects)``: every catalogue word one edit away from an unknown word.

    ``words`` holds ``word`` and ``visits``; visits of equal words add up and
    null words are ignored.  Words that a released learning object holds need no
    correction, and words without one are absent.
    """
    known = catalogue_words(objects)
    visits = words.where(F.col("word").isNotNull()).groupBy("word").agg(F.sum("visits").cast("long").alias("visits"))
    asked = visits.join(known, "word", "left_anti")
    pairs = _short_pairs(asked, known).unionByName(_long_pairs(asked, known)).distinct()
    named = known.withColumnRenamed("word", "correction")
    return pairs.join(visits, "word").join(named, "correction").select("word", "visits", "correction", "objects")


def search_term_corrections(page_views: DataFrame, objects: DataFrame) -> DataFrame:
    """:func:`word_corrections` of the words that visitors search for."""
    return word_corrections(search_words(page_views), objects)
