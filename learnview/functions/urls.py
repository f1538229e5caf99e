"""URLs and page paths as Spark column expressions.

A viewed URL is the page path plus ``?`` and the query string when one was
recorded.  Query strings are parsed into ``map<string, array<string>>``
entirely with built-in higher-order functions, so parsing stays in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A '%' that does not start a two-digit hex escape is kept as a literal '%'.
_STRAY_PERCENT = r"%(?![0-9A-Fa-f]{2})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_url(path: Column | str = "page_path", query: Column | str = "page_query") -> Column:
    """``path`` plus ``?`` and ``query`` when the query is not null (an empty query keeps the ``?``)."""
    path, query = _col(path), _col(query)
    return F.when(query.isNull(), path).otherwise(F.concat(path, F.lit("?"), query))


def contains_ignore_case(c: Column | str, text: str) -> Column:
    """Case-insensitive substring test (both sides lower-cased)."""
    return F.lower(_col(c)).contains(text.lower())


def full_match(c: Column | str, pattern: str) -> Column:
    """Whole-text regular expression match, anchored with ``\\A`` and ``\\z``."""
    return _col(c).rlike(r"\A(?:" + pattern + r")\z")


# Match types of a report dimension filter on text.
EXACT = "exact"
BEGINS_WITH = "begins_with"
ENDS_WITH = "ends_with"
CONTAINS = "contains"
FULL_REGEXP = "full_regexp"
PARTIAL_REGEXP = "partial_regexp"


def string_filter(c: Column | str, value: str, match: str = EXACT, case_sensitive: bool = False) -> Column:
    """A dimension filter on text, combined with ``&``, ``|`` and ``~`` like any column.

    ``value`` is a literal for the plain match types and a Java regular
    expression for the two regexp types; a full match is anchored with
    ``\\A`` and ``\\z``.  Without ``case_sensitive`` both sides are
    lower-cased (the pattern gets the ``(?iu)`` flags).
    """
    c = _col(c)
    if match in (FULL_REGEXP, PARTIAL_REGEXP):
        flags = "" if case_sensitive else "(?iu)"
        body = r"\A(?:" + value + r")\z" if match == FULL_REGEXP else value
        return c.rlike(flags + body)
    text, lit = (c, value) if case_sensitive else (F.lower(c), value.lower())
    if match == EXACT:
        return text == F.lit(lit)
    if match == BEGINS_WITH:
        return text.startswith(lit)
    if match == ENDS_WITH:
        return text.endswith(lit)
    if match == CONTAINS:
        return text.contains(lit)
    raise ValueError(f"unknown match type {match!r}")


def browse_url_condition(url: Column | str) -> Column:
    """URL mentions the browse page and is not local development traffic, ignoring case."""
    return contains_ignore_case(url, "browse") & ~contains_ignore_case(url, "localhost")


def clean_query_condition(url: Column | str) -> Column:
    """URL has a query, no broken ``amp;`` encoding and no translation-proxy key (case-sensitive)."""
    url = _col(url)
    return url.contains("?") & ~url.contains("amp;") & ~url.rlike(r"[?&]_x_")


def url_decode_lenient(c: Column) -> Column:
    """Decode ``+`` and ``%XX`` escapes; a ``%`` without two hex digits stays as it is."""
    return F.call_function("try_url_decode", F.regexp_replace(c, _STRAY_PERCENT, "%25"))


def query_params(url: Column | str) -> Column:
    """Parse the query string of ``url`` into ``map<string, array<string>>``.

    The query is the text after the first ``?`` up to the next ``#``.  Pieces
    split on ``&`` without ``=`` or with nothing after the first ``=`` are
    dropped.  Keys and values are decoded; repeated keys collect their values
    in order.  A URL without a usable parameter gives an empty map.
    """
    url = _col(url)
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    pieces = F.filter(F.split(query, "&"), lambda p: F.regexp_extract(p, r"(?s)^[^=]*=(.+)$", 1) != "")
    pairs = F.transform(
        pieces,
        lambda p: F.struct(
            F.coalesce(url_decode_lenient(F.regexp_extract(p, r"(?s)^([^=]*)=", 1)), F.lit("")).alias("k"),
            url_decode_lenient(F.regexp_extract(p, r"(?s)^[^=]*=(.*)$", 1)).alias("v"),
        ),
    )

    def grouped(pairs: Column) -> Column:
        keys = F.array_distinct(F.transform(pairs, lambda p: p["k"]))
        values = F.transform(keys, lambda k: F.transform(F.filter(pairs, lambda p: p["k"] == k), lambda p: p["v"]))
        return F.map_from_arrays(keys, values)

    return bound_once(pairs, grouped)


def bound_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once per row, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), 0)


def path_piece(path: Column | str, index: int) -> Column:
    """Piece ``index`` (from 0) of the path split on ``/``; null when there are too few pieces."""
    return F.get(F.split(_col(path), "/"), index)


def last_path_piece(path: Column | str) -> Column:
    """The last ``/``-piece of the path (empty when it ends with ``/``)."""
    return F.substring_index(_col(path), "/", -1)
