"""Remove passages that an earlier document already has, byte by byte.

A suffix of a text is a repeat when another document has a suffix with the same
leading bytes.  Sorting every suffix of a corpus would multiply its size, so
only some are sorted: in every window of ``length`` bytes, the one whose first
``ANCHOR`` bytes have the smallest hash.  Equal windows choose the same suffix, so no
repeat is missed.

1. Suffixes whose anchor no other text has are dropped; most of a corpus goes here.
2. The rest are range-partitioned by their leading bytes, with splitters taken
   from a sample, and sorted within each range.  Equal anchors stay together.
3. Windows around equal anchors are compared, byte for byte, with those of
   earlier documents.  What the sorted stream of one batch ends with is carried
   over the boundary to the next.  Anchors with very many windows around them, such as
   a common phrase, would fill one task; equal windows of those meet by themselves.
4. The covered bytes are cut from the texts.

Documents that copy an earlier one whole are found first and take no further part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ANCHOR = 20
#: Runs of windows around one anchor that are compared in one task, about a batch.
BUSY = 10_000
_SAMPLE_TEXTS, _SAMPLE_BYTES = 100, 1024
_PART = 1 << 20  # bytes hashed at a time
_MULTIPLIER, _SHIFT = np.uint64(0x9E3779B97F4A7C15), np.uint64(32)


def _words(buffer: bytes) -> np.ndarray:
    """The eight bytes from every position on as one integer (zeros follow the end)."""
    return np.ndarray(len(buffer), "<u8", buffer + bytes(8), strides=(1,))


def _offsets(length: int) -> list[int]:
    """Positions of eight-byte words that together cover ``length`` bytes."""
    return sorted({*range(0, length - 7, 8), length - 8})


def _hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from every position that has as many."""
    n = max(len(words) - length + 1, 0)
    h = np.zeros(n, np.uint64)
    for at in _offsets(length):
        h += words[at : at + n]
        h *= _MULTIPLIER
        h ^= h >> _SHIFT
    return h


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _anchor_runs(buffer: bytes, lengths: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """``(text, start, stop, key)`` for every run of windows that share an anchor.

    ``buffer`` holds texts of the given lengths one after another.  The windows
    that begin at ``start`` up to before ``stop`` all have the anchor hash
    ``key``.  Positions count from the beginning of the buffer.
    """
    ends = np.cumsum(lengths)
    hashes = _hashes(_words(buffer), ANCHOR)
    width = window - ANCHOR + 1
    if len(hashes) < width:
        return tuple(np.zeros(0, np.int64) for _ in range(3)) + (np.zeros(0, np.uint64),)
    smallest = _window_minimum(hashes, width)
    text = np.repeat(np.arange(len(lengths)), lengths)[: len(smallest)]
    inside = np.arange(len(smallest)) + window <= ends[text]
    changes = np.ones(len(smallest) + 1, bool)
    changes[1:-1] = (smallest[1:] != smallest[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
    edges = np.flatnonzero(changes)
    start, stop = edges[:-1], edges[1:]
    kept = inside[start]
    start, stop = start[kept], stop[kept]
    return text[start], start, stop, smallest[start]


def _parts(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """The rows of a batch in groups of about ``_PART`` bytes of text."""
    group = batch["text"].map(len).cumsum() // _PART
    return (rows for _, rows in batch.groupby(group))


def _anchors(window: int) -> Callable:
    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows in _parts(batch[batch["copied"].isna()]):
                text, _, _, key = _anchor_runs(b"".join(rows["text"]), rows["text"].map(len).to_numpy(), window)
                yield pd.DataFrame({"key": key.view(np.int64), "doc_id": rows["doc_id"].to_numpy()[text]})

    return anchors


def _leading(words: np.ndarray) -> np.ndarray:
    """Words as integers that sort like their bytes."""
    return words.astype("<u8").byteswap()


def _suffixes(window: int, splitters: np.ndarray, listed: str) -> Callable:
    """Runs whose anchor is in the column ``listed``, with the bytes of all their windows."""

    def suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows in _parts(batch[batch[listed].map(lambda keys: keys is not None and len(keys) > 0).astype(bool)]):
                buffer, lengths = b"".join(rows["text"]), rows["text"].map(len).to_numpy()
                text, start, stop, key = _anchor_runs(buffer, lengths, window)
                # A key that another text shares is listed with every text that has it.
                kept = np.isin(key, np.concatenate(rows[listed].to_list()).astype(np.int64).view(np.uint64))
                text, start, stop, key = text[kept], start[kept], stop[kept], key[kept]
                words = _words(buffer)
                hashes = _hashes(words, ANCHOR)
                within = np.minimum(start[:, None] + np.arange(window - ANCHOR + 1), len(hashes) - 1)
                anchor = start + (hashes[within] == key[:, None]).argmax(1)
                yield pd.DataFrame(
                    {
                        "range": np.searchsorted(splitters, _leading(words[anchor]), "right").astype(np.int32),
                        "key": key.view(np.int64),
                        "doc_id": rows["doc_id"].to_numpy()[text],
                        "start": start - (np.cumsum(lengths) - lengths)[text],
                        "bytes": [buffer[a : b + window - 1] for a, b in zip(start, stop, strict=True)],
                    }
                )

    return suffixes


def _repeats(window: int) -> Callable:
    """Spans of rows, sorted by anchor and document, that an earlier document has too."""

    def repeats(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carried = None
        for batch in batches:
            rows = batch if carried is None else pd.concat([carried, batch], ignore_index=True)
            if not len(rows):
                continue
            old = 0 if carried is None else len(carried)
            lengths = rows["bytes"].map(len).to_numpy()
            begins = np.cumsum(lengths) - lengths
            words = _words(b"".join(rows["bytes"]))
            counts = lengths - window + 1
            row = np.repeat(np.arange(len(rows)), counts)
            first_of_row = np.cumsum(counts) - counts
            at = begins[row] + np.arange(len(row)) - first_of_row[row]
            _, first, same = np.unique(_hashes(words, window)[at], return_index=True, return_inverse=True)
            first = first[same]
            doc = rows["doc_id"].to_numpy()[row]
            repeated = doc > doc[first]
            for offset in _offsets(window):
                repeated &= words[at + offset] == words[at[first] + offset]
            edge = np.ones(len(row) + 1, bool)
            edge[1:-1] = (repeated[1:] != repeated[:-1]) | (row[1:] != row[:-1])
            edges = np.flatnonzero(edge)
            start, stop = edges[:-1], edges[1:]
            kept = repeated[start] & (row[start] >= old)
            start, stop = start[kept], stop[kept]
            place = rows["start"].to_numpy()[row[start]] + start - first_of_row[row[start]]
            yield pd.DataFrame({"doc_id": doc[start], "start": place, "stop": place + (stop - start) + window - 1})
            # Later rows of the last anchor need only the rows that brought a new window.
            brought = np.zeros(len(rows), bool)
            brought[row[first]] = True
            carried = rows[brought & (rows["key"] == rows["key"].iat[-1]).to_numpy()]

    return repeats


def _busy_repeats(runs: DataFrame, window: int) -> DataFrame:
    """Spans of ``runs`` (``doc_id, start, bytes``) that an earlier document has too, whatever their number.

    Runs that equal one of an earlier document are repeats as a whole; only the others are
    taken apart into windows.  First holders are found by aggregation, which starts before the shuffle.
    """
    first = runs.groupBy("bytes").agg(F.min("doc_id").alias("first"))
    held = runs.join(first, "bytes")
    stop = (F.col("start") + F.octet_length("bytes")).alias("stop")
    copies = held.where("first < doc_id").select("doc_id", "start", stop)
    # Not an equality, so that both branches read the same exchanges.
    places = F.explode(F.sequence(F.lit(0), F.octet_length("bytes") - window)).alias("at")
    new = held.where("first >= doc_id").select("doc_id", "start", "bytes", places)
    windows = new.select("doc_id", (F.col("start") + F.col("at")).alias("start"), F.col("bytes").substr(F.col("at") + 1, F.lit(window)).alias("bytes"))
    earliest = windows.groupBy("bytes").agg(F.min("doc_id").alias("first"))
    return copies.unionByName(windows.join(earliest, "bytes").where("first < doc_id").select("doc_id", "start", stop))


def _splitters(texts: DataFrame, window: int) -> np.ndarray:
    """Leading bytes that cut the suffixes into ranges of similar size, from a small fixed sample.

    They only balance the work; every suffix falls into some range.
    """
    ranges = 8 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample = texts.select(F.xxhash64("doc_id").alias("h"), F.substring("text", 1, _SAMPLE_BYTES).alias("text"))
    buffer = b"".join(bytes(r["text"]) for r in sample.orderBy("h").limit(_SAMPLE_TEXTS).collect())
    leading = np.sort(_leading(_words(buffer)))
    return np.unique(leading[:: max(len(leading) // ranges, 1)])


def _with_spans(docs: DataFrame, window: int) -> DataFrame:
    """``docs`` with texts as bytes and ``_spans``: the parts that earlier documents have."""
    if window < ANCHOR + 8:
        raise ValueError(f"passages shorter than {ANCHOR + 8} bytes are not searched for")
    # The three joins below read one and the same exchange of the texts.
    texts = docs.withColumn("text", F.coalesce("text", F.lit("")).cast("binary"))
    whole = texts.select("doc_id", F.md5("text").alias("digest"), F.octet_length("text").alias("stop"))
    whole = whole.where(F.col("stop") >= window)
    first = whole.groupBy("digest", "stop").agg(F.min("doc_id").alias("copied"))
    copies = whole.join(first, ["digest", "stop"]).where(F.col("copied") < F.col("doc_id"))

    searched = texts.join(copies.select("doc_id", "copied"), "doc_id", "left")
    anchors = searched.mapInPandas(_anchors(window), "key long, doc_id long").where("doc_id is not null")
    same = Window.partitionBy("key")
    ends = anchors.withColumns(
        {"low": F.min("doc_id").over(same), "high": F.max("doc_id").over(same), "busy": F.count("*").over(same) > BUSY}
    )
    shared = ends.where("low < high")
    keys = shared.groupBy("doc_id").agg(
        F.collect_set(F.when(~F.col("busy"), F.col("key"))).alias("keys"),
        F.collect_set(F.when(F.col("busy"), F.col("key"))).alias("busy_keys"),
    )

    listed, splitters = texts.join(keys, "doc_id", "left"), _splitters(texts, window)
    suffix = "range int, key long, doc_id long, start long, bytes binary"
    suffixes = listed.mapInPandas(_suffixes(window, splitters, "keys"), suffix)
    ranged = suffixes.repartition("range").sortWithinPartitions("key", "doc_id", "start")
    spans = ranged.mapInPandas(_repeats(window), "doc_id long, start long, stop long")
    # All columns stay, so that the exchange of the texts serves here too.
    busy = listed.withColumn("text", F.when(F.size("busy_keys") > 0, F.col("text")))
    busy = busy.mapInPandas(_suffixes(window, splitters, "busy_keys"), suffix).select("doc_id", "start", "bytes")
    spans = spans.unionByName(_busy_repeats(busy, window))
    spans = spans.unionByName(copies.select("doc_id", F.lit(0).cast("long").alias("start"), F.col("stop").cast("long")))
    by_doc = spans.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("_spans"))
    return texts.join(by_doc, "doc_id", "left")


def _merged(spans: list | np.ndarray | None) -> list[tuple[int, int]]:
    """Sorted spans with those that overlap or touch joined."""
    out: list[tuple[int, int]] = []
    for span in spans if spans is not None else ():
        if out and span["start"] <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], span["stop"]))
        else:
            out.append((span["start"], span["stop"]))
    return out


def _without(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    edges = [0, *(e for span in spans for e in span), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))


def repeat_report(docs: DataFrame, window: int = 50) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` for every row of ``docs``.

    A byte is removed when a string of ``window`` bytes that covers it also
    occurs in a document with a smaller ``doc_id``.  Null texts are empty.
    Rows that share a ``doc_id`` count as one document, and rows without one
    neither lose bytes nor cost others any.
    """

    def report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(batch["doc_id"].astype(object), batch["text"], batch["_spans"], strict=True):
                merged = _merged(spans)
                kept = _without(text, merged)
                known = None if pd.isna(doc_id) else int(doc_id)
                rows.append((known, len(text), len(text) - len(kept), len(merged), hashlib.sha256(kept).hexdigest()))
            out = pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])
            yield out.astype({"doc_id": "Int64"})

    return _with_spans(docs.select(F.col("doc_id").cast("long"), "text"), window).mapInPandas(
        report, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """``docs`` with the same columns and rows, repeated bytes cut from ``text``.

    Characters that a cut leaves incomplete go too; a null text becomes empty.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series(
            [_without(t, _merged(s)).decode(errors="ignore") for t, s in zip(texts, spans, strict=True)], dtype=object
        )

    # Marked so that a later filter on the text doesn't cut it a second time.
    cut = cut.asNondeterministic()
    # Other columns travel under names that this module doesn't use.
    names = {c: c if c in ("doc_id", "text") else f"_other{i}" for i, c in enumerate(docs.columns)}
    found = _with_spans(docs.toDF(*names.values()), window).withColumn("text", cut("text", "_spans"))
    return found.select(*[F.col(inner).alias(c) for c, inner in names.items()])
