"""Token ids on disk as directly addressable codes.

An id is cut into 8-bit chunks, lowest first.  Level 0 holds the first chunk of
every id, level 1 the second chunk of the ids that need one, and so on.  A
continuation bitmap per level says which ids go on, and a rank directory counts
the set bits before every block of 512, so the chunks of any single id are
found without decoding its neighbours.  Common ids are small and take one byte.

A token table is a Parquet folder.  Each row is a segment: whole consecutive
documents, their lengths, the codes of their ids, and the number of ids before
them in their part.  Parts and segments follow ascending ``doc_id``.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnview.llm.tokens import text_encoder

_BLOCK = 512  # bits between two entries of a rank directory
SEGMENT_IDS = 1 << 20

_SEGMENT = "part int, start long, first_doc long, last_doc long, n_ids long, doc_ids array<long>, lengths array<long>, codes binary"


def encode_ids(ids: np.ndarray) -> bytes:
    """Unsigned 32-bit ids as codes: per level its size, chunks, bitmap and rank directory."""
    out, rest = [], ids.astype(np.uint32)
    while True:
        goes_on = rest > 0xFF
        bits = np.packbits(goes_on, bitorder="little")
        blocks = np.add.reduceat(goes_on, np.arange(0, len(goes_on), _BLOCK), dtype=np.uint64) if len(rest) else []
        ranks = np.concatenate([[0], np.cumsum(blocks)]).astype("<u8")
        out += [struct.pack("<Q", len(rest)), (rest & 0xFF).astype(np.uint8).tobytes(), bits.tobytes(), ranks.tobytes()]
        rest = rest[goes_on] >> 8
        if not len(rest):
            return b"".join(out)


class TokenCodes:
    """Random access to the ids in one segment's codes."""

    def __init__(self, codes: bytes):
        self.levels, at = [], 0
        while at < len(codes):
            (n,) = struct.unpack_from("<Q", codes, at)
            bitmap, ranks = at + 8 + n, at + 8 + n + -(-n // 8)
            directory = np.frombuffer(codes, "<u8", -(-n // _BLOCK) + 1, ranks)
            self.levels.append(
                (np.frombuffer(codes, np.uint8, n, at + 8), np.frombuffer(codes, np.uint8, ranks - bitmap, bitmap), directory)
            )
            at = ranks + directory.nbytes

    def __len__(self) -> int:
        return len(self.levels[0][0])

    @staticmethod
    def _rank(bits: np.ndarray, directory: np.ndarray, i: int) -> int:
        """Set bits before position ``i``: the directory's count plus those of one block."""
        start = i // _BLOCK
        within = np.unpackbits(bits[start * _BLOCK // 8 : i // 8 + 1], bitorder="little", count=i - start * _BLOCK)
        return int(directory[start]) + int(within.sum())

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < len(self):
            raise IndexError(i)
        value = 0
        for depth, (chunks, bits, directory) in enumerate(self.levels):
            value |= int(chunks[i]) << 8 * depth
            if not bits[i // 8] >> i % 8 & 1:
                break
            i = self._rank(bits, directory, i)
        return value

    def slice(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop``; reads only their own chunks of each level."""
        start, stop = max(start, 0), min(stop, len(self))
        out = np.zeros(max(stop - start, 0), np.uint32)
        rows = np.arange(len(out))
        for depth, (chunks, bits, directory) in enumerate(self.levels):
            if not len(rows):
                break
            out[rows] |= chunks[start:stop].astype(np.uint32) << np.uint32(8 * depth)
            first = start // 8
            goes_on = np.unpackbits(bits[first : stop // 8 + 1], bitorder="little")[start - first * 8 :][: stop - start]
            start = self._rank(bits, directory, start)
            rows = rows[goes_on.astype(bool)]
            stop = start + len(rows)
        return out


def write_tokens(docs: DataFrame, tokenizer: str, path: str, end_id: int) -> None:
    """Encode every text, append ``end_id`` to each, and write the token table ``path``.

    A null text is empty and gives ``end_id`` alone.  Rows are ordered by
    ``doc_id`` (nulls first), rows with the same id by text.  The write is one
    Spark job, so a lost executor repeats tasks and never leaves half a part.
    """
    end = end_id.to_bytes(4, "little")

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part, start = text_encoder(tokenizer), TaskContext.get().partitionId(), 0
        doc_ids, ids, size = [], [], 0

        def close() -> pd.DataFrame:
            codes = encode_ids(np.frombuffer(b"".join(ids), "<u4"))
            known = [d for d in doc_ids if d is not None]
            row = (part, start, min(known, default=None), max(known, default=None), size, doc_ids, [len(x) // 4 for x in ids], codes)
            return pd.DataFrame([row], columns=[c.split()[0] for c in _SEGMENT.split(", ")])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype(object), batch["text"], strict=True):
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                ids.append(encoder.encode(text) + end)
                size += len(ids[-1]) // 4
                if size >= SEGMENT_IDS:
                    yield close()
                    doc_ids, ids, size, start = [], [], 0, start + size
        if ids:
            yield close()

    ordered = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInPandas(segments, _SEGMENT).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in the token table ``path``.

    ``start`` counts the ids of all documents before it; ``ids`` holds
    little-endian unsigned 32-bit integers.
    """
    table = spark.read.schema(_SEGMENT).parquet(path)
    # One row per part: no more than the job that wrote them had tasks, so every task can get them.
    totals = table.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                stops = np.cumsum(row.lengths)
                codes, starts = TokenCodes(row.codes), stops - row.lengths
                ids = codes.slice(0, len(codes)).astype("<u4").tobytes()
                doc_ids = pd.array([None if pd.isna(d) else int(d) for d in row.doc_ids], "Int64")
                yield pd.DataFrame(
                    {
                        "doc_id": doc_ids,
                        "start": row.segment_start + starts,
                        "n_tokens": row.lengths,
                        "ids": [ids[4 * a : 4 * b] for a, b in zip(starts.tolist(), stops.tolist(), strict=True)],
                    }
                )

    joined = table.join(F.broadcast(starts), "part").select(
        (F.col("part_start") + F.col("start")).alias("segment_start"), "doc_ids", "lengths", "codes"
    )
    return joined.mapInPandas(documents, "doc_id long, start long, n_tokens long, ids binary")


def read_slice(spark: SparkSession, path: str, doc_id: int, start: int, length: int) -> list[int]:
    """``length`` ids of one document from its ``start``-th on, without decoding the rest."""
    table = spark.read.schema(_SEGMENT).parquet(path)
    row = table.where((F.col("first_doc") <= doc_id) & (F.col("last_doc") >= doc_id) & F.array_contains("doc_ids", doc_id)).first()
    if row is None:
        raise KeyError(doc_id)
    at = row["doc_ids"].index(doc_id)
    first = sum(row["lengths"][:at])
    stop = min(start + length, row["lengths"][at])
    return TokenCodes(bytes(row["codes"])).slice(first + start, first + stop).tolist()
