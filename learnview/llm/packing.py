"""Pack token sequences of equal length with balanced attention cost.

Attention within a piece costs its length plus a quadratic term.  Documents are
taken in descending cost and each goes to the sequence that is cheapest so far
and has room, so long documents spread over the sequences and short ones level
them out.  What does not fit is cut and goes on in the next cheapest sequence.

Packing works on blocks of documents inside each task: no text or id is
shuffled.  A block's full sequences are filled exactly; the few ids left over
at the end of a task go to short sequences whose lengths are powers of two.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnview.llm.tokens import text_encoder

BLOCK_IDS = 1 << 22
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"

#: A piece costs ``length + length**2 / QUADRATIC``.
QUADRATIC = 4096

Piece = tuple[int, int, int]  # index of the document, start, length


def cost(length: int) -> float:
    """Estimated attention cost of a piece."""
    return length + length * length / QUADRATIC


def pack(pieces: list[Piece], capacities: list[int]) -> tuple[list[tuple[int, int, Piece]], list[Piece]]:
    """Fill sequences of the given capacities; return ``(sequence, offset, piece)`` and what is left.

    The cheapest sequence with room takes the costliest piece; ties go to the
    sequence listed first.
    """
    cheapest = [(0.0, s, 0) for s in range(len(capacities))]
    waiting = [(-length, doc, start) for doc, start, length in pieces if length]
    heapq.heapify(waiting)
    placed = []
    while waiting and cheapest:
        length, doc, start = heapq.heappop(waiting)
        length = -length
        spent, s, used = heapq.heappop(cheapest)
        taken = min(length, capacities[s] - used)
        placed.append((s, used, (doc, start, taken)))
        if used + taken < capacities[s]:
            heapq.heappush(cheapest, (spent + cost(taken), s, used + taken))
        if taken < length:
            heapq.heappush(waiting, (taken - length, doc, start + taken))
    return placed, [(doc, start, -length) for length, doc, start in waiting]


def powers_of_two(n: int) -> list[int]:
    """The powers of two that add up to ``n``, largest first."""
    return [1 << b for b in reversed(range(n.bit_length())) if n >> b & 1]


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096) -> DataFrame:
    """One row per piece: where it comes from and where it lies.

    Each text is encoded whole and ``end_id`` appended; a null or empty text is
    ``end_id`` alone.  ``start`` and ``length`` give the piece in its document
    of ``doc_tokens`` ids, ``offset`` its place in sequence ``sequence_id``.
    Every id lies in exactly one piece.  Repeated rows are packed each.
    """
    end = end_id.to_bytes(4, "little")

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, next_id = text_encoder(tokenizer), TaskContext.get().partitionId() << 40
        doc_ids: list = []
        ids: list[bytes] = []
        left: list[Piece] = []

        def rows(capacities: list[int]) -> pd.DataFrame:
            nonlocal next_id, left, doc_ids, ids
            placed, left = pack(left, capacities)
            out = [
                (doc_ids[d], start, n, zlib.crc32(ids[d][4 * start : 4 * (start + n)]), len(ids[d]) // 4, next_id + s, offset)
                for s, offset, (d, start, n) in placed
            ]
            next_id += len(capacities)
            kept = sorted({d for d, _, _ in left})
            place = {d: i for i, d in enumerate(kept)}
            left = [(place[d], start, n) for d, start, n in left]
            doc_ids, ids = [doc_ids[d] for d in kept], [ids[d] for d in kept]
            frame = pd.DataFrame(out, columns=[c.split()[0] for c in PIECES.split(", ")])
            return frame.astype({"doc_id": "Int64"})

        waiting = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype(object), batch["text"], strict=True):
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                ids.append(encoder.encode(text) + end)
                left.append((len(ids) - 1, 0, len(ids[-1]) // 4))
                waiting += left[-1][2]
                if waiting >= BLOCK_IDS:
                    yield rows([capacity] * (waiting // capacity))
                    waiting %= capacity
        if waiting:
            yield rows([capacity] * (waiting // capacity) + powers_of_two(waiting % capacity))

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(packed, PIECES)
