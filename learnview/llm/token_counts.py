"""Token counts of whole texts, merging only what is not a token already.

Most pre-tokens of ordinary text are vocabulary entries.  Before any text is
read, every vocabulary string is encoded alone; those that come out as one
token form the set of whole tokens.  Counting a text then takes one set lookup
per pre-token, and only the rest is merged, once per distinct string.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnview.llm.tokens import _BYTE_CHARS, _Remembered, text_encoder


class TokenCounter:
    """Counts tokens as the ``tokenizers`` library would."""

    def __init__(self, tokenizer: str):
        self.encoder = text_encoder(tokenizer)
        self.whole = self.whole_tokens()
        self.more = _Remembered(lambda p: len(self.encoder.merge(p)) - 1)

    def whole_tokens(self) -> frozenset[str]:
        """Vocabulary strings that are text and encode alone as exactly one token."""
        byte_of = {c: b for b, c in _BYTE_CHARS.items()}
        found = set()
        for entry in self.encoder.vocabulary:
            if all(c in byte_of for c in entry) and len(self.encoder.model.tokenize(entry)) == 1:
                try:
                    found.add(bytes(map(byte_of.__getitem__, entry)).decode())
                except UnicodeDecodeError:
                    continue  # part of a character: never a pre-token
        return frozenset(found)

    def count(self, text: str | None) -> int:
        pieces = self.encoder.pieces(text or "")
        if pieces is None:
            return len(self.encoder.library.encode(text, add_special_tokens=False).ids)
        self.more.trim()
        whole = self.whole
        return len(pieces) + sum(map(self.more.__getitem__, [p for p in pieces if p not in whole]))


@functools.lru_cache(maxsize=2)
def _counter(tokenizer: str) -> TokenCounter:
    return TokenCounter(tokenizer)


def token_count(text: Column, tokenizer: str) -> Column:
    """Tokens of a text column; ``tokenizer`` is the text of a byte-level BPE file."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(tokenizer)
        for texts in batches:
            yield texts.map(counter.count).astype("int64")

    return count(F.coalesce(text, F.lit("")))


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    A null text counts as empty (zero bytes and tokens); rows with a null or
    repeated ``doc_id`` each keep their own result; other columns are ignored.
    """
    counted = docs.select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        token_count(F.col("text"), tokenizer).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
