"""Whole texts to token ids with a public byte-pair vocabulary.

The ``tokenizers`` library defines the result.  It spends most of its time
re-encoding words it has seen before, so :class:`TextEncoder` splits plain
Latin texts into pre-tokens itself and asks the library's merge model once per
distinct pre-token.  Texts with any other character, or with a special token's
string inside, go through the library whole; the ids are the same either way.
"""

from __future__ import annotations

import functools
import json
import os
import re
import unicodedata

# Characters whose class and lower case no Unicode version has changed and that
# normalisation leaves alone: controls, the first Latin blocks and general punctuation.
# U+001C..U+001F are white space to Python but not to the library; U+0130 has a
# two-character lower case.
_PLAIN = [*range(0x1C), *range(0x20, 0x130), *range(0x131, 0x180), *range(0x2000, 0x2070)]


def _class_of(kind: str) -> str:
    return "".join(re.escape(chr(c)) for c in _PLAIN if unicodedata.category(chr(c))[0] == kind)


_L, _N = _class_of("L"), _class_of("N")
_NOT_PLAIN = re.compile("[^" + re.escape("".join(map(chr, _PLAIN))) + "]")
_SUFFIXES = "'s|'t|'re|'ve|'m|'ll|'d"
# The two published splitting patterns, with \p{L} and \p{N} written out.
_KEEP_SPACES = re.compile(rf"{_SUFFIXES}| ?[{_L}]+| ?[{_N}]+| ?[^\s{_L}{_N}]+|\s+(?!\S)|\s+")
_DROP_SPACES = re.compile(rf"{_SUFFIXES}|[{_L}]+|[{_N}]|[^\s{_L}{_N}]+")

# Byte-level vocabularies write each byte as a printable character: itself
# where it is printable, else the next free one from U+0100 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_CHARS = {b: chr(b) for b in _PRINTABLE} | {
    b: chr(256 + i) for i, b in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))
}

#: About how many distinct pre-tokens each Python worker remembers.
REMEMBERED = 100_000


def tokenizer_json(name_or_path: str) -> str:
    """The text of a tokenizer file, read where the job is planned.

    A bare file name is looked up in the folder named by ``TOKENIZER_DIR``.
    The text (a few MB) travels to the tasks, so executors need no copy.
    """
    path = name_or_path if os.path.dirname(name_or_path) else os.path.join(os.environ["TOKENIZER_DIR"], name_or_path)
    with open(path, encoding="utf-8") as f:
        return f.read()


class _Remembered(dict):
    """Values computed once per key by ``make``; :meth:`trim` forgets those not asked for lately."""

    def __init__(self, make):
        super().__init__()
        self.make, self.earlier = make, {}

    def __missing__(self, key):
        value = self.earlier.get(key)
        value = self[key] = self.make(key) if value is None else value
        return value

    def trim(self) -> None:
        """Once half of ``REMEMBERED`` keys are held, keep them only until as many others follow."""
        if len(self) > REMEMBERED // 2:
            self.earlier = dict(self)
            self.clear()


class TextEncoder:
    """Encodes texts without special tokens added, exactly as the library does."""

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already fill the cores
        from tokenizers import Tokenizer

        spec = json.loads(tokenizer)
        self.library = Tokenizer.from_str(tokenizer)
        self.model = self.library.model
        self.lower = any(n["type"] == "Lowercase" for n in (spec["normalizer"] or {}).get("normalizers", []))
        self.split = _DROP_SPACES if self.lower else _KEEP_SPACES
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.vocabulary = spec["model"]["vocab"]
        self.ids_of = _Remembered(lambda p: b"".join(t.id.to_bytes(4, "little") for t in self.merge(p)))

    def merge(self, piece: str) -> list:
        """The tokens that merging gives for one pre-token."""
        return self.model.tokenize("".join(map(_BYTE_CHARS.__getitem__, piece.encode())))

    def pieces(self, text: str) -> list[str] | None:
        """The pre-tokens of a plain text; None if the library has to split it."""
        if _NOT_PLAIN.search(text) or any(s in text for s in self.special):
            return None
        return self.split.findall(text.lower() if self.lower else text)

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers; null counts as empty."""
        pieces = self.pieces(text or "")
        if pieces is None:
            ids = self.library.encode(text, add_special_tokens=False).ids
            return b"".join(i.to_bytes(4, "little") for i in ids)
        self.ids_of.trim()
        return b"".join(map(self.ids_of.__getitem__, pieces))


@functools.lru_cache(maxsize=2)
def text_encoder(tokenizer: str) -> TextEncoder:
    """One encoder per Python worker and tokenizer."""
    return TextEncoder(tokenizer)
