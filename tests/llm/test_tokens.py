"""Token ids, counts, files and packing agree with the tokenizers library."""

from __future__ import annotations

import os
import random
import uuid
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from learnview.llm import tokens
from learnview.llm.packing import pack, pack_documents, powers_of_two
from learnview.llm.token_counts import TokenCounter, count_tokens
from learnview.llm.token_file import TokenCodes, encode_ids, read_slice, read_tokens, write_tokens
from learnview.llm.tokens import _PLAIN, TextEncoder, tokenizer_json
from learnview.session import run_folder

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
ODD_TEXTS = [
    "", " ", "\n\n  x", "It's  THE end...\t(really)", "a\x1cb\x85c\x00", "<|endoftext|>", "x <|endoftext|> y", "İstanbul ΣΑΣ",
    "é ́a", "naïve façade ¼ ² ½x", "漢字 かな 🙂🙂", "x" * 5000, "don't WON'T 'S 'll", "a b c", "힣", None,
]


def texts(n: int = 400) -> list[str]:
    rng = random.Random(5)
    letters = "abcdeéüßÑñ" * 3 + "  \n\t.,'!?-0123²" + "’“ ǅŉʼn"
    return ["".join(rng.choice(letters) for _ in range(rng.randint(0, 80))) for _ in range(n)]


def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.mark.parametrize("name", FILES)
def test_encoder_gives_the_library_ids(name):
    own, lib = TextEncoder(tokenizer_json(name)), library(name)
    for text in [*ODD_TEXTS, *texts()]:
        want = lib.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), "<u4").tolist() == want, repr(text)


@pytest.mark.parametrize("name", FILES)
def test_every_plain_character_splits_as_in_the_library(name):
    own, lib = TextEncoder(tokenizer_json(name)), library(name)
    for c in map(chr, _PLAIN):
        text = f"a{c}1{c}!{c}{c}b {c}"
        assert np.frombuffer(own.encode(text), "<u4").tolist() == lib.encode(text, add_special_tokens=False).ids, hex(ord(c))


def test_whole_tokens_encode_alone_as_one_token():
    counter, lib = TokenCounter(tokenizer_json(FILES[0])), library(FILES[0])
    some = random.Random(1).sample(sorted(counter.whole), 2000)
    assert " the" in counter.whole
    assert all(len(counter.encoder.merge(s)) == 1 for s in some)
    words = [s for s in some if s.strip().isalpha()]
    assert all(len(e.ids) == 1 for e in lib.encode_batch(words, add_special_tokens=False))


def test_counts(spark):
    rows = [(i, t, "kept out") for i, t in enumerate([*ODD_TEXTS, *texts(100), "a a a"])] + [(0, "", "again"), (None, "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    lib = library(FILES[0])
    want = sorted((i if i is not None else -1, len((t or "").encode()), len(lib.encode(t or "", add_special_tokens=False).ids)) for i, t, _ in rows)
    got = count_tokens(docs, tokenizer_json(FILES[0])).collect()
    assert sorted((r.doc_id if r.doc_id is not None else -1, r.n_bytes, r.n_tokens) for r in got) == want
    assert all(r.over_limit == (r.n_tokens > 512) for r in got) and any(r.over_limit for r in got)
    assert count_tokens(docs.limit(0), tokenizer_json(FILES[0])).count() == 0


@pytest.mark.parametrize("n", [0, 1, 7, 8, 511, 512, 513, 5000])
def test_codes_round_trip_and_random_access(n):
    rng = np.random.default_rng(n)
    ids = (rng.integers(0, 2**32, n, dtype=np.uint64) >> rng.integers(0, 32, n).astype(np.uint64)).astype(np.uint32)
    codes = TokenCodes(encode_ids(ids))
    assert len(codes) == n and codes.slice(0, n).tolist() == ids.tolist()
    assert [codes[i] for i in range(min(n, 600))] == ids[:600].tolist()
    for a, b in rng.integers(0, n + 1, (20, 2)):
        assert codes.slice(a, b).tolist() == ids[a:b].tolist()


def test_token_table_round_trip(spark):
    rows = [(7 * i % 211, t, 1) for i, t in enumerate([*ODD_TEXTS, *texts(150)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int").repartition(5)
    path = run_folder(spark, f"tokens-{uuid.uuid4().hex}")
    write_tokens(docs, tokenizer_json(FILES[1]), path, 2)
    lib, start = library(FILES[1]), 0
    got = {r.doc_id: r for r in read_tokens(spark, path).collect()}
    assert len(got) == len(rows)
    for doc_id, text, _ in sorted(rows, key=lambda r: r[0]):
        want = [*lib.encode(text or "", add_special_tokens=False).ids, 2]
        assert (got[doc_id].start, got[doc_id].n_tokens) == (start, len(want))
        assert np.frombuffer(got[doc_id].ids, "<u4").tolist() == want
        start += len(want)
    some, text = rows[50][0], rows[50][1]
    assert read_slice(spark, path, some, 2, 5) == [*lib.encode(text, add_special_tokens=False).ids, 2][2:7]


def test_empty_token_table(spark):
    path = run_folder(spark, "no-tokens")
    write_tokens(spark.createDataFrame([], "doc_id long, text string"), tokenizer_json(FILES[1]), path, 2)
    assert read_tokens(spark, path).count() == 0


def test_packed_pieces_cover_every_id_once(spark):
    rows = [(i, t, 0) for i, t in enumerate([*ODD_TEXTS, *texts(200), "word " * 3000])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(2)
    lib = library(FILES[1])
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, tokenizer_json(FILES[1]), 2, 256).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for doc_id, text, _ in rows:
        ids = np.array([*lib.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for r in sorted(pieces[doc_id], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for rows_of in sequences.values():
        at = 0
        for r in sorted(rows_of, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at == 256 or at < 256 and at & (at - 1) == 0


def test_packing_balances_cost():
    rng = random.Random(3)
    lengths = [rng.choice([50, 200, 3000]) for _ in range(600)]
    total = sum(lengths)
    placed, left = pack([(i, 0, n) for i, n in enumerate(lengths)], [4096] * (total // 4096))
    assert sum(n for *_, (_, _, n) in placed) == total // 4096 * 4096
    assert sum(n for _, _, n in left) == total % 4096
    assert powers_of_two(4095) == [2048, 1024, 512, 256, 128, 64, 32, 16, 8, 4, 2, 1] and powers_of_two(0) == []
    longest = defaultdict(int)
    for s, _, (_, _, n) in placed:
        longest[s] += n * n
    assert max(longest.values()) < 2 * min(longest.values())


def test_forgetting_keeps_recent_values_and_changes_none(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 8)
    made = []
    square = tokens._Remembered(lambda n: made.append(n) or n * n)
    for n in range(100):
        assert (square[0], square[n]) == (0, n * n)
        square.trim()
        assert len(square) + len(square.earlier) <= 10
    assert made == list(range(100))  # 0 was asked for all along and made once
    assert square[1] == 1 and made[-1] == 1
