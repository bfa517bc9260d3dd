"""The BPE codec against the tiktoken library."""

from __future__ import annotations

import base64
import os

import numpy as np
import pytest
import tiktoken

from made_up_texts import ODD_TEXTS, prose
from linkforge.llm.bpe import PATTERN, BytePairCodec, decoded, encoded, rank_file


@pytest.fixture(scope="module")
def library():
    with open(rank_file()) as f:
        ranks = {base64.b64decode(t): int(r) for t, r in map(str.split, f)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_tables_round_trip_and_equal_the_library(documents, library):
    texts = [*ODD_TEXTS, *(prose(s, 300) for s in range(10)), "<|endoftext|> don't  I'LL've 12ab² \x1c x", "ab1" * 2000, "İß" * 900]
    rows = decoded(encoded(documents(texts), rank_file()), rank_file()).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(r.bytes) == text.encode()


def test_small_vocabulary_needs_backtracking():
    ranks = {bytes([b]): b for b in range(256)} | {b"bc": 256, b"ab": 257, b"abc": 258, b"cd": 259, b"bcd": 260}
    codec = BytePairCodec(ranks)
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    for n in range(3**7):
        text = "".join("abcd"[n // 3**i % 3 + (i + n) % 2] for i in range(7))
        assert codec.encode_piece(text.encode()) == library.encode_ordinary(text), text


def test_vocabularies_that_begin_alike_are_told_apart(documents, tmp_path):
    for name, last in (("one", b"bc"), ("two", b"ab")):
        tokens = [*(bytes([b]) for b in range(256)), last]
        (tmp_path / name).write_text("".join(f"{base64.b64encode(t).decode()} {i}\n" for i, t in enumerate(tokens)))
    found = [encoded(documents(["abc"]).coalesce(1), str(tmp_path / name)).first().ids for name in ("one", "two")]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [[97, 256], [256, 99]]


def test_empty_table(documents):
    assert encoded(documents(["a"]).where("doc_id < 0"), os.fspath(rank_file())).count() == 0
