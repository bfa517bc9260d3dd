"""Token files: exact round trips, order, offsets and damage."""

from __future__ import annotations

import io
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from made_up_texts import ODD_TEXTS, prose
from linkforge.llm import token_files
from linkforge.llm.token_files import BLOCK_TOKENS, FrequencyTable, TokenFile, WordEncoder, read_token_files, split_words, write_file, write_token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_round_trip_through_files(spark, documents):
    texts = [*ODD_TEXTS, *(prose(s, 200) for s in range(20)), "<|endoftext|> a \n \n  b", "c  <|endoftext|>d", "é\u2003é \u2003x\x1c \x1cy \x85 z"]
    written = write_token_files(documents(texts), TOKENIZER, end_id=2)
    got = {r.doc_id: r for r in read_token_files(spark, written).collect()}
    tokenizer = Tokenizer.from_file(TOKENIZER)
    start = 0
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert got[i].start == start and np.frombuffer(got[i].ids, "<u4").tolist() == ids
        start += len(ids)
    assert len(got) == len(texts)


def test_blocks_decode_alone_and_damage_is_noticed():
    rng = np.random.default_rng(1)
    ids = np.minimum(rng.geometric(0.01, 2 * BLOCK_TOKENS + 77), 60_000).astype(np.uint32)
    table = FrequencyTable(*np.unique(ids, return_counts=True))
    docs = np.split(ids, [0, 5, 5, 900_000])
    target = io.BytesIO()
    assert write_file(target, iter(enumerate(docs)), table) == (len(docs), len(ids))
    file = TokenFile(target, table)
    whole = list(file.documents())
    assert all((a == b).all() for (_, _, a), b in zip(whole, docs, strict=True))
    for step in (1, 2):
        parts = [d for at in range(0, 3, step) for d in file.documents(at, step)]
        assert [(i, s, a.tolist()) for i, s, a in parts] == [(i, s, a.tolist()) for i, s, a in whole]
    assert (file.block(2) == ids[2 * BLOCK_TOKENS :]).all()
    assert len(target.getvalue()) < len(ids) * 1.2
    data = bytearray(target.getvalue())
    data[20_000] ^= 1
    with pytest.raises((ValueError, IndexError)):
        TokenFile(io.BytesIO(data), table).block(0)
    assert zlib.crc32(file.block(0).astype("<u4").tobytes()) == file.checkpoints[0][4]


def test_empty_table(spark, documents):
    written = write_token_files(documents(["a"]).where("doc_id < 0"), TOKENIZER)
    assert read_token_files(spark, written).count() == 0


def test_a_word_is_learned_once_whatever_sign_follows():
    owner, words = split_words(pa.array(["so so, so.", None, "so\nso"]))
    assert words.to_pylist() == [b"so", b" so", b",", b" so", b".", b"so", b"\nso"] and owner.tolist() == [0] * 5 + [2] * 2


def test_signs_and_lines_make_no_new_words():
    owner, words = split_words(pa.array(["d\u00e9, d\u00e9.\nSo 4\u00d7, 3\n"]))
    assert words.cast(pa.string()).to_pylist() == ["d\u00e9", ",", " d\u00e9", ".", "\nSo", " 4\u00d7,", " 3", "\n"]


def test_words_that_come_again_stay_known(monkeypatch):
    with open(TOKENIZER, encoding="utf-8") as f:
        encoder = WordEncoder(f.read())
    for text in ("so many rare words here", "so many"):
        encoder.encode(pa.array([text]))
    learned, learn = [], encoder.learn
    monkeypatch.setattr(encoder, "learn", lambda words: (learned.extend(words.to_pylist()), learn(words)))
    monkeypatch.setattr(token_files, "REMEMBERED_WORDS", 4)
    encoder.encode(pa.array(["so many rare"]))
    assert learned == [b" rare"]


def test_ids_are_counted_while_encoding(spark, documents):
    texts = ["so so", None, "", "so"]
    rows = token_files.tokenized(documents(texts).coalesce(1), TOKENIZER, 2).collect()
    counts = [np.frombuffer(zstandard.decompress(r.counts), "<i8") for r in rows if r.counts is not None]
    whole = Tokenizer.from_file(TOKENIZER)
    ids = [i for t in texts for i in whole.encode(t or "", add_special_tokens=False).ids + [2]]
    assert sum(c.sum() for c in counts) == len(ids) and sum(c[2] for c in counts) == 4


def test_empty_texts_without_an_end(spark, documents):
    written = write_token_files(documents(["", None]), TOKENIZER)
    assert [(r.start, bytes(r.ids)) for r in read_token_files(spark, written).collect()] == [(0, b"")] * 2


def test_words_give_the_ids_of_whole_texts():
    rng = random.Random(4)
    signs = [*"aabst\'\'  \n\t.,19é\u0142ß\u03bb\u01c0-_²ªµ\u0301日\x1c\x85\u2003", "'re", "'ll", "The"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 30))) for _ in range(5000)]
    with open(TOKENIZER, encoding="utf-8") as f:
        got = WordEncoder(f.read()).encode(pa.array(texts))
    whole = Tokenizer.from_file(TOKENIZER).encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == [w.ids for w in whole]
