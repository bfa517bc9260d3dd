"""WARC archives: exact round trips of payloads, revisits and damage."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import random

import pytest

from linkforge.llm.storage import filesystem
from linkforge.llm.web_archive import ArchiveReader, read_archives, write_archives

DATE = "2024-05-07T00:00:00Z"
RNG = random.Random(4)
PAYLOADS = [
    None, b"", b"a", b"\r\n\r\n", RNG.randbytes(300_000), b"<p>copy</p>", b"<p>copy</p>", RNG.randbytes(1 << 16), b"x" * 200_000,
    b"<p>copy</p>", b"WARC/1.1\r\n\r\n", RNG.randbytes(1 << 17),
]


@pytest.fixture
def records(spark):
    rows = [(i, None if i == 2 else f"http://made.up/{i} \r\n", p, "clash") for i, p in enumerate(PAYLOADS)]
    return spark.createDataFrame(rows, "record_id long, url string, payload binary, size string").repartition(3)


@pytest.mark.parametrize("least", [0, 5])
def test_round_trip(spark, records, least):
    archives = write_archives(records, DATE, least_revisit_bytes=least, chunk_bytes=1000 if least else 1 << 16)
    rows = sorted(read_archives(spark, archives).collect(), key=lambda r: (r.record_id, r.chunk_no))
    assert archives.groupBy().sum("records").first()[0] == len(PAYLOADS)
    for i, payload in enumerate(PAYLOADS):
        payload = payload or b""
        mine = [r for r in rows if r.record_id == i]
        first = PAYLOADS.index(payload) if payload else 0
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert [r.chunk_no for r in mine] == list(range(len(mine))) and [r.is_last for r in mine] == [False] * (len(mine) - 1) + [True]
        assert {(r.payload_bytes, r.payload_digest) for r in mine} == {(len(payload), digest)}
        if first < i and len(payload) >= least:
            assert (mine[0].record_type, mine[0].refers_to, bytes(mine[0].chunk)) == ("revisit", first, b"")
        else:
            assert (mine[0].record_type, mine[0].refers_to) == ("response", None)
            assert b"".join(bytes(r.chunk) for r in mine) == payload and mine[-1].digest_so_far == digest
    assert read_archives(spark, archives, with_payload=False).count() == len(PAYLOADS)


def test_archives_are_plain_gzip_and_damage_is_noticed(records):
    file = write_archives(records.where("record_id = 4"), DATE).first().file
    store, path = filesystem(file)
    with store.open_input_file(path) as f:
        plain = gzip.decompress(f.read())
    assert plain.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and PAYLOADS[4] in plain
    damaged = gzip.compress(plain.replace(PAYLOADS[4][:9], b"deliberat"))
    with pytest.raises(ValueError):
        list(ArchiveReader(io.BytesIO(damaged)).chunks())
    with pytest.raises(ValueError):
        list(ArchiveReader(io.BytesIO(gzip.compress(plain)[:-900])).chunks())


def test_empty_table(spark, records):
    assert read_archives(spark, write_archives(records.where("record_id < 0"), DATE)).count() == 0
