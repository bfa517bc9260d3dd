"""WARC archives written from, and read back as, tables of payload chunks.

A payload travels as rows of record id and chunk number, so neither writer nor
reader holds a whole one outside the source table. Both carry a running SHA-1
digest. Archives are standard gzip-compressed WARC 1.1 files, one gzip member
for each record.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkforge.llm.storage import filesystem, stored
from linkforge.workspace import fresh_dir

CHUNK_BYTES = 1 << 16
HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORD_URN = "urn:record:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_digest(data: bytes) -> str:
    return base64.b32encode(data).decode()


def payload_chunks(records: DataFrame, chunk_bytes: int = CHUNK_BYTES, least_revisit_bytes: int = 0) -> DataFrame:
    """``record_id, url, refers_to, size, sha1, chunk_no, chunk`` of ``records``.

    ``records`` has ``record_id, url`` and a binary ``payload``. Of equal
    payloads of at least ``least_revisit_bytes`` bytes, the record with the
    smallest id keeps its payload; the others name it in ``refers_to`` and give
    one empty chunk. Ids and digests are shuffled to find them, and at most chunks
    to mark them. The chunks of a record stay in order and in one task.
    """
    records = records.select("record_id", "url", F.coalesce("payload", F.lit(b"")).alias("payload"))
    records = records.withColumn("size", F.octet_length("payload").cast("long"))
    digests = stored(records.select("record_id", "size", F.unhex(F.sha1("payload")).alias("sha1")), "payload_digests")
    firsts = digests.where(F.col("size") >= least_revisit_bytes).groupBy("sha1", "size").agg(F.min("record_id").alias("first"), F.count("*").alias("n"))
    repeated = firsts.where("n > 1").select("sha1", "first")
    revisits = digests.where(F.col("size") >= least_revisit_bytes).join(repeated, "sha1").where("record_id <> first").select("record_id", F.col("first").alias("refers_to"))
    chunk = F.substring("payload", F.col("chunk_no") * chunk_bytes + 1, F.lit(chunk_bytes))
    last_chunk = F.greatest(F.floor((F.octet_length("payload") - 1) / chunk_bytes), F.lit(0)).cast("int")
    chunks = (
        records.withColumn("sha1", F.unhex(F.sha1("payload")))
        .select("*", F.explode(F.sequence(F.lit(0), last_chunk)).alias("chunk_no"))
        .select("record_id", "url", "size", "sha1", "chunk_no", chunk.alias("chunk"))
    )
    first = F.col("refers_to").isNull()
    marked = chunks.join(revisits, "record_id", "left").where(first | (F.col("chunk_no") == 0))
    return marked.select(
        "record_id", "url", "refers_to", "size", "sha1", "chunk_no", F.when(first, F.col("chunk")).otherwise(F.lit(b"")).alias("chunk")
    ).sortWithinPartitions("record_id", "chunk_no")


def record_header(row: dict, date: str) -> bytes:
    """The WARC header lines of a record, ended by an empty line."""
    url = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", row["url"] or "about:blank")
    revisit = row["refers_to"] is not None
    lines = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <{RECORD_URN}{row['record_id']}>", f"WARC-Date: {date}", f"WARC-Target-URI: {url}",
        f"WARC-Payload-Digest: sha1:{base32_digest(row['sha1'])}", f"Payload-Length: {row['size']}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(HTTP_HEADER) + (0 if revisit else row['size'])}",
    ]
    if revisit:
        lines += [f"WARC-Refers-To: <{RECORD_URN}{row['refers_to']}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join([*lines, "", ""]).encode()


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The rows of Arrow batches one by one."""
    for b in batches:
        for i in range(b.num_rows):
            yield {name: column[i].as_py() for name, column in zip(b.schema.names, b.columns)}


def write_archives(records: DataFrame, date: str, **options) -> DataFrame:
    """Write ``records(record_id, url, payload)`` and return ``file, records``.

    A null payload is empty. Each task writes one archive under a new name,
    which counts only once Spark has committed its row, so a lost or repeated
    task leaves no half-written archive in the list. ``options`` go to
    :func:`payload_chunks`. ``record_id`` must be unique and not null.
    """
    folder = fresh_dir(records.sparkSession, "web_archives")
    store, path = filesystem(folder)
    store.create_dir(path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = groupby(rows_of(batches), itemgetter("record_id"))
        name, written = f"{uuid.uuid4().hex}.warc.gz", 0
        store, path = filesystem(folder)
        target = None
        for record_id, chunks in rows:
            target = target or store.open_output_stream(f"{path}/{name}", compression=None)
            packer, digest = zlib.compressobj(3, wbits=31), hashlib.sha1()
            for row in chunks:
                if row["chunk_no"] == 0:
                    target.write(packer.compress(record_header(row, date) + HTTP_HEADER))
                digest.update(row["chunk"])
                target.write(packer.compress(row["chunk"]))
            if row["refers_to"] is None and digest.digest() != row["sha1"]:
                raise ValueError(f"payload of record {record_id} changed while it was written")
            target.write(packer.compress(b"\r\n\r\n") + packer.flush())
            written += 1
        if target:
            target.close()
            yield pa.RecordBatch.from_pylist([{"file": f"{folder}/{name}", "records": written}])

    return stored(payload_chunks(records, **options).mapInArrow(write, "file string, records long"), "web_archive_list")


class ArchiveReader:
    """Reads an archive as a stream, never more than a chunk at a time."""

    def __init__(self, source, chunk_bytes: int = CHUNK_BYTES):
        self.source, self.chunk_bytes = source, chunk_bytes
        self.unpacker, self.packed, self.held = zlib.decompressobj(31), b"", b""

    def _more(self) -> bool:
        """Unpack another piece; false at the end of the archive."""
        while True:
            if self.unpacker.eof:
                self.packed = self.unpacker.unused_data or self.source.read(self.chunk_bytes)
                if not self.packed:
                    return False
                self.unpacker = zlib.decompressobj(31)
            self.packed = self.packed or self.unpacker.unconsumed_tail or self.source.read(self.chunk_bytes)
            if not self.packed:
                raise ValueError("the archive ends within a record")
            piece = self.unpacker.decompress(self.packed, self.chunk_bytes)
            self.packed = b""
            if piece:
                self.held += piece
                return True

    def header(self) -> list[str] | None:
        """Lines up to the next empty line; nothing at the end of the archive."""
        while b"\r\n\r\n" not in self.held:
            if not self._more():
                if self.held:
                    raise ValueError("the archive ends within a header")
                return None
        lines, _, self.held = self.held.partition(b"\r\n\r\n")
        return lines.decode().split("\r\n")

    def block(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes in pieces."""
        while size:
            if not self.held and not self._more():
                raise ValueError("the archive ends within a record")
            piece, self.held = self.held[:size], self.held[size:]
            size -= len(piece)
            yield piece

    def chunks(self) -> Iterator[dict]:
        """Rows of payload chunks, each with the digest of the payload so far."""
        while (lines := self.header()) is not None:
            fields = dict(line.split(": ", 1) for line in lines[1:])
            http = self.header()
            left = int(fields["Content-Length"]) - len("\r\n".join(http).encode()) - 4
            refers_to = fields.get("WARC-Refers-To")
            row = {
                "record_id": int(fields["WARC-Record-ID"][len(RECORD_URN) + 1 : -1]), "record_type": fields["WARC-Type"],
                "refers_to": refers_to and int(refers_to[len(RECORD_URN) + 1 : -1]),
                "payload_bytes": int(fields["Payload-Length"]), "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            }
            digest, number, last = hashlib.sha1(), 0, b""
            for piece in self.block(left):
                if number or last:
                    yield row | {"chunk_no": number, "chunk": last, "digest_so_far": base32_digest(digest.digest()), "is_last": False}
                    number += 1
                digest.update(piece)
                last = piece
            found = base32_digest(digest.digest())
            if row["record_type"] == "response" and found != row["payload_digest"]:
                raise ValueError(f"payload of record {row['record_id']} is damaged")
            yield row | {"chunk_no": number, "chunk": last, "digest_so_far": found, "is_last": True}
            if b"".join(self.block(4)) != b"\r\n\r\n":
                raise ValueError("a record does not end where its header says")


CHUNK = pa.schema([
    ("record_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()), ("chunk_no", pa.int32()), ("chunk", pa.binary()), ("digest_so_far", pa.string()), ("is_last", pa.bool_()),
])


def read_archives(spark: SparkSession, archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """The chunk table of archives listed in ``archives(file)``.

    One row for each record and chunk: ``record_id, record_type, refers_to,
    payload_bytes, payload_digest, chunk_no, chunk, digest_so_far, is_last``. A
    revisit has one empty chunk. Payloads are checked against their digests;
    without ``with_payload`` only the last row of each record is returned and
    its ``chunk`` is null.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for uri in b.column(0).to_pylist():
                store, path = filesystem(uri)
                with store.open_input_stream(path, compression=None) as source:
                    rows: list[dict] = []
                    for row in ArchiveReader(source).chunks():
                        if with_payload:
                            rows.append(row)
                        elif row["is_last"]:
                            rows.append(row | {"chunk": None})
                        if len(rows) >= 256:
                            yield pa.RecordBatch.from_pylist(rows, CHUNK)
                            rows = []
                    yield pa.RecordBatch.from_pylist(rows, CHUNK)

    schema = (
        "record_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, "
        "chunk_no int, chunk binary, digest_so_far string, is_last boolean"
    )
    files = archives.select("file").distinct().coalesce(1)
    return files.repartition(max(1, archives.count())).mapInArrow(read, schema)
