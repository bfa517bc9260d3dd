"""Token ids of a corpus in compressed binary files.

All files share one static frequency table, so every block of ids is coded by
itself: a range asymmetric numeral system runs in interleaved lanes, one 64-bit
state each, and token ``j`` of a block belongs to lane ``j % lanes``. A file is

* the eight bytes ``TOKRANS1``,
* for each block its lanes' final states and its 32-bit words,
* the document index: ids as signed 64-bit and token counts as unsigned 64-bit
  integers,
* the checkpoints, five unsigned 64-bit integers for each block: byte offset,
  byte length, first token, token count, CRC-32 of the ids,
* three unsigned 64-bit integers: offset of the index, number of documents,
  number of blocks.

All numbers are little-endian. Any block can be decoded from its checkpoint.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkforge.llm.storage import filesystem, stored
from linkforge.workspace import fresh_dir

MAGIC = b"TOKRANS1"
LANES = 1024
BLOCK_TOKENS = 1 << 19
SLOT_BITS = 20
LOWEST = np.uint64(1 << 31)
WORD_BITS = np.uint64(32)
REMEMBERED_WORDS = 500_000
BLOCKS_PER_TASK = 4
#: Bytes of text that are encoded at once; new words are looked for once for all of it.
TEXT_BYTES = 4 << 20
#: Bytes that can only begin a visible character; white space beyond ASCII begins with C2, E1, E2 or E3.
VISIBLE = np.array([b > 32 and b not in (0xC2, 0xE1, 0xE2, 0xE3) for b in range(256)])
#: Kinds of bytes, and the pairs of them between which a new word always starts.
BLANK, SIGN, CONTROL, LETTER, OTHER = range(5)
KIND = np.array(
    [BLANK if chr(b) in " \t\n\r" else OTHER if b > 127 else LETTER if chr(b).isalpha() else SIGN if 32 < b < 127 else CONTROL for b in range(256)],
    np.uint8,
)
BETWEEN = np.zeros((5, 8), bool)
BETWEEN[[LETTER, LETTER, LETTER, SIGN], [BLANK, SIGN, CONTROL, BLANK]] = True
#: Words that no byte-level tokenizer splits: Latin letters, digits or signs, perhaps after a space.
UNSPLIT = "^ ?([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+|[0-9]+|[!-&(-/:-@\\[-`{-~]+)$"
#: The character that stands for each byte in a byte-level vocabulary; bytes without a visible one follow from 256 on.
BYTE_LETTERS = np.arange(256, dtype="<u4")
BYTE_LETTERS[[b for b in range(256) if not (33 <= b <= 126 or b >= 161 and b != 173)]] = np.arange(256, 324)


class FrequencyTable:
    """Shares of ``2**SLOT_BITS`` slots for the ids that occur, at least one each."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray):
        order = np.argsort(ids)
        self.ids, counts = ids[order].astype(np.uint32), counts[order].astype(np.float64)
        slots = 1 << SLOT_BITS
        if len(ids) > slots // 2:
            raise ValueError(f"more than {slots // 2} different token ids")
        spare = slots - len(ids)
        shares = 1 + np.floor(counts / max(counts.sum(), 1) * spare).astype(np.int64)
        if len(ids):
            shares[np.argmax(shares)] += slots - shares.sum()
        self.share = shares.astype(np.uint64)
        self.start = np.concatenate([[0], np.cumsum(shares)[:-1]]).astype(np.uint64) if len(ids) else np.zeros(0, np.uint64)
        self.place = np.zeros(int(ids.max()) + 1 if len(ids) else 0, np.uint32)
        self.place[self.ids] = np.arange(len(self.ids))
        self.owner = np.repeat(np.arange(len(self.ids), dtype=np.uint32), shares)


def encode_block(ids: np.ndarray, table: FrequencyTable) -> bytes:
    """Final lane states, then the words in the order a decoder needs them."""
    state = np.full(LANES, LOWEST)
    place = table.place[ids]
    share, start = table.share[place], table.start[place]
    words = []
    for at in range((len(ids) - 1) // LANES * LANES, -1, -LANES):
        f, s = share[at : at + LANES], start[at : at + LANES]
        x = state[: len(f)]
        full = x >= f << np.uint64(63 - SLOT_BITS)
        words.append(x[full].astype("<u4"))
        x = np.where(full, x >> WORD_BITS, x)
        high = x // f
        state[: len(f)] = (high << np.uint64(SLOT_BITS)) + (x - high * f) + s
    return state.astype("<u8").tobytes() + b"".join(w.tobytes() for w in reversed(words))


def decode_block(data: bytes, count: int, table: FrequencyTable) -> np.ndarray:
    """The ids of a block written by :func:`encode_block`."""
    state = np.frombuffer(data, "<u8", LANES).astype(np.uint64)
    words, used = np.frombuffer(data, "<u4", offset=8 * LANES).astype(np.uint64), 0
    out = np.empty(count, np.uint32)
    for at in range(0, count, LANES):
        x = state[: min(LANES, count - at)]
        slot = x & np.uint64((1 << SLOT_BITS) - 1)
        place = table.owner[slot]
        out[at : at + LANES] = place
        x = table.share[place] * (x >> np.uint64(SLOT_BITS)) + slot - table.start[place]
        low = np.flatnonzero(x < LOWEST)
        x[low] = (x[low] << WORD_BITS) | words[used : used + len(low)]
        used += len(low)
        state[: len(x)] = x
    return table.ids[out]


def write_file(target, docs: Iterator[tuple[int, np.ndarray]], table: FrequencyTable) -> tuple[int, int]:
    """Write documents to an open binary file; returns its documents and tokens.

    At most one block and one document are held in memory, and their counts.
    """
    offset = target.write(MAGIC)
    checkpoints, doc_ids, counts = [], [], []
    waiting, held, done = [], 0, 0

    def flush(least: int) -> None:
        nonlocal waiting, held, done, offset
        if held < least or not held:
            return
        ids = np.concatenate(waiting)
        for at in range(0, len(ids) if least == 1 else len(ids) // BLOCK_TOKENS * BLOCK_TOKENS, BLOCK_TOKENS):
            part = ids[at : at + BLOCK_TOKENS]
            data = encode_block(part, table)
            checkpoints.append((offset, len(data), done, len(part), zlib.crc32(part.astype("<u4").tobytes())))
            target.write(data)
            offset += len(data)
            done += len(part)
        waiting = [] if least == 1 else [ids[len(ids) // BLOCK_TOKENS * BLOCK_TOKENS :]]
        held = sum(map(len, waiting))

    for doc_id, ids in docs:
        doc_ids.append(doc_id)
        counts.append(len(ids))
        waiting.append(ids)
        held += len(ids)
        flush(BLOCK_TOKENS)
    flush(1)
    target.write(np.array(doc_ids, "<i8").tobytes() + np.array(counts, "<u8").tobytes())
    target.write(np.array(checkpoints, "<u8").tobytes() + np.array([offset, len(doc_ids), len(checkpoints)], "<u8").tobytes())
    return len(doc_ids), done


class TokenFile:
    """Random access to the blocks and documents of one file."""

    def __init__(self, source, table: FrequencyTable):
        self.source, self.table = source, table
        end = source.seek(0, 2)
        index, docs, blocks = (int(x) for x in np.frombuffer(self._read(end - 24, 24), "<u8"))
        if self._read(0, 8) != MAGIC or index + 16 * docs + 40 * blocks + 24 != end:
            raise ValueError("not a complete token file")
        self.doc_ids = np.frombuffer(self._read(index, 8 * docs), "<i8")
        self.counts = np.frombuffer(self._read(index + 8 * docs, 8 * docs), "<u8").astype(np.int64)
        self.checkpoints = np.frombuffer(self._read(index + 16 * docs, 40 * blocks), "<u8").reshape(blocks, 5).astype(np.int64)

    def _read(self, at: int, size: int) -> bytes:
        self.source.seek(at)
        return self.source.read(size)

    def block(self, number: int) -> np.ndarray:
        offset, size, _, count, crc = self.checkpoints[number].tolist()
        ids = decode_block(self._read(offset, size), count, self.table)
        if zlib.crc32(ids.astype("<u4").tobytes()) != crc:
            raise ValueError(f"block {number} is damaged")
        return ids

    def documents(self, first_block: int = 0, blocks: int | None = None) -> Iterator[tuple[int, int, np.ndarray]]:
        """``doc_id, start, ids`` of the documents that begin in a range of blocks, by default all.

        They come in file order; one block is decoded at a time, and those after
        the range only as far as the last document reaches.
        """
        starts = np.cumsum(self.counts) - self.counts
        borders = [n < len(self.checkpoints) and self.checkpoints[n, 2] for n in (first_block, first_block + (blocks or len(self.checkpoints)))]
        first = int(np.searchsorted(starts, borders[0])) if first_block else 0
        last = int(np.searchsorted(starts, borders[1])) if borders[1] else len(starts)
        held, number = np.zeros(0, np.uint32), first_block
        if first < last and first_block:
            held, number = self.block(first_block)[int(starts[first] - borders[0]) :], first_block + 1
        for doc_id, start, count in zip(*(x[first:last].tolist() for x in (self.doc_ids, starts, self.counts))):
            parts = [held]
            while sum(map(len, parts)) < count:
                parts.append(self.block(number))
                number += 1
            ids = np.concatenate(parts) if len(parts) > 1 else held
            held = ids[count:]
            yield doc_id, start, ids[:count]


def byte_letters(words: pa.BinaryArray) -> list[str]:
    """Words as a byte-level vocabulary writes them."""
    ends, data = contents(words)
    letters, ends = BYTE_LETTERS[data].tobytes().decode("utf-32-le"), ends.tolist()
    return [letters[a:z] for a, z in zip(ends, ends[1:])]


def contents(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Borders of the values of a string or binary array, and their bytes."""
    if not len(values):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    wide = pa.types.is_large_binary(values.type)
    ends = np.frombuffer(values.buffers()[1], np.int64 if wide else np.int32)[values.offset : values.offset + len(values) + 1]
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    return ends.astype(np.int64) - ends[0], data


class WordEncoder:
    """Ids of texts from a byte-level tokenizer that sees each word once.

    Such a tokenizer splits texts into words first. Words met before are looked
    up and the new ones of a batch go to the tokenizer together. A text that
    holds one of the tokenizer's special tokens goes there as a whole.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        parts = json.loads(definition)
        self.direct = not parts["normalizer"] and parts["pre_tokenizer"] == {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
        self.words, self.ids = pa.array([], pa.binary()), pa.array([], pa.large_binary())
        self.again = np.zeros(0, bool)

    def forget(self) -> None:
        """Keep only the words that came again after the batch that brought them, if they are not too many."""
        kept = np.flatnonzero(self.again)
        kept = pa.array(kept if len(kept) <= REMEMBERED_WORDS // 2 else kept[:0])
        self.words, self.ids, self.again = self.words.take(kept), self.ids.take(kept), np.zeros(len(kept), bool)

    def learn(self, words: pa.BinaryArray) -> None:
        """Add the ids of new words to the known ones.

        Words that are never split go straight to the tokenizer's model, which
        spares looking for places to split; all others take the whole way.
        """
        merge, ids = self.tokenizer.model.tokenize, [self.ids]
        for at in range(0, len(words), 10_000):
            part = words.slice(at, 10_000)
            direct = pc.and_(pc.match_substring_regex(part.cast(pa.string()), UNSPLIT), self.direct)
            found = iter([[t.id for t in merge(w)] for w in byte_letters(part.filter(direct))])
            other = part.filter(pc.invert(direct)).cast(pa.string()).to_pylist()
            others = (e.ids for e in self.tokenizer.encode_batch(other, add_special_tokens=False))
            found = [next(found if d else others) for d in direct.to_pylist()]
            ends = 4 * np.cumsum([0, *map(len, found)])
            data = np.fromiter(chain.from_iterable(found), "<u4", ends[-1] // 4)
            ids.append(pa.Array.from_buffers(pa.large_binary(), len(found), [None, pa.py_buffer(ends), pa.py_buffer(data)]))
        self.ids = pa.concat_arrays(ids)

    def encode(self, texts: pa.StringArray) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each whole text."""
        texts = pc.fill_null(texts, "")
        apart = np.zeros(len(texts), bool)
        for token in self.special:
            apart |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        whole = {i: self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids for i in np.flatnonzero(apart).tolist()}
        if whole:
            texts = pc.if_else(pa.array(apart), "", texts)
        if len(self.words) > REMEMBERED_WORDS:
            self.forget()
        owner, words = split_words(texts)
        known = len(self.words)
        numbered = pa.concat_arrays([self.words, words]).dictionary_encode()
        self.words, number = numbered.dictionary, numbered.indices[known:]
        self.learn(self.words[known:])
        met = np.zeros(len(self.words), bool)
        met[number.to_numpy()] = True
        self.again = np.append(self.again | met[:known], np.zeros(len(met) - known, bool))
        ends, ids = contents(self.ids.take(number))
        ids, borders = ids.tobytes(), ends[np.searchsorted(owner, np.arange(len(texts) + 1))].tolist()
        return [np.array(whole[i], "<u4").tobytes() if i in whole else ids[a:z] for i, (a, z) in enumerate(zip(borders, borders[1:]))]


_encoders: dict[int, WordEncoder] = {}


def encoder_of(definition: str) -> WordEncoder:
    """One encoder for each tokenizer and worker process, so words stay known from task to task."""
    key = hash(definition)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(definition)
    return _encoders[key]


def split_words(texts: pa.StringArray) -> tuple[np.ndarray, pa.BinaryArray]:
    """All texts cut where a byte-level tokenizer always starts a new word, and the text number of each piece.

    That is before each space that a visible character follows, where a Latin
    letter meets an ASCII character that is none, and where an ASCII sign or
    digit meets white space. Spaces before characters that may be white space
    beyond ASCII are left alone.
    """
    offsets, data = contents(texts)
    if not len(data):
        return np.zeros(0, np.int64), pa.array([], pa.binary())
    kind = KIND[data]
    first = np.zeros(len(data), bool)
    first[:-1] = (data[:-1] == 32) & VISIBLE[data[1:]]
    first[1:] |= BETWEEN.ravel()[8 * kind[:-1] + kind[1:]]
    # U+00C0 to U+027F are two bytes, C3 to C9 and another; all are letters but the signs that end with 97 and B7.
    latin = np.flatnonzero((data[:-2] >= 0xC3) & (data[:-2] <= 0xC9) & (kind[2:] < LETTER))
    first[latin[(data[latin + 1] & 0xDF) != 0x97] + 2] = True
    first[offsets[:-1][np.diff(offsets) > 0]] = True
    at = np.flatnonzero(first)
    borders = np.append(at, len(data)).astype(np.int32)
    owner = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(at, offsets)))
    return owner, pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(borders), pa.py_buffer(data)])


@dataclass
class TokenFiles:
    """A written corpus: its files in document order and the shared table."""

    files: DataFrame
    frequencies: DataFrame


def _table(frequencies: DataFrame):
    """Broadcast the frequency table; it has one row for each token id."""
    rows = frequencies.toPandas()
    return frequencies.sparkSession.sparkContext.broadcast(FrequencyTable(rows["id"].to_numpy(), rows["n"].to_numpy()))


def tokenized(docs: DataFrame, tokenizer_path: str, end_id: int | None) -> DataFrame:
    """``doc_id, ids`` with each document's ids, packed by zstd for storage.

    The first row of each portion of texts also has ``counts``: how often each
    id occurs in the portion, packed too. It is null in all other rows.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([] if end_id is None else [end_id], "<u4").tobytes()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, pack = encoder_of(definition.value), zstandard.ZstdCompressor(level=1).compress
        for b in batches:
            for rows in portions(b, 1, TEXT_BYTES):
                ids = [i + end for i in encoder.encode(rows.column(1))]
                pa.default_memory_pool().release_unused()  # worker processes live on and would keep it
                counts = [pack(np.bincount(np.frombuffer(b"".join(ids), "<u4")).astype("<i8").tobytes())] + [None] * (len(ids) - 1)
                ids = [pack(_planes(i)) for i in ids]
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(ids, pa.binary()), pa.array(counts, pa.binary())], ["doc_id", "ids", "counts"])

    return docs.select("doc_id", "text").mapInArrow(work, "doc_id long, ids binary, counts binary")


def portions(batch: pa.RecordBatch, column: int, size: int) -> Iterator[pa.RecordBatch]:
    """Consecutive rows with at most ``size`` bytes in a string column, or a single longer row."""
    ends, at = contents(batch.column(column))[0], 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(ends, ends[at] + size, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def _planes(ids: bytes) -> bytes:
    """Low halves of the ids, then high halves, which are mostly zero."""
    return np.frombuffer(ids, "<u2").reshape(-1, 2).T.tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    halves = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), "<u2").reshape(2, -1)
    return halves[0] | halves[1].astype(np.uint32) << np.uint32(16)


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int | None = None) -> TokenFiles:
    """Encode ``docs(doc_id, text)`` and write the ids in ascending ``doc_id`` order.

    The texts are tokenized once; the ids of each portion are counted along the
    way and the counts summed in the tasks before they meet; each task then
    writes one file of a ``doc_id`` range. Files get new names and count only
    once Spark has committed the row that names them, so a lost or repeated task
    leaves no half-written data.
    A null text is empty. Rows with a null ``doc_id`` are refused.
    """
    spark = docs.sparkSession
    packed = stored(tokenized(docs, tokenizer_path, end_id), "token_ids")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for b in batches:
            for packed_counts in map(pa.BinaryScalar.as_py, b.column(0)):
                part = np.frombuffer(zstandard.decompress(packed_counts), "<i8")
                total = np.pad(total, (0, max(0, len(part) - len(total))))
                total[: len(part)] += part
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["id", "n"])

    frequencies = stored(packed.where("counts is not null").select("counts").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")), "token_frequencies")
    table, folder = _table(frequencies), fresh_dir(spark, "token_files")
    store, path = filesystem(folder)
    store.create_dir(path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((d, _unpacked(p)) for b in batches for d, p in zip(b.column(0).to_pylist(), map(pa.BinaryScalar.as_py, b.column(1))))
        first = next(rows, None)
        if first is None:
            return
        store, path = filesystem(folder)
        name = f"{uuid.uuid4().hex}.tokens"
        with store.open_output_stream(f"{path}/{name}") as f:
            n_docs, n_tokens = write_file(f, (r for part in ([first], rows) for r in part), table.value)
        yield pa.RecordBatch.from_pylist([{"file": f"{folder}/{name}", "first_doc": first[0], "n_docs": n_docs, "n_tokens": n_tokens}])

    ordered = packed.select("doc_id", "ids").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = stored(ordered.mapInArrow(write, "file string, first_doc long, n_docs long, n_tokens long"), "token_file_list")
    return TokenFiles(files, frequencies)


def read_token_files(spark: SparkSession, written: TokenFiles) -> DataFrame:
    """``doc_id, start, ids`` of every document, decoded from the files.

    ``start`` counts the ids of all documents before it; ``ids`` is binary,
    four little-endian bytes for each id. A task decodes the documents that
    begin in a few blocks, from their checkpoint on. The list of files has one
    row for each and is small enough to number on the driver.
    """
    table = _table(written.frequencies)
    files, start, tasks = [], 0, 0
    for row in written.files.orderBy("first_doc", "file").toLocalIterator():
        last = max(0, row.n_tokens - 1) // BLOCK_TOKENS // BLOCKS_PER_TASK
        files.append((row.file, start, last))
        start += row.n_tokens
        tasks += last + 1

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for uri, before, part in zip(*(c.to_pylist() for c in b.columns)):
                store, path = filesystem(uri)
                with store.open_input_file(path) as f:
                    rows, size = [], 0
                    for doc_id, start, ids in TokenFile(f, table.value).documents(part * BLOCKS_PER_TASK, BLOCKS_PER_TASK):
                        rows.append({"doc_id": doc_id, "start": before + start, "ids": ids.astype("<u4").tobytes()})
                        size += len(ids)
                        if size >= BLOCK_TOKENS:
                            yield pa.RecordBatch.from_pylist(rows, DOCUMENT)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, DOCUMENT)

    listed = spark.createDataFrame(files, "file string, start long, last int").coalesce(1)
    parts = listed.select("file", "start", F.explode(F.sequence(F.lit(0), "last")).alias("part")).repartition(max(1, tasks))
    return parts.mapInArrow(read, "doc_id long, start long, ids binary")


DOCUMENT = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])
