"""Packed token files: every document's token ids in the fewest bits per id.

A file holds the ids of many documents in order, cut into blocks of a fixed
number of ids. Every id takes ``bits`` bits, the least that hold the
vocabulary. The footer keeps each block's offset and each document's id and
end position, so a reader fetches any range of ids by reading and unpacking
only the blocks that hold it.

Layout: magic | blocks | block offsets (u64) | document ids (i64) |
documents with an id (u8) | document ends (u64) | trailer.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from emberwatch.llm.storage import create_part, one_per_task, open_part, stored
from emberwatch.llm.text import slices, split_words
from emberwatch.llm.word_codes import WordCodes

MAGIC = b"EWTOKEN1"
TRAILER = struct.Struct("<QQQII8s")  # blocks, documents, ids, bits, ids per block, magic
BLOCK_IDS = 1 << 16
WORDS_AT_ONCE = 4096


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Pack unsigned ids into ``bits`` bits each, lowest bit first."""
    octets = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    return np.packbits(np.unpackbits(octets, axis=1, count=bits, bitorder="little"), bitorder="little").tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """The ``count`` ids packed in ``data``."""
    flat = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits, bitorder="little")
    wide = np.zeros((count, 32), np.uint8)
    wide[:, :bits] = flat.reshape(count, bits)
    return np.packbits(wide, axis=1, bitorder="little").view("<u4").ravel()


class TokenFileWriter:
    """Appends documents to one packed file, a block at a time."""

    def __init__(self, out: BinaryIO, bits: int, block_ids: int = BLOCK_IDS):
        self.out, self.bits, self.block_ids = out, bits, block_ids
        self.waiting: list[np.ndarray] = []
        self.n_waiting = self.n_ids = 0
        self.offsets: list[int] = []
        self.doc_ids: list[int | None] = []
        self.ends: list[int] = []
        self.position = out.write(MAGIC)

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        self.n_ids += len(ids)
        self.doc_ids.append(doc_id)
        self.ends.append(self.n_ids)
        if self.n_waiting >= self.block_ids:
            ready = np.concatenate(self.waiting)
            full = len(ready) - len(ready) % self.block_ids
            for start in range(0, full, self.block_ids):
                self._write_block(ready[start : start + self.block_ids])
            self.waiting, self.n_waiting = [ready[full:]], len(ready) - full

    def _write_block(self, ids: np.ndarray) -> None:
        self.offsets.append(self.position)
        self.position += self.out.write(pack(ids, self.bits))

    def close(self) -> None:
        if self.n_waiting:
            self._write_block(np.concatenate(self.waiting))
        self.out.write(np.array(self.offsets, "<u8").tobytes())
        self.out.write(np.array([d or 0 for d in self.doc_ids], "<i8").tobytes())
        self.out.write(np.array([d is not None for d in self.doc_ids], np.uint8).tobytes())
        self.out.write(np.array(self.ends, "<u8").tobytes())
        self.out.write(TRAILER.pack(len(self.offsets), len(self.ends), self.n_ids, self.bits, self.block_ids, MAGIC))
        self.out.close()


class TokenFileReader:
    """Random access to the ids of one packed file."""

    def __init__(self, source: BinaryIO):
        self.source = source
        size = source.seek(0, 2)
        source.seek(size - TRAILER.size)
        blocks, docs, self.n_ids, self.bits, self.block_ids, magic = TRAILER.unpack(source.read(TRAILER.size))
        if magic != MAGIC:
            raise ValueError("not a packed token file")
        self.index_at = size - TRAILER.size - 8 * blocks - 17 * docs
        source.seek(self.index_at)
        self.offsets = np.frombuffer(source.read(8 * blocks), "<u8")
        ids = np.frombuffer(source.read(8 * docs), "<i8")
        known = np.frombuffer(source.read(docs), np.uint8)
        self.doc_ids = [int(d) if k else None for d, k in zip(ids, known)]
        self.ends = np.frombuffer(source.read(8 * docs), "<u8").astype(np.int64)

    def read(self, start: int, stop: int) -> np.ndarray:
        """The ids at positions ``start`` to ``stop`` (exclusive)."""
        if stop <= start:
            return np.empty(0, np.uint32)
        first, last = start // self.block_ids, (stop - 1) // self.block_ids
        begin = int(self.offsets[first])
        end = int(self.offsets[last + 1]) if last + 1 < len(self.offsets) else self.index_at
        self.source.seek(begin)
        data = self.source.read(end - begin)
        parts = []
        for block in range(first, last + 1):
            count = min(self.block_ids, self.n_ids - block * self.block_ids)
            parts.append(unpack(data[int(self.offsets[block]) - begin :][: (count * self.bits + 7) // 8], self.bits, count))
        return np.concatenate(parts)[start - first * self.block_ids : stop - first * self.block_ids]


class Encoder:
    """Token ids of whole texts.

    ``by_word`` encodes each distinct white-space separated word once and
    puts the texts together from them. It gives the same ids as encoding
    whole texts for vocabularies that drop white space, and only for those.
    """

    def __init__(self, vocabulary: str, by_word: bool):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.codes = WordCodes(self._encode_words) if by_word else None

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode words side by side; the place of each token tells its word."""
        result = []
        for start in range(0, len(words), WORDS_AT_ONCE):
            some = words[start : start + WORDS_AT_ONCE]
            found = self.tokenizer.encode(" ".join(some), add_special_tokens=False)
            ids, ends = np.array(found.ids, "<u4").tobytes(), np.cumsum([len(word) + 1 for word in some])
            cuts = (4 * np.searchsorted([begin for begin, _ in found.offsets], ends)).tolist()
            result += [ids[begin:end] for begin, end in zip([0, *cuts], cuts)]
        return result

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """One array of ids per text; a null text has none."""
        if self.codes is None:
            for text in texts.to_pylist():
                yield np.array(self.tokenizer.encode(text or "", add_special_tokens=False).ids, np.uint32)
            return
        ids, places = self.codes.texts(split_words(texts))
        for start, end in zip(places, places[1:]):
            yield ids[start:end]


@lru_cache(2)
def _encoder(vocabulary: str, by_word: bool) -> Encoder:
    """The worker's encoder, whose remembered words serve all its tasks."""
    return Encoder(vocabulary, by_word)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, by_word: bool = False, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode ``docs`` and write packed files below ``folder`` in ascending order of ``id_col``.

    Documents are range-partitioned by id; each task writes one file. The
    result is the manifest: part (order of the file), path, n_ids and start
    (the ids in all files before it). A null text holds only ``end_id``;
    documents without an id come first, and rows that repeat an id stay, in
    the order of their texts. An empty table gives an empty manifest.
    """
    with open(tokenizer_file, encoding="utf-8") as source:
        vocabulary = source.read()
    bits = max(Tokenizer.from_str(vocabulary).get_vocab_size() - 1, end_id).bit_length()
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # a few MB, whatever the corpus

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, path = _encoder(shared.value, by_word), None, None
        for batch in batches:
            if writer is None and batch.num_rows:
                path, out = create_part(folder, ".tokens")
                writer = TokenFileWriter(out, bits)
            row, ids = 0, batch.column(0).to_pylist()
            for texts in slices(batch.column(1)):
                for found in encoder.encode(texts):
                    writer.add(ids[row], np.append(found, np.uint32(end_id)))
                    row += 1
        if writer is not None:
            writer.close()
            part = int(path.rsplit("part-", 1)[1].split("-")[0])
            yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "n_ids": [writer.n_ids]})

    ordered = (
        docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id", "text")
    )
    manifest = stored(ordered.mapInArrow(write, "part bigint, path string, n_ids bigint"), "token-manifest")
    # One row per file, so one window over all of them stays small.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return manifest.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_token_index(manifest: DataFrame) -> DataFrame:
    """Read packed files back: doc_id, start, n_tokens and ids_crc32 per document.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    unsigned CRC-32 of the document's ids as little-endian 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, base in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                with open_part(path) as source:
                    yield from _documents(TokenFileReader(source), base)

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return one_per_task(manifest.select("part", "path", "start"), "part").mapInArrow(read, schema)


def _documents(tokens: TokenFileReader, base: int, window: int = 16 * BLOCK_IDS) -> Iterator[pa.RecordBatch]:
    """Walk a file in windows of ids; long documents carry their checksum across windows."""
    starts = np.r_[0, tokens.ends[:-1]] if len(tokens.ends) else tokens.ends
    held, held_from, checks = np.empty(0, np.uint32), 0, []
    for start, end in zip(starts.tolist(), tokens.ends.tolist()):
        crc, at = 0, start
        while at < end:
            if at >= held_from + len(held):
                held_from = at
                held = tokens.read(at, min(at + window, tokens.n_ids))
            upto = min(end, held_from + len(held))
            crc = zlib.crc32(held[at - held_from : upto - held_from].astype("<u4").tobytes(), crc)
            at = upto
        checks.append(crc)
    for row in range(0, len(checks), 10_000):
        rows = slice(row, row + 10_000)
        yield pa.RecordBatch.from_pydict(
            {
                "doc_id": pa.array(tokens.doc_ids[rows], pa.int64()),
                "start": pa.array(starts[rows] + base, pa.int64()),
                "n_tokens": pa.array(tokens.ends[rows] - starts[rows], pa.int64()),
                "ids_crc32": pa.array(checks[rows], pa.int64()),
            }
        )
