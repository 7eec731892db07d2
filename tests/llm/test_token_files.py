"""Packed token files: round trips of bits, files and documents."""

import io
import os
import struct
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from emberwatch.llm import token_files
from emberwatch.session import state_root

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
SCHEMA = "doc_id bigint, text string, n_ids string, path string"


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1000, np.uint64).astype(np.uint32)
    packed = token_files.pack(ids, bits)
    assert len(packed) == -(-1000 * bits // 8)
    assert (token_files.unpack(packed, bits, 1000) == ids).all()


def test_random_access_across_blocks():
    out = io.BytesIO()
    out.close = lambda: None
    writer = token_files.TokenFileWriter(out, bits=11, block_ids=16)
    ids = np.arange(2000, dtype=np.uint32)
    for doc, (start, end) in enumerate([(0, 5), (5, 5), (5, 1000), (1000, 2000)]):
        writer.add(doc or None, ids[start:end])
    writer.close()
    reader = token_files.TokenFileReader(io.BytesIO(out.getvalue()))
    assert reader.doc_ids == [None, 1, 2, 3] and reader.ends.tolist() == [5, 5, 1000, 2000]
    for start, end in [(0, 2000), (15, 17), (16, 32), (999, 1001), (7, 7)]:
        assert reader.read(start, end).tolist() == ids[start:end].tolist()


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="TOKENIZER_DIR holds no vocabulary")
@pytest.mark.parametrize("by_word", [True, False])
def test_documents_come_back_in_order(spark, by_word):
    texts = {3: "Hello, world's  end", 1: "", 2: None, 7: "İstanbul café́ <|endoftext|> x<|endoftext|>y \u0085", 5: "long text " * 30_000}
    rows = [(doc, text, "clash", "clash") for doc, text in texts.items()] + [(None, "no id", "", ""), (3, "again", "", "")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    manifest = token_files.write_token_files(docs, state_root(spark, "test"), VOCABULARY, end_id=2, by_word=by_word)
    found = sorted(token_files.read_token_index(manifest).collect(), key=lambda row: row["start"])

    tokenizer, expected, start = Tokenizer.from_file(VOCABULARY), [], 0
    for doc, text, *_ in sorted(rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        expected.append((doc, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))))
        start += len(ids)
    assert [tuple(row) for row in found] == expected


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="TOKENIZER_DIR holds no vocabulary")
def test_empty_table(spark):
    manifest = token_files.write_token_files(spark.createDataFrame([], SCHEMA), state_root(spark, "test"), VOCABULARY, end_id=2)
    assert token_files.read_token_index(manifest).count() == 0
