"""Byte-level BPE against the tiktoken library, and exact round trips."""

import base64
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from emberwatch.llm.byte_bpe import PATTERN, ByteEncoder, decode, encode, split_before_blanks

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
TEXTS = [
    "The river's mill, they'll say,  costs 1,234.50!",
    "  two blanks   before\n\n words \t and tabs \r\n",
    "grüße 東京  café é ½  x 　 y z \x1c a \x85 b",
    "<|endoftext|> ‘quotes’ 🙂🙂 \u0000 end ",
    "",
    None,
    " ",
    "'s 't ' s",
    "ab" * 5000,
    "long text of words " * 20_000,
]


def library():
    with open(RANKS, "rb") as source:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, source)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_merges_of_a_small_vocabulary():
    tokens = [bytes([b]) for b in range(256)] + [b"aa", b"ab", b"aab", b"ba"]
    encoder = ByteEncoder(b"\n".join(base64.b64encode(token) + b" %d" % rank for rank, token in enumerate(tokens)))
    spell = lambda piece: [tokens[rank] for rank in encoder.encode_piece(piece)]
    assert spell(b"aaaaa") == [b"aa", b"aa", b"a"]
    assert spell(b"aabab") == [b"aab", b"ab"]
    assert spell(b"bab") == [b"b", b"ab"]
    pieces = [bytes(random.Random(seed).choices(b"abc", k=1 + seed % 16)) for seed in range(300)]
    assert encoder.encode_pieces(pieces, 4) == [np.array(encoder.encode_piece(piece), "<u4").tobytes() for piece in pieces]
    only_bytes = ByteEncoder(b"\n".join(base64.b64encode(token) + b" %d" % rank for rank, token in enumerate(tokens[:256])))
    assert only_bytes.encode(pa.array(["ab c"])).to_pylist() == [list(b"ab c")]


def test_parts_cover_the_text():
    parts = split_before_blanks(pa.array(["x", *TEXTS])[1:])
    assert ["".join(part) for part in parts.to_pylist()] == [text or "" for text in TEXTS]
    assert parts.to_pylist()[0][:2] == ["The", " river's"]


@pytest.mark.skipif(not os.path.exists(RANKS), reason="TOKENIZER_DIR holds no ranks")
def test_same_ids_as_the_library(spark):
    dice = random.Random(3)
    signs = "aeiou  \n\tSTnr'.,!é東1٣  🙂"
    texts = TEXTS + ["".join(dice.choice(signs) for _ in range(dice.randrange(200))) for _ in range(500)]
    docs = spark.createDataFrame([(i, text, "clash") for i, text in enumerate(texts)], "doc_id int, text string, ids string")
    coded = docs.select("doc_id", encode(RANKS).alias("ids"))
    expected = library()
    for row in coded.withColumn("data", decode(RANKS)).collect():
        text = texts[row.doc_id] or ""
        assert row.ids == expected.encode_ordinary(text), repr(text[:80])
        assert bytes(row.data) == text.encode()
    assert coded.limit(0).withColumn("data", decode(RANKS)).count() == 0
    some = spark.createDataFrame([(None,), ([],), ([198, 0],)], "ids array<int>")
    assert [row[0] and bytes(row[0]) for row in some.select(decode(RANKS)).collect()] == [None, b"", b"\n!"]
