"""Byte-level BPE: texts to token ids by the ranks of a vocabulary file, and back to bytes.

A split pattern cuts texts into pieces. Within a piece the neighbouring tokens
whose joint bytes have the lowest rank merge first, the leftmost of equals,
until no two neighbours make a token. A segment tree over the piece's bytes
holds the leftmost lowest rank, so a piece of n bytes takes n log n steps.
"""

from __future__ import annotations

import base64
from array import array
from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from emberwatch.llm.text import joined_bytes, slices
from emberwatch.llm.word_codes import WordCodes

#: How the vocabularies split texts: English contractions, letters, digits, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SHORT_PIECE = 64  # bytes; pieces up to this length merge side by side, longer ones by themselves
PIECES_AT_ONCE = 1 << 13

#: Bytes that begin a character which isn't white space. Some of E1 to E3 do too, but not all.
_VISIBLE = np.isin(np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)])


def split_before_blanks(texts: pa.Array) -> pa.ListArray:
    """Cut texts before each blank that a visible character follows; a null text has no parts.

    The pattern never matches across such a place, so equal parts have equal
    tokens wherever they stand.
    """
    data, octets, edges = joined_bytes(texts)
    begins = np.zeros(len(octets) + 1, bool)
    begins[:-2] = ((octets[:-1] == 0x20) & _VISIBLE[octets[1:]])[: len(begins) - 2]
    begins[edges[1:] - 1] = False  # what follows the last byte belongs to the next text
    begins[edges[:-1]] = True
    begins[-1] = True
    places = np.flatnonzero(begins)
    parts = pa.LargeStringArray.from_buffers(len(places) - 1, pa.py_buffer(places), data)
    return pa.ListArray.from_arrays(np.searchsorted(places, edges).astype(np.int32), parts)


class ByteEncoder:
    """Token ids of texts by the ranks of a vocabulary."""

    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.pattern = regex.compile(PATTERN)
        self.codes = WordCodes(self._encode_parts)

    @cached_property
    def _pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Every two tokens that make a third: both ranks as one number, sorted, and the third's rank."""
        rank_of, found = self.ranks.get, {-1: -1}  # which no two tokens give, for vocabularies of bytes alone
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = rank_of(token[:cut]), rank_of(token[cut:])
                if left is not None and right is not None:
                    found[left << 32 | right] = rank
        keys = np.array(sorted(found), np.int64)
        return keys, np.array([found[key] for key in keys.tolist()], np.int64)

    def _encode_parts(self, parts: list[str]) -> list[bytes]:
        pieces = [self.pattern.findall(part) for part in parts]
        ids: dict[str, bytes] = {}
        by_depth = defaultdict(list)
        for piece in set(chain.from_iterable(pieces)):
            octets = piece.encode()
            if octets in self.ranks or len(octets) > SHORT_PIECE:
                ids[piece] = array("I", self.encode_piece(octets)).tobytes()
            else:
                by_depth[(len(octets) - 1).bit_length()].append((piece, octets))
        for depth, some in by_depth.items():
            for start in range(0, len(some), PIECES_AT_ONCE):
                names, octets = zip(*some[start : start + PIECES_AT_ONCE])
                ids.update(zip(names, self.encode_pieces(octets, depth)))
        return [b"".join([ids[piece] for piece in some]) for some in pieces]

    def encode_pieces(self, pieces: Sequence[bytes], depth: int) -> list[bytes]:
        """``encode_piece`` for many pieces of up to 2**depth bytes, with a row of every array for each; ids as bytes."""
        width, none = 1 << depth, np.iinfo(np.int64).max
        keys, merged = self._pairs
        singles = np.array([self.ranks.get(bytes([octet]), 0) for octet in range(256)])
        ids = singles[np.frombuffer(b"".join([piece.ljust(width, b"\0") for piece in pieces]), np.uint8)].reshape(-1, width)
        sizes = np.array([len(piece) for piece in pieces])
        ends, before = (np.tile(np.arange(width + 1) + step, (len(pieces), 1)) for step in (1, -1))
        alive = np.arange(width) < sizes[:, None]

        def pair(left: np.ndarray, right: np.ndarray, place: np.ndarray, there: np.ndarray) -> np.ndarray:
            wanted = left << 32 | right
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            return np.where(there & (keys[at] == wanted), merged[at] << 8 | place, none)

        tree = np.full((len(pieces), 2 * width), none)
        tree[:, width:-1] = pair(ids[:, :-1], ids[:, 1:], np.arange(width - 1), alive[:, 1:])
        for level in range(depth - 1, -1, -1):
            low = 1 << level
            tree[:, low : 2 * low] = np.minimum(tree[:, 2 * low : 4 * low : 2], tree[:, 2 * low + 1 : 4 * low : 2])
        rows = np.arange(len(pieces))
        while len(rows := rows[tree[rows, 1] < none]):
            rank, place = tree[rows, 1] >> 8, tree[rows, 1] & 255
            gone = ends[rows, place]
            end = ends[rows, gone]
            left = before[rows, place]
            ids[rows, place], ends[rows, place], before[rows, end], alive[rows, gone] = rank, end, place, False
            tree[rows, width + gone] = none
            tree[rows, width + place] = pair(rank, ids[rows, np.minimum(end, width - 1)], place, end < sizes[rows])
            first = np.maximum(left, 0)  # a piece's first token has none before it and keeps its own pair
            tree[rows, width + first] = np.where(left < 0, tree[rows, width + first], pair(ids[rows, first], rank, first, left >= 0))
            for changed in (gone, place, first):
                node = width + changed
                for _ in range(depth):
                    node >>= 1
                    tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
        found, stops = ids[alive].astype("<u4").tobytes(), (4 * np.cumsum(alive.sum(1))).tolist()
        return [found[start:stop] for start, stop in zip([0, *stops], stops)]

    def encode_piece(self, piece: bytes) -> list[int]:
        """The ids of one piece; a piece that is a token itself stays whole."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        rank_of, size = self.ranks.get, len(piece)
        width = 1 << (size - 1).bit_length()
        none = len(self.ranks) << 32  # above every pair; a pair is its rank and, below that, its place
        tree = [none] * (2 * width)
        for place in range(size - 1):
            rank = rank_of(piece[place : place + 2])
            if rank is not None:
                tree[width + place] = rank << 32 | place
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        ends, before = list(range(1, size + 1)), list(range(-1, size))  # by first byte: a token's end, the token before
        while tree[1] < none:
            place = tree[1] & 0xFFFFFFFF
            gone = ends[place]
            end = ends[place] = ends[gone]
            before[end] = place
            changed = [(gone, None), (place, rank_of(piece[place : ends[end]]) if end < size else None)]
            if place:
                changed.append((before[place], rank_of(piece[before[place] : end])))
            for at, rank in changed:
                node = width + at
                tree[node] = none if rank is None else rank << 32 | at
                while node > 1:
                    node >>= 1
                    left, right = tree[2 * node], tree[2 * node + 1]
                    least = left if left < right else right
                    if tree[node] == least:
                        break
                    tree[node] = least
        found, place = [], 0
        while place < size:
            found.append(self.ranks[piece[place : ends[place]]])
            place = ends[place]
        return found

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """One list of ids per text."""
        parts = [pa.array([], pa.list_(pa.int32()))]
        for some in slices(texts):
            ids, places = self.codes.texts(split_before_blanks(some))
            parts.append(pa.ListArray.from_arrays(places.astype(np.int32), ids.astype(np.int32)))
        return pa.concat_arrays(parts)


@lru_cache(2)
def _encoder(rank_file: bytes) -> ByteEncoder:
    """The worker's encoder, whose remembered parts serve all its tasks."""
    return ByteEncoder(rank_file)


def _read(path: str) -> bytes:
    with open(path, "rb") as source:
        return source.read()


def encode(rank_path: str, text_col: str = "text") -> Column:
    """Column ``array<int>`` with the token ids of every whole text; a null text has none.

    ``rank_path`` names a file with one token in base64 and its rank per line,
    every single byte among them. Special tokens are ordinary text.
    """
    ranks = _read(rank_path)

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        return _encoder(ranks).encode(texts)

    return ids(F.col(text_col))


def decode(rank_path: str, ids_col: str = "ids") -> Column:
    """Column ``binary`` with the bytes that lists of token ids stand for; null for a null list.

    Lists that cut a character in two give bytes that are no valid text.
    """
    ranks = _read(rank_path)

    @F.arrow_udf("binary")
    def data(ids: pa.Array) -> pa.Array:
        tokens = _tokens(ranks)
        spelt = tokens.take(ids.flatten())
        _, offsets, octets = spelt.buffers()
        places = np.frombuffer(offsets, np.int64, len(spelt) + 1)
        edges = places[np.r_[0, np.cumsum(pc.fill_null(ids.value_lengths(), 0).to_numpy())]]
        joined = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(edges), octets])
        return pc.if_else(ids.is_valid(), joined, None).cast(pa.binary())

    return data(F.col(ids_col))


@lru_cache(2)
def _tokens(rank_file: bytes) -> pa.Array:
    """The bytes of every token, by id."""
    ranks = ByteEncoder(rank_file).ranks
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return pa.array(tokens, pa.large_binary())
