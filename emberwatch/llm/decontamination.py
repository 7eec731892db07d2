"""Benchmark passages in documents, found with one Aho-Corasick automaton.

Documents and test items are reduced to lower-case words. A document is
contaminated where it shares ``window`` consecutive words with an item, or
holds a shorter item whole. The automaton holds the items in pieces of half a
window, laid end to end: every shared window holds such a piece whole, and
each piece found is extended word by word to the full passage. So the
automaton grows with the text of the items, not with their windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwatch.llm.storage import stored
from emberwatch.llm.text import NORMALISE, normalised_words

WINDOW = 10
BLOCK_CHARS = 4 << 20  # text of test items that one automaton holds

def _line(words: list[bytes]) -> str:
    """Words between blanks, one character per byte, as the automaton takes them."""
    return f" {b' '.join(words).decode('latin-1')} "


class TestItems:
    """Test items with the automaton that finds their pieces."""

    __test__ = False  # not a test case

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int):
        self.items, self.window = items, window

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Maps each piece to (its length, its places as (item, word offset)); built once per worker."""
        places: dict[str, tuple[int, list[tuple[int, int]]]] = {}
        for number, (_, words) in enumerate(self.items):
            size = (self.window + 1) // 2 if len(words) >= self.window else len(words)
            for offset in range(0, len(words) - size + 1, size):
                piece = _line(words[offset : offset + size])
                places.setdefault(piece, (len(piece), []))[1].append((number, offset))
        automaton = ahocorasick.Automaton()
        for piece, found in places.items():
            automaton.add_word(piece, found)
        automaton.make_automaton()
        return automaton

    def passages(self, words: list[bytes]) -> set[tuple[int, int, int]]:
        """Passages of ``words`` shared with items: (item, first word, end word)."""
        found: set[tuple[int, int, int]] = set()
        if not words or not len(self.automaton):
            return found
        line = _line(words)
        blanks, reached = None, {}
        for end, (length, places) in self.automaton.iter(line):
            if blanks is None:
                blanks = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 0x20)
            at = int(np.searchsorted(blanks, end - length + 1))
            for number, offset in places:
                item = self.items[number][1]
                if reached.get((number, at - offset), 0) > at:
                    continue  # within a passage that is already extended
                first, last = at, at
                while offset + first - at > 0 and first > 0 and item[offset + first - at - 1] == words[first - 1]:
                    first -= 1
                while offset + last - at < len(item) and last < len(words) and item[offset + last - at] == words[last]:
                    last += 1
                reached[number, at - offset] = last
                if last - first >= min(self.window, len(item)):
                    found.add((number, first, last))
        return found


def _scan(text: str | None, items: TestItems) -> dict:
    """Words of one text and its passages, with their place in the original in code points."""
    words = normalised_words(text)
    passages = items.passages(words)
    if not passages:
        return {"n_words": len(words), "passages": []}
    raw = text.encode()
    # The reduced text is as long as the original, byte for byte.
    blank = np.frombuffer(raw.translate(NORMALISE), np.uint8) == 0x20
    starts = np.flatnonzero(~blank & np.r_[True, blank[:-1]])
    ends = np.flatnonzero(~blank & np.r_[blank[1:], True]) + 1
    points = np.r_[0, np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)]  # code points before each byte
    return {
        "n_words": len(words),
        "passages": [
            {"item_id": items.items[n][0], "first": a, "last": b - 1, "start": int(points[starts[a]]), "end": int(points[ends[b - 1]])}
            for n, a, b in sorted(passages, key=lambda p: p[1:])
        ],
    }


PASSAGE = "struct<item_id string, first bigint, last bigint, start bigint, end bigint>"
SCANNED = pa.struct(
    {
        "n_words": pa.int64(),
        "passages": pa.list_(pa.struct({"item_id": pa.string(), "first": pa.int64(), "last": pa.int64(), "start": pa.int64(), "end": pa.int64()})),
    }
)


def _scanner(items: Broadcast):
    @F.arrow_udf(f"struct<n_words bigint, passages array<{PASSAGE}>>")
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([_scan(text.as_py(), items.value) for text in texts], SCANNED)

    return scan.asNondeterministic()  # so that it runs once for both of its fields


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, block_chars: int) -> Iterator[list]:
    """Test items in blocks of bounded text, read one partition at a time."""
    block, size = [], 0
    for item_id, text in benchmark.select(F.col(id_col).cast("string"), text_col).toLocalIterator():
        words = normalised_words(text)
        if block and size + len(text or "") > block_chars:
            yield block
            block, size = [], 0
        if words:
            block.append((item_id, words))
            size += len(text)
    yield block


def mark_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    into: str = "leak",
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Add column ``into``: struct<n_words, passages> for every document.

    A passage names the item, its first and last word and its start and end in
    the original text (code points, end exclusive). Null or empty texts and
    items have no words and match nothing; repeated items match alike. The
    items pass through the driver in blocks of ``block_chars``; each further
    block scans the texts once more with an automaton of its own.
    """
    marked = docs.withColumn(into, F.expr(f"named_struct('n_words', 0L, 'passages', cast(array() as array<{PASSAGE}>))"))
    for number, block in enumerate(_blocks(benchmark, item_id_col, item_text_col, block_chars)):
        if number:
            marked = stored(marked, "benchmark-scan")
        items = docs.sparkSession.sparkContext.broadcast(TestItems(block, window))
        scanned = "_scanned_" + into
        passages = F.concat(F.col(into)["passages"], F.col(scanned)["passages"])
        marked = (
            marked.withColumn(scanned, _scanner(items)(F.col(text_col)))
            .withColumn(into, F.struct(F.col(scanned)["n_words"].alias("n_words"), passages.alias("passages")))
            .drop(scanned)
        )
    return marked


def count_hit_words(passages: Column) -> Column:
    """Words inside any passage, each once."""
    return F.size(F.array_distinct(F.flatten(F.transform(passages, lambda p: F.sequence(p["first"], p["last"])))))
