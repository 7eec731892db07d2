"""Fill-in-the-middle training texts: a document cut in three, its middle moved to the end.

Cuts fall between tokens, drawn as ranks among a text's token boundaries. The
byte at which a rank lies comes from a learned index over all boundaries: line
segments predict it within ERROR bytes, and a stored residual makes it exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from emberwatch.llm.text import WHITE_SPACE, joined_bytes, slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
ERROR = 127  # residuals take one byte
SEGMENT = 512  # ranks in a segment, at most

_BLANK = np.isin(np.arange(256), [ord(c) for c in WHITE_SPACE])


class RankIndex:
    """Offsets by rank: one line per segment of ranks, and how far each offset lies from it.

    Segments begin with SEGMENT ranks and are halved until no offset is more
    than ERROR away from the line through their ends.
    """

    def __init__(self, offsets: np.ndarray):
        self.firsts = np.arange(0, len(offsets), SEGMENT)
        while True:
            stops = np.r_[self.firsts[1:], len(offsets)]
            self.bases, self.slopes = offsets[self.firsts], (offsets[stops - 1] - offsets[self.firsts]) / np.maximum(stops - self.firsts - 1, 1)
            segments = np.repeat(np.arange(len(self.firsts)), stops - self.firsts)
            residuals = offsets - self._predict(np.arange(len(offsets)), segments)
            off = np.maximum.reduceat(np.abs(residuals), self.firsts) > ERROR
            if not off.any():
                break
            self.firsts = np.sort(np.r_[self.firsts, (self.firsts[off] + stops[off]) // 2])
        self.residuals = residuals.astype(np.int8)

    def _predict(self, ranks: np.ndarray, segments: np.ndarray) -> np.ndarray:
        return self.bases[segments] + ((ranks - self.firsts[segments]) * self.slopes[segments]).astype(np.int64)

    def find(self, ranks: np.ndarray) -> np.ndarray:
        """The exact offset of each rank."""
        return self._predict(ranks, np.searchsorted(self.firsts, ranks, "right") - 1) + self.residuals[ranks]


def token_ends(octets: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Where tokens end in texts that lie between ``edges``: after each word, and after white space at the end of a text."""
    blank = _BLANK[octets]
    last = np.r_[~blank[:-1] & blank[1:], np.ones(min(1, len(octets)), bool)]
    last[edges[1:][edges[1:] > 0] - 1] = True
    return np.flatnonzero(last) + 1


def _pieces(texts: pa.Array, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    """Tokens in each text, and its parts before, between and behind two cuts, drawn from any whole numbers."""
    data, octets, edges = joined_bytes(texts)
    ends = token_ends(octets, edges)
    before = np.searchsorted(ends, edges, "right")  # tokens in all texts up to each edge
    n_tokens = np.diff(before)
    index = RankIndex(np.r_[0, ends])
    first, second = first % (n_tokens + 1), second % (n_tokens + 1)
    cuts = [index.find(before[:-1] + cut) for cut in (np.minimum(first, second), np.maximum(first, second))]
    places = np.r_[np.stack([edges[:-1], *cuts], axis=1).ravel(), edges[-1]]
    parts = pa.LargeStringArray.from_buffers(3 * len(texts), pa.py_buffer(places), data)
    return n_tokens, [parts.take(pa.array(np.arange(part, len(parts), 3))) for part in range(3)]


def _join(*parts: pa.Array | str) -> pa.Array:
    return pc.binary_join_element_wise(*[pa.scalar(part, pa.large_string()) if isinstance(part, str) else part for part in (*parts, "")])


def _rearrange(texts: pa.Array, draws: list[np.ndarray], share: int, suffix_first_share: int) -> pa.StructArray:
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    n_tokens, (prefix, middle, suffix) = _pieces(texts, draws[0], draws[1])
    plain = pc.or_(pc.equal(texts, ""), pa.array(draws[2] % 100 >= share))
    for mark in (PREFIX, SUFFIX, MIDDLE):
        plain = pc.or_(plain, pc.match_substring(texts, mark))
    form = pc.if_else(plain, PLAIN, pc.if_else(pa.array(draws[3] % 100 < suffix_first_share), SUFFIX_FIRST, PREFIX_FIRST))
    head = pc.if_else(pc.equal(form, SUFFIX_FIRST), _join(SUFFIX, suffix, PREFIX, prefix), _join(PREFIX, prefix, SUFFIX, suffix))
    output = pc.if_else(plain, texts, _join(head, MIDDLE, middle))
    chars = [pc.if_else(plain, None, pc.utf8_length(part)) for part in (prefix, middle)]
    return pa.StructArray.from_arrays([pa.array(n_tokens), form, *chars, output.cast(pa.string())], ["n", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(text_col: str = "text", id_col: str = "doc_id", seed: int = 42, share: int = 50, suffix_first_share: int = 80) -> Column:
    """Column ``struct<n, form, prefix_chars, middle_chars, output>`` with the rearranged text.

    ``n`` counts the tokens: a word with the white space before it, or white
    space at the end. ``share`` percent of the texts are rearranged, of those
    ``suffix_first_share`` percent with the suffix first (form ``spm``, else
    ``psm``); the rest stay as they are (``plain``, without lengths), as do
    empty texts and those that hold a mark. Draws depend on ``seed`` and the
    id alone; rows that repeat an id are cut by the same draws, as are all
    without one. A null text counts as empty.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * group, 8), 16, 10).cast("bigint") for group in range(4)]

    @F.arrow_udf("n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")
    def rearranged(texts: pa.Array, a: pa.Array, b: pa.Array, c: pa.Array, d: pa.Array) -> pa.Array:
        numbers, row, parts = [draw.to_numpy() for draw in (a, b, c, d)], 0, []
        for some in slices(texts):
            parts.append(_rearrange(some, [n[row : row + len(some)] for n in numbers], share, suffix_first_share))
            row += len(some)
        return pa.concat_arrays(parts or [_rearrange(texts, numbers, share, suffix_first_share)])

    return rearranged(F.col(text_col), *draws)


def restore(output: Column, form: Column) -> Column:
    """The original text of a rearranged one."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    text = lambda *order: F.concat(*[parts[part] for part in order])
    return F.when(form == PREFIX_FIRST, text(1, 3, 2)).when(form == SUFFIX_FIRST, text(2, 3, 1)).otherwise(output)
