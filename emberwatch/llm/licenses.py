"""Licence notices in documents, retrieved by MinHash bands and confirmed by exact containment.

A notice is compared in windows of word shingles, the largest power of two
that fits into it, at every position, and so are the documents. Windows that
agree in one band of MinHash values name a notice and where it would begin;
the shingles of the notice found around that place then decide, with the words
that tell it from near ones. The number of bands follows from the similarity
that must be found and the miss rate allowed. Sentences that only name a
licence are read word by word.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from emberwatch.llm.license_notices import NAMES, NOTICES, TELLING
from emberwatch.llm.text import normalised_words, slices

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
MISS_RATE = 1e-3
ROWS = 2
LARGEST_WINDOW = 6  # windows have at most 2**6 shingles
FILTER_BITS = 18


def bands_needed(similarity: float, rows: int, miss_rate: float) -> int:
    """Bands of ``rows`` MinHash values that miss a pair of this Jaccard similarity at most this often."""
    return math.ceil(math.log(miss_rate) / math.log(1 - similarity**rows))


#: A copy that lacks a fifth of its shingles and has as many others instead has similarity 0.8 / 1.2.
BANDS = bands_needed(CONTAINMENT / (2 - CONTAINMENT), ROWS, MISS_RATE)
_FACTORS = np.random.default_rng(1).integers(1, 1 << 63, (BANDS, ROWS), np.uint64) * np.uint64(2) + np.uint64(1)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)  # 2**64 over the golden ratio


def shingle_hashes(words: list[bytes]) -> np.ndarray:
    """A hash for every run of SHINGLE_WORDS words."""
    hashed = np.fromiter(map(xxh64_intdigest, words, repeat(0)), np.uint64, len(words))
    n = max(0, len(words) - SHINGLE_WORDS + 1)
    found = np.zeros(n, np.uint64)
    for offset in range(SHINGLE_WORDS):
        found = (found ^ hashed[offset : offset + n]) * _SPREAD
        found ^= found >> np.uint64(29)
    return found


def window_keys(shingles: np.ndarray, levels: set[int]) -> Iterator[tuple[int, int, np.ndarray]]:
    """For every band and window size 2**level: the band's key of the window that begins at each shingle."""
    for band in range(BANDS):
        lowest = [shingles * factor for factor in _FACTORS[band]]
        for level in range(max(levels) + 1):
            if level in levels:
                key = lowest[0]
                for other in lowest[1:]:
                    key = key * _SPREAD ^ other
                yield band, level, key * _SPREAD
            half = 1 << level
            lowest = [np.minimum(low[:-half], low[half:]) for low in lowest]


class NoticeIndex:
    """Notices by the keys of their windows."""

    def __init__(self, notices: Mapping[str, str]):
        self.notices: list[tuple[str, int, set[tuple[bytes, ...]]]] = []
        self.places: dict[tuple[int, int], dict[int, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
        for number, (name, text) in enumerate(notices.items()):
            words = normalised_words(text)
            if len(words) < SHINGLE_WORDS:
                raise ValueError(f"notice {name!r} has fewer than {SHINGLE_WORDS} words")
            self.notices.append((name, len(words), set(_shingles(words))))
            level = min(LARGEST_WINDOW, (len(words) - SHINGLE_WORDS + 1).bit_length() - 1)
            for band, _, keys in window_keys(shingle_hashes(words), {level}):
                for offset, key in enumerate(keys.tolist()):
                    self.places[band, level][key].append((number, offset))
        self.levels = {level for _, level in self.places}
        self.filters = {}
        for at, places in self.places.items():
            self.filters[at] = np.zeros(1 << FILTER_BITS, bool)
            self.filters[at][np.fromiter(places, np.uint64) >> np.uint64(64 - FILTER_BITS)] = True

    def candidates(self, shingles: np.ndarray) -> set[tuple[int, int]]:
        """(notice, position where it would begin) for every agreeing window."""
        found = set()
        for band, level, keys in window_keys(shingles, self.levels):
            places = self.places[band, level]
            likely = np.flatnonzero(self.filters[band, level][keys >> np.uint64(64 - FILTER_BITS)])
            for at, key in zip(likely.tolist(), keys[likely].tolist()):
                found.update((number, at - offset) for number, offset in places.get(key, ()))
        return found


def _shingles(words: list[bytes]) -> Iterator[tuple[bytes, ...]]:
    return zip(*(words[offset:] for offset in range(SHINGLE_WORDS)))


#: Words before the name of a licence: "released under" or "under the terms of", and the SPDX tag.
UNDER = {b"under", b"unter", b"sous", b"bajo"}
GIVEN = set(
    "licensed licenced relicensed released distributed redistributed available published provided shared covered offered issued "
    "lizenziert veröffentlicht licenciado licenciada publicado publicada distribuido distribuida distribué distribuée publié publiée".encode().split()
)
TERMS = re.compile(rb"(?:the )?(?:same )?(?:terms|conditions)(?: and conditions)? of ")
BETWEEN = re.compile(
    rb"(?:(?:the|a|an|and|or|either|both|of|at|your|option|terms|conditions|licen[sc]es?|der|den|dem|einer|und|oder|la|los|una|licencia|y|o|les|une|et|ou) )*"
)


def stated_names(words: list[bytes]) -> Iterator[tuple[str, int, int]]:
    """Licences that sentences name: licence, first and last word."""
    places = [at for at, word in enumerate(words) if word in UNDER or word == b"identifier"]
    line = b" ".join(words) if places else b""
    starts = list(accumulate((len(word) + 1 for word in words), initial=0)) if places else []
    for at in places:
        place = starts[at + 1]
        if words[at] == b"identifier":
            first = at - 2 if at > 1 and words[at - 2 : at] == [b"spdx", b"license"] else None
        else:
            first = at - 1 if at and words[at - 1] in GIVEN else at if TERMS.match(line, place) else None
        if first is None:
            continue
        if first > 2 and words[first - 1] == b"is" and words[first - 3] == b"this":
            first -= 3
        while place < len(line):
            place = BETWEEN.match(line, place).end()
            end, name = max(((match.end(), name) for name, pattern in NAMES.items() if (match := pattern.match(line, place))), default=(0, ""))
            if not end:
                break
            last = bisect_left(starts, end) - 1
            yield name, first, last
            first, place = last + 1, end + 1


def find_notices(texts: list[str | None], index: NoticeIndex) -> list[dict[str, list[dict]]]:
    """Per text its ``notices`` and the licences ``named`` in sentences, both in order.

    A notice has license, first and last word, and the share of its shingles
    found; a named licence the same without the share. Where matches overlap,
    the fullest stays. A licence named without its version has the name of its
    family, such as GPL.
    """
    split = [normalised_words(text) for text in texts]
    words = [word for text in split for word in text]
    ends = np.cumsum([len(text) for text in split])
    matches = [[(4 - last + first, -1.0, first, last, name, True) for name, first, last in stated_names(text)] for text in split]
    for number, start in index.candidates(shingle_hashes(words)) if index.notices else ():
        name, length, wanted = index.notices[number]
        row = int(np.searchsorted(ends, start + length // 2, "right"))
        if row == len(texts):
            continue
        begin, slack = int(ends[row]) - len(split[row]), length // 4
        first, last = max(0, start - begin - slack), min(len(split[row]), start - begin + length + slack)
        hits = [at for at, shingle in enumerate(_shingles(split[row][first:last])) if shingle in wanted]
        found = len({tuple(split[row][first + at : first + at + SHINGLE_WORDS]) for at in hits})
        if found < CONTAINMENT * len(wanted):
            continue
        first, last = first + hits[0], first + hits[-1] + SHINGLE_WORDS - 1
        passage = b" %b " % b" ".join(split[row][first : last + 1])
        if all(f" {telling} ".encode() in passage for telling in TELLING.get(name, ())):
            matches[row].append((-found, -found / len(wanted), first, last, name, False))
    return [_best(found) for found in matches]


def _best(found: list[tuple[int, float, int, int, str, bool]]) -> dict[str, list[dict]]:
    """Drop matches that overlap a fuller one: at all if of one licence, by half of the shorter if not, as neighbours may share a phrase."""
    kept: dict[str, list[dict]] = {"notices": [], "named": []}
    placed: dict[int, list[dict]] = defaultdict(list)  # by blocks of 64 words
    for _, share, first, last, name, stated in sorted(set(found)):
        blocks = range(first >> 6, (last >> 6) + 1)
        shared = lambda k: min(last, k["last"]) - max(first, k["first"]) + 1
        shorter = lambda k: min(last - first, k["last"] - k["first"]) + 1
        if not any(shared(k) > (0 if k["license"] == name else shorter(k) / 2) for block in blocks for k in placed[block]):
            match = {"license": name, "first": first, "last": last}
            kept["named" if stated else "notices"].append(match if stated else match | {"share": -share})
            for block in blocks:
                placed[block].append(match)
    return {column: sorted(matches, key=lambda k: (k["first"], k["license"])) for column, matches in kept.items()}


PLACE = {"license": pa.string(), "first": pa.int64(), "last": pa.int64()}
FOUND = pa.struct({"notices": pa.list_(pa.struct(PLACE | {"share": pa.float64()})), "named": pa.list_(pa.struct(PLACE))})


def license_notices(text_col: str = "text", notices: Mapping[str, str] = NOTICES) -> Column:
    """Column with the notices of every text and the licences it names, as ``find_notices`` gives them; a null text has none.

    The keys of ``notices`` are licence names; what follows a slash tells
    several notices of one licence apart and is left out of the result.
    """
    index = NoticeIndex(notices)
    index.places = {at: dict(places) for at, places in index.places.items()}
    index.notices = [(name.partition("/")[0], *rest) for name, *rest in index.notices]

    @F.arrow_udf("notices array<struct<license string, first bigint, last bigint, share double>>, named array<struct<license string, first bigint, last bigint>>")
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([found for part in slices(texts, 1 << 20) for found in find_notices(part.to_pylist(), index)], FOUND)

    return find(F.col(text_col))
