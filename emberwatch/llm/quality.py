"""Quality rules for documents, run as a short-circuit cascade.

A document is kept when no rule rejects it, so the order of the rules changes
only the work. Each task times every rule on a random sample of its first
batch and then runs the rules by rejections per second of cost: cheap rules
that reject much come first, and a rejected document costs nothing more.
"""

from __future__ import annotations

import random
import time
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from emberwatch.llm.text import WHITE_SPACE, slices

SYMBOLS = "#*$%&|<>"
SAMPLE_ROWS = 200


class Text:
    """One text whose measures are computed when first asked for."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.encode().split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Code points in words."""
        return len(self.text) - sum(self.text.count(c) for c in WHITE_SPACE)

    @cached_property
    def n_symbols(self) -> int:
        return sum(self.text.count(c) for c in SYMBOLS)

    @cached_property
    def lines(self) -> list[str]:
        """Lines that hold a word."""
        return [line for line in self.text.split("\n") if line.strip(WHITE_SPACE)]

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines equal to an earlier one."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def dup_line_chars(self) -> int:
        """Characters in lines equal to an earlier one."""
        return sum(map(len, self.lines)) - sum(map(len, set(self.lines)))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside three-word windows that occur twice or more in the text."""
        if self.n_words < 4:
            return 0
        numbers: dict[bytes, int] = {}
        w = np.fromiter((numbers.setdefault(x, len(numbers)) for x in self.words), np.int64, self.n_words)
        pairs = w[:-1] * len(numbers) + w[1:]
        if len(numbers) >= 1 << 21:  # keep the product of three word numbers within 63 bits
            pairs = np.unique(pairs, return_inverse=True)[1]
        _, window, counts = np.unique(pairs[:-1] * len(numbers) + w[2:], return_inverse=True, return_counts=True)
        repeated = counts[window] > 1
        inside = np.zeros(self.n_words, bool)
        for shift in range(3):
            inside[shift : shift + len(repeated)] |= repeated
        return int(inside.sum())


class Rule(NamedTuple):
    name: str
    rejects: Callable[[Text], bool]


def _share_with_letter(t: Text) -> float:
    return sum(not w.isdigit() and any(c > 64 for c in w) for w in t.words) / max(1, t.n_words)


#: Thresholds follow published web-corpus filters (Rae et al. 2021, Raffel et al. 2020).
DEFAULT_RULES = (
    Rule("too few words", lambda t: t.n_words < 50),
    Rule("repeated phrases", lambda t: 100 * t.n_repeat_words > 50 * t.n_words),
    Rule("symbols instead of prose", lambda t: 10 * t.n_symbols > t.n_words),
    Rule("repeated lines", lambda t: 10 * t.dup_line_chars > 3 * len(t.text)),
    Rule("odd word length", lambda t: not 2 * t.n_words <= t.word_chars <= 15 * t.n_words),
    Rule("few words with letters", lambda t: _share_with_letter(t) < 0.8),
    Rule("shouting", lambda t: 5 * t.text.count("!") > t.n_words),
    Rule("unfinished lines", lambda t: 10 * sum(x.endswith(("...", "…")) for x in t.lines) > 3 * len(t.lines)),
    Rule("list of bullets", lambda t: 10 * sum(x.lstrip().startswith(("•", "-", "*")) for x in t.lines) > 9 * len(t.lines)),
)


def order_rules(rules: Sequence[Rule], sample: Sequence[str | None]) -> list[Rule]:
    """Sort rules by rejections per second, both measured on ``sample``."""

    def gain(rule: Rule) -> float:
        texts = [Text(text) for text in sample]
        began = time.perf_counter()
        rejected = sum(rule.rejects(text) for text in texts)
        return (rejected + 0.5) / (time.perf_counter() - began + 1e-9)

    return sorted(rules, key=gain, reverse=True)


def quality(text_col: str = "text", rules: Sequence[Rule] = DEFAULT_RULES, measures: Sequence[str] = (), sample_rows: int = SAMPLE_ROWS):
    """Column ``struct<kept, measures...>`` that judges every text by ``rules``.

    ``measures`` names counts of ``Text`` to report for every document; those
    are computed for rejected documents too. A null text counts as empty.
    """
    fields = ", ".join(["kept boolean", *(f"{m} bigint" for m in measures)])

    @F.arrow_udf(fields)
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ordered = None
        for batch in batches:
            kept, values = [], {m: [] for m in measures}
            if ordered is None and len(batch):
                rows = random.Random(0).sample(range(len(batch)), min(sample_rows, len(batch)))
                ordered = order_rules(rules, batch.take(pa.array(rows)).to_pylist())
            for part in slices(batch):
                for text in map(Text, part.to_pylist()):
                    kept.append(not any(rule.rejects(text) for rule in ordered))
                    for m in measures:
                        values[m].append(getattr(text, m))
            arrays = [pa.array(kept, pa.bool_()), *(pa.array(v, pa.int64()) for v in values.values())]
            yield pa.StructArray.from_arrays(arrays, names=["kept", *measures])

    return judge(F.col(text_col))
