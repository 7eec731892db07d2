"""Token ids of texts put together from the ids of their words."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

HELD_WORDS = 1 << 18


class WordCodes:
    """Encodes each distinct word once and remembers it while it recurs.

    ``encode`` takes distinct words and returns the ids of each as
    little-endian 32-bit integers. When ``held`` words are known, they become
    the older ones: those that come again move up, the others are forgotten.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], held: int = HELD_WORDS):
        self.encode, self.held = encode, held
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _codes(self, words: list[str]) -> list[bytes]:
        if len(self.recent) > self.held:
            self.recent, self.older = {}, self.recent
        missing = [word for word in words if word not in self.recent]
        self.recent.update((word, self.older[word]) for word in missing if word in self.older)
        new = [word for word in missing if word not in self.older]
        self.recent.update(zip(new, self.encode(new)))
        return [self.recent[word] for word in words]

    def texts(self, words: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the offsets at which each begins and the last one ends."""
        coded = words.flatten().dictionary_encode()
        codes = pa.array(self._codes(coded.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary()).take(coded.indices)
        _, offsets, data = codes.buffers()
        places = np.frombuffer(offsets, np.int64, len(codes) + 1) // 4
        ids = np.frombuffer(data, "<u4", places[-1]) if places[-1] else np.empty(0, np.uint32)
        return ids, places[np.r_[0, np.cumsum(words.value_lengths().to_numpy())]]
