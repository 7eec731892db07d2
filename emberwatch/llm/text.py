"""Text helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = " \t\n\x0b\x0c\r"

_WORD_BYTES = set(range(0x30, 0x3A)) | set(range(0x61, 0x7B)) | set(range(0x80, 0x100))
#: Byte table that lower-cases A-Z, keeps a-z, 0-9 and all of non-ASCII characters, and blanks the rest.
NORMALISE = bytes(b if b in _WORD_BYTES else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256))


def normalised_words(text: str | None) -> list[bytes]:
    """Lower-case words of letters and digits as UTF-8; a null text has none."""
    return (text or "").encode().translate(NORMALISE).split()


def slices(texts: pa.Array, max_bytes: int = 8 << 20) -> Iterator[pa.Array]:
    """Cut a column of texts into runs of rows of about ``max_bytes``; a longer text comes alone.

    Array work needs several times the memory of its text, so operators take
    a batch in these runs instead of whole.
    """
    start, size = 0, 0
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_pylist()
    for row, length in enumerate(lengths):
        if row > start and size + length > max_bytes:
            yield texts.slice(start, row - start)
            start, size = row, 0
        size += length
    if start < len(texts):
        yield texts.slice(start)


def joined_bytes(texts: pa.Array) -> tuple[pa.Buffer, np.ndarray, np.ndarray]:
    """All texts in a row as UTF-8, the same as numbers, and the edges between them; a null text is empty."""
    texts = pa.concat_arrays([pa.array([""], pa.large_string()), pc.fill_null(texts.cast(pa.large_string()), "")])
    _, offsets, data = texts.buffers()
    edges = np.frombuffer(offsets, np.int64, len(texts) + 1)[1:]
    data = data or pa.py_buffer(b"")
    return data, np.frombuffer(data, np.uint8, edges[-1]), edges


def split_words(texts: pa.Array) -> pa.ListArray:
    """The words of each text, parted by ASCII white space; a null text has none."""
    trimmed = pc.ascii_trim_whitespace(pc.fill_null(texts.cast(pa.string()), ""))
    words = pc.ascii_split_whitespace(trimmed)
    blank = pc.equal(trimmed, "")
    return pc.if_else(blank, pa.scalar([], words.type), words)
