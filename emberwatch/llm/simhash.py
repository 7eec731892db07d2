"""Near-duplicates by SimHash, found with covering locality-sensitive hashing.

A text's fingerprint has 64 bits, each the majority over the hashes of its
word shingles. Texts are linked when few bits differ. A set of bit masks
covers all ways to differ in so few bits: for every choice of them some mask
leaves them all out (Pagh, "Locality-sensitive hashing without false
negatives", SODA 2016). So fingerprints that are close agree under some mask,
and only those that agree are compared. Where too many agree, further masks
over the bits left out split them up.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from emberwatch.llm.components import connected_components
from emberwatch.llm.storage import stored

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 2
COMPARED = 256  # fingerprints compared with each other in one group


def fingerprint_text(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned fingerprint of one text; a text of fewer words is one shingle, one without words gives zero."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    n = len(words) - size + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", n)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, n, 1 << 16):
        octets = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprint(text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Column with the fingerprint of every text as a signed 64-bit number."""

    @F.arrow_udf("bigint")
    def prints(texts: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint_text(text.as_py(), shingle_words) for text in texts), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return prints(F.col(text_col))


def covering_masks(radius: int, bits: Sequence[int] = range(BITS)) -> list[int]:
    """Masks over ``bits`` of which, for any ``radius`` of these bits, one leaves them all out.

    Every bit carries a vector of ``radius + 1`` binary digits. Any ``radius``
    vectors leave some direction out, and the mask of that direction holds
    none of their bits.
    """
    directions = sorted(range(1, 2 << radius), key=int.bit_count)  # single digits first, so that few bits are told apart too
    vectors = [(bit, directions[place % len(directions)]) for place, bit in enumerate(bits)]
    return [sum(1 << bit for bit, vector in vectors if (vector & d).bit_count() % 2) for d in directions]


def finer_masks(mask: int, radius: int) -> list[int]:
    """Masks that hold ``mask`` and cover the bits that it leaves out."""
    return [mask | more for more in covering_masks(radius, [bit for bit in range(BITS) if not mask >> bit & 1])]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def nearest_groups(prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For each of a few fingerprints the place of the first one reached over links of at most ``max_bits``."""
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= max_bits
    first, before = near.argmax(axis=1), None
    while before is None or (first != before).any():
        before, first = first, np.where(near, first[None, :], len(prints)).min(axis=1)
    return first


def _linked(max_bits: int) -> Callable[[Column], Column]:
    @F.arrow_udf("array<struct<u bigint, v bigint>>")
    def links(groups: pa.Array) -> pa.Array:
        found = []
        for group in groups:
            prints = np.array(group.as_py(), np.int64)
            first = prints[nearest_groups(prints.view(np.uint64), max_bits)]
            found.append([{"u": u, "v": v} for u, v in zip(first.tolist(), prints.tolist()) if u != v])
        return pa.array(found, pa.list_(pa.struct({"u": pa.int64(), "v": pa.int64()})))

    return links


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, compared: int = COMPARED) -> DataFrame:
    """Links (u, v) that connect the distinct fingerprints in column ``print`` like all pairs within ``max_bits``.

    Fingerprints that agree under a mask form a group. Groups of up to
    ``compared`` are compared within a task and each fingerprint is linked to
    the first of its component. Larger ones are split by finer masks. Each
    time fewer bits stay open, at first less than half of them, and n open
    bits allow no more than 2**n fingerprints, so a few rounds suffice for any
    input.
    """
    if compared < 1 << max_bits:
        raise ValueError("finer masks cannot split groups into parts this small")
    left, masks, links = prints.select("print", F.lit(0).alias("mask")), [0], []
    while not links or not left.isEmpty():
        finer = [finer_masks(mask, max_bits) for mask in masks]
        width, masks = len(finer[0]), [mask for some in finer for mask in some]
        known = F.lit([_signed(mask) for mask in masks])
        numbers = F.explode(F.sequence(F.col("mask") * width, F.col("mask") * width + width - 1))
        keyed = left.select("print", numbers.alias("mask")).withColumn("key", F.col("print").bitwiseAND(F.get(known, F.col("mask"))))
        shared = keyed.groupBy("mask", "key").agg(F.count("*").alias("size")).where("size > 1")
        grouped = stored(keyed.join(shared, ["mask", "key"]), "simhash-groups")
        small = grouped.where(F.col("size") <= compared).groupBy("mask", "key").agg(F.collect_list("print").alias("prints"))
        links.append(small.select(F.inline(_linked(max_bits)("prints"))))
        left = grouped.where(F.col("size") > compared).select("print", "mask")
    return reduce(DataFrame.union, links).distinct()


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: doc_id, fingerprint (signed) and component_id.

    The component is the smallest id reached over links of at most
    ``max_bits`` differing bits, the document's own included. Texts without
    words, null ones too, have fingerprint zero and are linked like others.
    Ids that are null are never the smallest; a component without ids gets a
    null. Rows may repeat. Equal fingerprints are reduced to one before any
    link is sought, so groups of copies cost no more than their rows.
    """
    return _grouped(docs, shingle_words, max_bits, id_col, text_col).select("doc_id", "fingerprint", "component_id")


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int, id_col: str, text_col: str, *more: Column) -> DataFrame:
    """doc_id, fingerprint, ``more`` and the component, by its smallest id and by one of its fingerprints, ``root``."""
    marks = stored(docs.select(F.col(id_col).alias("doc_id"), fingerprint(text_col, shingle_words).alias("fingerprint"), *more), "simhash-prints")
    distinct = stored(marks.groupBy(F.col("fingerprint").alias("print")).agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    roots = stored(connected_components(link_fingerprints(distinct.select("print"), max_bits)), "simhash-roots")
    linked = distinct.join(roots.withColumnRenamed("node", "print"), "print")
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = distinct.join(linked.join(smallest, "root").select("print", "root", "component_id"), "print", "left")
    labels = components.select(F.col("print").alias("fingerprint"), F.coalesce("root", "print").alias("root"), F.coalesce("component_id", "first_id").alias("component_id"))
    return marks.join(stored(labels, "simhash-components"), "fingerprint")


def keep_one_per_group(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Keep one document of each group of near-duplicates: that of the smallest id, then of the smallest hash of its text.

    A document without an id stays only if its whole group has none. Rows that
    repeat an id with another text are documents of their own.
    """
    text_hash = F.xxhash64(text_col)
    marked = _grouped(docs, shingle_words, max_bits, id_col, text_col, text_hash.alias("text_hash"))
    first = marked.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("first"))
    kept = first.select(F.col("first.doc_id").alias("_first_id"), F.col("first.text_hash").alias("_first_hash"))
    hashed = docs.withColumn("_hash", text_hash)
    same = F.col(id_col).eqNullSafe(F.col("_first_id")) & (F.col("_hash") == F.col("_first_hash"))
    return hashed.join(kept, same, "left_semi").dropDuplicates([id_col, "_hash"]).select(*docs.columns)
