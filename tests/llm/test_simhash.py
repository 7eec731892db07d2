"""SimHash groups against comparing all pairs, and connected components."""

import itertools
import random

import pytest
from xxhash import xxh64_intdigest

from emberwatch.llm.components import connected_components
from emberwatch.llm.simhash import BITS, covering_masks, fingerprint_text, finer_masks, keep_one_per_group, link_fingerprints, near_duplicates


def plain_groups(links):
    """The smallest node of each node's component."""
    root = {}

    def find(node):
        while root.setdefault(node, node) != node:
            node = root[node]
        return node

    for u, v in links:
        a, b = sorted((find(u), find(v)))
        root[b] = a
    return {node: find(node) for node in list(root)}


def as_partition(groups):
    sets = {}
    for node, root in groups:
        sets.setdefault(root, set()).add(node)
    return sorted(map(sorted, sets.values()))


@pytest.mark.parametrize("radius", [1, 2])
def test_masks_cover_all_choices_of_bits(radius):
    masks = covering_masks(radius)
    for bits in itertools.combinations(range(BITS), radius):
        changed = sum(1 << bit for bit in bits)
        assert any(mask & changed == 0 for mask in masks)


def test_fingerprint_is_the_majority_of_shingle_hashes():
    for text in ("One two THREE four", "one two", "É x\ty z z z", "a b c " * 50_000):
        words = [w.decode() for w in text.encode().lower().split()]
        size = min(3, len(words))
        hashes = [xxh64_intdigest(" ".join(words[i : i + size]), 42) for i in range(len(words) - size + 1)]
        ones = sum(1 << bit for bit in range(BITS) if 2 * sum(h >> bit & 1 for h in hashes[:6000] * (len(hashes) // 6000) + hashes[: len(hashes) % 6000]) > len(hashes))
        assert fingerprint_text(text) == ones
    assert fingerprint_text(None) == fingerprint_text(" \n") == 0


def test_links_connect_like_all_pairs(spark):
    dice = random.Random(5)
    prints = {0}
    for _ in range(30):
        centre = dice.getrandbits(64)
        prints |= {centre ^ sum(1 << bit for bit in dice.sample(range(BITS), dice.randrange(5))) for _ in range(12)}
    assert_linked_like_all_pairs(spark, prints, 2)


def assert_linked_like_all_pairs(spark, prints, max_bits, **options):
    signed = {p - (1 << 64) if p >> 63 else p for p in prints}
    pairs = [(a, b) for a, b in itertools.combinations(sorted(signed), 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits]
    links = link_fingerprints(spark.createDataFrame([(p,) for p in signed], "print long"), max_bits, **options).collect()
    assert {node for link in links for node in link} <= signed
    assert as_partition(plain_groups(links).items()) == as_partition(plain_groups(pairs).items())


@pytest.mark.parametrize("max_bits", [1, 2])
def test_crowded_groups_are_split_by_finer_masks(spark, max_bits):
    dice = random.Random(max_bits)
    open_bits = [dice.sample(range(BITS), 12), range(BITS)]
    prints = {sum(1 << bit for bit in dice.sample(list(bits), dice.randrange(6))) for bits in open_bits for _ in range(700)}
    assert_linked_like_all_pairs(spark, prints, max_bits, compared=16)


def test_finer_masks_leave_ever_fewer_bits_open():
    masks = {0}
    for most in (28, 12, 6, 4):
        masks = {finer for mask in masks for finer in finer_masks(mask, 2)}
        assert max(BITS - mask.bit_count() for mask in masks) <= most


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, 1000 + i) for i in range(1, 100)] + [(5000, 5000), (None, 3), (7, None), (2, 1)]
    found = connected_components(spark.createDataFrame(links, "u long, v long")).collect()
    assert as_partition(found) == [list(range(301)), list(range(1000, 1100))]
    assert connected_components(spark.createDataFrame([], "u long, v long")).count() == 0


def test_groups_of_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(400))
    rows = [(4, text), (2, text + " w"), (9, text), (9, text), (None, text), (5, None), (6, ""), (7, "other words here"), (None, "alone")]
    docs = spark.createDataFrame([(*row, "clash") for row in rows], "doc_id int, text string, fingerprint string")
    found = {(row.doc_id, row.component_id) for row in near_duplicates(docs).collect()}
    assert found == {(4, 2), (2, 2), (9, 2), (None, 2), (5, 5), (6, 5), (7, 7), (None, None)}
    assert sorted(row.doc_id or 0 for row in keep_one_per_group(docs).collect()) == [0, 2, 5, 7]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_one_document_of_each_group_stays(spark):
    words = lambda seed: " ".join(random.Random(seed).choices("stream bridge field lantern harbour willow and the of to".split(), k=80))
    rows = [(1, words(1)), (1, words(2)), (1, words(1)), (2, words(1)), (None, words(1)), (None, words(3)), (None, words(3)), (3, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    kept = keep_one_per_group(docs).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, words(1)), (1, words(2)), (None, words(3)), (3, None)], key=str)
