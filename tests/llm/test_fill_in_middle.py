"""Rearranged texts against a plain version that lists every token."""

import hashlib
import random
import re

import numpy as np
import pytest

from emberwatch.llm.fill_in_middle import ERROR, RankIndex, fill_in_middle, restore

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plainly(doc_id, text):
    text, digest = text or "", hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    tokens = TOKEN.findall(text)
    low, high = sorted(x % (len(tokens) + 1) for x in h[:2])
    a, b, c = ("".join(tokens[i:j]) for i, j in ((0, low), (low, high), (high, None)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(tokens), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(tokens), "spm", len(a), len(b), f"<S>{c}<P>{a}<M>{b}"
    return len(tokens), "psm", len(a), len(b), f"<P>{a}<S>{c}<M>{b}"


def test_cuts_equal_those_of_a_list_of_tokens(spark):
    dice = random.Random(8)
    signs = ["a", "word", "é東", " ", "  ", "\n", " ", "<", ">", "P", "<P>"]
    rows = [(i, "".join(dice.choice(signs[: 11 if i % 5 == 0 else 8]) for _ in range(dice.randrange(60)))) for i in range(600)]
    rows += [(None, "no id at all"), (None, None), (7, rows[7][1]), (7, "same id"), (601, " "), (602, "many words " * 100_000), (603, "x" * 300_000 + " y")]
    docs = spark.createDataFrame([(*row, "clash") for row in rows], "doc_id int, text string, form string").repartition(3)
    found = docs.select("doc_id", "text", fill_in_middle().alias("cut")).select("doc_id", "text", "cut.*")
    found = found.withColumn("restored", restore(found["output"], found["form"])).collect()
    assert len(found) == len(rows) and {row.form for row in found} == {"plain", "psm", "spm"}
    for row in found:
        assert (row.n, row.form, row.prefix_chars, row.middle_chars, row.output) == plainly(row.doc_id, row.text), row.doc_id
        assert row.restored == (row.text or "")
    assert docs.limit(0).select(fill_in_middle()).count() == 0


@pytest.mark.parametrize("steps", [[1], [1, 1, 1, 90_000], [3, 5, 8], [0]])
def test_index_finds_every_offset(steps):
    offsets = np.cumsum(np.random.default_rng(1).choice(steps, 20_000))
    index = RankIndex(offsets)
    assert (index.find(np.arange(len(offsets))) == offsets).all()
    assert np.abs(index.residuals.astype(int)).max() <= ERROR
    assert (len(index.firsts) < 100) == (max(steps) < 1000)
