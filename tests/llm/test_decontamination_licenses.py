"""Benchmark passages and licence notices against plain search."""

import random
import re

import pytest

from emberwatch.llm import decontamination
from emberwatch.llm.license_notices import NOTICES
from emberwatch.llm.licenses import NoticeIndex, bands_needed, find_notices, license_notices


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_hits(text, items, window=10):
    words, hit, found = plain_words(text), set(), set()
    for item, item_text in items:
        item_words = plain_words(item_text)
        size = min(window, len(item_words))
        windows = {tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(str(item))
    return len(words), len(hit), found


def test_passages_match_plain_search(spark):
    dice = random.Random(3)
    line = lambda n: " ".join(dice.choice(["a", "B", "é\u0085", "à", "d9", "E."]) for _ in range(n))
    items = [(i, line(dice.choice([1, 4, 9, 10, 11, 25, 40]))) for i in range(12)] + [(12, None), (13, " ?! "), (0, "repeated id here")]
    texts = [line(dice.randrange(80)) for _ in range(60)] + [f"{line(5)}, {text} {line(5)}" for _, text in items if text] + [None, "", "x " * 50_000]
    docs = spark.createDataFrame([(i, text, "clash") for i, text in enumerate(texts)], "doc_id int, text string, passages string")
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    for block_chars in (1 << 20, 60):  # all items at once, and a few at a time
        marked = decontamination.mark_benchmark_text(docs, benchmark, block_chars=block_chars)
        found = marked.select("text", "leak", decontamination.count_hit_words(marked.leak.passages).alias("n")).collect()
        assert len(found) == len(texts)
        for row in found:
            passages = row.leak.passages
            assert (row.leak.n_words, row.n, {p.item_id for p in passages}) == plain_hits(row.text, items)
            for p in passages:
                assert plain_words(row.text[p.start : p.end]) == plain_words(row.text)[p.first : p.last + 1]
    assert decontamination.mark_benchmark_text(docs.limit(0), benchmark).count() == 0
    assert decontamination.mark_benchmark_text(docs, benchmark.limit(0)).where("size(leak.passages) > 0").count() == 0


def test_notices_are_found_and_placed(spark):
    dice = random.Random(4)
    filler = lambda: " ".join(f"w{dice.randrange(999)}" for _ in range(dice.randrange(40)))
    rows = []
    for name, notice in NOTICES.items():
        words = notice.split()
        rows.append((name.partition("/")[0], f"{filler()} {notice.upper()} {filler()}"))
        if len(words) > 60:  # a changed word costs five shingles of the notice
            words[20] = "changed"
            rows.append((name, f"{filler()} {' '.join(words)} {filler()}"))
    rows += [("none", text) for text in (None, "", filler(), "released under the old tree", " ".join(NOTICES["MIT"].split()[:40]))]
    docs = spark.createDataFrame([(*row, "clash") for row in rows], "name string, text string, license string")
    for row in docs.withColumn("found", license_notices()).collect():
        names = {n.license for n in row.found.notices + row.found.named}
        assert row.name in names if row.name != "none" else not names, row
    assert docs.limit(0).select(license_notices()).count() == 0


def test_each_notice_is_taken_for_its_own_licence():
    index = NoticeIndex(NOTICES)
    for name, notice in NOTICES.items():
        found = find_notices([f"some words {notice} more words"], index)[0]
        assert ([notice["license"] for notice in found["notices"]], found["named"]) == ([name], [])


@pytest.mark.parametrize(
    "text, names",
    [
        ("Released under the MIT License.", ["MIT"]),
        ("This project is licensed under the MIT License", ["MIT"]),
        ("Licensed under the Apache License, Version 2.0.", ["Apache-2.0"]),
        ("This work is licensed under the GNU General Public License, version 3.", ["GPL-3.0"]),
        ("This work is licensed under the GNU General Public License, version 2.", ["GPL-2.0"]),
        ("Distributed under the terms of the GNU Lesser General Public License v2.1", ["LGPL-2.1"]),
        ("available under the AGPLv3", ["AGPL-3.0"]),
        ("licensed under the GPL", ["GPL"]),
        ("released under the 3-Clause BSD License", ["BSD-3-Clause"]),
        ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
        ("This work is licensed under a Creative Commons Attribution 4.0 International License.", ["CC-BY-4.0"]),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", ["CC-BY-SA-4.0"]),
        ("Licensed under either of Apache License, Version 2.0 or MIT license at your option", ["Apache-2.0", "MIT"]),
        ("SPDX-License-Identifier: GPL-2.0-or-later", ["GPL-2.0"]),
        ("Licensed under the MIT license, " + "or the Apache License, Version 2.0, " * 9 + "or the GNU General Public License, version 3", ["MIT", *["Apache-2.0"] * 9, "GPL-3.0"]),
        ("released under the Unlicense", ["Unlicense"]),
        ("published under CC0 1.0 Universal", ["CC0-1.0"]),
        ("released under the old tree", []),
        ("under MIT supervision", []),
    ],
)
def test_sentences_that_name_a_licence(text, names):
    found = find_notices([text], NoticeIndex({}))[0]["named"]
    assert [notice["license"] for notice in found] == names
    assert not text.startswith("This work") or found[0]["first"] == 0


def test_number_of_bands():
    bands = bands_needed(0.8, 4, 1e-3)
    assert (1 - 0.8**4) ** bands <= 1e-3 < (1 - 0.8**4) ** (bands - 1)
