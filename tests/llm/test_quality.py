"""Quality rules: measures against plain counting, verdicts that do not depend on the order of rules."""

import random
import re
from collections import Counter

from emberwatch.llm.quality import DEFAULT_RULES, Rule, Text, order_rules, quality

GOOD = " ".join(f"word{i} and" for i in range(60))


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_measures_match_plain_counting():
    dice = random.Random(1)
    texts = ["", " \n\t", "a a a a", "a b   c", "é é\né é\n\né é"]
    texts += ["".join(dice.choice(["ab ", "c ", "é#", "\n", "\x0b", "$ "]) for _ in range(n)) for n in range(0, 300, 7)]
    for text in texts:
        t = Text(text)
        assert (t.n_words, t.word_chars, t.n_symbols, t.n_dup_lines, t.n_repeat_words) == plain_measures(text)


def test_rules_of_most_rejections_per_cost_come_first():
    slow = Rule("slow", lambda t: sum(range(20_000)) > 0)
    idle = Rule("idle", lambda t: sum(range(20_000)) < 0)
    quick = Rule("quick", lambda t: True)
    assert [rule.name for rule in order_rules([idle, slow, quick], ["x"] * 20)] == ["quick", "slow", "idle"]


def test_verdicts_for_odd_rows(spark):
    rows = [(1, GOOD), (1, GOOD), (2, None), (3, ""), (4, "spam spam " * 5000), (5, GOOD.replace("and", "### $$$")), (6, GOOD * 500 + "x" * 100_000)]
    docs = spark.createDataFrame([(*row, "clash") for row in rows], "doc_id int, text string, kept string")
    found = docs.select("doc_id", quality(measures=("n_words",)).alias("q")).collect()
    kept = {row.doc_id: row.q.kept for row in found}
    assert len(found) == len(rows) and kept == {doc: not any(rule.rejects(Text(text)) for rule in DEFAULT_RULES) for doc, text in rows}
    assert kept[1] and not any(kept[doc] for doc in (2, 3, 4, 5))
    assert docs.limit(0).select(quality()).count() == 0
