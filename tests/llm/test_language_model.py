"""Language scores: proper probabilities, exact word frequencies, better scores for likely texts."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from emberwatch.llm import language_model
from emberwatch.llm.language_model import CONTEXT, ByteModel, nodes, score_texts, train


def sentences(n, seed):
    dice = random.Random(seed)
    return [" ".join(dice.choice(["the", "river", "runs", "past", "a", "mill", "é", "Old"]) for _ in range(dice.randrange(5, 40))) for _ in range(n)]


@pytest.fixture(scope="module")
def model(spark):
    texts = sentences(300, 1) + [None, "", "rare " + "x" * 200_000]
    return train(spark.createDataFrame([(t,) for t in texts], "text string")), texts


def whole_trie(trained):
    runs = trained.runs.toArrow()
    return ByteModel(nodes(runs["run"].to_numpy(), runs["n"].to_numpy(), range(CONTEXT + 1)))


def test_next_bytes_have_probabilities_that_add_up_to_one(model):
    trie = whole_trie(model[0])
    for context in (b"\n\n\n\n\n\n", b"e rive", b"xxxxxx", b"zzzzzz", b"\n\n\nthe", b"zzzthe"):
        runs = int.from_bytes(context) * 256 + np.arange(256)
        assert (10.0 ** trie.compute(runs)).sum() == pytest.approx(1, abs=1e-6)
        values, held = model[0].frequent_runs.value.log10(runs)
        assert values[held] == pytest.approx(trie.compute(runs)[held])


@pytest.mark.parametrize("max_runs", [1, 300, 1 << 22])
def test_rare_contexts_count_however_few_runs_tasks_hold(spark, monkeypatch, max_runs):
    monkeypatch.setattr(language_model, "MAX_RUNS", max_runs)
    monkeypatch.setattr(language_model, "RUNS_AT_ONCE", 100)
    trained = train(spark.createDataFrame([(t,) for t in [*sentences(200, 1), "a seldom seen phrase"]], "text string"))
    trie = whole_trie(trained)
    texts = ["a seldom seen phrase", "the river runs past", "qzj the rivers é", "", "seldom " * 50]
    for row in score_texts(spark.createDataFrame([(t,) for t in texts], "text string"), trained, keep=("text",)).collect():
        data = b"\n" * CONTEXT + " ".join(row.text.split()).encode() + b"\n"
        runs = np.array([int.from_bytes(data[i : i + CONTEXT + 1]) for i in range(len(data) - CONTEXT)])
        assert row.score == pytest.approx(trie.compute(runs).sum())


def test_scores_of_odd_rows(spark, model):
    trained, texts = model
    counts = Counter(word for text in texts for word in [*(text or "").encode().lower().split(), b"\n"])
    total = sum(counts.values()) + 0.5 * (len(counts) + 1)
    rows = [(1, "The river"), (1, "The river"), (2, None), (3, ""), (4, "unseen é words"), (None, "qzj xkw vbp"), (5, "the mill " * 60_000)]
    docs = spark.createDataFrame([(*row, 0) for row in rows], "doc_id int, text string, score int")
    found = score_texts(docs, trained).collect()
    assert len(found) == len(rows)
    for doc_id, text in rows:
        tokens = [*(text or "").encode().lower().split(), b"\n"]
        row = next(r for r in found if r.doc_id == doc_id and r.n_tokens == len(tokens))
        assert row.n_known == sum(token in counts for token in tokens)
        assert row.base_score == pytest.approx(sum(math.log10((counts[token] + 0.5) / total) for token in tokens))
        assert row.score < 0
    assert score_texts(docs.limit(0), trained).count() == 0


def test_held_out_text_is_likelier_than_shuffled_letters(spark, model):
    held_out = sentences(50, 2)
    shuffled = ["".join(random.Random(i).sample(text, len(text))) for i, text in enumerate(held_out)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(held_out + shuffled)], "doc_id int, text string")
    scores = {row.doc_id: row.score for row in score_texts(docs, model[0]).collect()}
    assert all(scores[i] > scores[i + 50] for i in range(50))
    base = sum(row.base_score for row in score_texts(docs.where("doc_id < 50"), model[0]).collect())
    assert sum(scores[i] for i in range(50)) > 1.5 * base


def test_nothing_learnt_gives_uniform_bytes(spark):
    empty = train(spark.createDataFrame([], "text string"))
    row = score_texts(spark.createDataFrame([(1, "ab")], "doc_id int, text string"), empty).first()
    assert row.n_known == 0 and row.score == pytest.approx(-3 * math.log10(256))


def test_the_sixth_byte_back_counts(spark):
    trained = train(spark.createDataFrame([("a12345x",), ("b12345y",)], "text string"))
    docs = spark.createDataFrame([("a12345x",), ("a12345y",)], "text string")
    scores = {row.text: row.score for row in score_texts(docs, trained, keep=("text",)).collect()}
    assert scores["a12345x"] > scores["a12345y"] + 0.1


@pytest.mark.parametrize("merged_at_once", [1, 1 << 22])
def test_runs_are_counted_exactly_and_shuffled_in_few_bytes(monkeypatch, merged_at_once):
    monkeypatch.setattr(language_model, "COUNTED_AT_ONCE", 5_000)
    monkeypatch.setattr(language_model, "MERGED_AT_ONCE", merged_at_once)
    monkeypatch.setattr(language_model, "SHARE_BITS", 2)
    dice = random.Random(3)
    texts = [*sentences(300, 1), None, "", *("".join(dice.choices("abcdefgh ", k=400)) for _ in range(100))]
    wanted = Counter()
    for text in texts:
        data = b"\n" * CONTEXT + " ".join((text or "").lower().split()).encode() + b"\n"
        wanted.update(int.from_bytes(data[i : i + CONTEXT + 1]) for i in range(len(data) - CONTEXT))
    batches = [pa.RecordBatch.from_pydict({"text": pa.array(part, pa.string())}) for part in (texts[:150], texts[150:])]
    shuffled = pa.Table.from_batches(language_model._count_runs(iter(batches)))
    found = [language_model._add_up(shuffled.filter(pa.compute.equal(shuffled["share"], share))) for share in set(shuffled["share"].to_pylist())]
    runs = pa.concat_tables(found)
    assert dict(zip(runs["run"].to_pylist(), runs["n"].to_pylist())) == wanted and len(runs) == len(wanted)
    assert sum(map(len, shuffled["packed"].to_pylist())) < 8 * sum(shuffled["size"].to_pylist())
