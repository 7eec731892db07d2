"""The corpus pipeline on a small corpus made for the test."""

import os
import random

import pytest

import corpus_pipeline

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


@pytest.mark.skipif(not os.path.isdir(TOKENIZERS), reason="TOKENIZER_DIR is not set")
def test_stages_take_effect(spark, tmp_path):
    dice = random.Random(6)
    prose = lambda n: " ".join(dice.choice("stream bridge field lantern harbour willow and the of to".split()) + dice.choice(["", "s", "ed"]) for _ in range(n))
    leak = "which of these seven towns lies north of the old river crossing"
    clean = [(i, prose(300)) for i in range(30)]
    rows = clean + [(50, clean[3][1]), (51, clean[4][1] + " end"), (52, f"{prose(100)} {leak} {prose(100)}"), (53, "too short"), (54, None), (None, prose(90)), (55, "$$$ " * 80)]
    docs = spark.createDataFrame([(doc, text, "en", "a" if (doc or 0) % 2 else None, len(text or "")) for doc, text in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    kept = docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns, name
    assert {row.doc_id for row in kept.collect()} == {*range(30), None}

    tokens = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {row.doc_id for row in tokens} <= {*range(30), None}
    tokens.sort(key=lambda row: row.start)
    assert [row.start for row in tokens] == [sum(r.n_tokens for r in tokens[:i]) for i in range(len(tokens))]
