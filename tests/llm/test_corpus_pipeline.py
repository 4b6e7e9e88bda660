"""Tests for the pipeline stages on targeted inputs and edge cases. The email address and insults are synthetic."""

import random

import pytest

import corpus_pipeline
from lakeweir.scratch import materialize
from lakeweir.sources.tables import read_table
from tests.llm import plain

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_affects_only_targeted_rows(spark, sample_root):
    sample_dir = str(sample_root / "sf0.01")
    rng = random.Random(8)
    texts = {doc_id: " ".join(plain.random_words(rng, 100)) for doc_id in range(6)}
    texts[1] += " stupid idiot worthless moron pathetic loser"
    texts[2] = texts[0] + " appendix"
    texts[3] += " " + read_table(spark, sample_dir, "benchmark").first().text
    texts[4] += " kim.12@mail3.example.com"
    texts |= {6: "", 7: " ".join(plain.random_words(rng, 200_000))}
    rows = [(doc_id, text, "en", "web", len(text)) for doc_id, text in texts.items()]
    docs = plain.make_corpus(
        spark,
        rows
        + [rows[5], (8, None, None, None, None), (None, "no id", None, None, None)],
        SCHEMA,
    )

    results, input_dtypes = {}, docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, sample_dir))
        assert docs.dtypes[: len(input_dtypes)] == input_dtypes
        results[name] = docs.orderBy("doc_id").collect()
    ids = {
        name: [row.doc_id for row in stage_rows] for name, stage_rows in results.items()
    }
    assert ids["toxicity"] == [None, 0, 2, 3, 4, 5, 5, 6, 7, 8]
    assert ids["near_duplicates"] == [None, 0, 3, 4, 5, 6, 7, 8]
    assert ids["decontamination"] == ids["pii"] == [None, 0, 4, 5, 6, 7, 8]
    (redacted,) = set(results["pii"]) - set(results["decontamination"])
    assert redacted.text.endswith(" [EMAIL]") and redacted.n_chars == len(redacted.text)
    assert ids["mixing"].count(None) == 3 and set(ids["mixing"]) >= {0, 4, 5, 7}


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_input_returns_no_rows(spark, sample_root, stage):
    assert (
        stage(
            spark, plain.make_corpus(spark, [], SCHEMA), str(sample_root / "sf0.001")
        ).collect()
        == []
    )


def test_full_pipeline_removes_all_near_duplicates(spark, sample_root):
    mixed = corpus_pipeline.run(spark, str(sample_root / "sf0.001"))
    assert mixed.columns == ["doc_id", "text", "lang", "source", "n_chars", "epoch"]
    rows = mixed.filter("epoch = 0").select("doc_id", "text").collect()
    assert len(rows) > 60 and all(
        doc_id == component
        for doc_id, _, component in plain.find_jaccard_groups(rows, 5, 0.8)
    )
