"""Tests for language identification: held-out accuracy, and posteriors against an unhashed naive Bayes reference."""

import math
import subprocess
import sys
from collections import Counter

import pytest

from lakeweir.llm.corpus import broadcast_model
from lakeweir.llm.language import identify_languages, train_language_model
from lakeweir.llm.queries import document_languages
from lakeweir.sources.tables import read_table
from tests.llm import plain
from tests.support.compare import assert_rows

SCHEMA = "doc_id long, text string, lang string"
TRAINING_ROWS = [
    (1, "the cat sat", "en"),
    (2, "that hat", "en"),
    (3, "le chat été", "fr"),
    (4, None, "de"),
    (5, "xx", None),
]


def ngrams(text):
    return [
        text[start : start + order]
        for order in (1, 2, 3)
        for start in range(len(text) - order + 1)
    ]


def test_predicts_language_of_held_out_documents(spark, sample_root):
    sample_dir = str(sample_root / "sf0.01")
    docs = read_table(spark, sample_dir, "documents")
    held_out = (
        document_languages(spark, sample_dir).filter("held_out").join(docs, "doc_id")
    )
    is_correct = [row.lang_pred == row.lang for row in held_out.collect()]
    assert len(is_correct) > 150 and sum(is_correct) >= 0.97 * len(is_correct)


def test_score_matches_naive_bayes_posterior(spark):
    counts_by_language = {
        "en": Counter(ngrams("the cat sat") + ngrams("that hat")),
        "fr": Counter(ngrams("le chat été")),
    }
    vocab = counts_by_language["en"] | counts_by_language["fr"]
    joint_probs = {
        language: prior
        * math.prod(
            (counts[ngram] + 0.1) / (counts.total() + 0.1 * len(vocab))
            for ngram in features
        )
        for (language, counts), prior in zip(counts_by_language.items(), (2 / 3, 1 / 3))
        for features in [[ngram for ngram in ngrams("e chz") if ngram in vocab]]
    }
    model = train_language_model(plain.make_corpus(spark, TRAINING_ROWS, SCHEMA))
    (row,) = identify_languages(
        plain.make_corpus(spark, [(1, "E chz")]), model
    ).collect()
    assert (row.lang_pred, row.score) == (
        "fr",
        pytest.approx(joint_probs["fr"] / sum(joint_probs.values()), rel=1e-5),
    )


def test_handles_edge_case_documents(spark):
    model = train_language_model(
        plain.make_corpus(spark, [(1, "aaa", "y"), (2, "bbb", "x")], SCHEMA)
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + ½ 🙂"),
        (None, "語"),
        (None, "語"),
        (4, "b" * 500_000 + "a" * 700_000),
    ]
    expected = [
        (1, "und", 0.0),
        (2, "und", 0.0),
        (3, "und", 0.0),
        (None, "x", 0.5),
        (None, "x", 0.5),
        (4, "y", 1.0),
    ]
    assert_rows(identify_languages(plain.make_corpus(spark, rows), model), expected)
    assert identify_languages(plain.make_corpus(spark, []), model).collect() == []


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    model = train_language_model(plain.make_corpus(spark, [], SCHEMA))
    assert_rows(
        identify_languages(plain.make_corpus(spark, [(1, "the")]), model),
        [(1, "und", 0.0)],
    )


def test_broadcast_model_works_without_package_installed(spark, tmp_path):
    docs = plain.make_corpus(spark, TRAINING_ROWS, SCHEMA)
    broadcast = broadcast_model(docs, train_language_model(docs))
    script = "import pickle, sys, pyarrow; print(pickle.load(sys.stdin.buffer).predict(pyarrow.array(['été']))[0][0])"
    with open(broadcast._path, "rb") as pickle_file:
        assert (
            subprocess.check_output(
                [sys.executable, "-E", "-c", script], stdin=pickle_file, cwd=tmp_path
            )
            == b"fr\n"
        )
