"""Tests for toxicity grading: held-out accuracy and recovery of known parameters. The toxic words are synthetic."""

import random

import numpy as np
import pytest

from lakeweir.llm.toxicity import (
    drop_toxic,
    fit_cumulative_link,
    grade_toxicity,
    train_toxicity_model,
)
from lakeweir.sources.tables import read_table
from tests.llm import plain
from tests.support.compare import assert_rows

GRADE_SCHEMA = "doc_id long, grade int"


def test_held_out_recall_and_false_positive_rate(spark, sample_root):
    docs, labels = (
        read_table(spark, sample_root / "sf0.1", name)
        for name in ("documents", "labels")
    )
    model = train_toxicity_model(
        docs, labels.filter("doc_id % 4 != 0").selectExpr("doc_id", "toxic AS grade")
    )
    held_out_df = labels.filter("doc_id % 4 = 0").selectExpr("doc_id", "toxic AS label")
    rows = grade_toxicity(docs, model).join(held_out_df, "doc_id").collect()
    assert np.mean([row.toxic for row in rows if row.label]) >= 0.9
    assert np.mean([row.toxic for row in rows if not row.label]) <= 0.01


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    features = rng.poisson(0.7, (8000, 3))
    weights = [2.0, 0.5, 0.0]
    thresholds = [0.5, 2.0, 4.0]
    ranks = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted_params = fit_cumulative_link(
        (*np.nonzero(features), features[features > 0]), ranks, 3, penalty=0
    )
    assert list(np.concatenate(fitted_params)) == pytest.approx(
        weights + thresholds, abs=0.15
    )


def test_severity_increases_with_grade_and_edge_cases_are_graded(spark):
    rng = random.Random(7)

    def make_text(grade):
        return " ".join(
            plain.random_words(rng, 40)
            + [["grumph"] * 3, ["zarkoid"] * 3][grade - 1] * (grade > 0)
        )

    train_rows = [(doc_id, make_text(doc_id % 3)) for doc_id in range(150)] + [
        (None, "zarkoid"),
        (150, None),
        (0, ""),
    ]
    grades = [(doc_id, doc_id % 3) for doc_id in range(151)] + [
        (None, 2),
        (1, None),
        (2, 0),
        (999, 1),
    ]
    model = train_toxicity_model(
        plain.make_corpus(spark, train_rows),
        plain.make_corpus(spark, grades, GRADE_SCHEMA),
        max_examples=120,
    )

    rows = [
        (0, make_text(0)),
        (1, make_text(1)),
        (2, make_text(2).upper()),
        (3, None),
        (4, ""),
        (None, "fine"),
        (None, "fine"),
    ]
    docs = plain.make_corpus(
        spark, rows + [(5, "fine " * 300_000 + "Zarkoids! " * 3000)]
    )
    predictions = grade_toxicity(docs, model).collect()
    assert [row.grade for row in predictions] == [0, 1, 2, 0, 0, 0, 0, 2]
    assert [row.severity for row in predictions] == pytest.approx(
        [row.grade for row in predictions], abs=0.2
    )
    non_toxic_df = drop_toxic(docs, model)
    assert non_toxic_df.columns == docs.columns
    assert_rows(non_toxic_df.select("doc_id"), [(0,), (3,), (4,), (None,), (None,)])
    assert grade_toxicity(plain.make_corpus(spark, []), model).collect() == []


def test_model_trained_on_empty_input_predicts_non_toxic(spark):
    model = train_toxicity_model(
        plain.make_corpus(spark, []), plain.make_corpus(spark, [], GRADE_SCHEMA)
    )
    assert_rows(
        grade_toxicity(plain.make_corpus(spark, [(1, "zarkoid")]), model),
        [(1, 0.0, 0, 0.0, False)],
    )
