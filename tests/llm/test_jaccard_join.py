"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random

import pytest

from lakeweir.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_pairs,
)
from tests.llm import plain
from tests.support.compare import assert_rows


def make_near_duplicates(seed):
    """Generate edited copies above and below the threshold, a chain of small edits, short texts and edge cases."""
    rng = random.Random(seed)
    texts = []
    for size in (12, 40, 90):
        base = plain.random_words(rng, size)
        for _ in range(40):
            edited = list(base)
            for _ in range(rng.randrange(4)):
                edited[rng.randrange(size)] = rng.choice(
                    ["x", "Y", "y", *plain.random_words(rng, 1)]
                )
            texts.append(" ".join(edited))
    chain_words = plain.random_words(rng, 100)
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 40, 2)]
    texts += ["One two", "one\tTWO ", "one", "É", "é", "one two three"]
    return list(
        zip(rng.sample(range(1000, 2000), len(texts)), texts)
    ) + plain.make_overlapping_documents(seed, 20)


@pytest.mark.parametrize(("words", "threshold"), [(3, 0.9), (5, 0.8)])
def test_components_match_brute_force(spark, any_room, words, threshold):
    rows = make_near_duplicates(words)
    actual = jaccard_components(plain.make_corpus(spark, rows), words, threshold)
    assert_rows(actual, plain.find_jaccard_groups(rows, words, threshold))


def test_pairs_cover_all_similar_distinct_texts_and_map_exact_duplicates_to_min_id(
    spark, cramped
):
    rows = sorted(row for row in make_near_duplicates(1) if (row[0] or 0) >= 1000)
    min_id_by_text = {text: doc_id for doc_id, text in reversed(rows)}
    expected = [
        (doc_id, min_id_by_text[text], 1.0)
        for doc_id, text in rows
        if doc_id != min_id_by_text[text]
    ]
    expected += plain.find_jaccard_pairs(
        [(doc_id, text) for text, doc_id in min_id_by_text.items()], 3, 0.8
    )
    assert_rows(jaccard_pairs(plain.make_corpus(spark, rows), 3, 0.8), expected)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    long_doc = plain.random_words(random.Random(2), 200_000, vocabulary=10**9)
    rows = [
        (1, " ".join(long_doc)),
        (2, " ".join(long_doc[:180_000])),
        (3, " ".join(long_doc[20_050:])),
    ]
    rows += [
        (4, "a b c d e f g h i j"),
        (5, "a b c d e f g h i"),
        (6, "a b c d e f g h"),
    ]
    expected = plain.find_jaccard_groups(rows, 1, 0.9)
    assert [component for _, _, component in expected[2:]] == [3, 4, 4, 6]
    assert_rows(jaccard_components(plain.make_corpus(spark, rows), 1, 0.9), expected)


def test_keeps_one_document_per_component_and_preserves_columns(spark):
    rows = [
        (2, "a b"),
        (1, "A b"),
        (1, "A b"),
        (3, None),
        (4, None),
        (None, "a b"),
        (5, "d"),
        (5, "c"),
    ]
    docs = plain.make_corpus(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows(
        deduplicated.select("doc_id", "text"),
        [(1, "A b"), (3, None), (4, None), (None, "a b"), (5, "c")],
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(plain.make_corpus(spark, [])).collect() == []
