"""Tests for shared-key postings against brute-force counts."""

import random
from collections import defaultdict

import numpy as np

from lakeweir.llm.arrays import lengths_to_segment_ids
from lakeweir.llm.postings import find_shared_postings
from lakeweir.llm.texts import WordSequences
from tests.llm import plain
from tests.support.compare import assert_rows


def test_counts_rare_and_hot_keys_exactly_and_excludes_single_document_keys(
    spark, cramped
):
    def extract_word_keys(texts):
        words = WordSequences(texts)
        positions = np.arange(words.offsets[-1])
        return words.hashes(positions, positions + 1), lengths_to_segment_ids(
            words.lengths
        )

    rng = random.Random(9)
    rows = [
        (doc_id, " ".join(["hot", *plain.random_words(rng, 10, 10 + doc_id)]))
        for doc_id in range(600)
    ]
    rows += [(600, "own " * 50 + "twice twice")]
    postings = defaultdict(list)
    for doc_id, text in rows:
        for word in text.split():
            postings[word].append(doc_id)
    expected = [
        (doc_id, len(ids), min(ids))
        for ids in postings.values()
        if len(set(ids)) > 1
        for doc_id in ids
    ]
    assert_rows(
        find_shared_postings(
            plain.make_corpus(spark, rows), extract_word_keys, expected=0
        ).drop("key"),
        expected,
    )
