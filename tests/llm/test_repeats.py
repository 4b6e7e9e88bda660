"""Tests for byte-level and passage-level deduplication against brute-force implementations."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeweir.llm.excerpts import CROWDED_HOLDERS, WindowConfig, remove_repeats
from lakeweir.llm.substring_dedup import ReferenceIndex, remove_repeated_passages
from lakeweir.llm.suffix_dedup import deep_shallow_sort, remove_repeated_bytes
from lakeweir.llm.texts import ByteSequences, WordSequences
from tests.llm import plain
from tests.support.compare import assert_rows


def without_repeated_bytes(rows, length):
    flagged = plain.flag_repeats(
        [(doc_id, (text or "").encode()) for doc_id, text in rows], length
    )
    for doc_id, data, flags in flagged:
        yield doc_id, len(data), plain.flags_to_spans(flags), bytes(
            byte for byte, is_duplicate in zip(data, flags) if not is_duplicate
        )


def without_repeated_passages(rows, length):
    flagged = plain.flag_repeats(
        [(doc_id, tuple(plain.WORD.findall(text or ""))) for doc_id, text in rows],
        length,
    )
    for doc_id, words, flags in flagged:
        yield doc_id, len(words), plain.flags_to_spans(flags), " ".join(
            word for word, is_duplicate in zip(words, flags) if not is_duplicate
        )


OPERATOR_REFERENCE_PAIRS = [
    (remove_repeated_bytes, without_repeated_bytes),
    (remove_repeated_passages, without_repeated_passages),
]


@pytest.mark.parametrize(
    ("operator", "brute_force", "length"),
    [(*OPERATOR_REFERENCE_PAIRS[0], 21), (*OPERATOR_REFERENCE_PAIRS[1], 7)],
)
def test_edge_cases_match_brute_force(spark, any_room, operator, brute_force, length):
    rows = plain.make_overlapping_documents(length)
    assert_rows(
        operator(plain.make_corpus(spark, rows), length), brute_force(rows, length)
    )


@pytest.mark.parametrize(("operator", "brute_force"), OPERATOR_REFERENCE_PAIRS)
def test_sample_with_very_long_texts_matches_brute_force(
    spark, sample_root, operator, brute_force
):
    long_text = " ".join(plain.random_words(random.Random(1), 220_000))
    rows = plain.load_sample_texts(sample_root / "sf0.001") + [
        (900, long_text),
        (901, f"new start {long_text[-4000:]}"),
    ]
    rows += [(902, "ab " * 3000), (903, "ab " * 2000)]
    assert_rows(operator(plain.make_corpus(spark, rows)), brute_force(rows, 50))


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_repeated_passages])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(plain.make_corpus(spark, [])).collect() == []


def test_highly_repetitive_text_does_not_create_oversized_blocks(spark):
    def stub_search(block, doc_ids, anchors, length):
        assert np.unique(anchors, return_counts=True)[1].max() <= CROWDED_HOLDERS
        return np.empty((3, 0), np.int64)

    rows = [
        (1, "a" * 100_000),
        (2, "b" + "a" * 50_000),
        *[(n, f"{n}{'-' * 55}x") for n in range(3, 1200)],
    ]
    result_df = remove_repeats(
        plain.make_corpus(spark, rows),
        WindowConfig(ByteSequences, 50, 24, 1),
        stub_search,
    )
    assert_rows(
        result_df.filter("doc_id < 3").select("doc_id", "kept"),
        [(1, b"a" * 100_000), (2, b"b")],
    )


def test_finds_match_spanning_two_short_factors(spark):
    rows = [(1, "a b c x"), (2, "b c d e"), (3, "a b c d e f")]
    assert_rows(
        remove_repeated_passages(plain.make_corpus(spark, rows), 4)
        .filter("doc_id = 3")
        .select("kept"),
        [("a f",)],
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([b"a" * 17, b"a", b"b", b"\xff", b"\x00"]), min_size=60),
    st.integers(1, 50),
)
def test_deep_shallow_sort_orders_suffixes(parts, depth):
    text = b"".join(parts)
    positions = np.arange(len(text) - depth + 1)
    suffixes, is_group_start = deep_shallow_sort(
        ByteSequences(pa.array([text])).data, positions, positions == 0, depth
    )
    prefixes = [text[start : start + depth] for start in suffixes]
    assert sorted(suffixes) == list(positions) and prefixes == sorted(prefixes)
    assert list(is_group_start) == [
        prefix != previous for prefix, previous in zip(prefixes, [None, *prefixes])
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 4), st.text("ab", min_size=1, max_size=17)),
        min_size=1,
        max_size=8,
    )
)
def test_reference_index_finds_longest_match_in_earlier_documents(rows):
    index = ReferenceIndex(
        WordSequences(pa.array([" ".join(text) for _, text in rows])),
        np.array([row[0] for row in rows]),
    )
    expected = [
        max(
            size
            for size in range(len(text) - start + 1)
            if text[start : start + size] in earlier_text
        )
        for doc_id, text in rows
        for earlier_text in [
            "|".join(other_text for other_id, other_text in rows if other_id < doc_id)
        ]
        for start in range(len(text))
    ]
    assert list(index.longest_matches(np.arange(len(expected)))) == expected
