"""Tests for token counts against a reference tokenizer with the same vocabulary, and histograms against raw lengths."""

import math
import os

from tokenizers import Tokenizer

from lakeweir.llm.token_counts import (
    count_tokens,
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from tests.llm import plain
from tests.support.compare import assert_rows


def test_counts_match_reference_tokenizer(spark, sample_root):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenizer.encode_special_tokens = True
    rows = plain.load_sample_texts(sample_root / "sf0.001")
    rows += [
        (900, "\n\n".join(text for _, text in rows)),
        (901, " " * 1_200_000 + "x"),
        (902, "it's <|endoftext|>"),
    ]
    rows += plain.make_overlapping_documents(6, 10)
    expected = [
        (doc_id, len(tokenizer.encode(text or "", add_special_tokens=False)))
        for doc_id, text in rows
    ]
    assert_rows(count_tokens(plain.make_corpus(spark, rows)), expected)


def test_histogram_gives_exact_truncated_totals_and_quantiles(spark):
    lengths = sorted([0, 0, 3, 3, 3, 7, 8, 20, 20, 2**40])
    histogram = length_histogram(
        plain.make_corpus(spark, list(enumerate(lengths)), "doc_id long, n_tokens long")
    )

    def get_totals(limit):
        return (
            limit,
            sum(length > limit for length in lengths),
            sum(min(length, limit) for length in lengths),
        )

    assert_rows(
        histogram.select("n_tokens", "longer_documents", "truncated_tokens"),
        map(get_totals, set(lengths)),
    )
    assert_rows(
        histogram.select("total_documents", "total_tokens").distinct(),
        [(10, sum(lengths))],
    )
    limits = [*range(23), 2**41]
    assert_rows(truncated_totals(histogram, limits), map(get_totals, limits))
    quantiles = [0.05, 0.2, 0.25, 0.5, 0.9, 1.0]
    assert_rows(
        length_quantiles(histogram, quantiles),
        [(q, lengths[math.ceil(10 * q) - 1]) for q in quantiles],
    )


def test_empty_input_returns_no_rows(spark):
    assert length_histogram(count_tokens(plain.make_corpus(spark, []))).collect() == []
