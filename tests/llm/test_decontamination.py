"""Tests for benchmark decontamination against a brute-force n-gram search."""

import random
import re

import pytest

from lakeweir.llm import decontamination
from lakeweir.llm.decontamination import drop_contaminated, find_contamination
from tests.llm import plain
from tests.support.compare import assert_rows

ITEM_SCHEMA = "item_id long, text string"


def tokenize(text):
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(plain.LOWER)
        )
    )


def brute_force(rows, items, ngram_size):
    item_ids_by_ngram = {}
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(1, len(words) - ngram_size + 1) if words else 0):
            item_ids_by_ngram.setdefault(words[start : start + ngram_size], set()).add(
                item_id
            )
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in rows):
        matched_positions, matched_item_ids = set(), set()
        for width in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - width + 1):
                if words[start : start + width] in item_ids_by_ngram:
                    matched_positions.update(range(start, start + width))
                    matched_item_ids |= item_ids_by_ngram[words[start : start + width]]
        yield doc_id, len(words), sorted(matched_positions), sorted(
            map(str, matched_item_ids - {None})
        )


@pytest.mark.parametrize("shard_bytes", [decontamination.SHARD_BYTES, 600])
def test_edge_case_documents_and_items_match_brute_force(
    spark, monkeypatch, shard_bytes
):
    monkeypatch.setattr(decontamination, "SHARD_BYTES", shard_bytes)
    long_doc = plain.random_words(random.Random(4), 220_000)
    rows = plain.make_overlapping_documents(5) + [
        (400, " ".join(long_doc)),
        (401, "Hello, WORLD_42! É"),
        (402, "hello worlds 42 é"),
    ]
    items = list(enumerate((text for _, text in rows[:8]), start=5)) + [
        (20, "-".join(long_doc[-12:]).upper())
    ]
    items += [
        (21, "hello world 42"),
        (21, "É"),
        (22, "w1 w2"),
        (22, "w1 w2"),
        (None, "w3"),
        (23, None),
        (24, "?!"),
    ]
    actual = find_contamination(
        plain.make_corpus(spark, rows), plain.make_corpus(spark, items, ITEM_SCHEMA)
    )
    assert_rows(actual, brute_force(rows, items, 10))


def test_preserves_uncontaminated_rows_and_all_columns(spark):
    docs = plain.make_corpus(
        spark, [(1, "x A b y"), (2, "a x b"), (2, "a x b"), (None, None)]
    )
    docs = docs.withColumnRenamed("key", "hits")
    clean_docs = drop_contaminated(
        docs, plain.make_corpus(spark, [(1, "a b")], ITEM_SCHEMA)
    )
    assert clean_docs.columns == docs.columns
    assert_rows(
        clean_docs.select("doc_id", "hits"),
        [(2, "extra"), (2, "extra"), (None, "extra")],
    )


def test_handles_empty_benchmark_or_corpus(spark):
    docs = plain.make_corpus(spark, [(1, "a b")])
    items = plain.make_corpus(spark, [(1, "a b")], ITEM_SCHEMA)
    assert_rows(find_contamination(docs, items.filter("false")), [(1, 2, [], [])])
    assert find_contamination(plain.make_corpus(spark, []), items).collect() == []
