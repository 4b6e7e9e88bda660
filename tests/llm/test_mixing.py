"""Tests for data mixing: source targets against a reference allocation, and sampled sizes against those targets."""

import random
from collections import Counter
from itertools import cycle

import pytest

from lakeweir.llm import mixing
from lakeweir.llm.mixing import DataMixture
from tests.llm import plain
from tests.support.compare import get_query_plan

SCHEMA = "doc_id long, text string, source string"


def make_skewed_sources():
    rng = random.Random(3)
    sources = ["hot"] * 40 + [
        "B",
        "B",
        "a",
        "é",
        "é",
        "é",
        "😀",
        "￮",
        "￮",
        None,
        None,
        None,
    ]
    rows = [
        (doc_id, "w " * rng.randrange(30), rng.choice(sources))
        for doc_id in range(1500)
    ]
    edge_cases = [
        (2000, None, "blank"),
        (2001, " \t", "blank"),
        (2002, "x", ""),
        (None, "no id", "a"),
    ]
    return rows + edge_cases + [rows[0], (2003, "w\n" * 100_000, "long")]


def expected_source_targets(sizes, weights):
    targets, uncapped = {}, set(sizes)
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        over_cap = {
            source for source in uncapped if scale * weights[source] > 3 * sizes[source]
        }
        if not over_cap:
            return targets | {source: scale * weights[source] for source in uncapped}
        targets |= {source: 3 * sizes[source] for source in over_cap}
        uncapped -= over_cap


@pytest.mark.parametrize("bucket_bits", [12, 4])
def test_sampled_size_per_source_is_within_half_a_document_of_target(
    spark, as_if_large, monkeypatch, bucket_bits
):
    monkeypatch.setattr(mixing, "BUCKET_BITS", bucket_bits)
    rows, sizes = make_skewed_sources(), Counter()
    for _, text, source in rows:
        sizes[source] += len(plain.WORD.findall(text or ""))
    targets = expected_source_targets(
        sizes,
        dict(
            zip(
                sorted(sizes, key=lambda source: (source is None, source)),
                cycle([5, 2, 1]),
            )
        ),
    )

    report = (
        DataMixture((5, 2, 1)).report(plain.make_corpus(spark, rows, SCHEMA)).collect()
    )
    assert len(report) == len(rows)
    for source, target in targets.items():
        source_rows = [row for row in report if row.source == source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert all(
            row.taken == row.copies * row.size and row.copies <= 3
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_mixture_matches_report_and_contains_smaller_budget_mixture(spark):
    docs = plain.make_corpus(spark, make_skewed_sources()[:1500], SCHEMA)
    weights = {"hot": 9, None: 1}
    mixed = DataMixture(weights).apply(docs.repartition(5))
    assert mixed.columns == [*docs.columns, "epoch"]
    assert "Python" not in get_query_plan(mixed).replace(
        "applySchemaToPythonRDD", ""
    ) and "Arrow" not in get_query_plan(mixed)

    copy_counts = Counter(row.doc_id for row in mixed.collect())
    assert copy_counts == {
        row.doc_id: row.copies
        for row in DataMixture(weights).report(docs).collect()
        if row.copies
    }
    assert (
        Counter(
            row.doc_id for row in DataMixture(weights, budget=0.6).apply(docs).collect()
        )
        < copy_counts
    )
    assert {row.source for row in mixed.collect()} == set(weights)


def test_empty_input_returns_no_rows(spark):
    assert (
        DataMixture((5, 2, 1)).report(plain.make_corpus(spark, [], SCHEMA)).collect()
        == []
    )
