"""Tests for embedding near-duplicate detection against a brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from lakeweir.llm import embedding_dedup
from lakeweir.llm.embedding_dedup import cosine_components
from tests.llm import plain
from tests.support.compare import assert_rows

SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize(
    ("width", "tile_values"), [(24, embedding_dedup.TILE_VALUES), (24, 6000), (3, 450)]
)
def test_edge_counts_and_components_match_brute_force(
    spark, monkeypatch, width, tile_values
):
    monkeypatch.setattr(embedding_dedup, "TILE_VALUES", tile_values)
    rng = np.random.default_rng(width)
    centroids = rng.normal(size=(12, width))[rng.integers(12, size=1400)]
    vectors = centroids + rng.choice([0, 0.05, 0.25, 0.3], (1400, 1)) * rng.normal(
        size=centroids.shape
    )
    ids = rng.permutation(len(vectors)).tolist()
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(len(ids), dtype=bool)
    components = plain.connected_components(
        ids, [(ids[i], ids[j]) for i, j in zip(*np.nonzero(np.triu(adjacency)))]
    )
    expected = [
        (vec_id, int(degree), components[vec_id], components[vec_id] == vec_id)
        for vec_id, degree in zip(ids, adjacency.sum(axis=1))
    ]
    assert_rows(
        cosine_components(
            plain.make_corpus(spark, list(zip(ids, vectors.tolist())), SCHEMA)
        ),
        expected,
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 0.0],
    ] * 2
    rows = [
        (20, [3.0, 4.0]),
        (20, [3.0, 4.0]),
        (21, [3e300, 4e300]),
        (22, [3e-300, 4e-300]),
        (23, [3.0, 4.0, 0.0]),
    ]
    rows += [
        (24, [-3.0, -4.0]),
        (25, [0.0, -1.0]),
        (None, [3.0, 4.0]),
        *enumerate(invalid_vectors),
    ]
    expected = [
        (20, 2, 20, True),
        (21, 2, 20, False),
        (22, 2, 20, False),
        (23, 0, 23, True),
        (None, 0, None, True),
    ]
    expected += [
        (24, 1, 24, True),
        (25, 1, 24, False),
        *[(vec_id, 0, vec_id, True) for vec_id in range(12)],
    ]
    assert_rows(
        cosine_components(plain.make_corpus(spark, rows, SCHEMA), threshold=0.8),
        expected,
    )


@pytest.mark.parametrize("tile_values", [embedding_dedup.TILE_VALUES, 50_000])
def test_high_dimensional_vectors_match_each_other_without_padding_shorter_vectors(
    spark, monkeypatch, tile_values
):
    monkeypatch.setattr(embedding_dedup, "TILE_VALUES", tile_values)
    high_dim = np.random.default_rng(0).normal(size=100_000)
    vectors = [
        [1.0, 0.0],
        [1.0, 0.1],
        [0.0, 1.0],
        [-1.0, 0.0],
        high_dim.tolist(),
        (high_dim + 0.1).tolist(),
        (-high_dim).tolist(),
    ]
    actual = cosine_components(
        plain.make_corpus(spark, list(enumerate(vectors)), SCHEMA)
    ).drop("kept")
    assert_rows(
        actual,
        [(0, 1, 0), (1, 1, 0), (2, 0, 2), (3, 0, 3), (4, 1, 4), (5, 1, 4), (6, 0, 6)],
    )


@pytest.mark.parametrize(("threshold", "links"), [(0.96 - 1e-12, 1), (0.96 + 1e-12, 0)])
def test_single_precision_vectors_are_compared_in_double_precision(
    spark, threshold, links
):
    rows = [
        (0, [3.0, 4.0]),
        (1, [4.0, 3.0]),
        (2, [math.inf, 1.0]),
        (3, [math.nan, 1.0]),
    ]
    actual = cosine_components(
        plain.make_corpus(spark, rows, "vec_id long, embedding array<float>"), threshold
    )
    assert_rows(
        actual.select("vec_id", "n_links"), [(0, links), (1, links), (2, 0), (3, 0)]
    )


def test_empty_input_returns_no_rows(spark):
    assert cosine_components(plain.make_corpus(spark, [], SCHEMA)).collect() == []
