"""Exact near-duplicate detection for embeddings, using tiled comparison along their principal axes.

Unit vectors are rotated so that the leading coordinates have the highest variance. The cosine similarity of two vectors
is at most the dot product of their leading coordinates plus the product of their residual norms, so most pairs are
pruned after a quarter of the dimensions. Vectors are range-partitioned into tiles along the first axis, and each is
compared only against tiles close enough to meet the threshold.

Every similar pair is found, so the cost is quadratic in the number of nearby vectors. Exact duplicates are compared
only once, and a task returns one row per vector regardless of how many links it finds.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeweir.llm.arrays import mix64, lengths_to_offsets
from lakeweir.operators.components import find_component_roots
from lakeweir.operators.keyed import with_group_aggregates
from lakeweir.scratch import (
    materialize,
    materialize_and_measure,
    materialize_with_cleanup,
)
from lakeweir.session import get_parallelism

TILE_VALUES = 1 << 21
_MIN_TILE_VALUES = 1 << 19
_NUM_AXIS_BINS = 4096
_BLOCK_ROWS, _BLOCK_COLUMNS = 256, 1024
# Bounds are computed in single precision; this margin prevents rounding errors from pruning a true match.
_MARGIN = 1e-3


def cosine_components(embeddings: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Return ``n_links``, ``component_id`` (the minimum id in the connected component) and ``kept`` per ``vec_id``.

    Two ``embedding`` values are linked if their double-precision cosine similarity is at least ``threshold``;
    identical vectors are always linked. Invalid vectors (null, empty, all zero, or containing a null or non-finite
    element) have no links, and vectors of different dimensions are never linked. Principal axes are computed for the
    most common dimension, so an oversized outlier only adds cost in proportion to its own size. Rows with the same id
    are deduplicated to the greatest valid vector. Rows with a null id produce a single row with no links and a null
    component. Empty input produces no rows, and other columns are ignored.
    """
    rows = embeddings.select(
        F.col("vec_id").cast("long"), F.col("embedding").alias("vector")
    )
    # Keep float input in single precision: it halves the shuffle size, and tasks upcast it losslessly.
    if dict(rows.dtypes)["vector"] != "array<float>":
        rows = rows.withColumn("vector", F.col("vector").cast("array<double>"))
    components = materialize_with_cleanup(
        embeddings.sparkSession, lambda: _compute_components(rows, threshold)
    )
    component_id = F.coalesce("component_id", "vec_id")
    return (
        rows.select("vec_id")
        .distinct()
        .join(components, "vec_id", "left")
        .withColumns({"n_links": F.zeroifnull("n_links"), "component_id": component_id})
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def _compute_components(rows: DataFrame, threshold: float) -> DataFrame:
    is_finite = F.forall(
        "vector", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    valid_rows = rows.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    valid_rows = valid_rows.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    grouped = with_group_aggregates(
        valid_rows,
        ["vector"],
        F.min("vec_id").alias("original"),
        F.count("*").alias("copies"),
    )
    canonical_vector = F.when(F.col("vec_id") == F.col("original"), F.col("vector"))
    members, dim = materialize_and_measure(
        grouped.withColumn("vector", canonical_vector), F.mode(F.array_size("vector"))
    )

    matches = materialize(
        _compare_tiles(
            members.dropna().select("vec_id", "copies", "vector"), dim or 1, threshold
        )
    )
    edge_columns = F.greatest("vec_id", "reaches").alias("high"), F.least(
        "vec_id", "reaches"
    ).alias("low")
    roots = find_component_roots(
        matches.select(*edge_columns).filter("high > low")
    ).toDF("original", "root")
    link_counts = matches.groupBy(F.col("vec_id").alias("original")).agg(
        F.sum("links").alias("links")
    )
    return (
        members.select("vec_id", "original", "copies")
        .join(
            materialize(link_counts.join(roots, "original", "left")), "original", "left"
        )
        .select(
            "vec_id",
            (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
            F.coalesce("root", "original").alias("component_id"),
        )
    )


def _compare_tiles(vectors: DataFrame, dim: int, threshold: float) -> DataFrame:
    """Return the link count and local component root of each linked vector in each tile pair."""
    axes = _principal_axes(vectors.filter(F.array_size("vector") == dim), dim)

    def compare_tile_pair(tiles: pa.Table) -> pa.Table:
        tiles = tiles.sort_by("home").combine_chunks().to_batches()[0]
        ids, copy_counts, home_tiles = (
            tiles[name].to_numpy() for name in ("vec_id", "copies", "home")
        )
        is_self_join = tiles["low"][0] == tiles["high"][0]
        split_index = (
            None
            if is_self_join
            else int(np.searchsorted(home_tiles, tiles["high"][0].as_py()))
        )
        link_counts = np.zeros(len(ids), np.int64)
        labels = np.arange(len(ids))
        for left, right in find_similar_pairs(
            tiles["vector"], axes, threshold, split_index
        ):
            np.add.at(link_counts, left, copy_counts[right])
            np.add.at(link_counts, right, copy_counts[left])
            labels = _union_components(labels, left, right)
        return pa.table(
            {"vec_id": ids, "links": link_counts, "reaches": ids[labels]}
        ).filter(link_counts > 0)

    return (
        _assign_tiles(vectors, axes[:, 0], threshold)
        .withColumn("partner", F.explode(F.sequence("first", "last")))
        .withColumns(
            {"low": F.least("home", "partner"), "high": F.greatest("home", "partner")}
        )
        .drop("first", "last", "partner")
        .withColumn("length", F.array_size("vector"))
        .groupBy("low", "high", "length")
        .applyInArrow(compare_tile_pair, "vec_id long, links long, reaches long")
    )


def find_similar_pairs(
    vectors: pa.Array, axes: np.ndarray, threshold: float, split_index: int | None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row index pairs whose cosine similarity is at least ``threshold``.

    If ``split_index`` is set, rows before it are compared only with rows at or after it; otherwise all pairs are
    compared. All vectors must have the same dimension. If it differs from that of ``axes``, they are not rotated.
    """
    dim = len(vectors[0])
    matrix = _to_scaled_matrix(vectors, dim)
    norms = np.linalg.norm(matrix, axis=1)
    rotated = ((matrix @ axes if dim == len(axes) else matrix) / norms[:, None]).astype(
        np.float32
    )
    # Each step uses one matrix product to add the next coordinates and replace the old residual bound with the new one.
    steps, dim_start, residual_norms = [], 0, np.zeros((len(matrix), 1), np.float32)
    for dim_end in sorted({-(-dim // 4), -(-dim // 2), -(-3 * dim // 4)}):
        next_residual_norms = np.linalg.norm(
            rotated[:, dim_end:], axis=1, keepdims=True
        )
        steps.append(
            [
                np.hstack(
                    [
                        rotated[:, dim_start:dim_end],
                        next_residual_norms,
                        sign * residual_norms,
                    ]
                )
                for sign in (1, -1)
            ]
        )
        dim_start, residual_norms = dim_end, next_residual_norms

    row_count = len(matrix) if split_index is None else split_index
    for row_start in range(0, row_count, _BLOCK_ROWS):
        for col_start in range(
            row_start if split_index is None else split_index,
            len(matrix),
            _BLOCK_COLUMNS,
        ):
            rows = np.arange(row_start, min(row_count, row_start + _BLOCK_ROWS))
            rows, columns = _prune_candidates(
                steps,
                rows,
                np.arange(col_start, min(len(matrix), col_start + _BLOCK_COLUMNS)),
                threshold,
            )
            if len(rows):
                similarities = (
                    matrix[rows]
                    @ matrix[columns].T
                    / np.outer(norms[rows], norms[columns])
                )
                left, right = np.nonzero(
                    (similarities >= threshold) & (rows[:, None] < columns)
                )
                yield rows[left], columns[right]


def _prune_candidates(
    steps: list, rows: np.ndarray, columns: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Iteratively prune a block's rows and columns whose similarity upper bounds are all below the threshold."""
    upper_bounds = None
    for left, right in steps:
        products = left[rows] @ right[columns].T
        upper_bounds = products if upper_bounds is None else upper_bounds + products
        row_mask = upper_bounds.max(axis=1) >= threshold - _MARGIN
        rows = rows[row_mask]
        upper_bounds = upper_bounds[row_mask]
        if not len(rows):
            break
        column_mask = upper_bounds.max(axis=0) >= threshold - _MARGIN
        columns = columns[column_mask]
        upper_bounds = upper_bounds[:, column_mask]
    return rows, columns


def _union_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of each linked pair using union-find, keeping the smallest label."""
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]
    return labels


def _principal_axes(vectors: DataFrame, dim: int) -> np.ndarray:
    """Return the eigenvectors of the unit vectors' covariance matrix as columns, in descending order of variance."""

    def compute_moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((dim + 1, dim + 1))
        for batch in batches:
            augmented = np.hstack(
                [_to_unit_vectors(batch["vector"], dim), np.ones((len(batch), 1))]
            )
            moments += augmented.T @ augmented
        yield pa.record_batch(
            {"cell": np.arange(moments.size), "value": moments.ravel()}
        )

    moments = _sum_to_dense(
        vectors.mapInArrow(compute_moments, "cell long, value double"), (dim + 1) ** 2
    ).reshape(dim + 1, -1)
    sums = moments[-1, :-1]
    count = max(1, moments[-1, -1])
    return np.linalg.eigh(moments[:-1, :-1] - np.outer(sums, sums) / count)[1][
        :, ::-1
    ].copy()


def _assign_tiles(vectors: DataFrame, axis: np.ndarray, threshold: float) -> DataFrame:
    """Add each vector's assigned tile (``home``) and the ``first`` and ``last`` tiles that may contain a match.

    The axis is divided into narrow bins (``slab``). Each vector gets a hash-based rank within its bin, so tiles stay
    balanced even if all vectors fall into one bin. Vectors whose dimension differs from the axis go to the middle bin.
    """

    def compute_bins(batch: pa.RecordBatch) -> np.ndarray:
        has_axis_dim = batch["vector"].value_lengths().to_numpy() == len(axis)
        projections = np.zeros(len(batch))
        projections[has_axis_dim] = (
            _to_unit_vectors(batch["vector"].filter(has_axis_dim), len(axis)) @ axis
        )
        return np.clip(
            (projections + 1) * _NUM_AXIS_BINS / 2, 0, _NUM_AXIS_BINS - 1
        ).astype(np.int64)

    def with_bins(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch.append_column("slab", pa.array(compute_bins(batch)))
            for batch in batches
        )

    base_schema = f"vec_id long, copies long, vector {dict(vectors.dtypes)['vector']}"
    vectors = materialize(vectors.mapInArrow(with_bins, f"{base_schema}, slab long"))
    bin_sizes = _sum_to_dense(
        vectors.select("slab", F.array_size("vector")).toDF("cell", "value"),
        _NUM_AXIS_BINS,
    ).astype(np.int64)
    bin_offsets = lengths_to_offsets(bin_sizes)
    # Each vector is shuffled once per tile, so use the largest tiles that still give about two tile pairs per task.
    tile_count = math.isqrt(4 * get_parallelism(vectors.sparkSession))
    values_per_tile = min(
        TILE_VALUES, max(_MIN_TILE_VALUES, math.ceil(bin_offsets[-1] / tile_count))
    )
    radius = int(math.sqrt(max(0, 2 - 2 * threshold)) * _NUM_AXIS_BINS / 2) + 2

    def with_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = batch["slab"].to_numpy()
            ranks_in_bin = (
                mix64(batch["vec_id"].to_numpy().view(np.uint64)) >> 1
            ).astype(np.int64) % bin_sizes[bins]
            min_rank, max_rank = (
                bin_offsets.take(bins - radius, mode="clip"),
                bin_offsets.take(bins + radius + 1, mode="clip") - 1,
            )
            tiles = [
                rank // values_per_tile
                for rank in (bin_offsets[bins] + ranks_in_bin, min_rank, max_rank)
            ]
            yield pa.record_batch(
                [*batch.columns[:3], *tiles],
                [*batch.schema.names[:3], "home", "first", "last"],
            )

    return vectors.mapInArrow(
        with_tiles, f"{base_schema}, home long, first long, last long"
    )


def _sum_to_dense(entries: DataFrame, size: int) -> np.ndarray:
    sums = entries.groupBy("cell").sum("value").toArrow()
    dense = np.zeros(size)
    dense[sums[0].to_numpy()] = sums[1].to_numpy()
    return dense


def _to_scaled_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Convert vectors to float64 matrix rows. Each is scaled by a power of two, which is exact and prevents overflow."""
    matrix = (
        vectors.flatten()
        .to_numpy()
        .astype(np.float64, copy=False)
        .reshape(len(vectors), dim)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    matrix = _to_scaled_matrix(vectors, dim)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
