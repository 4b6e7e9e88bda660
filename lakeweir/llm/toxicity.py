"""Toxicity grading with cumulative-link ordinal regression (McCullagh, 1980) on sparse text features.

A single weight vector scores each text, and ordered thresholds convert the score into grade probabilities:
P(grade above the k-th) = sigmoid(score - threshold k). The features are hashed words and word prefixes, so inflected
forms of a known word also match.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeweir.llm.adam import Adam
from lakeweir.llm.arrays import GOLDEN_GAMMA, lengths_to_segment_ids
from lakeweir.llm.corpus import semi_join_ids, select_id_and_text, apply_text_udf
from lakeweir.llm.texts import (
    ALPHANUMERIC_LOWERCASE_TABLE,
    WordSequences,
    sliding_uint64_view,
    to_list_array,
    chunk_batches,
    strings,
)
from lakeweir.scratch import materialize, scratch_scope

BUCKET_BITS = 22
_PREFIX_BYTES = (3, 4, 5, 6, 7)
# Smooths the length normalization of term counts, so that a single word cannot dominate a very short text.
_PRIOR_WORDS = 100
_TRAINING_STEPS = 300


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. ``weights`` align with the hash ``buckets``; ``thresholds`` separate the ascending ``grades``."""

    grades: np.ndarray
    thresholds: np.ndarray
    buckets: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        rows, features, values = _extract_features(texts, self.buckets)
        scores = np.bincount(rows, values * self.weights[features], len(texts))
        p_above = _sigmoid(scores[:, None] - self.thresholds)
        probs = -np.diff(p_above, prepend=1.0, append=0.0)
        columns = [
            probs @ self.grades,
            self.grades[(p_above >= 0.5).sum(axis=1)],
            probs @ (self.grades > 0),
        ]
        return pa.StructArray.from_arrays(columns, ["severity", "grade", "p_toxic"])


def train_toxicity_model(
    docs: DataFrame,
    grades: DataFrame,
    max_examples: int = 20_000,
    max_features: int = 512,
    penalty: float = 0.1,
) -> ToxicityModel:
    """Train a model on documents labeled with a ``grade``: 0 for non-toxic, higher integers for greater severity.

    Training uses at most ``max_examples`` documents, sampled by hash. Distributed feature selection keeps the
    ``max_features`` features most associated with toxic documents, and the L1 ``penalty`` zeroes out most of those.
    Null grades and ids are ignored; duplicate ids are reduced to their maximum grade and maximum text. With no
    training examples, the model predicts grade 0 for every text.
    """
    labels = (
        grades.select("doc_id", "grade")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("grade").cast("long").alias("grade"))
    )
    labels = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    with scratch_scope():
        sampled = materialize(labels.orderBy(F.xxhash64("doc_id")).limit(max_examples))
        texts = (
            semi_join_ids(select_id_and_text(docs), sampled)
            .groupBy("doc_id")
            .agg(F.max("text").alias("text"))
        )
        examples = materialize(texts.join(sampled, "doc_id"))
        buckets = _select_top_buckets(examples, max_features)

        def featurize(column: pa.Array) -> pa.Array:
            rows, features, values = _extract_features(column, buckets)
            return to_list_array(
                rows,
                len(column),
                pa.StructArray.from_arrays([features, values], ["feature", "value"]),
            )

        sparse_features = apply_text_udf(
            featurize, "array<struct<feature: long, value: double>>"
        ).alias("entries")
        train_table = (
            examples.select("doc_id", "grade", sparse_features)
            .toArrow()
            .sort_by("doc_id")
        )
    levels, ranks = np.unique(train_table["grade"].to_numpy(), return_inverse=True)
    if len(levels) < 2:
        return ToxicityModel(
            levels if len(levels) else np.array([0]),
            np.empty(0),
            buckets[:0],
            np.empty(0),
        )
    entries = train_table["entries"].combine_chunks()
    features, values = (field.to_numpy() for field in entries.flatten().flatten())
    matrix = (
        lengths_to_segment_ids(entries.value_lengths().to_numpy()),
        features,
        values,
    )
    weights, thresholds = fit_cumulative_link(matrix, ranks, len(buckets), penalty)
    return ToxicityModel(levels, thresholds, buckets[weights > 0], weights[weights > 0])


def grade_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, the expected ``severity``, the median ``grade``, ``p_toxic`` and ``toxic`` for each row.

    A text is toxic if ``p_toxic``, the probability of a grade above 0, is at least ``threshold``. Predictions depend
    only on the full, untruncated text, so null or duplicate ids and other columns have no effect. A null or empty text
    is graded like any other text with no matching features. Empty input returns no rows.
    """
    predictions = select_id_and_text(docs).select(
        "doc_id", _prediction_column(model).alias("prediction")
    )
    return predictions.select("doc_id", "prediction.*").withColumn(
        "toxic", F.col("p_toxic") >= threshold
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter out the rows that ``grade_toxicity`` flags as toxic, preserving all columns."""
    return docs.filter(_prediction_column(model)["p_toxic"] < threshold)


def fit_cumulative_link(
    matrix: tuple[np.ndarray, np.ndarray, np.ndarray],
    ranks: np.ndarray,
    num_features: int,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds to a sparse matrix (rows, features, values) and each row's grade rank.

    Maximizes the L1-penalized likelihood. Weights are non-negative, so adding harmless words cannot offset toxic ones.
    Thresholds are the cumulative sum of positive gaps, which keeps them ordered.
    """
    rows, features, values = matrix
    cdf = np.cumsum(np.bincount(ranks))[:-1] / len(ranks)
    weights = np.zeros(num_features)
    gaps = np.diff(np.log(cdf / (1 - cdf)), prepend=0)
    optimizer = Adam([weights, gaps], rate=0.3, steps=_TRAINING_STEPS)
    for _ in range(_TRAINING_STEPS):
        scores = np.bincount(rows, values * weights[features], len(ranks))
        bounds = np.concatenate([[-np.inf], np.cumsum(gaps), [np.inf]])
        cdf_lower = _sigmoid(bounds[ranks] - scores)
        cdf_upper = _sigmoid(bounds[ranks + 1] - scores)
        # Gradients of -log(cdf_upper - cdf_lower), in a form that is numerically stable when the two are nearly equal.
        gap_term = 1 / np.expm1(bounds[ranks + 1] - bounds[ranks])
        grad_lower = cdf_lower + gap_term
        grad_upper = cdf_upper - 1 - gap_term
        grad_bounds = np.bincount(ranks, grad_lower, len(bounds)) + np.bincount(
            ranks + 1, grad_upper, len(bounds)
        )
        grad_weights = penalty - np.bincount(
            features, values * (grad_lower + grad_upper)[rows], num_features
        )
        optimizer.update([grad_weights, np.cumsum(grad_bounds[-2:0:-1])[::-1]])
        np.maximum(weights, 0, out=weights)
        np.maximum(gaps[1:], 1e-3, out=gaps[1:])
    return weights, np.cumsum(gaps)


def _prediction_column(model: ToxicityModel) -> Column:
    return apply_text_udf(model.predict, "severity double, grade long, p_toxic double")


def _select_top_buckets(examples: DataFrame, max_buckets: int) -> np.ndarray:
    """Return the buckets most overrepresented in toxic documents, ranked by z-score."""

    def count_doc_freqs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros((2, 1 << BUCKET_BITS), np.int32)
        for chunk in chunk_batches(batches):
            is_toxic = (chunk["grade"].to_numpy() > 0).astype(np.int64)
            for rows, buckets in _hash_terms(_tokenize(chunk["text"])):
                coords = np.unique(rows << BUCKET_BITS | buckets, return_counts=True)[0]
                np.add.at(
                    doc_counts,
                    (
                        is_toxic[coords >> BUCKET_BITS],
                        coords & ((1 << BUCKET_BITS) - 1),
                    ),
                    1,
                )
        seen = np.flatnonzero(doc_counts[0] | doc_counts[1])
        yield pa.record_batch(
            {
                "bucket": seen,
                "harmless": doc_counts[0, seen],
                "toxic": doc_counts[1, seen],
            }
        )

    toxic_rate = (
        examples.agg(F.avg((F.col("grade") > 0).cast("double"))).first()[0] or 0.0
    )
    doc_freq = F.col("toxic") + F.col("harmless")
    ranked = (
        examples.mapInArrow(count_doc_freqs, "bucket long, harmless int, toxic int")
        .groupBy("bucket")
        .agg(F.sum("harmless").alias("harmless"), F.sum("toxic").alias("toxic"))
        .filter(F.col("toxic") > toxic_rate * doc_freq)
        .orderBy(
            ((F.col("toxic") - toxic_rate * doc_freq) / F.sqrt(doc_freq)).desc(),
            "bucket",
        )
    )
    return ranked.limit(max_buckets).toArrow()["bucket"].to_numpy()


def _tokenize(texts: pa.Array) -> WordSequences:
    return WordSequences(
        pa.array([text.lower() for text in strings(texts)], pa.string()),
        ALPHANUMERIC_LOWERCASE_TABLE,
    )


def _hash_terms(words: WordSequences) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and hash buckets for whole words, then for word prefixes of each length."""
    rows = lengths_to_segment_ids(words.lengths)
    positions = np.arange(words.offsets[-1])
    yield rows, (words.hashes(positions, positions + 1) >> (64 - BUCKET_BITS)).view(
        np.int64
    )
    prefixes = sliding_uint64_view(words.data)[words.bounds[:-1]]
    lengths = np.diff(words.bounds) - 1
    for size in _PREFIX_BYTES:
        eligible = np.flatnonzero(lengths >= size)
        rows = rows[eligible]
        prefixes = prefixes[eligible]
        lengths = lengths[eligible]
        yield rows, (
            (prefixes & np.uint64((1 << 8 * size) - 1)) * GOLDEN_GAMMA
            >> (64 - BUCKET_BITS)
        ).view(np.int64)


def _extract_features(
    texts: pa.Array, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a sparse document-term matrix (COO format) of length-normalized counts for the given buckets."""
    words = _tokenize(texts)
    feature_index = np.full(1 << BUCKET_BITS, -1, np.min_scalar_type(-len(buckets) - 1))
    feature_index[buckets] = np.arange(len(buckets))
    indexed = ((rows, feature_index[terms]) for rows, terms in _hash_terms(words))
    coords = np.concatenate(
        [
            rows[features >= 0] << 32 | features[features >= 0]
            for rows, features in indexed
        ]
    )
    coords, counts = np.unique(coords, return_counts=True)
    return (
        coords >> 32,
        coords & 0xFFFFFFFF,
        counts / np.sqrt(1 + words.lengths[coords >> 32] / _PRIOR_WORDS),
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
