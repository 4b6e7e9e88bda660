"""Language identification using multinomial naive Bayes over hashed character n-grams."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeweir.llm.arrays import run_start_mask, run_starts_and_lengths, slice_by_weight
from lakeweir.llm.corpus import broadcast_model, select_id_and_text, apply_text_udf
from lakeweir.llm.texts import flatten_code_points, chunk_batches, strings

UNDETERMINED = "und"
MAX_ORDER = 3
BUCKET_BITS = 18
# Cap the model matrix at 2**23 cells (32 MB). With more than 32 languages, each gets fewer hash buckets.
MATRIX_BITS = 23
_MAX_SCORE_CELLS = 1 << 22
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes language classifier. ``log_probabilities`` has shape ``(len(languages), 2**bits)``."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    bits: int

    def predict(self, column: pa.Array) -> pa.Array:
        texts = strings(column)
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_rows = [
            row for row, text in enumerate(texts) if any(map(str.isalpha, text))
        ]
        if valid_rows and self.languages:
            log_joint = (
                self._log_likelihoods([texts[row] for row in valid_rows])
                + self.log_priors[:, None]
            )
            labels[valid_rows] = np.array(self.languages, object)[
                log_joint.argmax(axis=0)
            ]
            scores[valid_rows] = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(
                axis=0
            )
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], ["lang_pred", "score"]
        )

    def _log_likelihoods(self, texts: list[str]) -> np.ndarray:
        """Multiply the log-probability matrix by the sparse n-gram counts. Every text must be non-empty."""
        rows, buckets, counts = count_ngrams(texts, self.bits)
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        products = []
        for chunk in slice_by_weight(
            np.diff(offsets) * len(self.languages), _MAX_SCORE_CELLS
        ):
            entries = slice(offsets[chunk.start], offsets[chunk.stop])
            terms = (
                self.log_probabilities.take(buckets[entries], axis=1) * counts[entries]
            )
            products.append(
                np.add.reduceat(terms, offsets[chunk] - entries.start, axis=1)
            )
        return np.hstack(products)


def train_language_model(docs: DataFrame, smoothing: float = 0.1) -> LanguageModel:
    """Train a model on per-``lang`` n-gram counts of the full ``text``, skipping rows where either is null."""
    labelled_df = docs.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).dropna()
    doc_counts = dict(sorted(labelled_df.groupBy("lang").count().collect()))
    languages = list(doc_counts)
    bits = min(BUCKET_BITS, MATRIX_BITS - (len(languages) - 1).bit_length())

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(1 << bits, np.int64))
        for batch in chunk_batches(batches):
            for language in batch["lang"].unique():
                texts = strings(batch["text"].filter(pc.equal(batch["lang"], language)))
                _, buckets, counts = count_ngrams(texts, bits)
                np.add.at(totals[language.as_py()], buckets, counts)
        for language, counts in totals.items():
            nonzero = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "cell": nonzero + (languages.index(language) << bits),
                    "count": counts[nonzero],
                }
            )

    cells = (
        labelled_df.mapInArrow(count_partition, "cell long, count long")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    matrix = np.zeros((len(languages), 1 << bits))
    matrix.ravel()[cells[0].to_numpy()] = cells[1].to_numpy()
    # Ignore n-grams absent from every language: smoothing them would favour the language with the least training text.
    observed = matrix.any(axis=0)
    smoothed = matrix[:, observed] + smoothing
    matrix[:, observed] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    priors = np.array(list(doc_counts.values()), float)
    return LanguageModel(
        languages, np.log(priors / priors.sum()), matrix.astype(np.float32), bits
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, most likely language (``lang_pred``) and posterior probability (``score``).

    Predictions depend only on the text, which is never truncated; null or duplicate ids and other columns have no
    effect. The result is ``und`` with score 0 if the text is null or has no letters, or if the model had no training
    data. Ties resolve to the first language in code point order. Empty input returns no rows.
    """
    model_bc = broadcast_model(docs, model)
    prediction = apply_text_udf(
        lambda texts: model_bc.value.predict(texts), "lang_pred string, score double"
    )
    return (
        select_id_and_text(docs)
        .select("doc_id", prediction.alias("prediction"))
        .select("doc_id", "prediction.*")
    )


def count_ngrams(
    texts: list[str], bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count hashed lowercase n-grams per text, returning a sorted sparse COO matrix as (rows, buckets, counts)."""
    code_points, offsets = flatten_code_points([text.lower() for text in texts])
    cell_dtype = np.uint32 if len(texts) << bits <= 1 << 32 else np.uint64
    row_cells = np.repeat(
        np.arange(len(texts), dtype=cell_dtype) << bits, np.diff(offsets)
    )
    hashes = np.ones(len(code_points), np.uint32)
    cells = []
    for last_offset in range(min(MAX_ORDER, len(code_points))):
        n_ngrams = len(code_points) - last_offset
        hashes = (
            (hashes[:n_ngrams] ^ hashes[:n_ngrams] >> 15) + code_points[last_offset:]
        ) * _HASH_MULTIPLIER
        cells.append(
            (row_cells[:n_ngrams] | hashes >> (32 - bits))[
                row_cells[:n_ngrams] == row_cells[last_offset:]
            ]
        )
    cells = np.sort(np.concatenate(cells or [row_cells]))
    starts, counts = run_starts_and_lengths(run_start_mask(cells))
    cells = cells[starts].astype(np.int64)
    return cells >> bits, cells & ((1 << bits) - 1), counts
