"""Find hash keys shared by multiple documents, optimized for data where nearly all keys are unique.

A posting records that a document contains a key. Postings are shuffled as packed binary chunks, one per key range, at
about eight bytes per posting; only postings of shared keys are expanded into rows. To avoid skew, locally frequent keys
are pre-aggregated into counts, so no task collects every posting of a hot key. Those postings get their totals from a
join instead, which Spark can split across tasks.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeweir.llm.arrays import mix64, run_start_mask, run_starts_and_lengths
from lakeweir.llm.texts import chunk_batches
from lakeweir.scratch import materialize
from lakeweir.session import get_parallelism

KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

HELD_POSTINGS = 500_000
_FREQUENT_KEY_THRESHOLD = 8
_POSTINGS_PER_CHUNK = 1024
# The weight is 1 for a single posting, >1 for a partial count, and 0 for a posting already included in a partial count.
_POSTING_DTYPE = np.dtype([("key", "<u8"), ("doc_id", "<i8"), ("weight", "<i8")])


def find_shared_postings(
    docs: DataFrame, extract_keys: KeyExtractor, expected: float
) -> DataFrame:
    """Return postings of shared keys: ``key``, ``doc_id``, ``holders`` (posting count), ``first_holder`` (minimum id).

    ``extract_keys`` maps an array of texts to uniformly distributed unsigned 64-bit keys and their row indices.
    ``expected`` estimates the total number of postings and only affects the bucket count. Rows with a null id are
    skipped.
    """
    n_buckets = max(
        8 * get_parallelism(docs.sparkSession), int(4 * expected / HELD_POSTINGS)
    )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for postings in _coalesce_postings(
            _build_postings(batch, extract_keys) for batch in chunk_batches(batches)
        ):
            yield _pack_chunks(postings, n_buckets)

    reduced_df = materialize(
        docs.filter(F.col("doc_id").isNotNull())
        .mapInArrow(pack_partition, "bucket long, parcel binary")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            _reduce_buckets,
            "key long, doc_id long, holders long, first_holder long, is_posting boolean",
        )
    )
    postings_df = reduced_df.filter("is_posting").drop("is_posting")
    totals_df = reduced_df.filter("NOT is_posting").select(
        "key", "holders", "first_holder"
    )
    hot_key_postings_df = (
        postings_df.filter("holders = 0").select("key", "doc_id").join(totals_df, "key")
    )
    return postings_df.filter("holders > 0").unionByName(hot_key_postings_df)


def _build_postings(batch: pa.RecordBatch, extract_keys: KeyExtractor) -> np.ndarray:
    keys, rows = extract_keys(batch["text"])
    postings = np.empty(len(keys), _POSTING_DTYPE)
    postings["key"], postings["doc_id"], postings["weight"] = (
        keys,
        batch["doc_id"].to_numpy()[rows],
        1,
    )
    return postings


def _coalesce_postings(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, count = [], 0
    for chunk in chunks:
        buffer.append(chunk.view(np.uint8))
        count += len(chunk)
        if count >= HELD_POSTINGS:
            yield np.concatenate(buffer).view(_POSTING_DTYPE)
            buffer, count = [], 0
    if count:
        yield np.concatenate(buffer).view(_POSTING_DTYPE)


def _aggregate_frequent_keys(postings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort by key and replace the postings of frequent keys with partial counts. Also return the replaced postings.

    Each total is split into two records with the key's minimum and maximum ``doc_id``, which preserves whether the
    key occurs in more than one document.
    """
    postings = postings.take(np.argsort(postings["key"]))
    starts, lengths = run_starts_and_lengths(run_start_mask(postings["key"]))
    is_frequent = lengths > _FREQUENT_KEY_THRESHOLD
    if not is_frequent.any():
        return postings, postings[:0]
    is_replaced = np.repeat(is_frequent, lengths)
    counted = postings.compress(is_replaced & (postings["weight"] == 1))
    counted["weight"] = 0
    doc_ids = postings["doc_id"]
    weights = postings["weight"]
    count_indices = np.stack([starts[is_frequent], starts[is_frequent] + 1])
    doc_ids[count_indices] = [
        ufunc.reduceat(doc_ids, starts)[is_frequent]
        for ufunc in (np.minimum, np.maximum)
    ]
    totals = np.add.reduceat(weights, starts)[is_frequent]
    weights[count_indices], is_replaced[count_indices] = [
        totals // 2,
        totals - totals // 2,
    ], False
    return postings.compress(~is_replaced), counted


def _pack_chunks(postings: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    """Serialize postings into chunks bucketed by key range. Already counted postings are spread across all buckets."""
    postings, counted = _aggregate_frequent_keys(postings)
    bucket_ids = (postings["key"] >> 32) * np.uint64(n_buckets) >> 32
    starts, lengths = run_starts_and_lengths(run_start_mask(bucket_ids))
    offsets = np.arange(0, len(counted), _POSTINGS_PER_CHUNK)
    salted_buckets = mix64(
        counted["key"][offsets] + counted["doc_id"][offsets].view(np.uint64)
    ) % np.uint64(n_buckets)
    chunks = [
        postings[start : start + length] for start, length in zip(starts, lengths)
    ]
    chunks += [counted[start : start + _POSTINGS_PER_CHUNK] for start in offsets]
    # Transpose into byte planes so equal high bytes of adjacent postings are contiguous, improving shuffle compression.
    packed = pa.array(
        [chunk.view(np.uint8).reshape(len(chunk), -1).T.tobytes() for chunk in chunks],
        pa.binary(),
    )
    return pa.record_batch(
        {
            "bucket": np.append(bucket_ids[starts], salted_buckets).astype(np.int64),
            "parcel": packed,
        }
    )


def _unpack_chunk(parcel: bytes) -> np.ndarray:
    return np.frombuffer(
        np.frombuffer(parcel, np.uint8)
        .reshape(_POSTING_DTYPE.itemsize, -1)
        .T.tobytes(),
        _POSTING_DTYPE,
    )


def _reduce_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keyed_chunks = (
        pair
        for batch in batches
        for pair in zip(batch["bucket"].to_pylist(), batch["parcel"])
    )
    for _, bucket_chunks in groupby(keyed_chunks, itemgetter(0)):
        merged = np.empty(0, _POSTING_DTYPE)
        for incoming in _coalesce_postings(
            _unpack_chunk(chunk.as_py()) for _, chunk in bucket_chunks
        ):
            merged, counted = _aggregate_frequent_keys(
                np.append(merged, incoming.compress(incoming["weight"] > 0))
            )
            if len(
                counted := np.append(
                    counted, incoming.compress(incoming["weight"] == 0)
                )
            ):
                placeholders = np.zeros(len(counted), np.int64)
                yield _rows(counted, placeholders, placeholders)
        if len(merged):
            yield _select_shared_postings(merged)


def _select_shared_postings(postings: np.ndarray) -> pa.RecordBatch:
    """Filter a complete, sorted bucket to shared keys, keeping their postings and one total per pre-aggregated key."""
    starts, lengths = run_starts_and_lengths(run_start_mask(postings["key"]))
    posting_counts = np.repeat(np.add.reduceat(postings["weight"], starts), lengths)
    min_doc_ids = np.repeat(np.minimum.reduceat(postings["doc_id"], starts), lengths)
    keep_mask = (
        np.repeat(np.maximum.reduceat(postings["doc_id"], starts), lengths)
        > min_doc_ids
    )
    count_indices = np.flatnonzero(postings["weight"] > 1)
    keep_mask[count_indices] &= run_start_mask(postings["key"][count_indices])
    return _rows(
        postings.compress(keep_mask), posting_counts[keep_mask], min_doc_ids[keep_mask]
    )


def _rows(
    postings: np.ndarray, posting_counts: np.ndarray, min_doc_ids: np.ndarray
) -> pa.RecordBatch:
    columns = [
        postings["key"].astype(np.int64),
        postings["doc_id"].copy(),
        posting_counts,
        min_doc_ids,
    ]
    names = ["key", "doc_id", "holders", "first_holder", "is_posting"]
    return pa.record_batch([*columns, postings["weight"] <= 1], names)
