"""Co-locate all occurrences of each text window in one block, without shuffling every window in the corpus.

A window's anchor is its n-gram with the minimum hash (winnowing; Schleimer, Wilkerson and Aiken, 2003). Identical
windows have the same anchor, and consecutive windows usually share one. An excerpt is the text covered by consecutive
windows with the same anchor. If the anchor occurs in no other document, the excerpt has no duplicates; all other
excerpts are partitioned into blocks by anchor. Anchor hashes only determine partitioning: the operator compares the
text within each block to decide whether windows are equal.

Hot keys are handled outside the blocks to avoid skew. Only the first of a set of identical documents is searched, and
excerpts whose anchor occurs in too many documents for one block are aggregated by SHA-256 digest.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeweir.llm.arrays import (
    merge_spans_by_group,
    mix64,
    lengths_to_segment_ids,
    concat_ranges,
    run_start_mask,
    run_starts_and_lengths,
)
from lakeweir.llm.corpus import (
    SPANS_TYPE,
    join_findings,
    semi_join_ids,
    select_id_and_text,
    anti_join_ids,
    use_small_batches,
    total_text_bytes,
)
from lakeweir.llm.postings import find_shared_postings
from lakeweir.llm.texts import (
    ByteSequences,
    chunk_batches,
    to_span_lists,
    chunk_batches_by_key,
)
from lakeweir.operators.keyed import with_group_aggregates
from lakeweir.scratch import materialize, materialize_with_cleanup

# Takes a block's excerpts, their document ids, their anchor keys and the window length. Returns the spans that also
# occur in an earlier document, as excerpt row indices and start and end offsets within those excerpts.
BlockSearch = Callable[
    [ByteSequences, np.ndarray, np.ndarray, int],
    tuple[np.ndarray, np.ndarray, np.ndarray],
]

CROWDED_HOLDERS = 1000
BLOCK_BYTES = 1 << 20
_SLICE_WINDOWS = 1 << 15
_BATCH_EXCERPTS = 4096
_POSITION_MASK = np.uint64((1 << 24) - 1)
_END_OF_TEXT = 0xFFFFFFFF
_EXCERPT_SCHEMA = "doc_id long, checksum int, start long, end long, text binary"


@dataclass(frozen=True)
class WindowConfig:
    """Settings for windows of ``length`` units anchored by n-grams of ``gram`` units.

    ``unit_bytes`` is the approximate size of one unit in bytes.
    """

    units: type[ByteSequences]
    length: int
    gram: int
    unit_bytes: int

    def anchors(self, texts: ByteSequences) -> tuple[np.ndarray, ...]:
        """Return each excerpt's anchor key, source row index, and start and end offsets in the flattened units."""
        num_windows = int(texts.offsets[-1]) - self.length + 1
        if num_windows <= 0:
            return np.empty(0, np.uint64), *np.empty((3, 0), np.int64)
        slices = [
            self._winnow(texts, start, min(num_windows, start + _SLICE_WINDOWS))
            for start in range(0, num_windows, _SLICE_WINDOWS)
        ]
        keys, anchor_offsets, starts, ends = map(np.concatenate, zip(*slices))
        rows = np.searchsorted(texts.offsets, anchor_offsets, "right") - 1
        starts = np.maximum(starts, texts.offsets[rows])
        ends = np.minimum(ends, texts.offsets[rows + 1])
        has_full_window = ends - starts >= self.length
        return (
            keys[has_full_window],
            rows[has_full_window],
            starts[has_full_window],
            ends[has_full_window],
        )

    def _winnow(
        self, texts: ByteSequences, start: int, stop: int
    ) -> tuple[np.ndarray, ...]:
        grams_per_window = self.length - self.gram + 1
        hashes = texts.gram_hashes(start, stop + grams_per_window - 1, self.gram)
        rolling_min = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        grams_covered = 1
        while grams_covered < grams_per_window:
            step = min(grams_covered, grams_per_window - grams_covered)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            grams_covered = grams_covered + step
        run_starts, run_lengths = run_starts_and_lengths(run_start_mask(rolling_min))
        anchor_offsets = (rolling_min[run_starts] & _POSITION_MASK).astype(np.int64)
        return (
            mix64(hashes[anchor_offsets]),
            start + anchor_offsets,
            start + run_starts,
            start + run_starts + run_lengths - 1 + self.length,
        )


def remove_repeats(
    docs: DataFrame, config: WindowConfig, search_fn: BlockSearch
) -> DataFrame:
    """Return ``doc_id``, ``n_units``, the maximal repeated ``spans`` and the remaining bytes (``kept``) for each row."""
    # The checksum distinguishes different texts that share an id.
    texts = select_id_and_text(docs).withColumn("checksum", F.hash("text"))
    with use_small_batches(docs.sparkSession):
        spans = materialize_with_cleanup(
            docs.sparkSession, lambda: _find_repeated_spans(texts, config, search_fn)
        )

    def remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            units = config.units(chunk["text"])
            packed_spans = chunk["spans"].flatten().to_numpy()
            rows = lengths_to_segment_ids(
                chunk["spans"].value_lengths().fill_null(0).to_numpy()
            )
            starts = packed_spans >> 32
            ends = np.minimum(packed_spans & _END_OF_TEXT, units.lengths[rows])
            rows, starts, ends = merge_spans_by_group(
                *np.stack([rows, starts, ends])[:, ends - starts >= config.length]
            )
            columns = [
                units.lengths,
                to_span_lists(rows, len(chunk), starts, ends),
                units.without(rows, starts, ends),
            ]
            yield pa.record_batch(
                [chunk["doc_id"], *columns], ["doc_id", "n_units", "spans", "kept"]
            )

    schema = f"doc_id long, n_units long, spans {SPANS_TYPE}, kept binary"
    return join_findings(texts, spans, ["doc_id", "checksum"]).mapInArrow(
        remove_spans, schema
    )


def _find_repeated_spans(
    texts: DataFrame, config: WindowConfig, search_fn: BlockSearch
) -> DataFrame:
    """Return the repeated spans of each text that has any, packed as ``start << 32 | end``."""
    spark = texts.sparkSession
    exact_duplicates = materialize_with_cleanup(
        spark, lambda: _find_exact_duplicates(texts)
    )
    excerpts = materialize_with_cleanup(
        spark, lambda: _find_shared_excerpts(texts, exact_duplicates, config)
    )

    def search_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in chunk_batches_by_key(batches, "key", BLOCK_BYTES):
            units = config.units(block["text"])
            matches = search_fn(
                units,
                block["doc_id"].to_numpy(),
                block["key"].to_numpy(),
                config.length,
            )
            rows, starts, ends = merge_spans_by_group(*matches)
            base_offsets = block["start"].to_numpy()[rows]
            packed_spans = pa.array(
                (base_offsets + starts) << 32 | (base_offsets + ends)
            )
            yield block.select(["doc_id", "checksum"]).take(rows).append_column(
                "span", packed_spans
            )

    block_spans = (
        excerpts.filter("NOT crowded")
        .drop("crowded", "end")
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(search_blocks, "doc_id long, checksum int, span long")
    )
    hot_anchor_spans = materialize_with_cleanup(
        spark, lambda: _find_hot_anchor_spans(excerpts.filter("crowded"), config)
    )
    all_spans = block_spans.unionByName(hot_anchor_spans).unionByName(exact_duplicates)
    return all_spans.groupBy("doc_id", "checksum").agg(
        F.collect_list("span").alias("spans")
    )


def _find_hot_anchor_spans(excerpts: DataFrame, config: WindowConfig) -> DataFrame:
    """Find repeated spans for anchors too frequent to fit in a block, using skew-resistant aggregations and joins.

    An excerpt that also occurs in an earlier document is marked as repeated in full. The remaining excerpts are split
    into individual windows and checked the same way.
    """

    def split_into_windows(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            units = config.units(chunk["text"])
            window_counts = units.lengths - config.length + 1
            for rows, starts in _iter_batches(
                lengths_to_segment_ids(window_counts),
                concat_ranges(units.offsets[:-1], window_counts),
            ):
                base_offsets = chunk["start"].to_numpy()[rows]
                yield _build_excerpt_batch(
                    chunk, units, rows, starts, starts + config.length, base_offsets
                )

    def with_first_doc_id(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("digest", F.unhex(F.sha2("text", 256)))
        rows = with_group_aggregates(
            rows, ["digest"], F.min("doc_id").alias("first_holder")
        )
        text_if_first = F.when(F.col("doc_id") == F.col("first_holder"), F.col("text"))
        return rows.select(
            "doc_id",
            "checksum",
            "start",
            "end",
            "first_holder",
            text_if_first.alias("text"),
        )

    labelled_excerpts = materialize(with_first_doc_id(excerpts))
    labelled_windows = with_first_doc_id(
        materialize(
            labelled_excerpts.filter("doc_id = first_holder").mapInArrow(
                split_into_windows, _EXCERPT_SCHEMA
            )
        )
    )
    packed_span = (F.shiftleft("start", 32) + F.col("end")).alias("span")
    return (
        labelled_excerpts.union(labelled_windows)
        .filter("doc_id > first_holder")
        .select("doc_id", "checksum", packed_span)
    )


def _find_exact_duplicates(texts: DataFrame) -> DataFrame:
    """Find exact duplicates of earlier documents. Their windows are identical, so only the earliest is searched."""
    digests = materialize(
        texts.dropna().select(
            "doc_id", "checksum", F.unhex(F.sha2("text", 256)).alias("digest")
        )
    )
    return (
        with_group_aggregates(
            digests, ["digest"], F.min("doc_id").alias("first_holder")
        )
        .groupBy("doc_id")
        .agg(
            F.max("first_holder").alias("first_holder"),
            F.collect_set("checksum").alias("checksums"),
        )
        .filter("first_holder < doc_id")
        .select(
            "doc_id",
            F.explode("checksums").alias("checksum"),
            F.lit(_END_OF_TEXT).alias("span"),
        )
    )


def _find_shared_excerpts(
    texts: DataFrame, excluded_docs: DataFrame, config: WindowConfig
) -> DataFrame:
    """Return excerpts whose anchor occurs in multiple documents, with their ``end`` and a hot-key flag (``crowded``)."""

    def compute_anchor_keys(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return config.anchors(config.units(column))[:2]

    def extract_excerpts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            units = config.units(chunk["text"])
            shared_keys, hot_keys = (
                chunk[name].flatten().to_numpy().view(np.uint64)
                for name in ("shared", "crowded")
            )
            anchors = config.anchors(units)
            is_shared = np.isin(anchors[0], shared_keys)
            for keys, rows, starts, ends in _iter_batches(
                *(column[is_shared] for column in anchors)
            ):
                batch = _build_excerpt_batch(chunk, units, rows, starts, ends)
                batch = batch.append_column("key", pa.array(keys.view(np.int64)))
                yield batch.append_column("crowded", pa.array(np.isin(keys, hot_keys)))

    estimated_postings = (
        2
        * total_text_bytes(texts)
        / config.unit_bytes
        / (config.length - config.gram + 2)
    )
    hot_key = F.when(F.col("holders") > CROWDED_HOLDERS, F.col("key"))
    keys_by_doc = materialize(
        find_shared_postings(
            anti_join_ids(texts, excluded_docs).drop("checksum"),
            compute_anchor_keys,
            estimated_postings,
        )
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(
            F.collect_list("key").alias("shared"),
            F.collect_set(hot_key).alias("crowded"),
        )
    )
    candidate_docs = semi_join_ids(texts, keys_by_doc).join(keys_by_doc, "doc_id")
    return candidate_docs.mapInArrow(
        extract_excerpts, f"{_EXCERPT_SCHEMA}, key long, crowded boolean"
    )


def _iter_batches(*columns: np.ndarray) -> Iterator[list[np.ndarray]]:
    for start in range(0, len(columns[0]), _BATCH_EXCERPTS):
        yield [column[start : start + _BATCH_EXCERPTS] for column in columns]


def _build_excerpt_batch(
    chunk: pa.RecordBatch,
    units: ByteSequences,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    base_offsets: np.ndarray | int = 0,
) -> pa.RecordBatch:
    """Build excerpts from unit ranges in a chunk. ``base_offsets`` holds each row's start offset in its document."""
    shift = base_offsets - units.offsets[rows]
    columns = [
        chunk["doc_id"].take(rows),
        chunk["checksum"].take(rows),
        starts + shift,
        ends + shift,
    ]
    return pa.record_batch(
        [*columns, units.cut(starts, ends)],
        ["doc_id", "checksum", "start", "end", "text"],
    )
