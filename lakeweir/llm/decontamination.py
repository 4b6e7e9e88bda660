"""Benchmark decontamination: detect benchmark passages in a corpus to keep test data out of the training set."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeweir.llm.arrays import merge_spans, concat_ranges
from lakeweir.llm.corpus import (
    broadcast_model,
    select_id_and_text,
    apply_text_udf,
    total_text_bytes,
    unique_column_name,
)
from lakeweir.llm.texts import (
    ALPHANUMERIC_LOWERCASE_TABLE,
    WordSequences,
    to_list_array,
)
from lakeweir.llm.wu_manber import PatternIndex
from lakeweir.scratch import materialize

SHARD_BYTES = 8 << 20
_ITEM_BYTES = 32
_HITS_SCHEMA = "n_words long, hit_words array<long>, item_ids array<string>"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, matched word positions (``hit_words``) and matching ``item_ids`` for each row.

    A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Every n-gram of ``window``
    words in a benchmark item's ``text`` is a search pattern; shorter items are matched in full. A word is a hit if it
    falls within a match. Item ids are returned as distinct strings in ascending order.

    Null or empty document and item texts have no words, and long texts are never truncated. Matching depends only on
    a document's text, so null ids, duplicate ids and other columns have no effect. Items with the same id are treated
    as one; an item with a null id produces hits but is omitted from ``item_ids``. An empty benchmark produces no hits,
    and an empty corpus produces no rows.
    """
    return _with_hits(select_id_and_text(docs), benchmark, window, "hits").select(
        "doc_id", "hits.*"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the rows for which ``find_contamination`` reports no hits, preserving all columns."""
    hits_col = unique_column_name(docs, "hits")
    return (
        _with_hits(docs, benchmark, window, hits_col)
        .filter(F.size(F.col(hits_col)["hit_words"]) == 0)
        .drop(hits_col)
    )


class _BenchmarkMatcher:
    """Matches texts against a set of benchmark items.

    Patterns are grouped by width so that a short item does not reduce the Wu-Manber shift distance for longer ones.
    """

    def __init__(self, items: pa.Table, window: int):
        words = WordSequences(
            items["text"].combine_chunks(), ALPHANUMERIC_LOWERCASE_TABLE
        )
        widths = np.minimum(words.lengths, window)
        self.item_ids = items["item_id"].combine_chunks()
        self.groups = [
            PatternIndex(words, np.flatnonzero(widths == width), width)
            for width in set(widths.tolist()) - {0}
        ]

    def hits(self, column: pa.Array) -> pa.Array:
        texts = WordSequences(column, ALPHANUMERIC_LOWERCASE_TABLE)
        is_hit = np.zeros(texts.offsets[-1], bool)
        packed_pairs = [np.empty(0, np.int64)]
        for pattern_index in self.groups:
            for starts, item_indices in pattern_index.occurrences(texts):
                packed_pairs.append(
                    np.unique(
                        (np.searchsorted(texts.offsets, starts, "right") - 1) << 32
                        | item_indices
                    )
                )
                starts, ends = merge_spans(starts, starts + pattern_index.width)
                is_hit[concat_ranges(starts, ends - starts)] = True
        hit_words = np.flatnonzero(is_hit)
        packed_pairs = np.unique(np.concatenate(packed_pairs))
        rows = np.searchsorted(texts.offsets, hit_words, "right") - 1
        columns = [
            pa.array(texts.lengths),
            to_list_array(rows, len(column), pa.array(hit_words - texts.offsets[rows])),
            to_list_array(
                packed_pairs >> 32,
                len(column),
                self.item_ids.take(packed_pairs & 0xFFFFFFFF),
            ),
        ]
        return pa.StructArray.from_arrays(columns, ["n_words", "hit_words", "item_ids"])


def _with_hits(
    docs: DataFrame, benchmark: DataFrame, window: int, name: str
) -> DataFrame:
    """Add a struct column of hits. Benchmarks larger than ``SHARD_BYTES`` are broadcast and searched shard by shard."""
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    )
    num_shards = (
        1 + (total_text_bytes(items) + _ITEM_BYTES * items.count()) // SHARD_BYTES
    )

    def search_shard(shard: int) -> Column:
        shard_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), num_shards) == shard
        ).distinct()
        matcher = broadcast_model(
            docs, _BenchmarkMatcher(shard_items.toArrow(), window)
        )
        return apply_text_udf(lambda texts: matcher.value.hits(texts), _HITS_SCHEMA)

    docs, hits = docs.withColumn(name, search_shard(0)), F.col(name)
    all_hits = F.array(hits)
    digest_col = unique_column_name(docs, "digest")
    extra_hits_col = unique_column_name(docs, "others")
    if num_shards > 1:
        extra_hits = None
        for shard in range(1, num_shards):
            shard_hits = docs.select(
                F.sha2("text", 256).alias(digest_col), search_shard(shard).alias(name)
            )
            shard_hits = materialize(shard_hits.filter(F.size(hits["hit_words"]) > 0))
            extra_hits = (
                shard_hits if extra_hits is None else extra_hits.union(shard_hits)
            )
        extra_hits = materialize(
            extra_hits.groupBy(digest_col).agg(
                F.collect_set(hits).alias(extra_hits_col)
            )
        )
        docs = docs.join(extra_hits, F.sha2("text", 256) == F.col(digest_col), "left")
        all_hits = F.coalesce(F.array_append(extra_hits_col, hits), all_hits)

    def merge_field(field: str) -> Column:
        return F.sort_array(
            F.array_distinct(F.array_compact(F.flatten(all_hits[field])))
        ).alias(field)

    word_count = hits["n_words"].alias("n_words")
    return docs.withColumn(
        name, F.struct(word_count, merge_field("hit_words"), merge_field("item_ids"))
    ).drop(digest_col, extra_hits_col)
