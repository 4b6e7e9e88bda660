"""Exact token counts, and histogram-based truncation statistics for any context limit.

A corpus of N tokens has fewer than sqrt(2 N) + 1 distinct document lengths, so its histogram is small. It is computed
once; totals, quantiles and truncated totals are then derived from its tail sums without rescanning the texts.
"""

import base64
import os
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeweir.llm.corpus import select_id_and_text
from lakeweir.llm.texts import chunk_batches, strings
from lakeweir.operators.ordered import OrderedGroups, sum_before
from lakeweir.scratch import materialize

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern that byte-level BPE tokenizers apply before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The encoder's regex engine overflows its stack on very long runs, so long texts are split before encoding.
_LONG_TEXT_THRESHOLD = 200_000


def count_tokens(
    docs: DataFrame, rank_file: str | None = None, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` for each row, using a BPE rank file (by default from ``$TOKENIZER_DIR``).

    Null or empty texts have no tokens, long texts are never truncated, and special tokens are encoded as ordinary
    text. Every row is counted regardless of its id. Empty input produces no rows, and other columns are ignored.
    """
    lines = (
        Path(rank_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE))
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(ranks)

    def count_partition_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoders = {}

        def get_encoder(split_pattern: str) -> tiktoken.Encoding:
            if split_pattern not in encoders:
                encoders[split_pattern] = tiktoken.Encoding(
                    "",
                    pat_str=split_pattern,
                    mergeable_ranks=broadcast_ranks.value,
                    special_tokens={},
                )
            return encoders[split_pattern]

        def count_text_tokens(text: str) -> int:
            if len(text) < _LONG_TEXT_THRESHOLD:
                return len(get_encoder(pattern).encode_ordinary(text))
            return sum(
                len(get_encoder("(?s).+").encode_ordinary(match[0]))
                for match in regex.finditer(pattern, text)
            )

        for chunk in chunk_batches(batches):
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_tokens": list(map(count_text_tokens, strings(chunk["text"]))),
                }
            )

    return select_id_and_text(docs).mapInArrow(
        count_partition_tokens, "doc_id long, n_tokens long"
    )


def length_histogram(lengths_df: DataFrame) -> DataFrame:
    """Return one row per distinct ``n_tokens``, with its ``documents`` count and truncation statistics at that limit.

    ``longer_documents`` and ``longer_tokens`` total the documents that exceed the limit, ``truncated_tokens`` is the
    corpus size after truncation, and ``share_within`` is the fraction of documents that fit. Every row also includes
    ``total_documents`` and ``total_tokens``.
    """
    counts_df = materialize(
        lengths_df.groupBy("n_tokens").agg(F.count("*").alias("documents"))
    )
    bin_tokens = F.col("n_tokens") * F.col("documents")
    totals = counts_df.agg(F.sum("documents"), F.sum(bin_tokens)).first()
    total_documents, total_tokens = (F.lit(total).cast("long") for total in totals)
    counts_df = counts_df.withColumn("descending", -F.col("n_tokens"))
    tail_sums = {
        "longer_documents": sum_before(F.col("documents")),
        "longer_tokens": sum_before(bin_tokens),
    }
    longer_documents = F.col("longer_documents")
    return (
        OrderedGroups.sized_for(counts_df, [], ["descending"])
        .scan(counts_df, tail_sums)
        .select(
            "n_tokens",
            "documents",
            *tail_sums,
            (
                total_tokens
                - F.col("longer_tokens")
                + F.col("n_tokens") * longer_documents
            ).alias("truncated_tokens"),
            ((total_documents - longer_documents) / total_documents).alias(
                "share_within"
            ),
            total_documents.alias("total_documents"),
            total_tokens.alias("total_tokens"),
        )
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """For each context limit, count the ``longer_documents`` exceeding it and the ``truncated_tokens`` that remain."""
    length, limit = F.col("n_tokens"), F.col("limit")
    # Tail sums decrease with length, so max() selects the one at the smallest length above the limit.
    longer_documents = F.zeroifnull(
        F.max(F.when(length > limit, F.col("longer_documents") + F.col("documents")))
    )
    longer_tokens = F.zeroifnull(
        F.max(
            F.when(length > limit, F.col("longer_tokens") + length * F.col("documents"))
        )
    )
    remaining_tokens = F.max("total_tokens") - longer_tokens + limit * longer_documents
    exploded_df = histogram.withColumn(
        "limit", F.explode(F.lit(list(limits)).cast("array<long>"))
    )
    return exploded_df.groupBy("limit").agg(
        longer_documents.alias("longer_documents"),
        remaining_tokens.alias("truncated_tokens"),
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each probability (``share``), return the smallest ``n_tokens`` that fits at least that share of documents."""
    exploded_df = histogram.withColumn(
        "share", F.explode(F.lit(list(probabilities)).cast("array<double>"))
    )
    return (
        exploded_df.filter("share_within >= share")
        .groupBy("share")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )
