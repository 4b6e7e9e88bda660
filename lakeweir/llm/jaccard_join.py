"""Exact Jaccard similarity self-join on word shingles, using prefix filtering with multiple global orderings.

Under any common ordering, two sufficiently similar sets must share an element in their prefixes. A matching pair must
therefore pass the prefix filter for every ordering (Rong et al., "Efficient and Scalable Processing of String
Similarity Join", 2013). Filters are applied from cheapest to most selective:

1. Order shingles longest first, which needs no statistics. Prefixes are 50% longer than required, so a match must share
   about a third of a prefix. This prunes documents that only share a phrase or a licence with others.
2. Order shingles rarest first, using exact frequencies over all remaining texts. Texts with overlapping prefixes form
   a block.
3. Within each block, intersect the filters of three orderings for each pair and verify the remaining candidates.

Connected components are computed without materializing pairs as rows. A large block is first searched in overlapping
tiles, which connects a cluster of near-duplicates at linear cost. Only members outside the largest component are then
compared with the rest of the block.
"""

from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeweir import tasks
from lakeweir.llm.arrays import mix64
from lakeweir.llm.corpus import (
    semi_join_ids,
    select_id_and_text,
    anti_join_ids,
    use_small_batches,
)
from lakeweir.llm.postings import find_shared_postings
from lakeweir.llm.shingles import LocalSimilarityJoin, ShingleSets
from lakeweir.llm.texts import CHUNK_BYTES, chunk_batches, chunk_batches_by_key
from lakeweir.operators.components import find_component_roots
from lakeweir.operators.keyed import join_lookup, with_group_aggregates
from lakeweir.scratch import (
    materialize,
    materialize_and_measure,
    materialize_with_cleanup,
)

TILE_SHINGLES = 150_000
_MIN_TEXT_WEIGHT = 100
_OVERLAPPING_TILE_TEXTS = 100


def jaccard_components(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the minimum id in the connected component) for each row.

    Texts are lowercased (A-Z only) and split on ASCII whitespace. A text's shingle set contains its distinct n-grams of
    ``words`` words, or the whole word sequence if it is shorter. Two documents are linked if their Jaccard similarity
    is at least ``threshold``, compared using integer arithmetic. Every link is found; shingles are identified by
    64-bit hashes.

    Null or blank texts have no shingles or links, and long texts are never truncated. Rows with a null id have no links
    and a null component. Rows with the same id are treated as one document, which can match on any of its texts. Empty
    input produces no rows, and other columns are ignored.
    """
    shingle_counts = _count_shingles(docs, words)
    components = shingle_counts.join(
        _find_near_duplicates(docs, shingle_counts, words, threshold), "doc_id", "left"
    )
    return components.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def jaccard_pairs(docs: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Return similar document pairs as ``doc_id``, a smaller ``other_id`` and their ``similarity``.

    Exact duplicates are paired only with their first occurrence, which represents them in pairs with other texts.
    Shingling and edge cases follow ``jaccard_components``, which is much cheaper when there are many near-duplicates.
    """
    exact_threshold = _to_fraction(threshold)

    def emit_all_links(
        local_join: LocalSimilarityJoin, doc_ids: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        for row, doc_id in enumerate(doc_ids):
            matches, similarities = local_join.links_of(row, doc_ids < doc_id)
            yield pa.record_batch(
                {
                    "high": np.full(len(matches), doc_id),
                    "low": doc_ids[matches],
                    "similarity": similarities,
                }
            )

    def build_pairs() -> DataFrame:
        texts, duplicate_links, members = _candidates(
            select_id_and_text(docs),
            _count_shingles(docs, words),
            words,
            exact_threshold,
        )
        num_parts = _parts(F.col("block_weight"))
        tiles = _build_part_tiles(
            members, F.pmod(F.xxhash64("text_id"), num_parts), num_parts
        )
        links = _join_within_tiles(
            tiles,
            texts,
            words,
            exact_threshold,
            emit_all_links,
            "high long, low long, similarity double",
        )
        pairs = (
            links.unionByName(duplicate_links.withColumn("similarity", F.lit(1.0)))
            .groupBy("high", "low")
            .max("similarity")
        )
        return pairs.toDF("doc_id", "other_id", "similarity")

    with use_small_batches(docs.sparkSession):
        return materialize_with_cleanup(docs.sparkSession, build_pairs)


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each component from ``jaccard_components``, preserving all columns.

    Rows with the same id are deduplicated to the one whose text sorts first. Rows with a null id or no words are kept.
    """
    shingle_counts = _count_shingles(docs, words)
    deduplicated = anti_join_ids(
        docs, _find_near_duplicates(docs, shingle_counts, words, threshold)
    )
    duplicate_ids = materialize(
        shingle_counts.groupBy("doc_id")
        .count()
        .filter("count > 1 AND doc_id IS NOT NULL")
    )
    if duplicate_ids.isEmpty():
        return deduplicated
    first_row = F.min_by(F.struct("*"), F.struct("text")).alias("row")
    return anti_join_ids(deduplicated, duplicate_ids).union(
        semi_join_ids(deduplicated, duplicate_ids)
        .groupBy("doc_id")
        .agg(first_row)
        .select("row.*")
    )


def _count_shingles(docs: DataFrame, words: int) -> DataFrame:
    def count_per_doc(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": ShingleSets(chunk["text"], words).sizes,
                }
            )

    if words < 1:
        raise ValueError("words must be positive")
    with use_small_batches(docs.sparkSession):
        return materialize(
            select_id_and_text(docs).mapInArrow(
                count_per_doc, "doc_id long, n_shingles long"
            )
        )


def _find_near_duplicates(
    docs: DataFrame, shingle_counts: DataFrame, words: int, threshold: float
) -> DataFrame:
    """Return a materialized DataFrame of ``doc_id`` and ``component_id`` for all documents except component roots."""
    exact_threshold = _to_fraction(threshold)
    with use_small_batches(docs.sparkSession):
        roots = materialize_with_cleanup(
            docs.sparkSession,
            lambda: _find_component_roots(
                select_id_and_text(docs), shingle_counts, words, exact_threshold
            ),
        )
    return roots.toDF("doc_id", "component_id")


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def _find_component_roots(
    docs: DataFrame, shingle_counts: DataFrame, words: int, threshold: Fraction
) -> DataFrame:
    texts, duplicate_links, members = _candidates(
        docs, shingle_counts, words, threshold
    )

    def emit_spanning_links(
        local_join: LocalSimilarityJoin, doc_ids: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"high": doc_ids, "low": doc_ids[local_join.first_rows()]}
        )

    def merge_components(tiles: DataFrame, known_links: DataFrame) -> DataFrame:
        links = _join_within_tiles(
            tiles, texts, words, threshold, emit_spanning_links, "high long, low long"
        )
        return find_component_roots(
            materialize(links.filter("high > low").unionByName(known_links))
        )

    # Assign each member of a large block to two tiles so that components merge across tiles.
    num_tiles = F.greatest(
        _parts(2 * F.col("block_weight")),
        F.ceil(2 * F.col("members") / _OVERLAPPING_TILE_TEXTS),
    )
    num_tiles = F.when(F.col("is_large"), num_tiles).otherwise(1)
    tile_ids = F.array_distinct(
        F.array(
            *[F.pmod(F.xxhash64("text_id", F.lit(seed)), num_tiles) for seed in (1, 2)]
        )
    )
    roots = merge_components(
        members.withColumn("tile", F.explode(tile_ids)), duplicate_links
    )
    remaining_tiles, remaining_count = materialize_and_measure(
        _build_remaining_tiles(members, roots), F.count("*")
    )
    return merge_components(remaining_tiles, roots) if remaining_count else roots


def _candidates(
    docs: DataFrame, shingle_counts: DataFrame, words: int, threshold: Fraction
) -> tuple[DataFrame, ...]:
    """Return the distinct candidate texts, their exact-duplicate links (``high > low``) and the block memberships."""
    spark = docs.sparkSession
    candidate_docs = materialize_with_cleanup(
        spark, lambda: _filter_by_length_prefix(docs, shingle_counts, words, threshold)
    )
    texts = materialize(
        candidate_docs.withColumn(
            "rank", F.row_number().over(Window.partitionBy("digest").orderBy("doc_id"))
        )
        .filter("rank = 1")
        .select(
            F.monotonically_increasing_id().alias("text_id"),
            "doc_id",
            "text",
            "digest",
            "size",
        )
    )
    canonical_ids = texts.select("digest", F.col("doc_id").alias("low"))
    duplicate_links = (
        candidate_docs.select("digest", F.col("doc_id").alias("high"))
        .join(canonical_ids, "digest")
        .drop("digest")
    )
    members = materialize_with_cleanup(
        spark, lambda: _build_rarity_blocks(texts, words, threshold)
    )
    return texts, materialize(duplicate_links.filter("high > low")), members


def _filter_by_length_prefix(
    docs: DataFrame, shingle_counts: DataFrame, words: int, threshold: Fraction
) -> DataFrame:
    """Return documents that pass the longest-first prefix filter, with their shingle set ``size`` and text ``digest``."""
    extension = (1 - threshold) / 2

    def compute_prefix_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        shingles = ShingleSets(texts, words)
        prefixes = shingles.prefixes(
            threshold, 1 + shingles.sizes * extension.numerator // extension.denominator
        )
        return mix64(shingles.keys[prefixes]), shingles.rows[prefixes]

    def with_sizes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            yield chunk.append_column(
                "size", pa.array(ShingleSets(chunk["text"], words).sizes)
            )

    estimated_postings = (
        shingle_counts.agg(
            F.sum(1 + F.col("n_shingles") * float(3 * extension))
        ).first()[0]
        or 0
    )
    # Two matching sets share at least as many prefix shingles as the smaller set's extended prefix guarantees.
    min_match_size = f"(n_shingles * {threshold.numerator} DIV {threshold.denominator})"
    candidate_ids = materialize(
        find_shared_postings(docs, compute_prefix_keys, estimated_postings)
        .groupBy("doc_id")
        .agg(F.count("*").alias("shared"))
        .join(shingle_counts, "doc_id")
        .filter(
            f"shared > {min_match_size} * {extension.numerator} DIV {extension.denominator}"
        )
        .select("doc_id")
    )
    candidate_docs = semi_join_ids(docs, candidate_ids).mapInArrow(
        with_sizes, "doc_id long, text string, size long"
    )
    return candidate_docs.filter("size > 0").withColumn(
        "digest", F.unhex(F.sha2("text", 256))
    )


def _build_rarity_blocks(
    texts: DataFrame, words: int, threshold: Fraction
) -> DataFrame:
    """Return block memberships, using the first text that contains each prefix shingle as the blocking key."""

    def compute_shingle_keys(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        shingles = ShingleSets(column, words)
        return mix64(shingles.keys), shingles.rows

    keyed_texts = texts.select(F.col("text_id").alias("doc_id"), "text")
    shared_postings = find_shared_postings(
        keyed_texts, compute_shingle_keys, texts.agg(F.sum("size")).first()[0] or 0
    )
    # Shingles are ordered by document frequency, then by the first text that contains them. A shingle is in the prefix
    # if it and the shingles after it could still reach the overlap required for a match.
    frequency_desc_window = Window.partitionBy("text_id").orderBy(
        F.desc("holders"), F.desc("block")
    )
    members = materialize(
        shared_postings.groupBy(
            F.col("doc_id").alias("text_id"),
            "holders",
            F.col("first_holder").alias("block"),
        )
        .count()
        .withColumn("onward", F.sum("count").over(frequency_desc_window))
        .join(texts.select("text_id", "doc_id", "size"), "text_id")
        .filter(
            F.col("onward") * threshold.denominator
            >= F.col("size") * threshold.numerator
        )
        .select(
            "block",
            "text_id",
            "doc_id",
            F.greatest("size", F.lit(_MIN_TEXT_WEIGHT)).alias("weight"),
        )
        .distinct()
    )
    block_totals = F.sum("weight").alias("block_weight"), F.count("*").alias("members")
    is_large = (F.col("block_weight") > TILE_SHINGLES) | (
        F.col("members") > _OVERLAPPING_TILE_TEXTS
    )
    return (
        with_group_aggregates(members, ["block"], *block_totals)
        .filter("members > 1")
        .withColumn("is_large", is_large)
    )


def _join_within_tiles(
    tiles: DataFrame,
    texts: DataFrame,
    words: int,
    threshold: Fraction,
    emit_links: Callable[[LocalSimilarityJoin, np.ndarray], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run a similarity self-join within each tile, batching small tiles together.

    ``emit_links`` receives the local join and its document ids in ascending order.
    """

    def join_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches_by_key(batches, "tile", CHUNK_BYTES):
            distinct_texts = chunk.take(
                np.unique(chunk["text_id"].to_numpy(), return_index=True)[1]
            ).sort_by("doc_id")
            local_join = LocalSimilarityJoin(
                ShingleSets(distinct_texts["text"], words), threshold
            )
            yield from tasks.coalesce_batches(
                emit_links(local_join, distinct_texts["doc_id"].to_numpy())
            )

    return (
        tiles.select(F.xxhash64("block", "tile").alias("tile"), "text_id")
        .join(texts.select("text_id", "doc_id", "text"), "text_id")
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(join_partition, schema)
    )


def _build_remaining_tiles(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Build tiles covering every pair in each large block, except pairs within the block's largest component."""
    labelled_members = (
        members.filter("is_large")
        .join(roots.toDF("doc_id", "root"), "doc_id", "left")
        .withColumn("root", F.coalesce("root", "doc_id"))
    )
    largest_components = (
        labelled_members.groupBy("block", "root")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("block")
        .agg(
            F.max(F.struct("weight", "root")).alias("largest"),
            F.count("*").alias("groups"),
        )
        .filter("groups > 1")
    )
    in_largest = F.col("root") == F.col("largest.root")
    num_largest_parts = _parts(F.col("largest.weight"))
    num_other_parts = _parts(F.col("block_weight") - F.col("largest.weight"))
    id_hash = F.xxhash64("text_id")
    part = F.when(
        in_largest, num_other_parts + F.pmod(id_hash, num_largest_parts)
    ).otherwise(F.pmod(id_hash, num_other_parts))
    num_paired_parts = F.when(in_largest, num_other_parts).otherwise(
        num_other_parts + num_largest_parts
    )
    return _build_part_tiles(
        join_lookup(labelled_members, largest_components, ["block"]),
        part,
        num_paired_parts,
    )


def _build_part_tiles(
    members: DataFrame, part: Column, num_paired_parts: Column
) -> DataFrame:
    """Build tiles by pairing each member's ``part`` with each of the first ``num_paired_parts`` parts of its block."""
    part_pairs = members.select(
        "block",
        "text_id",
        part.alias("part"),
        F.explode(F.sequence(F.lit(0), num_paired_parts - 1)),
    )
    return part_pairs.select(
        "block", "text_id", F.sort_array(F.array("part", "col")).alias("tile")
    )


def _parts(weight: Column) -> Column:
    return F.ceil(weight / TILE_SHINGLES)
