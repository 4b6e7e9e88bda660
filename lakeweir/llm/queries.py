"""Predefined corpus queries. Each applies one operator to a full table in a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeweir.llm.corpus import ensure_min_partitions
from lakeweir.llm.decontamination import find_contamination
from lakeweir.llm.embedding_dedup import cosine_components
from lakeweir.llm.jaccard_join import jaccard_components
from lakeweir.llm.language import identify_languages, train_language_model
from lakeweir.llm.mixing import DataMixture
from lakeweir.llm.pii import find_pii
from lakeweir.llm.pii_patterns import KINDS
from lakeweir.llm.pii_training import train_pii_tagger
from lakeweir.llm.substring_dedup import remove_repeated_passages
from lakeweir.llm.suffix_dedup import remove_repeated_bytes
from lakeweir.llm.token_counts import count_tokens, length_histogram
from lakeweir.llm.toxicity import ToxicityModel, grade_toxicity, train_toxicity_model
from lakeweir.sources.tables import read_table

TRAINING_MIX = DataMixture(weights=(5, 2, 1), budget=1.0, max_epochs=3)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's three-word shingle count and near-duplicate cluster at a Jaccard threshold of 0.9."""
    return jaccard_components(
        read_table(spark, data_dir, "documents"), words=3, threshold=0.9
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sampled words per document, with source weights cycling through 5, 2, 1 and at most three epochs."""
    return TRAINING_MIX.report(read_table(spark, data_dir, "documents"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings that occur in earlier documents."""
    return remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        _total_span_length("spans").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A 20% holdout set, flagged as ``held_out``, is excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    predictions_df = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and which benchmark items match."""
    docs, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark_df, window=10).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def pii_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the regex matches, plus the combined regex and tagger spans."""

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter("pattern_spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans_col: str) -> Column:
        return F.array_join(
            F.transform(
                spans_col, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    docs = read_table(spark, data_dir, "documents")
    digest = F.sha2(format_spans("pattern_spans"), 256).alias("base_sha256")
    pii_df = find_pii(ensure_min_partitions(docs), train_pii_tagger(docs))
    return pii_df.select(
        "doc_id",
        *map(count_matches, KINDS),
        digest,
        format_spans("spans").alias("spans"),
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count and cluster at a cosine threshold of 0.95, flagging the one to retain."""
    return cosine_components(read_table(spark, data_dir, "embeddings"), threshold=0.95)


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of document token counts, with how much of the corpus is retained at each context limit."""
    return length_histogram(
        count_tokens(ensure_min_partitions(read_table(spark, data_dir, "documents")))
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected severity and toxicity flag with a model trained on the labelled documents."""
    return grade_toxicity(
        read_table(spark, data_dir, "documents"),
        train_labelled_toxicity_model(spark, data_dir),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-word passages that occur in earlier documents."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents"), min_words=50
    ).select(
        "doc_id",
        "n_words",
        _total_span_length("spans").alias("n_removed"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def train_labelled_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a model on three grades derived from ``labels``: non-toxic, toxic, and both toxic and low quality."""
    is_low_quality = F.col("quality").eqNullSafe(0).cast("int")
    grades_df = read_table(spark, data_dir, "labels").select(
        "doc_id", (F.col("toxic") * (1 + is_low_quality)).alias("grade")
    )
    return train_toxicity_model(read_table(spark, data_dir, "documents"), grades_df)


def _total_span_length(spans_col: str) -> Column:
    return F.aggregate(
        spans_col,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
