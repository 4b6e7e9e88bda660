"""Build a training mix from raw documents: filter toxicity, deduplicate, decontaminate, redact PII and mix sources.

Each stage takes the Spark session, the previous stage's output and the input table directory. Its result is
materialized as Parquet before the next stage reads it, so losing an executor never recomputes an earlier stage.

Every stage passes extra columns through, regardless of their names, and returns empty output for empty input. See
each stage's operator for how it handles nulls, empty or very long texts, ties and duplicate rows.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lakeweir.llm.corpus import SMALL_BATCH_CONF, ensure_min_partitions
from lakeweir.llm.decontamination import drop_contaminated
from lakeweir.llm.jaccard_join import drop_near_duplicates
from lakeweir.llm.pii import redact_pii
from lakeweir.llm.pii_training import train_pii_tagger
from lakeweir.llm.queries import TRAINING_MIX, train_labelled_toxicity_model
from lakeweir.llm.toxicity import drop_toxic
from lakeweir.scratch import materialize_with_cleanup
from lakeweir.sources.tables import read_table


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in ``sf_dir``. Null or empty text has no toxic words."""
    _set_default_arrow_batch_size(spark)
    return drop_toxic(docs, train_labelled_toxicity_model(spark, sf_dir))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster, and one row per id. Rows with no id or no words are all kept."""
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item in ``sf_dir``. Rows with null text are kept."""
    _set_default_arrow_batch_size(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def redaction(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars``. All rows are kept; those without PII are unchanged."""
    _set_default_arrow_batch_size(spark)
    return redact_pii(docs, train_pii_tagger(docs), length_column="n_chars")


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target share. ``epoch`` numbers the repetitions."""
    return TRAINING_MIX.apply(docs)


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("pii", redaction),
    ("mixing", mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the materialized training mix."""
    docs = ensure_min_partitions(read_table(spark, sf_dir, "documents"))
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Default to small Arrow batches to save off-heap memory. The setting must remain until the result is written."""
    for name, value in SMALL_BATCH_CONF.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
