"""Filter documents by id and add columns to them while shuffling as little text as possible."""

from collections.abc import Callable
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeweir.llm.texts import CHUNK_BYTES, chunk_batches
from lakeweir.session import session_settings

# Larger id sets are broadcast as 64-bit masks, which fit any subset of 128 million consecutively numbered documents.
MAX_BROADCAST_ROWS = 2_000_000
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": 4 * CHUNK_BYTES}
SPANS_TYPE = "array<struct<start: long, end: long>>"


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select the two columns that operators read, dropping the rest to avoid column name collisions."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def apply_text_udf(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, in chunks of about one megabyte."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(chunk["text"])
                for chunk in chunk_batches([pa.record_batch({"text": texts})])
            ]
        )

    return F.arrow_udf(apply_in_chunks, return_type)(F.col("text").cast("string"))


def use_small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits Arrow batches to a small multiple of the chunk size."""
    return session_settings(spark, SMALL_BATCH_CONF)


def ensure_min_partitions(docs: DataFrame) -> DataFrame:
    """Repartition a materialized DataFrame if it has fewer partitions than cores. Use before CPU-intensive work."""
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    return (
        docs.repartition(num_cores) if docs.rdd.getNumPartitions() < num_cores else docs
    )


def unique_column_name(docs: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``docs``."""
    while name in map(str.lower, docs.columns):
        name = f"_{name}"
    return name


def total_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def semi_join_ids(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Return the documents whose id is in the materialized DataFrame ``doc_ids``."""
    return _join_on_ids(docs, doc_ids, "left_semi", _can_broadcast_ids(doc_ids))


def anti_join_ids(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Return the documents whose id is null or not in the materialized DataFrame ``doc_ids``."""
    return _join_on_ids(docs, doc_ids, "left_anti", _can_broadcast_ids(doc_ids))


def join_findings(
    docs: DataFrame, findings: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Left-join materialized findings. If their ids can be broadcast, documents without findings are not shuffled."""
    if not _can_broadcast_ids(findings):
        return docs.join(findings, join_keys, "left")
    matched = _join_on_ids(docs, findings, "left_semi", broadcast=True).join(
        findings, join_keys, "left"
    )
    return matched.unionByName(
        _join_on_ids(docs, findings, "left_anti", broadcast=True),
        allowMissingColumns=True,
    )


def broadcast_model(docs: DataFrame, model: object) -> Broadcast:
    """Broadcast an object of bounded size together with its class, so executors do not need the package installed."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return cloudpickle.loads, (cloudpickle.dumps(model),)

    return docs.sparkSession.sparkContext.broadcast(CloudpickleWrapper())


def _can_broadcast_ids(doc_ids: DataFrame) -> bool:
    return _fits_broadcast(doc_ids) or _fits_broadcast(_build_id_bitmasks(doc_ids))


def _fits_broadcast(rows: DataFrame) -> bool:
    return rows.count() <= MAX_BROADCAST_ROWS


def _join_on_ids(
    docs: DataFrame, doc_ids: DataFrame, how: str, broadcast: bool
) -> DataFrame:
    """Join on document id with a broadcast or sort-merge join.

    Both produce a deterministic row order, so a retried task splits the rows into the same batches.
    """
    if not broadcast or _fits_broadcast(doc_ids):
        ids = doc_ids.select(F.col("doc_id").alias("listed_id"))
        return docs.join(
            ids.hint("broadcast" if broadcast else "merge"),
            docs["doc_id"] == ids["listed_id"],
            how,
        )
    masks, (word_index, bit) = _build_id_bitmasks(doc_ids), _bitmask_position(
        docs["doc_id"]
    )
    return docs.join(
        F.broadcast(masks),
        (word_index == masks["stretch"]) & (bit.bitwiseAND(masks["mask"]) != 0),
        how,
    )


def _build_id_bitmasks(doc_ids: DataFrame) -> DataFrame:
    word_index, bit = _bitmask_position(F.col("doc_id"))
    return doc_ids.groupBy(word_index.alias("stretch")).agg(F.bit_or(bit).alias("mask"))


def _bitmask_position(doc_id: Column) -> tuple[Column, Column]:
    """Return the index of the 64-bit word that covers an id, and the id's single-bit mask within that word."""
    doc_id = doc_id.cast("long")
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), doc_id.bitwiseAND(63).cast("int")
    )
    return F.shiftright(doc_id, 6), bit
