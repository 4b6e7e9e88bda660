"""Helpers for running per-file operations, such as listing, fetching or moving, in Spark tasks."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeweir.session import get_parallelism

BATCH_ROWS = 10_000
BATCH_BYTES = 16 * 1024 * 1024

# Python objects use several times the memory of Arrow values, so convert only about this many bytes at a time.
SLICE_BYTES = 1024 * 1024

# Even a single-row batch has kilobytes of overhead that its buffer size does not include.
_MAX_BUFFERED_BATCHES = 256


def repartition_evenly(rows: DataFrame) -> DataFrame:
    """Repartition round-robin to balance work that is expensive relative to the size of the rows."""
    return rows.repartition(get_parallelism(rows.sparkSession))


def flat_map(
    rows: DataFrame,
    func: Callable[[dict], Iterable[dict]],
    schema: StructType,
    weigh: Callable[[dict], int] = lambda result: 0,
) -> DataFrame:
    """Map each row to zero or more results. ``weigh`` estimates a result's size in bytes to limit the batch size."""
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results, estimated_bytes = [], 0
        for result in (result for row in iter_rows(batches) for result in func(row)):
            results.append(result)
            estimated_bytes += weigh(result)
            if len(results) >= BATCH_ROWS or estimated_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(results, arrow_schema)
                results, estimated_bytes = [], 0
        yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def for_each(rows: DataFrame, action: Callable[..., None]) -> None:
    """Eagerly call ``action(**row)`` for each row. The action must be idempotent because tasks may be retried."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            action(**row)
        return iter(())

    repartition_evenly(rows).mapInArrow(process_partition, "done boolean").write.format(
        "noop"
    ).mode("append").save()


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate the small batches produced by small files to amortize Spark's fixed per-batch overhead."""
    buffered_batches, buffered_bytes = [], 0
    for batch in batches:
        buffered_batches.append(batch)
        buffered_bytes += batch.get_total_buffer_size()
        if buffered_bytes >= BATCH_BYTES:
            yield pa.concat_batches(buffered_batches)
            buffered_batches, buffered_bytes = [], 0
        elif len(buffered_batches) >= _MAX_BUFFERED_BATCHES:
            buffered_batches = [pa.concat_batches(buffered_batches)]
    if buffered_batches:
        yield pa.concat_batches(buffered_batches)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts, converting one slice at a time because a row may contain an arbitrarily large file."""
    for batch in batches:
        if batch.nbytes > SLICE_BYTES and (midpoint := len(batch) // 2):
            yield from iter_rows([batch[:midpoint], batch[midpoint:]])
        else:
            yield from batch.to_pylist()
