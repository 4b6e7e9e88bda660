"""Parquet writers shared by all tables: Spark by default, or Arrow within a task when each file has its own schema."""

import io
import secrets
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from lakeweir import storage, tasks

# On a mounted file system Hadoop would write a checksum file beside each file. That doubles the number of
# files, and the checksums are left behind when files are moved. Other stores ignore these options.
_NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def write_parquet(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = (), append: bool = False
) -> None:
    """Write Snappy Parquet to a new directory, or optionally append. Each task writes one file per partition."""
    options = {
        **_NO_CHECKSUM_FILES,
        "compression": "snappy",
        "maxRecordsPerFile": 0,
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        # With the default attempt ID, this write would also commit task output left by an interrupted write.
        "mapreduce.job.application.attempt.id": secrets.randbits(31),
    }
    rows.write.options(**options).parquet(
        folder, "append" if append else "error", list(partition_by) or None
    )


def write_file(
    location: str, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> None:
    """Atomically create a Snappy Parquet file, streaming one row group at a time."""

    def iter_chunks() -> Iterator[bytes]:
        sink = io.BytesIO()
        with pq.ParquetWriter(sink, schema, compression="snappy") as writer:
            for row_group in tasks.coalesce_batches(batches):
                writer.write_batch(row_group)
                yield sink.getvalue()
                sink.seek(0)
                sink.truncate()
        yield sink.getvalue()

    storage.create_file(location, iter_chunks())
