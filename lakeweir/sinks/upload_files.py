"""Write typed Parquet files for uploads with heterogeneous schemas.

Spark's writer supports one schema per job, but a batch of uploads can contain any number. Spark therefore infers
each upload's column names and types and groups matching uploads, and its tasks write them with Arrow, all in
one job. Small uploads with the same table, minute and schema share a file, while a high-volume table is spread
across many tasks and files. An upload is never split across files, so it becomes visible to readers atomically.
"""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import suppress
from itertools import chain, groupby, pairwise

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeweir import storage, tasks
from lakeweir.functions.headers import SPELLINGS, UPLOAD_ID, stored_name
from lakeweir.functions.keys import version_id
from lakeweir.functions.times import TIME_OF_DAY_PARTS
from lakeweir.operators.keyed import with_group_aggregates
from lakeweir.schemas import ARRIVAL_ORDER, OBJECT_VERSION_COLUMNS
from lakeweir.session import force_parallelism, session_settings
from lakeweir.sinks.parquet import write_file, write_parquet

MANIFEST_SCHEMA = "table_name string, folder string, columns array<struct<name: string, type: string, non_null: bigint>>, file string"

UPLOAD_BYTES_PER_FILE = 128 * 1024 * 1024

_FILE_GROUP_COLUMNS = ["table_name", "folder", "columns"]
_ARROW_TYPES = {
    "boolean": pa.bool_(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "string": pa.string(),
}

# Each block is a row of up to a megabyte, so scanning blocks requires a much smaller batch size than the default.
_SMALL_READ_BATCH_SETTINGS = {"spark.sql.parquet.columnarReaderBatchSize": 32}


def stage_uploads(
    blocks: DataFrame, profiles: DataFrame, stage: str, manifest_path: str
) -> None:
    """Write the blocks of readable versions to new files in a staging directory. Profiles must include ``folder``.

    The manifest at ``manifest_path`` has one row per file, where a column's ``non_null`` is 1 if it has any values.
    Only successful tasks commit manifest rows, so files from failed or duplicate attempts are never published.
    """

    def normalize_column(column: Column) -> Column:
        return column.dropFields("kinds").withField(
            "non_null", F.least(column["non_null"], F.lit(1))
        )

    versions = profiles.withColumn(
        "columns", F.transform("columns", normalize_column)
    ).select(
        *OBJECT_VERSION_COLUMNS,
        *_FILE_GROUP_COLUMNS,
        "byte_count",
        F.sha2(F.to_json(F.struct(*_FILE_GROUP_COLUMNS)), 256).alias("file_group"),
        F.transform("columns.name", stored_name).alias("names"),
        version_id(F.col("object_key"), F.col("last_modified")).alias(UPLOAD_ID),
    )
    file_count = F.ceil((F.sum("byte_count") + 1) / UPLOAD_BYTES_PER_FILE).alias(
        "file_count"
    )
    salted_key = F.concat_ws(
        "-", "file_group", F.pmod(F.xxhash64(UPLOAD_ID), "file_count")
    )
    versions = with_group_aggregates(versions, ["file_group"], file_count).withColumn(
        "file_group", salted_key
    )
    # Every block matches a version. The left join stops Spark from broadcasting blocks that are only small on disk.
    sorted_blocks = (
        blocks.select(*OBJECT_VERSION_COLUMNS, "first_row", "columns.texts")
        .join(versions, OBJECT_VERSION_COLUMNS, "left")
        .repartition("file_group")
        .sortWithinPartitions("file_group", *ARRIVAL_ORDER, "first_row")
    )
    with force_parallelism(blocks.sparkSession), session_settings(
        blocks.sparkSession, _SMALL_READ_BATCH_SETTINGS
    ):
        write_parquet(
            sorted_blocks.mapInArrow(
                lambda batches: _write_groups(batches, stage), MANIFEST_SCHEMA
            ),
            manifest_path,
        )


def copy_aligned(copy_plan: DataFrame) -> None:
    """Copy each ``source`` file to ``target``, aligned to its table's ``columns`` (name, type and source index).

    String columns keep the original cell text, and the hour and minute are parsed from the source's ``folder``.
    Each copy is atomic, and existing targets are skipped.
    """
    tasks.for_each(
        copy_plan.select("source", "target", "folder", "columns"), _copy_aligned
    )


def _write_groups(
    batches: Iterable[pa.RecordBatch], stage: str
) -> Iterator[pa.RecordBatch]:
    groups = groupby(
        _split_batches_by_group(batches), lambda blocks: blocks["file_group"][0]
    )
    return tasks.coalesce_batches(
        _write_group(next(group), group, stage) for _, group in groups
    )


def _split_batches_by_group(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        run_ends = pc.run_end_encode(batch["file_group"]).run_ends.to_pylist()
        yield from (batch[start:end] for start, end in pairwise([0, *run_ends]))


def _write_group(
    first: pa.RecordBatch, others: Iterable[pa.RecordBatch], stage: str
) -> pa.RecordBatch:
    """Write the blocks of one file group to a single file and return its manifest row."""
    file_name = f"part-{uuid.uuid4().hex}.snappy.parquet"
    schema = _file_schema(first["names"][0].as_py(), first["columns"][0].as_py())
    if non_string_columns := [
        field.name for field in schema if field.type != pa.string()
    ]:
        schema = schema.append(
            pa.field(
                SPELLINGS, pa.struct(dict.fromkeys(non_string_columns, pa.string()))
            )
        )
    write_file(
        f"{stage}/{file_name}",
        schema,
        (_cast_blocks(blocks, schema) for blocks in chain([first], others)),
    )
    return (
        first.select(_FILE_GROUP_COLUMNS)
        .take([0])
        .append_column("file", pa.array([file_name]))
    )


def _cast_blocks(blocks: pa.RecordBatch, schema: pa.Schema) -> pa.RecordBatch:
    """Cast text columns to the types that Spark inferred from all their values.

    Text that does not round-trip, such as ``00701`` or ``1.50``, is stored alongside the typed value.
    """
    columns, original_texts = [], []
    for index, dtype in enumerate(schema.types[: schema.get_field_index(UPLOAD_ID)]):
        texts = pc.list_element(blocks["texts"], index).flatten()
        is_numeric = dtype in (pa.int64(), pa.float64())
        columns.append(
            (
                pc.ascii_ltrim(pc.ascii_trim_whitespace(texts), "+")
                if is_numeric
                else texts
            ).cast(dtype)
        )
        if dtype != pa.string():
            original_texts.append(
                pc.if_else(pc.equal(columns[-1].cast(pa.string()), texts), None, texts)
            )
    columns.append(
        blocks[UPLOAD_ID].take(
            pc.list_element(blocks["texts"], 0).value_parent_indices()
        )
    )
    if original_texts:
        columns.append(
            pa.StructArray.from_arrays(
                original_texts, type=schema.field(SPELLINGS).type
            )
        )
    return pa.record_batch(columns, schema=schema)


def _copy_aligned(source: str, target: str, folder: str, columns: list[dict]) -> None:
    if storage.exists(target):
        return
    partition_values = dict(segment.split("=") for segment in folder.split("/"))
    schema = _file_schema([column["name"] for column in columns], columns)
    schema = pa.schema([*schema, *[(name, pa.int64()) for name in TIME_OF_DAY_PARTS]])

    def align(batch: pa.RecordBatch) -> pa.RecordBatch:
        arrays = [
            _convert_column(batch, column["source"], dtype)
            for column, dtype in zip(columns, schema.types)
        ]
        time_arrays = [
            pa.repeat(int(partition_values[name]), len(batch))
            for name in TIME_OF_DAY_PARTS
        ]
        return pa.record_batch([*arrays, batch[UPLOAD_ID], *time_arrays], schema=schema)

    with storage.open_file(source) as file, suppress(FileExistsError):
        write_file(
            target,
            schema,
            map(
                align,
                pq.ParquetFile(file).iter_batches(tasks.BATCH_ROWS, use_threads=False),
            ),
        )


def _convert_column(batch: pa.RecordBatch, index: int, dtype: pa.DataType) -> pa.Array:
    if index < 0:
        return pa.nulls(len(batch), dtype)
    values = batch[index].cast(dtype, safe=False)
    if (
        dtype == pa.string()
        and batch[index].type != dtype
        and SPELLINGS in batch.schema.names
    ):
        return pc.coalesce(batch[SPELLINGS].field(batch.schema.names[index]), values)
    return values


def _file_schema(names: list[str], columns: list[dict]) -> pa.Schema:
    return pa.schema(
        [
            *zip(names, [_ARROW_TYPES[column["type"]] for column in columns]),
            (UPLOAD_ID, pa.string()),
        ]
    )
