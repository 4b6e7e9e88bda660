"""Read Parquet files from third-party writers as a single table.

Spark's built-in source skips names that start with an underscore, fails on nanosecond timestamps and on columns
whose width differs between files, and cannot report which files are corrupt, so tasks read these files with Arrow.
As in Spark's source, the row groups of a large file are split across several tasks.

Each column has a single type, and lossy casts are not allowed: a file with incompatible values is rejected.
"""

import io
import json
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.errors import PySparkTypeError
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema, to_arrow_type
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from lakeweir import storage, tasks
from lakeweir.functions.keys import has_extension
from lakeweir.schemas import OBJECT_VERSION_COLUMNS, concat_schemas, build_schema
from lakeweir.sources.objects import deduplicate_and_repartition

# File rejection reasons.
EMPTY_FILE = "empty_file"
NOT_PARQUET = "not_parquet"
DAMAGED_PARQUET = "damaged_parquet"
TYPE_CONFLICT = "type_conflict"

SPLIT_BYTES = 128 * 1024 * 1024

# Type compatibility levels (the ``latitude`` field): which types can hold all of a column's values losslessly.
_NO_TYPE, _OWN_TYPE, _EITHER_NUMBER, _ANY_TYPE = range(4)
_NUMERIC_TYPES = ["bigint", "double"]

_CORRUPT_FILE_ERRORS = (pa.ArrowException, OSError, ValueError)
_MAGIC = b"PAR1"

_STORED_TYPES = {
    "int32": "int",
    "int64": "bigint",
    "double": "double",
    "string": "string",
    "large_string": "string",
    "string_view": "string",
    "bool": "boolean",
}
_COLUMN_SCHEMA = build_schema(
    name=StringType(),
    stored_type=StringType(),
    read_as=StringType(),
    latitude=IntegerType(),
)
_INSPECTION_SCHEMA = build_schema(
    reason=StringType(), row_count=LongType(), columns=ArrayType(_COLUMN_SCHEMA)
)
_VALUE_COUNTS_SCHEMA = build_schema(
    object_key=StringType(),
    index=IntegerType(),
    row_count=LongType(),
    non_null=LongType(),
)


def filter_parquet_objects(objects_df: DataFrame) -> DataFrame:
    return objects_df.where(has_extension(F.col("object_key"), "parquet"))


def inspect_files(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Decode each file and add its ``row_count`` and ``columns``, or a rejection ``reason`` if it is unreadable.

    Only the footer is read for files flagged by the optional ``is_trusted`` column. The result has one row per
    version and no ``content``. Files deleted since listing are omitted. Storage errors fail the task.
    """
    metadata_df = files.drop("content")
    inspected_df = tasks.flat_map(
        _distribute_splits(files, split_bytes),
        _inspect_split,
        concat_schemas(metadata_df.schema, _INSPECTION_SCHEMA),
    )
    if "location" not in files.columns:
        return inspected_df
    split_columns = F.collect_list("columns")
    strictest_columns = F.aggregate(
        split_columns,
        F.get(split_columns, 0),
        lambda a, b: F.zip_with(a, b, lambda x, y: F.least(x, y)),
    )
    is_readable = F.max("reason").isNull()
    return inspected_df.groupBy(metadata_df.columns).agg(
        F.max("reason").alias("reason"),
        F.when(is_readable, F.max("row_count")).alias("row_count"),
        F.when(is_readable, strictest_columns).alias("columns"),
    )


def infer_column_types(inspected_df: DataFrame) -> dict[str, str]:
    """Map each column name to the type compatible with the most files, listing the most frequent columns first.

    Ties between types are broken by the number of files that store the type, then by type name.
    """
    compatibility = F.col("latitude")
    source_type = F.col("read_as")
    candidate_types = F.when(
        compatibility == _EITHER_NUMBER, F.lit(_NUMERIC_TYPES)
    ).otherwise(F.array(source_type))
    is_source_type = F.col("type").eqNullSafe(source_type)
    sort_key = F.struct(
        F.isnull("type"),
        -F.count_if(compatibility < _ANY_TYPE),
        -F.count_if(is_source_type),
        "type",
    )
    columns = (
        inspected_df.select(F.posexplode("columns").alias("position", "column"))
        .select("position", "column.*")
        .withColumn("type", F.explode(candidate_types))
        .groupBy("name", "type")
        .agg(
            sort_key.alias("merit"),
            F.count_if(is_source_type).alias("files"),
            F.avg("position").alias("position"),
        )
        .groupBy("name")
        .agg(-F.sum("files"), F.min("position"), F.min("merit")["type"])
        .collect()
    )
    return {
        name: best_type or "string"
        for name, *_, best_type in sorted(columns, key=lambda row: (*row[1:3], row[0]))
    }


def build_merged_schema(
    column_types: Mapping[str, str],
    declared: Iterable[StructField] = (),
    reserved: Sequence[str] = (),
) -> StructType:
    """Build a schema from the declared fields, followed by the remaining columns from ``infer_column_types``.

    Underscores are appended to any name that collides, ignoring case, with an earlier or ``reserved`` name.
    """
    schema = StructType(list(declared))
    declared_fields = fields_by_stored_name(schema)
    used_names = {name.lower() for name in (*reserved, *schema.names)}
    source_names = set(map(str.lower, column_types))
    for stored_name in [name for name in column_types if name not in declared_fields]:
        name = stored_name
        while name.lower() in used_names or (
            name != stored_name and name.lower() in source_names
        ):
            name += "_"
        used_names.add(name.lower())
        metadata = {} if name == stored_name else {"stored_as": stored_name}
        schema.add(name, DataType.fromDDL(column_types[stored_name]), metadata=metadata)
    return schema


def fields_by_stored_name(schema: StructType) -> dict[str, StructField]:
    """Map source column names to their target fields. A renamed field appears under both of its names."""
    return {
        name: field
        for field in schema
        for name in (field.name, field.metadata.get("stored_as", field.name))
    }


def flag_type_conflicts(inspected_df: DataFrame, schema: StructType) -> DataFrame:
    """Set a rejection ``reason`` on files that cannot be read with the schema without changing or losing values."""
    fields = fields_by_stored_name(schema)
    targets = {
        name: [field.name, field.dataType.simpleString()]
        for name, field in fields.items()
    }
    target_map = F.from_json(F.lit(json.dumps(targets)), "map<string, array<string>>")

    def is_incompatible(column: Column) -> Column:
        target_type = target_map[column["name"]][1]
        compatibility = column["latitude"]
        required_level = F.when(target_type == column["read_as"], _OWN_TYPE).when(
            target_type.isin(_NUMERIC_TYPES), _EITHER_NUMBER
        )
        return target_type.isNotNull() & (
            compatibility < required_level.otherwise(_ANY_TYPE)
        )

    target_names = F.array_compact(
        F.transform("columns", lambda column: target_map[column["name"]][0])
    )
    has_conflict = F.exists("columns", is_incompatible) | (
        F.size(F.array_distinct(target_names)) < F.size(target_names)
    )
    return inspected_df.withColumn(
        "reason", F.coalesce("reason", F.when(has_conflict, TYPE_CONFLICT))
    )


def read_files(
    files: DataFrame,
    schema: StructType,
    metadata_columns: Sequence[str] = ("object_key",),
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read validated files into rows containing the file's ``metadata_columns``, ``row_no`` and ``data``.

    The schema's columns are matched by name and nested in the ``data`` struct to avoid name collisions.
    Columns outside the schema are not decoded.
    """
    output_schema = concat_schemas(
        files.select(*metadata_columns).schema,
        build_schema(row_no=LongType(), data=schema),
    )
    arrow_schema = to_arrow_schema(output_schema)
    reader = SplitReader(schema)

    def read_split(split: dict) -> Iterator[pa.RecordBatch]:
        metadata = [
            pa.scalar(split[name], arrow_schema.field(name).type)
            for name in metadata_columns
        ]
        for first_row, batch in reader.read(split):
            values = [
                pa.array(np.arange(first_row, first_row + len(batch))),
                batch.to_struct_array(),
            ]
            yield pa.record_batch(
                [*[pa.repeat(value, len(batch)) for value in metadata], *values],
                arrow_schema,
            )

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return tasks.coalesce_batches(
            batch for split in tasks.iter_rows(batches) for batch in read_split(split)
        )

    unused_columns = set(files.columns) - {
        *OBJECT_VERSION_COLUMNS,
        *metadata_columns,
        "size_bytes",
        "location",
        "content",
    }
    return _distribute_splits(files.drop(*unused_columns), split_bytes).mapInArrow(
        read_partition, output_schema
    )


class SplitReader:
    """Reads a split inside a task, projecting and casting its columns to the target schema."""

    def __init__(self, schema: StructType):
        self.schema = pa.schema(
            [(field.name, to_arrow_type(field.dataType)) for field in schema]
        )
        self._targets = {
            name: field.name for name, field in fields_by_stored_name(schema).items()
        }

    def read(self, split: dict) -> Iterator[tuple[int, pa.RecordBatch]]:
        """Yield ``(first_row, batch)`` pairs, where ``first_row`` is a 1-based row number within the file."""
        parquet = pq.ParquetFile(_open_split(split))
        row_groups = _select_row_groups(parquet, split)
        first_row = 1 + sum(
            parquet.metadata.row_group(index).num_rows
            for index in range(row_groups.start)
        )
        for batch in _iter_batches(parquet, row_groups, list(self._targets)):
            arrays_by_name = {
                self._targets.get(name): values
                for name, values in zip(batch.schema.names, batch.columns)
            }
            columns = [
                _cast_array(
                    arrays_by_name.get(field.name, pa.nulls(len(batch))), field.type
                )
                for field in self.schema
            ]
            yield first_row, pa.record_batch(columns, self.schema)
            first_row += len(batch)


def read_value_counts(files: DataFrame) -> DataFrame:
    """Read row and non-null counts per column ``index`` from footers only. Files must be flat and have statistics."""
    return tasks.flat_map(
        tasks.repartition_evenly(files.select("object_key", "location")),
        _count_values,
        _VALUE_COUNTS_SCHEMA,
    )


def splits(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Return one row per file and ``split_no``. A file with inline content is a single split."""
    count = F.lit(1)
    if "location" in files.columns:
        count = F.greatest(
            count,
            F.when(
                F.col("location").isNotNull(), F.ceil(F.col("size_bytes") / split_bytes)
            ),
        )
    return files.select(
        "*",
        count.alias("split_count"),
        F.explode(F.sequence(F.lit(0), count - 1)).alias("split_no"),
    )


def _distribute_splits(files: DataFrame, split_bytes: int) -> DataFrame:
    return deduplicate_and_repartition(
        splits(files, split_bytes), [*OBJECT_VERSION_COLUMNS, "split_no"]
    )


def _open_split(split: dict) -> pa.NativeFile:
    """Open a split's file, fetching it in a single request if this task will read all of it."""
    if split.get("content") is not None:
        return pa.BufferReader(split["content"])
    source = storage.open_file(split["location"])
    is_full_read = split["split_count"] == 1 and not split.get("is_trusted")
    return pa.BufferReader(source.read_buffer()) if is_full_read else source


class _ErrorTrackingFile(io.IOBase):
    """Records storage errors, which Arrow's decoder would report the same way as file corruption."""

    def __init__(self, source: pa.NativeFile):
        self.source, self.failure = source, None

    def readable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self.source.seek(offset, whence)

    def read(self, size: int | None = None) -> bytes:
        try:
            return self.source.read(size)
        except Exception as error:
            self.failure = error
            raise


def _select_row_groups(parquet: pq.ParquetFile, split: dict) -> range:
    start, stop = (
        parquet.num_row_groups * (split["split_no"] + offset) // split["split_count"]
        for offset in (0, 1)
    )
    return range(start, stop)


def _iter_batches(
    parquet: pq.ParquetFile, row_groups: range, columns: list[str] | None = None
) -> Iterable[pa.RecordBatch]:
    return (
        parquet.iter_batches(tasks.BATCH_ROWS, row_groups, columns, use_threads=False)
        if row_groups
        else ()
    )


def _inspect_split(split: dict) -> Iterator[dict]:
    try:
        source = _open_split(split)
    except FileNotFoundError:
        return
    split = {**split, "content": None, "size_bytes": source.size()}
    tracked_file = _ErrorTrackingFile(source)
    try:
        parquet = pq.ParquetFile(tracked_file)
        spark_types = [_to_spark_type(field.type) for field in parquet.schema_arrow]
        compatibility_levels = [
            _OWN_TYPE if split.get("is_trusted") else _ANY_TYPE
        ] * len(spark_types)
        for batch in (
            ()
            if split.get("is_trusted")
            else _iter_batches(parquet, _select_row_groups(parquet, split))
        ):
            batch.validate()
            compatibility_levels = list(
                map(
                    min,
                    compatibility_levels,
                    map(_get_type_compatibility, batch.columns, spark_types),
                )
            )
    except MemoryError:
        raise
    except _CORRUPT_FILE_ERRORS:
        if tracked_file.failure:
            raise tracked_file.failure from None
        is_parquet = source.read_at(len(_MAGIC), 0) == _MAGIC
        yield {
            **split,
            "reason": (
                DAMAGED_PARQUET
                if is_parquet
                else NOT_PARQUET if source.size() else EMPTY_FILE
            ),
        }
    else:
        columns = [
            (
                field.name,
                _stored_type_name(field.type),
                spark_type and spark_type.simpleString(),
                compatibility,
            )
            for field, spark_type, compatibility in zip(
                parquet.schema_arrow, spark_types, compatibility_levels
            )
        ]
        yield {**split, "row_count": parquet.metadata.num_rows, "columns": columns}


def _count_values(file: dict) -> Iterator[dict]:
    with storage.open_file(file["location"]) as source:
        footer = pq.read_metadata(source)
    row_groups = [
        group
        for group in map(footer.row_group, range(footer.num_row_groups))
        if group.num_rows
    ]
    for index in range(footer.num_columns):
        null_count = sum(
            group.column(index).statistics.null_count for group in row_groups
        )
        yield {
            **file,
            "index": index,
            "row_count": footer.num_rows,
            "non_null": footer.num_rows - null_count,
        }


def _get_type_compatibility(values: pa.Array, own: DataType | None) -> int:
    def can_cast(target_type: pa.DataType) -> bool:
        try:
            _cast_array(values, target_type)
        except (pa.ArrowNotImplementedError, pa.ArrowInvalid):
            return False
        return True

    if values.null_count == len(values):
        return _ANY_TYPE
    if own in (LongType(), DoubleType()):
        return (
            _EITHER_NUMBER
            if can_cast(pa.int64()) and can_cast(pa.float64())
            else _OWN_TYPE
        )
    return _OWN_TYPE if can_cast(to_arrow_type(own)) else _NO_TYPE


def _cast_array(values: pa.Array, target_type: pa.DataType) -> pa.Array:
    """Cast an array, truncating nanosecond timestamps to microseconds. Any other lossy cast raises an error."""
    if values.type == target_type:
        return values
    if values.null_count == len(values):
        return pa.nulls(len(values), target_type)
    if pa.types.is_timestamp(values.type) and values.type.unit == "ns":
        values = pc.floor_temporal(values.cast(pa.timestamp("ns")), unit="microsecond")
    return values.cast(target_type)


def _stored_type_name(arrow_type: pa.DataType) -> str:
    if pa.types.is_dictionary(arrow_type):
        return _stored_type_name(arrow_type.value_type)
    return (
        f"timestamp_{arrow_type.unit}"
        if pa.types.is_timestamp(arrow_type)
        else _STORED_TYPES.get(str(arrow_type), "other")
    )


def _to_spark_type(arrow_type: pa.DataType) -> DataType | None:
    if pa.types.is_dictionary(arrow_type):
        return _to_spark_type(arrow_type.value_type)
    if pa.types.is_null(arrow_type):
        return None
    if pa.types.is_timestamp(arrow_type):
        return TimestampNTZType()
    if pa.types.is_integer(arrow_type):
        return DecimalType(20, 0) if pa.types.is_uint64(arrow_type) else LongType()
    if pa.types.is_floating(arrow_type):
        return DoubleType()
    try:
        return from_arrow_type(arrow_type, prefer_timestamp_ntz=True)
    except PySparkTypeError:
        return StringType()
