"""Decode uploads of any format into blocks, and extract rows and cells from those blocks.

Spark has no source for workbooks or for CSV files of unknown dialect, so a task parses each file into cell
strings. Column naming, type inference and casting are Spark expressions shared by all formats.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import suppress
from typing import BinaryIO

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeweir import storage, tasks
from lakeweir.functions import cells, keys
from lakeweir.functions.cells import Cell
from lakeweir.functions.headers import column_names, lowercase_names
from lakeweir.operators.keyed import anti_join_keys
from lakeweir.schemas import OBJECT_VERSION_COLUMNS
from lakeweir.scratch import materialize_and_measure
from lakeweir.session import force_parallelism, prefer_small_batches
from lakeweir.sources.blocks import (
    BLOCK_SCHEMA,
    BLOCK_BYTES,
    LEGACY_XLS,
    UNSUPPORTED_FORMAT,
    WITHDRAWN,
    Row,
    UnreadableUploadError,
    cut_into_blocks,
    weigh,
)
from lakeweir.sources.csv import read_csv
from lakeweir.sources.objects import (
    ChangedObjectError,
    open_version,
    deduplicate_and_repartition,
)
from lakeweir.sources.xlsx import read_xlsx

Readers = Mapping[str, Callable[[BinaryIO], Iterator[Row]]]

# Readers by file format. Uploads in any other format are rejected.
READERS: Readers = {"csv": read_csv, "xlsx": read_xlsx}

_EMPTY_BLOCK = {"first_row": 1, "row_count": 0}


def filter_by_extension(objects_df: DataFrame, extension: str) -> DataFrame:
    return objects_df.filter(keys.has_extension(F.col("object_key"), extension))


def decode_uploads(
    objects_df: DataFrame,
    readers: Readers = READERS,
    block_bytes: int = BLOCK_BYTES,
    quarantine: str | None = None,
    required: str | None = None,
) -> DataFrame:
    """Decode each distinct object version into blocks, skipping folder markers.

    An unreadable file gets a rejection reason instead of failing the job. Regardless of size, it is streamed to
    the ``quarantine`` folder immediately, before its key can be overwritten. If no header field contains the
    ``required`` column name, the file is still validated but its cells are not emitted.
    Each row holds a whole file or block, so ``prefer_small_batches`` is applied to the session and stays in effect.
    """
    prefer_small_batches(objects_df.sparkSession)

    def decode(upload: dict) -> Iterator[dict]:
        for block in _decode_upload(upload, readers, block_bytes):
            include_cells = not required or any(
                required.lower() in field.lower() for field in block.get("header", ())
            )
            yield block if include_cells else {**block, "columns": None, "size": 0}

    key = F.col("object_key")
    quarantine_path = keys.join_path(
        f"{quarantine}/files", keys.version_id(key, F.col("last_modified"))
    )
    extra_columns = {
        "format": keys.upload_format(key),
        **({"kept_at": quarantine_path} if quarantine else {}),
    }
    uploads_df = deduplicate_and_repartition(
        objects_df.filter(~keys.is_folder_marker(key))
    ).withColumns(extra_columns)
    return tasks.flat_map(uploads_df, decode, BLOCK_SCHEMA, weigh)


def materialize_decoded(
    decoded_df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, Sequence]:
    """Materialize decoded blocks or rows and compute the given aggregates.

    Withdrawn versions (files that changed while being read) are dropped and deferred to the next poll.
    """
    is_withdrawn = F.col("reason") == WITHDRAWN
    with force_parallelism(decoded_df.sparkSession):
        materialized_df, (withdrawn_count, *metrics) = materialize_and_measure(
            decoded_df, F.struct(F.count_if(is_withdrawn), *aggregates)
        )
    if not withdrawn_count:
        return materialized_df, metrics
    return materialize_and_measure(
        anti_join_keys(
            materialized_df,
            materialized_df.filter(is_withdrawn),
            OBJECT_VERSION_COLUMNS,
        ),
        F.struct(*aggregates),
    )


def get_rejected_versions(decoded_df: DataFrame) -> DataFrame:
    """Return the unreadable versions with their rejection reason and quarantine path."""
    return decoded_df.filter(F.col("reason").isNotNull()).select(
        *OBJECT_VERSION_COLUMNS, "byte_count", "reason", "kept_at"
    )


def extract_headers(blocks_df: DataFrame) -> DataFrame:
    """Return one row per column of each readable version, with its raw header and derived column name."""
    names = F.arrays_zip(
        F.col("header").alias("raw_name"),
        column_names(F.col("header")).alias("column_name"),
    )
    return (
        blocks_df.filter(F.col("first_row") == 1)
        .select(*OBJECT_VERSION_COLUMNS, F.posexplode(names).alias("index", "names"))
        .select(*OBJECT_VERSION_COLUMNS, _col_no(), "names.*")
    )


def extract_fields(blocks_df: DataFrame) -> DataFrame:
    """Explode blocks into one row per data cell, with its string ``value`` (null if missing) and ``stored_kind``."""
    cell = Cell(F.col("cell.texts"), F.col("cell.kinds"))
    return (
        blocks_df.select(
            *OBJECT_VERSION_COLUMNS,
            "first_row",
            F.posexplode("columns").alias("index", "column"),
        )
        .select(*OBJECT_VERSION_COLUMNS, "first_row", "index", "column.*")
        .select(
            "*", F.posexplode(F.arrays_zip("texts", "kinds")).alias("offset", "cell")
        )
        .select(
            *OBJECT_VERSION_COLUMNS,
            _row_no(),
            _col_no(),
            cell.text.alias("value"),
            cell.stored_kind.alias("stored_kind"),
        )
    )


def extract_typed_cells(blocks_df: DataFrame) -> DataFrame:
    """Return one row per non-null cell, with its value cast into the ``<kind>_value`` column for its stored kind."""
    stored_kind = F.col("stored_kind")
    kind = (
        F.when(stored_kind == cells.TEXT, "text")
        .when(stored_kind == cells.BOOLEAN, "boolean")
        .when(stored_kind == cells.DATE, "date")
        .otherwise("number")
    )
    types = {
        "text": "string",
        "number": "double",
        "boolean": "boolean",
        "date": "timestamp_ntz",
    }
    value_columns = [
        F.when(kind == name, F.col("value").cast(types[name])).alias(f"{name}_value")
        for name in types
    ]
    return (
        extract_fields(blocks_df)
        .filter(F.col("value").isNotNull())
        .select(
            *OBJECT_VERSION_COLUMNS,
            "row_no",
            "col_no",
            kind.alias("kind"),
            *value_columns,
        )
    )


def read_with_schema(
    blocks_df: DataFrame, schema: StructType, required: str | None = None
) -> DataFrame:
    """Read data rows with a declared schema, matching column names case-insensitively.

    Values are nested in the ``data`` struct. Missing columns and values of the wrong type become null, and extra
    columns are dropped. A version that is unreadable, empty or missing the ``required`` column produces a row
    with a null ``row_no``, so the same pass also reports the outcome of every version.
    """
    arrays = [F.array_repeat(F.lit(True), F.col("row_count").cast("int"))]
    value_columns = []
    for index, field in enumerate(schema):
        column = F.get(
            "columns", F.array_position("names", field.name.lower()).cast("int") - 1
        )
        arrays += [
            F.coalesce(column[part], F.array()).alias(f"{part}_{index}")
            for part in ("texts", "kinds")
        ]
        cell = Cell(F.col(f"row.texts_{index}"), F.col(f"row.kinds_{index}"))
        value_columns.append(cell.to(field.dataType).alias(field.name))
    has_required_column = (
        F.lit(True) if required is None else F.array_contains("names", required.lower())
    )
    return (
        blocks_df.withColumn("names", lowercase_names(column_names(F.col("header"))))
        .select(
            "*",
            F.posexplode_outer(
                F.when(has_required_column, F.arrays_zip(*arrays))
            ).alias("offset", "row"),
        )
        .select(
            *OBJECT_VERSION_COLUMNS,
            "byte_count",
            "reason",
            "kept_at",
            _row_no(),
            F.struct(*value_columns).alias("data"),
        )
    )


def select_data_rows(declared: DataFrame, *extra_columns: Column) -> DataFrame:
    """Flatten the data rows from ``read_with_schema`` into version, row number, extra and schema columns."""
    return declared.filter(F.col("row_no").isNotNull()).select(
        *OBJECT_VERSION_COLUMNS, "row_no", *extra_columns, "data.*"
    )


def _decode_upload(upload: dict, readers: Readers, block_bytes: int) -> Iterator[dict]:
    """Yield the blocks of one version.

    A file that changed since listing is deferred to the next poll. If any of its blocks were already emitted,
    a final ``WITHDRAWN`` block invalidates them.
    """
    content = upload.get("content")
    byte_count = upload["size_bytes"] if content is None else len(content)

    def read_rows() -> Iterator[Row]:
        if upload["format"] not in readers:
            raise UnreadableUploadError(
                LEGACY_XLS if upload["format"] == "xls" else UNSUPPORTED_FORMAT
            )
        with open_version(upload) as stream:
            yield from readers[upload["format"]](stream)

    def iter_blocks() -> Iterator[dict]:
        try:
            yield from cut_into_blocks(read_rows, block_bytes)
        except UnreadableUploadError as error:
            _verify_and_quarantine(upload)
            yield {
                **_EMPTY_BLOCK,
                "reason": str(error),
                "kept_at": upload.get("kept_at"),
            }

    version = {
        "byte_count": byte_count,
        **{name: upload[name] for name in OBJECT_VERSION_COLUMNS},
    }
    has_emitted = False
    try:
        for block in iter_blocks():
            has_emitted = True
            yield {**version, **block}
    except ChangedObjectError:
        if has_emitted:
            yield {**version, **_EMPTY_BLOCK, "reason": WITHDRAWN}


def _verify_and_quarantine(upload: dict) -> None:
    """Verify that a rejected file still matches the listed version, and copy it to quarantine if configured."""

    def read_chunks() -> Iterator[bytes]:
        with open_version(upload) as stream:
            yield from storage.iter_chunks(stream)

    if "kept_at" not in upload:
        with open_version(upload):
            return
    with suppress(FileExistsError):
        storage.create_file(upload["kept_at"], read_chunks())


def _row_no() -> Column:
    return (F.col("first_row") + F.col("offset")).alias("row_no")


def _col_no() -> Column:
    return (F.col("index") + 1).cast("bigint").alias("col_no")
