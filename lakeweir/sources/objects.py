"""List and read object store files as DataFrames.

Each row has ``object_key``, ``last_modified`` and ``size_bytes``, plus either the file's ``location`` or its
``content``. Readers accept both forms and fetch content only for the rows they need.
"""

import io
from collections import deque
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress
from functools import partial
from typing import BinaryIO

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from lakeweir import paths, storage, tasks
from lakeweir.schemas import (
    ARRIVAL_ORDER,
    LOCATED_OBJECT_SCHEMA,
    concat_schemas,
    build_schema,
)
from lakeweir.scratch import materialize_and_measure
from lakeweir.session import (
    create_empty_df,
    create_single_row_df,
    qualify_path,
    get_parallelism,
)

# After listing this many files and folders, a task defers its unvisited folders to the next pass.
ENTRIES_PER_TASK = 5000

_READ_AHEAD_BYTES = 8 * 1024 * 1024


class ChangedObjectError(RuntimeError):
    """A file was overwritten or deleted after it was listed."""


def list_folder(
    spark: SparkSession,
    root: str,
    prefix: str = "",
    entries_per_task: int = ENTRIES_PER_TASK,
) -> DataFrame:
    """Return a materialized listing of the folder or single file at ``root/prefix``, without reading file contents.

    Keys are relative to the root. Unlike Spark's file sources, the listing includes empty files and names that
    start with a dot or an underscore.
    """
    root = qualify_path(spark, root)
    if not storage.exists(f"{root}/{prefix}"):
        return create_empty_df(spark, LOCATED_OBJECT_SCHEMA)
    return _list_recursive(
        root,
        create_single_row_df(spark).select(F.lit(prefix).alias("object_key")),
        entries_per_task,
        stop_at_fork=True,
    )


def list_folders(
    root: str, folders_df: DataFrame, entries_per_task: int = ENTRIES_PER_TASK
) -> DataFrame:
    """Like ``list_folder``, for each distinct folder in a single-column DataFrame. No other folders are scanned."""
    start_folders_df = tasks.repartition_evenly(
        folders_df.toDF("object_key").distinct()
    )
    return _list_recursive(
        qualify_path(folders_df.sparkSession, root),
        start_folders_df,
        entries_per_task,
        stop_at_fork=False,
    )


def deduplicate_and_repartition(
    objects_df: DataFrame, key_columns: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Deduplicate objects on ``key_columns`` and distribute them across the tasks that will read the files.

    Rows with content are balanced by size and are also deduplicated before the shuffle. Rows with a location
    are tiny regardless of file size, so they are repartitioned into a fixed number of partitions.
    """
    if "location" in objects_df.columns:
        objects_df = objects_df.repartition(
            get_parallelism(objects_df.sparkSession), *key_columns
        )
    return objects_df.dropDuplicates(list(key_columns))


def with_content(objects_df: DataFrame) -> DataFrame:
    """Add ``content`` if it is missing. Files modified or deleted since listing are skipped until the next poll."""
    if "content" in objects_df.columns:
        return objects_df
    schema = concat_schemas(objects_df.schema, build_schema(content=BinaryType()))
    return tasks.flat_map(
        tasks.repartition_evenly(objects_df),
        _fetch_content,
        schema,
        weigh=lambda row: len(row["content"]),
    )


@contextmanager
def open_version(row: dict) -> Iterator[BinaryIO]:
    """Open an object version as a binary stream.

    Raises ``ChangedObjectError`` if the file is missing on entry or no longer matches the listed version on exit.
    """
    if row.get("content") is not None:
        yield io.BytesIO(row["content"])
        return
    try:
        file = storage.open_file(row["location"])
    except FileNotFoundError as error:
        raise ChangedObjectError(row["location"]) from error
    with io.BufferedReader(file, min(file.size() + 1, _READ_AHEAD_BYTES)) as stream:
        yield stream
    if "last_modified" in row and row["last_modified"] != storage.modified_at(
        storage.info(row["location"])
    ):
        raise ChangedObjectError(row["location"])


def _list_recursive(
    root: str, folders_df: DataFrame, budget: int, stop_at_fork: bool
) -> DataFrame:
    """List folders recursively in passes, repartitioning the unvisited folders after each pass.

    While there are fewer folders than tasks, each traversal stops at its first branch to ramp up parallelism quickly.
    """
    spark = folders_df.sparkSession
    is_unvisited = F.col("location").isNull()
    listing_df = create_empty_df(spark, LOCATED_OBJECT_SCHEMA)
    remaining = True
    while remaining:
        entries_df = tasks.flat_map(
            folders_df,
            partial(_walk, root, budget, stop_at_fork),
            LOCATED_OBJECT_SCHEMA,
        )
        materialized_df, remaining = materialize_and_measure(
            entries_df, F.count_if(is_unvisited)
        )
        listing_df = listing_df.union(materialized_df.filter(~is_unvisited))
        folders_df = tasks.repartition_evenly(
            materialized_df.filter(is_unvisited).select("object_key")
        )
        stop_at_fork &= remaining < get_parallelism(spark)
    return listing_df


def _walk(root: str, budget: int, stop_at_fork: bool, row: dict) -> Iterator[dict]:
    """Yield the files under a start path breadth-first, plus a row with no location for each deferred folder."""
    start_path = row["object_key"]
    if (entry := storage.info(f"{root}/{start_path}")).is_file:
        yield _build_listing_row(root, start_path, entry)
        return
    folders = deque([start_path.removesuffix("/")])
    while folders and budget > 0 and not (stop_at_fork and len(folders) > 1):
        folder = folders.popleft()
        for entry in storage.iter_entries(f"{root}/{folder}"):
            path = f"{folder}/{entry.base_name}" if folder else entry.base_name
            budget = budget - 1
            if entry.is_file:
                yield _build_listing_row(root, path, entry)
            elif entry.type == fs.FileType.Directory and budget > 0:
                folders.append(path)
            elif entry.type == fs.FileType.Directory:
                yield {"object_key": path}
    yield from ({"object_key": folder} for folder in folders)


def _build_listing_row(root: str, path: str, entry: fs.FileInfo) -> dict:
    key = paths.path_to_key(path)
    modified = storage.modified_at(entry)
    return {
        "object_key": key,
        "last_modified": modified,
        "size_bytes": entry.size,
        "location": f"{root}/{path}",
    }


def _fetch_content(row: dict) -> Iterator[dict]:
    with suppress(ChangedObjectError):
        with open_version(row) as stream:
            content = stream.read()
        yield {**row, "content": content}
