"""Export objects with inline content as files in a directory tree."""

import posixpath
from collections.abc import Iterator

from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeweir import paths, storage, tasks
from lakeweir.functions.keys import is_folder_marker
from lakeweir.schemas import LOCATED_OBJECT_SCHEMA, OBJECT_VERSION_COLUMNS
from lakeweir.scratch import materialize
from lakeweir.session import force_parallelism, qualify_path
from lakeweir.sources.objects import deduplicate_and_repartition


def export_objects(
    objects: DataFrame, root: str, path: Column | None = None
) -> DataFrame:
    """Write objects as files under ``root``, by key or at the given relative path, and return their listing.

    Each key maps to its own file, which ``list_folder`` lists under the same key. An existing file is kept if its
    content matches; otherwise an error is raised. Modification times are preserved where the store supports it.
    """
    spark = objects.sparkSession
    key = F.col("object_key")
    files = deduplicate_and_repartition(
        objects.filter(~is_folder_marker(key)).select(
            *OBJECT_VERSION_COLUMNS, "content"
        )
    )
    files_with_path, root = files.withColumn(
        "path", key if path is None else path
    ), qualify_path(spark, root)
    with force_parallelism(spark):
        return materialize(
            tasks.flat_map(
                files_with_path,
                lambda row: _write_object(root, row),
                LOCATED_OBJECT_SCHEMA,
            )
        )


def _write_object(root: str, row: dict) -> Iterator[dict]:
    content = row.pop("content")
    segments = paths.key_to_path_segments(row["path"])
    location = posixpath.join(root, *segments)
    while True:
        try:
            storage.write_bytes(location, content, row["last_modified"])
            break
        except OSError:
            if (
                storage.info(location).is_file
                and storage.read_bytes(location) == content
            ):
                break
            failed_location, location = location, _resolve_path_collisions(
                root, segments
            )
            if location == failed_location:
                raise
    yield {**row, "location": location, "size_bytes": len(content)}


def _resolve_path_collisions(root: str, segments: list[str]) -> str:
    """Build a path, inserting a collision marker wherever a file and a directory would share a name."""
    location = root
    for depth, segment in enumerate(segments, 1):
        conflicting_type = (
            fs.FileType.Directory if depth == len(segments) else fs.FileType.File
        )
        while storage.info(f"{location}/{segment}").type == conflicting_type:
            location += f"/{paths.COLLISION_MARKER}"
        location += f"/{segment}"
    return location
