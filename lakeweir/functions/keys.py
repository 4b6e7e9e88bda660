"""Column expressions that derive the folder, file name, format and table name from an object key."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DROP_PREFIX = "ingest/"
LANDING_PREFIX = "landing/parquet/"
SILVER_PREFIX = "silver/"
HOURLY_PREFIX = "silver/parquet_by_hour/"
WAREHOUSE_PREFIX = "warehouse/"

# Suffix of the staging folders that external tools use when rewriting a partition.
STAGING_SUFFIX = "_tmp"

UPLOAD_FORMATS = ("xlsx", "xls", "csv")


def is_folder_marker(key: Column) -> Column:
    return key.endswith("/")


def is_object_under(key: Column, prefix: str) -> Column:
    """Check whether the key is under the prefix, at any depth, and is not a folder marker."""
    return key.startswith(prefix) & ~is_folder_marker(key)


def has_extension(key: Column, extension: str) -> Column:
    """Check the key's extension, ignoring ASCII case. ``extension`` must be lowercase, without the leading dot."""
    suffix = F.right(key, F.lit(len(extension) + 1))
    return F.translate(suffix, extension.upper(), extension) == f".{extension}"


def upload_format(key: Column) -> Column:
    """Return the upload format for the key's extension, or null if it is unsupported."""
    return F.coalesce(
        *[F.when(has_extension(key, name), name) for name in UPLOAD_FORMATS]
    )


def file_name(key: Column) -> Column:
    return F.substring_index(key, "/", -1)


def parent_folder(key: Column) -> Column:
    """Return the key up to and including its last slash."""
    return F.left(key, F.length(key) - F.length(file_name(key)))


def stem(key: Column) -> Column:
    """Return the file name without its last extension. Leading dots are not treated as extension separators."""
    return F.regexp_replace(file_name(key), r"(?s)\A(\.*+[^.].*)\.[^.]*+\z", "$1")


def table_name(key: Column) -> Column:
    """Return the target table name: the lowercased file stem, with non-alphanumeric characters replaced by ``_``."""
    return F.lower(F.regexp_replace(stem(key), r"[^\p{L}\p{N}]", "_"))


def table_alias(name: Column) -> Column:
    """Return a table name that is valid in any catalog.

    Short ASCII names are unchanged. Others are sanitized, truncated and suffixed with a hash of the full name.
    """
    sanitized = F.substring(F.regexp_replace(name, "[^a-z0-9_]", "_"), 1, 64)
    hashed_alias = F.concat(
        F.lit("t_"), sanitized, F.lit("_"), F.substring(F.sha2(name, 256), 1, 16)
    )
    return F.when(name.rlike(r"\A[a-z0-9][a-z0-9_]{0,99}\z"), name).otherwise(
        hashed_alias
    )


def join_path(root: str, *segments: Column | str) -> Column:
    """Join a literal root and the given path segment columns with slashes."""
    return F.concat_ws("/", F.lit(root), *segments)


def version_id(key: Column, last_modified: Column) -> Column:
    """Return a path-safe, 128-bit identifier for an object version."""
    return F.substring(
        F.sha2(F.concat(last_modified.cast("string"), F.lit("|"), key), 256), 1, 32
    )
