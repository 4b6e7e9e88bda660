"""Normalize file headers into table column names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeweir.functions.times import MINUTE_PARTS

# Metadata column in silver and table files that holds the ``version_id`` of each row's source upload.
UPLOAD_ID = "_lakeweir_upload"

# Metadata column in silver files that preserves a cell's original text when its typed value does not round-trip.
SPELLINGS = "_lakeweir_spellings"

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace, including non-breaking spaces."""
    return F.regexp_replace(
        text,
        rf"\A{_WHITESPACE_PATTERN}++|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z",
        "",
    )


def column_names(header: Column) -> Column:
    """Convert an array of header fields to trimmed, non-empty, case-insensitively unique column names.

    An empty name at index ``i`` becomes ``_c<i>``. A duplicate name is suffixed with ``_<i>`` until it is unique.
    """

    def normalize_name(field: Column, index: Column) -> Column:
        return F.coalesce(
            F.nullif(strip(field), F.lit("")),
            F.concat(F.lit("_c"), index.cast("string")),
        )

    def append_unique(seen: Column, name: Column) -> Column:
        def is_duplicate(candidate: Column) -> Column:
            return F.array_contains(seen["lowered"], F.lower(candidate))

        def suffix_if_duplicate(candidate: Column, _: Column) -> Column:
            suffixed = F.concat(candidate, F.lit("_"), F.size(seen).cast("string"))
            return F.when(is_duplicate(candidate), suffixed).otherwise(candidate)

        unique_name = F.when(
            is_duplicate(name), F.aggregate(seen, name, suffix_if_duplicate)
        ).otherwise(name)
        return F.array_append(
            seen,
            F.struct(unique_name.alias("name"), F.lower(unique_name).alias("lowered")),
        )

    empty_array = F.array().cast("array<struct<name: string, lowered: string>>")
    names = F.transform(header, normalize_name)
    unique_names = F.aggregate(
        names, empty_array, append_unique, lambda acc: acc["name"]
    )
    return F.when(
        F.size(F.array_distinct(lowercase_names(names))) == F.size(header), names
    ).otherwise(unique_names)


def lowercase_names(names: Column) -> Column:
    """Lowercase an array of names for case-insensitive comparison."""
    return F.transform(names, lambda name: F.lower(name))


def is_reserved_column(name: Column) -> Column:
    """Check whether the name is reserved for a column added during ingestion."""
    return F.lower(name).isin(*MINUTE_PARTS, UPLOAD_ID, SPELLINGS)


def stored_name(name: Column) -> Column:
    """Escape a name to avoid reserved columns: ``year`` becomes ``year_``, and ``year_`` becomes ``year__``."""
    return F.when(
        is_reserved_column(F.rtrim(name, F.lit("_"))), F.concat(name, F.lit("_"))
    ).otherwise(name)


def columns_ddl(columns: Column) -> Column:
    """Build a DDL schema string from an array of structs with ``name`` and ``type`` fields."""

    def to_ddl(column: Column) -> Column:
        return F.concat(
            F.lit("`"),
            F.replace(column["name"], F.lit("`"), F.lit("``")),
            F.lit("` "),
            column["type"],
        )

    return F.array_join(F.transform(columns, to_ddl), ", ")
