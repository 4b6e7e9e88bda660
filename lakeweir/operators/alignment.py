"""Schema alignment for uploads: define each table's schema and map file columns to it.

Everything operates on profiles (one row per file version), so validating a file does not scan its rows.
A table definition has ``table_name``, ``defined_by`` (the table's first version), ``table_columns`` and a
``generation`` that is incremented whenever an existing column changes type.
"""

from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeweir.functions.cells import infer_column_type
from lakeweir.functions.headers import is_reserved_column, lowercase_names, stored_name
from lakeweir.operators.keyed import semi_join_keys, anti_join_keys, join_lookup
from lakeweir.operators.ordered import OrderedGroups, previous
from lakeweir.operators.profiling import explode_column_profiles
from lakeweir.schemas import ARRIVAL_ORDER, OBJECT_VERSION_COLUMNS

CREATED = "created"
APPENDED = "appended"
COLUMN_MISMATCH = "column_mismatch"
TYPE_MISMATCH = "type_mismatch"

DEFINITION_SCHEMA = (
    "table_name string, defined_by struct<last_modified: timestamp_ntz, object_key: string>, "
    "table_columns array<struct<name: string, type: string, kinds: int>>, generation int"
)


class Alignment(StrEnum):
    """Strategy for matching file columns to the columns of the target table."""

    POSITION = "position"
    NAME = "name"
    EVOLVE = "evolve"


def find_changed_definitions(
    profiles: DataFrame, existing: DataFrame, alignment: Alignment
) -> DataFrame:
    """Return the table definitions that readable versions add or, with schema evolution, update."""
    if alignment is Alignment.EVOLVE:
        return _evolve_definitions(
            profiles, semi_join_keys(existing, profiles, ["table_name"])
        )
    first_version = F.min(F.struct(_arrival_order_key().alias("arrival"), "columns"))
    return (
        anti_join_keys(
            profiles.groupBy("table_name").agg(first_version.alias("first")),
            existing,
            ["table_name"],
        )
        .withColumn(
            "table_columns",
            F.transform("first.columns", lambda column: column.dropFields("non_null")),
        )
        .select(
            "table_name",
            F.col("first.arrival").alias("defined_by"),
            "table_columns",
            F.lit(1).alias("generation"),
        )
    )


def with_verdicts(
    profiles: DataFrame, definitions: DataFrame, alignment: Alignment
) -> DataFrame:
    """Add the table definition, a ``verdict`` and column mismatch counts to each readable version."""
    names = _lowercase_column_names("columns")
    target_names = _lowercase_column_names("table_columns")
    misplaced = F.filter(
        F.zip_with(names, target_names, lambda name, target: name != target),
        lambda differs: differs,
    )
    mismatch_counts = {
        "misplaced_columns": F.when(
            F.size("columns") == F.size("table_columns"), F.array_size(misplaced)
        ),
        "missing_columns": F.array_size(F.array_except(target_names, names)),
        "extra_columns": F.array_size(F.array_except(names, target_names)),
    }
    verdict = F.coalesce(
        F.when(_arrival_order_key() == F.col("defined_by"), CREATED),
        _schema_mismatch_reason(alignment),
        F.lit(APPENDED),
    )
    return (
        join_lookup(profiles, definitions, ["table_name"], "left")
        .withColumns(
            {name: count.cast("bigint") for name, count in mismatch_counts.items()}
        )
        .withColumn("verdict", F.when(F.col("reason").isNull(), verdict))
    )


def filter_compatible_files(
    files: DataFrame, definitions: DataFrame, alignment: Alignment
) -> DataFrame:
    """Join files to their definitions on ``table_name`` and keep those whose ``columns`` are compatible."""
    return join_lookup(files, definitions, ["table_name"]).filter(
        _schema_mismatch_reason(alignment).isNull()
    )


def stored_columns(alignment: Alignment, with_sources: bool = False) -> Column:
    """Return each table column's stored ``name`` and ``type``, and optionally its ``source`` index in a file version.

    Reserved time-part columns replace file columns of the same name; only evolving tables keep the originals, renamed.
    """

    def to_stored_column(column: Column, index: Column) -> Column:
        name = (
            stored_name(column["name"])
            if alignment is Alignment.EVOLVE
            else column["name"]
        )
        source = (
            [_source_index(column, index, alignment).alias("source")]
            if with_sources
            else []
        )
        return F.struct(name.alias("name"), column["type"].alias("type"), *source)

    return F.filter(
        F.transform("table_columns", to_stored_column),
        lambda column: ~is_reserved_column(column["name"]),
    )


def detect_schema_drift(profiles: DataFrame) -> DataFrame:
    """Return the columns each readable version added, removed, retyped or moved since the table's previous version."""
    schemas = profiles.select(
        *OBJECT_VERSION_COLUMNS,
        "table_name",
        F.struct(
            _lowercase_column_names("columns").alias("names"),
            F.col("columns.type").alias("types"),
        ).alias("new"),
    )
    pairs = OrderedGroups.sized_for(schemas, ["table_name"], ARRIVAL_ORDER).scan(
        schemas, {"old": previous(F.col("new"))}
    )
    diff_columns = {}
    for side in ("old", "new"):
        position = F.nullifzero(F.array_position(f"{side}.names", F.col("column_name")))
        diff_columns |= {
            f"{side}_position": position,
            f"{side}_type": F.element_at(f"{side}.types", position.cast("int")),
        }
    change = (
        F.when(F.col("old_position").isNull(), "added")
        .when(F.col("new_position").isNull(), "removed")
        .when(F.col("old_type") != F.col("new_type"), "retyped")
        .when(F.col("old_position") != F.col("new_position"), "moved")
    )
    return (
        pairs.filter(F.col("old") != F.col("new"))
        .withColumn("column_name", F.explode(F.array_union("old.names", "new.names")))
        .withColumns(diff_columns)
        .select(
            *OBJECT_VERSION_COLUMNS,
            "column_name",
            "table_name",
            change.alias("change"),
            *diff_columns,
        )
        .filter(F.col("change").isNotNull())
    )


def _evolve_definitions(profiles: DataFrame, existing: DataFrame) -> DataFrame:
    """Merge the schemas of new versions into the existing definitions, preserving existing column positions."""
    incoming = explode_column_profiles(profiles).select(
        "table_name",
        F.lower("name").alias("name"),
        "kinds",
        _arrival_order_key().alias("arrival"),
        "col_no",
    )
    stored = existing.select(
        "table_name",
        "defined_by",
        F.posexplode("table_columns").alias("col_no", "column"),
    ).select(
        "table_name",
        "column.name",
        "column.kinds",
        F.col("defined_by").alias("arrival"),
        "col_no",
    )
    columns = (
        stored.withColumn("is_new", F.lit(False))
        .unionByName(incoming.withColumn("is_new", F.lit(True)))
        .groupBy("table_name", "name")
        .agg(
            F.bit_or("kinds").alias("kinds"),
            F.min(F.struct("is_new", "arrival", "col_no")).alias("place"),
        )
        .withColumn(
            "column",
            F.struct("name", infer_column_type(F.col("kinds")).alias("type"), "kinds"),
        )
    )
    sorted_columns = F.sort_array(F.collect_list(F.struct("place", "column")))
    evolved = columns.groupBy("table_name").agg(
        F.min("place")["arrival"].alias("defined_by"),
        sorted_columns["column"].alias("table_columns"),
    )
    old_definitions = existing.select(
        "table_name", F.col("table_columns").alias("before"), "generation"
    )
    is_retyped = F.slice("table_columns.type", 1, F.array_size("before")) != F.col(
        "before.type"
    )
    return (
        evolved.join(old_definitions, "table_name", "left")
        .filter(~F.col("table_columns").eqNullSafe(F.col("before")))
        .withColumn(
            "generation",
            F.coalesce(F.col("generation") + is_retyped.cast("int"), F.lit(1)),
        )
        .drop("before")
    )


def _schema_mismatch_reason(alignment: Alignment) -> Column:
    """Return the reason a file's schema is rejected, or null if it is compatible. Evolving tables accept any schema."""
    if alignment is Alignment.EVOLVE:
        return F.lit(None).cast("string")

    def is_type_compatible(target: Column, index: Column) -> Column:
        source = F.get("columns", index)
        widens = (source["type"] == "bigint") & (target["type"] == "double")
        return (
            (source["type"] == target["type"])
            | (source["non_null"] == 0)
            | (target["type"] == "string")
            | widens
        )

    source_indices = F.transform(
        "table_columns", lambda target, index: _source_index(target, index, alignment)
    )
    has_column_mismatch = (
        F.size("columns") != F.size("table_columns")
    ) | F.array_contains(source_indices, -1)
    has_type_mismatch = F.array_contains(
        F.zip_with("table_columns", source_indices, is_type_compatible), False
    )
    return F.when(has_column_mismatch, COLUMN_MISMATCH).when(
        has_type_mismatch, TYPE_MISMATCH
    )


def _source_index(target: Column, index: Column, alignment: Alignment) -> Column:
    """Return the index of the file column that maps to the target column, or -1 if there is none."""
    if alignment is Alignment.POSITION:
        return index
    return (
        F.array_position(
            _lowercase_column_names("columns"), F.lower(target["name"])
        ).cast("int")
        - 1
    )


def _lowercase_column_names(array_col: str) -> Column:
    return lowercase_names(F.col(array_col)["name"])


def _arrival_order_key() -> Column:
    return F.struct(*ARRIVAL_ORDER)
