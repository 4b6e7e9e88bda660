"""Discover new objects in bucket listings.

A listing has one row per object: ``object_key``, ``last_modified`` and ``size_bytes``. A listing history
also has ``listed_at``, the timestamp of the poll that produced each listing.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeweir.functions import keys
from lakeweir.functions.times import iso_text, utc_literal
from lakeweir.operators.keyed import join_lookup
from lakeweir.operators.ordered import (
    OrderedGroups,
    following,
    max_before,
    previous,
    rows_before,
)
from lakeweir.schemas import ARRIVAL_ORDER, OBJECT_VERSION_COLUMNS

_POLL_ORDER = OrderedGroups([], ["listed_at"])


def get_latest_listing(listings: DataFrame) -> DataFrame:
    """Return the listing from the latest poll."""
    return listings.filter(
        F.col("listed_at") == listings.agg(F.max("listed_at")).scalar()
    ).drop("listed_at")


def filter_by_prefix(listing: DataFrame, prefix: str = keys.DROP_PREFIX) -> DataFrame:
    """Return objects at any depth under a prefix, excluding folder markers."""
    return listing.filter(keys.is_object_under(F.col("object_key"), prefix))


def get_latest_objects(objects: DataFrame) -> DataFrame:
    """Return the rows of each object's latest version. Only keys and timestamps are aggregated, never content."""
    latest_df = objects.groupBy("object_key").agg(
        F.max("last_modified").alias("last_modified")
    )
    return join_lookup(objects, latest_df, OBJECT_VERSION_COLUMNS, "left_semi")


def discover(listing: DataFrame, cursor: str | None = None) -> DataFrame:
    """Return objects modified strictly after an ISO 8601 cursor, or all objects if no cursor is given.

    Adds ``position``, the processing order, and ``next_cursor``, the cursor for the next poll.
    """
    new_df = (
        listing
        if cursor is None
        else listing.filter(F.col("last_modified") > _parse_cursor(cursor))
    )
    return _with_position(new_df, []).withColumn(
        "next_cursor", new_df.agg(F.max("last_modified")).scalar()
    )


def compute_poll_cursors(
    listings: DataFrame, prefix: str = keys.DROP_PREFIX, cursor: str | None = None
) -> DataFrame:
    """Return one row per poll with its object count and the cursor before and after it.

    The cursor is a high-water mark of modification times, so it can be computed as a running maximum without
    replaying polls sequentially. With no initial cursor, an empty first poll sets it to the poll's own timestamp.
    """
    modified = F.when(
        keys.is_object_under(F.col("object_key"), prefix), F.col("last_modified")
    )
    polls = listings.groupBy("listed_at").agg(
        F.count(modified).alias("objects_seen"), F.max(modified).alias("top")
    )
    if cursor is None:
        is_first_poll = F.col("listed_at") == listings.agg(F.min("listed_at")).scalar()
        polls = polls.withColumn(
            "top", F.coalesce("top", F.when(is_first_poll, F.col("listed_at")))
        )
    prev_cursor = F.greatest("earlier_top", _parse_cursor(cursor))
    return _POLL_ORDER.scan(polls, {"earlier_top": max_before(F.col("top"))}).select(
        "listed_at",
        "objects_seen",
        prev_cursor.alias("cursor_before"),
        F.greatest(prev_cursor, "top").alias("cursor_after"),
    )


def find_requested_objects(
    listings: DataFrame, polls: DataFrame, prefix: str = keys.DROP_PREFIX
) -> DataFrame:
    """Return objects modified after each poll's starting cursor, given ``polls`` from ``compute_poll_cursors``."""
    listed_df = join_lookup(
        filter_by_prefix(listings, prefix),
        polls.select("listed_at", "cursor_before"),
        ["listed_at"],
    )
    is_new = F.col("cursor_before").isNull() | (
        F.col("last_modified") > F.col("cursor_before")
    )
    return listed_df.filter(is_new).drop("cursor_before")


def build_run_requests(requested_df: DataFrame) -> DataFrame:
    """Build one run request per requested object, numbered within its poll."""
    numbered_df = _with_position(
        requested_df.select("listed_at", *OBJECT_VERSION_COLUMNS), ["listed_at"]
    )
    return numbered_df.select("listed_at", "position", *run_tags())


def run_tags() -> list[Column]:
    """Return the run tags for an object version and the idempotency key that prevents duplicate launches."""
    modified_iso = iso_text(F.col("last_modified"))
    return [
        F.col("object_key").alias("s3_key"),
        modified_iso.alias("s3_last_modified"),
        F.concat(modified_iso, F.lit("|"), "object_key").alias("run_key"),
    ]


def build_poll_report(listings: DataFrame, prefix: str = keys.DROP_PREFIX) -> DataFrame:
    """Report each poll's cursor progress and the count and total size of the objects it requested."""
    polls = compute_poll_cursors(listings, prefix)
    request_stats = (
        find_requested_objects(listings, polls, prefix)
        .groupBy("listed_at")
        .agg(
            F.count("*").alias("requested"),
            F.sum("size_bytes").alias("requested_bytes"),
            F.max(F.struct(*ARRIVAL_ORDER))["object_key"].alias("last_key"),
        )
    )
    return (
        polls.join(request_stats, "listed_at", "left")
        .fillna(0, ["requested", "requested_bytes"])
        .select(
            "listed_at",
            "objects_seen",
            "cursor_before",
            "requested",
            "requested_bytes",
            "cursor_after",
            "last_key",
        )
    )


def get_listed_versions(
    listings: DataFrame, prefix: str = keys.DROP_PREFIX
) -> DataFrame:
    """Return each listed object version with the timestamps of the first and last polls that listed it."""
    return (
        filter_by_prefix(listings, prefix)
        .groupBy(*OBJECT_VERSION_COLUMNS)
        .agg(
            F.min("listed_at").alias("first_listed_at"),
            F.max("listed_at").alias("last_listed_at"),
            F.max("size_bytes").alias("size_bytes"),
        )
    )


def find_missed_versions(
    listings: DataFrame, prefix: str = keys.DROP_PREFIX
) -> DataFrame:
    """Return late-arriving versions, first listed when the cursor was already at or past their modification time."""
    cursors = compute_poll_cursors(listings, prefix).select(
        F.col("listed_at").alias("first_listed_at"),
        F.col("cursor_before").alias("cursor_at"),
    )
    reason = F.when(F.col("last_modified") == F.col("cursor_at"), "tie").otherwise(
        "late"
    )
    return (
        join_lookup(get_listed_versions(listings, prefix), cursors, ["first_listed_at"])
        .filter(F.col("last_modified") <= F.col("cursor_at"))
        .select(
            *OBJECT_VERSION_COLUMNS,
            "first_listed_at",
            "cursor_at",
            reason.alias("reason"),
        )
    )


def diff_listings(listings: DataFrame) -> DataFrame:
    """Return the objects added, modified or removed between consecutive polls."""
    listed_at = F.col("listed_at")
    adjacent_polls = {
        "previous_poll": previous(listed_at),
        "next_poll": following(listed_at),
    }
    polls = _POLL_ORDER.scan(listings.select(listed_at).distinct(), adjacent_polls)
    objects = join_lookup(filter_by_prefix(listings, ""), polls, ["listed_at"])

    def select_diff_columns(df: DataFrame, poll_col: str, col_prefix: str) -> DataFrame:
        return df.select(
            F.col(poll_col).alias("listed_at"),
            "object_key",
            F.col("last_modified").alias(f"{col_prefix}_modified"),
            F.col("size_bytes").alias(f"{col_prefix}_size"),
        )

    old_df = select_diff_columns(
        objects.filter(F.col("next_poll").isNotNull()), "next_poll", "old"
    )
    new_df = select_diff_columns(
        objects.filter(F.col("previous_poll").isNotNull()), "listed_at", "new"
    )
    change_type = (
        F.when(F.col("old_modified").isNull(), "added")
        .when(F.col("new_modified").isNull(), "removed")
        .when(
            (F.col("old_modified") != F.col("new_modified"))
            | (F.col("old_size") != F.col("new_size")),
            "modified",
        )
    )
    return (
        old_df.join(new_df, ["listed_at", "object_key"], "full")
        .withColumn("change", change_type)
        .filter(F.col("change").isNotNull())
        .select(
            "listed_at",
            "object_key",
            "change",
            "old_modified",
            "old_size",
            "new_modified",
            "new_size",
        )
    )


def _with_position(objects: DataFrame, group_cols: list[str]) -> DataFrame:
    indexed_df = OrderedGroups(group_cols, ARRIVAL_ORDER).scan(
        objects, {"position": rows_before()}
    )
    return indexed_df.withColumn("position", F.col("position") + 1)


def _parse_cursor(cursor: str | None) -> Column:
    return utc_literal(None if cursor is None else datetime.fromisoformat(cursor))
