"""Slowly changing dimension (SCD Type 2) history of each key's values across uploads."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeweir.operators.keyed import top_row_per_key
from lakeweir.operators.ordered import (
    MAX_WINDOW_ROWS,
    OrderedGroups,
    following,
    max_before,
    previous,
    sum_before,
)


@dataclass(frozen=True)
class Tracking:
    """SCD Type 2 settings: the business ``key``, the tracked columns and the observation timestamp column.

    Rows with the same key and timestamp are deduplicated by keeping the greatest ``tie_break``. ``time_count`` is
    the number of distinct input timestamps, if already known; it saves a scan and does not affect the result.
    """

    key: str
    tracked: Sequence[str]
    observed_at: str = "source_modified"
    tie_break: Sequence[str] = ("source_key", "row_no")
    time_count: int | None = None


def compute_scd2_changes(
    df: DataFrame,
    config: Tracking,
    history_df: DataFrame | None = None,
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Return the SCD Type 2 rows to upsert: new versions and the stored versions that they close.

    A key gets a new version when its tracked values differ from the previous observation. History is never
    rewritten: observations at or before the current version's ``valid_from`` are ignored.
    """
    key = config.key
    values = F.struct(*config.tracked).alias("values")
    valid_from = F.col("valid_from")
    timestamped_df = df.withColumn("valid_from", F.col(config.observed_at)).dropna(
        subset=[key, "valid_from"]
    )
    deduplicated_df = top_row_per_key(
        timestamped_df, [key, "valid_from"], config.tie_break or config.tracked
    )
    observations = deduplicated_df.select(
        key, values, valid_from, F.lit(None).cast("bigint").alias("stored_no")
    )
    ordered_groups = OrderedGroups.sized_for(
        timestamped_df, [key], ["valid_from"], max_window_rows, config.time_count
    )
    if history_df is not None:
        current_versions = history_df.filter(F.col("valid_to").isNull()).select(
            key, values, valid_from, "version_no"
        )
        observations = _drop_stale_observations(
            observations.union(current_versions), ordered_groups
        )
    lagged_df = ordered_groups.scan(observations, {"before": previous(F.col("values"))})
    changed_df = lagged_df.filter(~F.col("values").eqNullSafe(F.col("before"))).drop(
        "before"
    )
    # The current stored version contributes its own version number, so numbering continues from it.
    increment = F.coalesce("stored_no", F.lit(1))
    return (
        ordered_groups.scan(
            changed_df,
            {"valid_to": following(valid_from), "earlier": sum_before(increment)},
        )
        .filter(F.col("stored_no").isNull() | F.col("valid_to").isNotNull())
        .select(
            key,
            "values.*",
            "valid_from",
            "valid_to",
            (F.col("earlier") + increment).alias("version_no"),
        )
    )


def _drop_stale_observations(
    observations: DataFrame, ordered_groups: OrderedGroups
) -> DataFrame:
    """Drop observations no newer than their key's current stored version, sharing a shuffle with the later scans."""
    is_stored = F.col("stored_no").isNotNull()
    valid_from = F.col("valid_from")
    stored_first_groups = replace(ordered_groups, order=["is_new", "valid_from"])
    aggregates = {"open_since": max_before(F.when(is_stored, valid_from))}
    df = stored_first_groups.scan(
        observations.withColumn("is_new", ~is_stored), aggregates
    )
    return df.filter(
        F.col("open_since").isNull() | (valid_from > F.col("open_since"))
    ).select(observations.columns)
