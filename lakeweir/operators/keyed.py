"""Skew-resistant joins, aggregations and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_COUNTED_BUCKETS = 1024


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with one row per join key, using null-safe equality.

    Adaptive query execution splits a skewed partition only if both sides of the join come directly from
    a shuffle and no later step reuses its partitioning. A plain join to ``groupBy(keys)`` does not
    qualify; the null-safe comparison gives the join its own shuffles, which enables the optimization.
    """
    aliases = {key: f"_lookup_{index}" for index, key in enumerate(keys)}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row. Unlike a window, this does not need a whole group in one task."""
    return join_lookup(df, df.groupBy(*keys).agg(*aggregates), keys)


def semi_join_keys(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose key exists in ``other_df``."""
    return join_lookup(df, other_df.select(*keys).distinct(), keys, "left_semi")


def anti_join_keys(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose key does not exist in ``other_df``."""
    return join_lookup(df, other_df.select(*keys).distinct(), keys, "left_anti")


def top_row_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the first row per key in descending order of ``order_cols``.

    Spark also applies the one-row limit before the shuffle, so a hot key shuffles only one row per input task.
    """
    rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*[F.desc(name) for name in order_cols])
    )
    return df.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one arbitrary row per key. For wide rows with text, this is a third faster than ``dropDuplicates``."""
    return top_row_per_key(df, keys, keys[:1])


def has_hot_key(df: DataFrame, keys: Sequence[str], num_tasks: int) -> bool:
    """Return whether a single key accounts for roughly ``1 / num_tasks`` of the rows or more.

    Counts rows in a fixed number of hash buckets to avoid shuffling keys. A hot key shows up as an oversized bucket.
    """
    bucket_counts = df.groupBy(
        F.pmod(F.xxhash64(*keys), F.lit(_COUNTED_BUCKETS))
    ).count()
    excess_rows = F.max("count") - F.sum("count") / _COUNTED_BUCKETS
    return bool(bucket_counts.agg(excess_rows > F.sum("count") / num_tasks).first()[0])
