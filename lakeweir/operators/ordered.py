"""Row numbers, running aggregates and lag/lead for groups of any size.

A window sorts each group in a single task. This module range-partitions large groups instead: each range is
scanned independently, and one summary row per range propagates the result across partition boundaries.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lakeweir.operators.keyed import join_lookup
from lakeweir.scratch import materialize_and_measure

MAX_WINDOW_ROWS = 200_000


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate over preceding or following rows that can be computed from partial results.

    ``over`` evaluates it over a window. ``of_range`` aggregates a whole range, given the value and sort key of its
    rows. ``combine`` merges the result within a row's own range with the result from the other ranges.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    of_range: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(value: Column) -> WindowAggregate:
    """Build a running sum over all preceding rows, which is 0 for the first row."""
    return WindowAggregate(
        value,
        over=lambda col, window: F.zeroifnull(
            F.sum(col).over(_preceding_rows_frame(window))
        ),
        of_range=lambda col, _: F.sum(col),
        combine=operator.add,
    )


def rows_before() -> WindowAggregate:
    """Build a running count of preceding rows."""
    return sum_before(F.lit(1))


def max_before(value: Column) -> WindowAggregate:
    """Build a running maximum over all preceding rows."""
    return WindowAggregate(
        value,
        over=lambda col, window: F.max(col).over(_preceding_rows_frame(window)),
        of_range=lambda col, _: F.max(col),
        combine=F.greatest,
    )


def previous(value: Column) -> WindowAggregate:
    """Build a one-row lag, which is null for the first row. ``value`` must never be null."""
    return WindowAggregate(
        value,
        over=lambda col, window: F.lag(col).over(window),
        of_range=F.max_by,
        combine=F.coalesce,
    )


def following(value: Column) -> WindowAggregate:
    """Build a one-row lead, which is null for the last row. ``value`` must never be null."""
    return WindowAggregate(
        value,
        over=lambda col, window: F.lead(col).over(window),
        of_range=F.min_by,
        combine=F.coalesce,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Grouping columns and a sort key that is unique within each group. An empty ``group`` means one global group.

    Every group is treated as large unless ``are_small`` is set or ``large`` lists the keys of the large groups.
    """

    group: Sequence[str]
    order: Sequence[str]
    are_small: bool = False
    large: DataFrame | None = None

    @classmethod
    def sized_for(
        cls,
        df: DataFrame,
        group_cols: Sequence[str],
        order_cols: Sequence[str],
        max_window_rows: int = MAX_WINDOW_ROWS,
        order_values: int | None = None,
    ) -> Self:
        """Eagerly measure group sizes so that only groups exceeding ``max_window_rows`` are range-partitioned.

        ``order_values`` is an optional upper bound on the number of distinct sort keys, which can save a scan.
        """
        # Sort key cardinality is an upper bound on group size and is cheap to estimate.
        if order_values is None or order_values > max_window_rows:
            order_values = df.agg(
                F.approx_count_distinct(F.xxhash64(*order_cols))
            ).first()[0]
        if order_values <= max_window_rows:
            return cls(group_cols, order_cols, are_small=True)
        oversized_df = (
            df.groupBy(*group_cols)
            .count()
            .filter(F.col("count") > max_window_rows)
            .select(*group_cols)
        )
        large_groups, num_large_groups = materialize_and_measure(
            oversized_df, F.count("*")
        )
        return cls(group_cols, order_cols, num_large_groups == 0, large_groups)

    def scan(
        self, df: DataFrame, aggregates: Mapping[str, WindowAggregate]
    ) -> DataFrame:
        """Add one column per window aggregate."""
        if self.are_small:
            return self._scan_within(df, self.group, aggregates)
        if self.large is None:
            return self._scan_in_ranges(df, aggregates)
        small_df, large_df = (
            join_lookup(df, self.large, self.group, how)
            for how in ("left_anti", "left_semi")
        )
        return self._scan_within(small_df, self.group, aggregates).unionByName(
            self._scan_in_ranges(large_df, aggregates)
        )

    def _scan_within(
        self,
        df: DataFrame,
        partition_cols: Sequence[str],
        aggregates: Mapping[str, WindowAggregate],
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        return df.withColumns(
            {name: agg.over(agg.value, window) for name, agg in aggregates.items()}
        )

    def _scan_in_ranges(
        self, df: DataFrame, aggregates: Mapping[str, WindowAggregate]
    ) -> DataFrame:
        # Range boundaries are sampled, so materialize the result: both uses below must see the same partitions.
        partitioned_df = df.repartitionByRange(*self.group, *self.order).withColumn(
            "_range", F.spark_partition_id()
        )
        materialized_df, is_split = materialize_and_measure(
            partitioned_df, F.min("_range") < F.max("_range")
        )
        range_keys = [*self.group, "_range"]
        partial_df = self._scan_within(materialized_df, range_keys, aggregates)
        if not is_split:
            return partial_df.drop("_range")
        range_summaries = materialized_df.groupBy(*range_keys).agg(
            *[
                agg.of_range(agg.value, F.struct(*self.order)).alias(name)
                for name, agg in aggregates.items()
            ]
        )
        cross_range_window = Window.partitionBy(*self.group).orderBy("_range")
        carry = F.struct(
            *[
                agg.over(F.col(name), cross_range_window).alias(name)
                for name, agg in aggregates.items()
            ]
        )
        return (
            join_lookup(
                partial_df,
                range_summaries.select(*range_keys, carry.alias("_carried")),
                range_keys,
            )
            .withColumns(
                {
                    name: agg.combine(F.col(name), F.col("_carried")[name])
                    for name, agg in aggregates.items()
                }
            )
            .drop("_range", "_carried")
        )


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
