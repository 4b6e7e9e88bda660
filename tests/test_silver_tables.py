"""Tests for minute-partitioned silver tables and their catalog registration."""

import re
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest
from lakeweir.lake import Lake
from lakeweir.operators.versions import delivered_once
from lakeweir.plans.silver import silver_read_day
from lakeweir.schemas import BATCH_ROW_SCHEMA, SOURCE_ROW_COLUMNS
from lakeweir.sinks import partitioned
from lakeweir.sinks.catalog import ExternalTable
from lakeweir.sinks.silver import SilverTable
from tests.support.compare import (
    assert_rows,
    get_file_stats,
    local_path,
    get_query_plan,
    collect_sorted_rows,
)
from tests.support.files import time_at, make_df
from tests.support.stops import stopped_at

DAY = date(2025, 10, 26)
ROWS = [
    ("a", datetime(2025, 10, 25, 21, 59), 1, 1),
    ("a", datetime(2025, 10, 26, 0, 30), 1, 2),
    ("a", datetime(2025, 10, 26, 1, 30), 1, 3),
    ("a", datetime(2025, 10, 26, 22, 59), 1, 4),
]


@pytest.fixture
def silver(spark, lake):
    table = SilverTable(lake, "t", BATCH_ROW_SCHEMA)
    table.append(make_df(spark, ROWS, BATCH_ROW_SCHEMA))
    return table


@pytest.fixture
def write_plans(monkeypatch):
    """Capture the query plan of each partitioned write, including Spark's implicit sort on the partition columns."""
    plans = []
    original_write = partitioned.write_parquet

    def record_plan_and_write(df, root, partition_by, append):
        plans.append(get_query_plan(df.sortWithinPartitions(*partition_by)))
        original_write(df, root, partition_by, append)

    monkeypatch.setattr(partitioned, "write_parquet", record_plan_and_write)
    return plans


def test_silver_read_day_writes_with_one_shuffle_and_one_sort(
    spark, sample_root, write_plans
):
    silver_read_day(spark, str(sample_root / "sf0.001"))
    (plan,) = write_plans
    assert re.findall(r"\) (Exchange|Sort)\b", plan) == ["Exchange", "Sort"]


@pytest.mark.parametrize("deliveries", [0, 1, 3])
def test_dedup_on_write_matches_dedup_before_write_including_nulls(
    spark, lake, write_plans, deliveries
):
    distinct_rows = [
        (key, time, n, 7)
        for key in ("a", "", None)
        for _, time, *_ in ROWS
        for n in [None, *range(-1, 9)]
    ]
    df = make_df(spark, distinct_rows * deliveries, BATCH_ROW_SCHEMA).repartition(2)
    actual = SilverTable(lake, "together", BATCH_ROW_SCHEMA)
    expected = SilverTable(lake, "apart", BATCH_ROW_SCHEMA)
    actual.append_delivered_once(df)
    expected.append(delivered_once(df))
    assert "REBALANCE" not in write_plans[0] and actual.table().count() == len(
        set(distinct_rows * deliveries)
    )
    assert_rows(actual.table(), collect_sorted_rows(expected.table()))


def test_dedup_on_write_spreads_skewed_upload_across_writers(spark, lake):
    distinct_rows = [("a", time_at(0), n) for n in range(3000)] + [
        ("b", time_at(1 + n % 30), n) for n in range(900)
    ]
    silver = SilverTable(lake, "t", BATCH_ROW_SCHEMA)
    silver.append_delivered_once(
        make_df(spark, distinct_rows * 2, BATCH_ROW_SCHEMA).repartition(2)
    )
    rows_per_file = [
        row_count
        for _, row_count in silver.read(with_files=True)
        .groupBy("file.path")
        .count()
        .collect()
    ]
    assert (
        sum(rows_per_file) == len(distinct_rows)
        and max(rows_per_file) < 1000
        and len(rows_per_file) < 40
    )


def test_heavily_duplicated_row_is_deduplicated_before_shuffle(
    spark, lake, write_plans
):
    silver = SilverTable(lake, "t", BATCH_ROW_SCHEMA)
    df = make_df(
        spark,
        [("a", time_at(0), n if n % 5 else 0) for n in range(1000)],
        BATCH_ROW_SCHEMA,
    )
    silver.append_delivered_once(df.repartition(2))
    assert (
        "row_number(), 1, Partial" in write_plans[0]
        and "rangepartitioning" not in write_plans[0]
    )
    assert silver.table().count() == 801


def test_append_adds_to_partitions_without_modifying_existing_files(spark, silver):
    stats_before = get_file_stats(f"{silver.root}/year=2025")
    silver.append(
        make_df(
            spark, [ROWS[1], ("a", datetime(2026, 1, 2, 3, 4), 1, 5)], BATCH_ROW_SCHEMA
        )
    )
    assert stats_before.items() < get_file_stats(f"{silver.root}/year=2025").items()
    assert list(
        local_path(f"{silver.root}/year=2026/month=01/day=02/hour=04/minute=04").glob(
            "*.snappy.parquet"
        )
    )
    assert_rows(silver.table().select("id"), [(1,), (2,), (2,), (3,), (4,), (5,)])


def test_orphaned_task_output_is_not_published_by_next_write(spark, silver):
    df = make_df(spark, [("a", datetime(2025, 1, 1), 1, 9)], BATCH_ROW_SCHEMA)
    orphaned_task_dir = f"{silver.root}/_temporary/0/task_202501010000_0001_m_000000"
    df.write.parquet(f"{orphaned_task_dir}/year=2025/month=01/day=01/hour=01/minute=00")
    silver.append_missing(df, SOURCE_ROW_COLUMNS)
    assert silver.table().filter("id = 9").count() == 1


def test_partition_values_use_configured_time_zone(spark):
    silver = SilverTable(Lake.fresh(spark, zone="Asia/Kolkata"), "t", BATCH_ROW_SCHEMA)
    silver.append(make_df(spark, ROWS[:1], BATCH_ROW_SCHEMA))
    assert_rows(silver.read().select("day", "hour", "minute"), [(26, 3, 29)])


def test_read_day_prunes_partitions_of_other_days(silver):
    # Corrupt the file so that the query fails if it is opened.
    (other_day_file,) = local_path(silver.root).glob("*/*/day=25/*/*/*.parquet")
    other_day_file.write_bytes(b"not Parquet")
    assert_rows(silver.read_day(DAY).select("id", "hour"), [(2, 2), (3, 2), (4, 23)])


@pytest.mark.parametrize("stop", ["publish", "register"])
def test_replace_day_overwrites_only_target_day_when_retried_after_failure(
    spark, silver, stop
):
    other_day_stats = get_file_stats(f"{silver.root}/year=2025/month=10/day=25")
    df = make_df(spark, ROWS[:2], BATCH_ROW_SCHEMA)
    with stopped_at(stop):
        silver.replace_day(DAY, df)
    silver.replace_day(DAY, df)
    assert_rows(silver.table().select("id"), [(1,), (2,)])
    assert silver.lake.catalog.sql("SHOW PARTITIONS t").count() == 2
    assert get_file_stats(f"{silver.root}/year=2025/month=10/day=25") == other_day_stats


def test_replace_day_with_empty_input_clears_day(spark, silver):
    silver.replace_day(DAY, make_df(spark, [], BATCH_ROW_SCHEMA))
    assert_rows(silver.table().select("id"), [(1,)])


def test_concurrent_table_registration_is_idempotent(spark, lake):
    spark.range(3).write.parquet(lake.path("files"))
    with ThreadPoolExecutor(6) as pool:
        list(
            pool.map(
                lambda _: lake.catalog.register_files("t", lake.path("files")), range(6)
            )
        )
    lake.catalog.register([ExternalTable("t", lake.path("elsewhere"), "other string")])
    assert_rows(lake.catalog.table("t"), [(0,), (1,), (2,)])
    assert spark.conf.get("spark.sql.variable.substitute") == "true"
