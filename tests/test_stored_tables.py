"""Tests for committed tables and the merge jobs that load them."""

import random

import pytest
from pyspark.sql import functions as F

from lakeweir.jobs.merge import (
    FileCorrectionMerger,
    grow_sources,
    replace_sources,
    upsert_newest,
)
from lakeweir.plans import silver_sql
from lakeweir.plans.loads import split_into_loads
from lakeweir.schemas import (
    BATCH_ROW_SCHEMA,
    SOURCE_VERSION_COLUMNS,
    TRANSACTION_SCHEMA,
    TRANSACTION_ID,
)
from lakeweir.sinks import committed
from lakeweir.sinks.committed import KeyedTable
from lakeweir.sources.tables import read_table
from tests.support.compare import assert_matches_sql, assert_rows, collect_sorted_rows
from tests.support.files import time_at, make_df
from tests.support.stops import stopped_at

KEY_VALUE_SCHEMA = "key int, value int"


@pytest.fixture
def transactions(spark, awkward_dir):
    return read_table(spark, awkward_dir, "transaction_rows")


@pytest.fixture(params=["later first", "cut within versions"])
def loads(request, transactions):
    """Split the transactions into two out-of-order loads, followed by a replay of the first."""
    if request.param == "later first":
        second_df, first_df = split_into_loads(transactions)
    else:
        first_df, second_df = (
            transactions.filter(F.pmod(F.hash("*"), F.lit(2)) == bucket)
            for bucket in (0, 1)
        )
    return first_df, second_df, first_df


def test_keyed_table_matches_dict_model_at_every_snapshot(spark, lake):
    table = KeyedTable(spark, lake.path("t"), ["key"], max_loads=3)
    rng = random.Random(5)
    model = {}
    snapshots = {}
    for load_number in range(7):
        keys = rng.sample([None, *range(12)], 8 if load_number == 0 else 3)
        rows_by_key = {
            key: [(key, load_number)] * rng.randint(1, 2) for key in keys[1:]
        }
        deletes_df = spark.createDataFrame([(keys[0], 0)], KEY_VALUE_SCHEMA)
        table.replace(
            spark.createDataFrame(sum(rows_by_key.values(), []), KEY_VALUE_SCHEMA),
            deletes_df,
        )
        model |= {keys[0]: [], **rows_by_key}
        snapshots[table.commit().number] = sum(model.values(), [])
        assert len(table.commit().loads) <= 3
    for commit_number, expected in snapshots.items():
        assert_rows(table.read(as_of=commit_number), expected)
    assert_rows(spark.sql(table.as_sql()), sum(model.values(), []))


def test_failed_commit_preserves_existing_rows(spark, lake):
    table = lake.keyed_table("t", ["key"])
    table.replace(spark.createDataFrame([(1, 1)], KEY_VALUE_SCHEMA))
    with stopped_at("commit"):
        table.replace(spark.createDataFrame([(1, 2), (2, 2)], KEY_VALUE_SCHEMA))
    assert_rows(table.read(), [(1, 1)])


def test_append_once_and_append_missing_are_idempotent(spark, lake):
    table = lake.state("t")
    for _ in range(2):
        table.append_once(
            spark.createDataFrame([(1, 1), (1, 1)], KEY_VALUE_SCHEMA), "first run"
        )
    for _ in range(2):
        table.append_missing(
            spark.createDataFrame([(1, 2), (None, 2), (None, 2)], KEY_VALUE_SCHEMA),
            ["key"],
        )
    assert_rows(table.read(), [(1, 1), (1, 1), (None, 2)])


@pytest.mark.usefixtures("as_if_large")
def test_read_matching_filters_large_table_by_key_only_for_small_loads(spark, lake):
    table = lake.keyed_table("t", ["id"])
    table.replace(spark.range(100))
    assert_rows(table.read_matching(spark.range(98, 103), ["id"]), [(98,), (99,)])
    assert table.read_matching(spark.range(60), ["id"]).count() == 100


@pytest.mark.usefixtures("as_if_large")
def test_small_merge_reads_only_matching_buckets(spark, lake, monkeypatch):
    monkeypatch.setattr(committed, "BUCKET_ROWS", 10)
    table = lake.keyed_table("t", ["id"])
    upsert_newest(
        table,
        make_df(
            spark,
            [("a", time_at(0), number, number, "old") for number in range(100)],
            BATCH_ROW_SCHEMA,
        ),
    )
    correction_df = make_df(spark, [("a", time_at(1), 1, 7, "new")], BATCH_ROW_SCHEMA)
    assert len(table.read().inputFiles()) == 10
    assert (
        len(table.read_matching(correction_df, ["id"]).inputFiles()) == 2
    ), "one bucket and the list of keys"
    upsert_newest(table, correction_df)
    for df in (table.read(), spark.sql(table.as_sql())):
        assert_rows(
            df.groupBy("fecha", "first_seen").count(),
            [("old", time_at(0), 99), ("new", time_at(0), 1)],
        )
    assert_rows(
        table.rows_changed_since(1).select("id", "fecha"), [(7, "old"), (7, "new")]
    )


def test_replace_sources_handles_out_of_order_and_replayed_loads(
    lake, loads, awkward_dir
):
    table = lake.keyed_table("t", ["source_key"])
    for load_df in loads:
        replace_sources(table, load_df)
    assert_matches_sql(table.read(), silver_sql.CURRENT_ROWS, awkward_dir)


def test_upsert_handles_out_of_order_and_replayed_loads(
    lake, loads, transactions, awkward_dir
):
    table = lake.keyed_table("t", [TRANSACTION_ID])
    quarantine = lake.quarantine("t")
    for load_df in loads:
        upsert_newest(table, load_df, quarantine)
    assert table.commit().number == 2
    actual_df = table.read().select(
        *TRANSACTION_SCHEMA.names, *SOURCE_VERSION_COLUMNS, "row_no", "first_seen"
    )
    assert_matches_sql(actual_df, silver_sql.LATEST_TRANSACTIONS, awkward_dir)
    assert (
        quarantine.read().count()
        == transactions.filter(F.col(TRANSACTION_ID).isNull()).distinct().count()
    )


def test_grow_sources_appends_new_rows_and_evolves_schema(spark, lake):
    table = lake.keyed_table("t", ["source_key"])
    initial_df = spark.createDataFrame(
        [("a", 1, "x"), ("b", 1, "y")], "source_key string, row_no int, v string"
    )
    grow_sources(table, initial_df)
    incremental_df = spark.createDataFrame(
        [(0.5, 2, "a"), (1.5, 1, "c")], "cost double, row_no int, source_key string"
    )
    for _ in range(2):
        grow_sources(table, incremental_df)
    assert_rows(
        table.read(),
        [
            ("a", 1, "x", None),
            ("a", 2, None, 0.5),
            ("b", 1, "y", None),
            ("c", 1, None, 1.5),
        ],
    )


def test_id_dropped_from_corrected_file_falls_back_to_older_file(spark, lake):
    merger = FileCorrectionMerger(lake, "batches", "id")
    initial_rows = [
        ("old", time_at(0), 1, 1, "old"),
        *[("new", time_at(1), n, n, "new") for n in (1, 2, 3)],
        ("new", time_at(1), 4, None),
    ]
    merger.merge(make_df(spark, initial_rows, BATCH_ROW_SCHEMA))
    initial_commit_number = merger.table.commit().number
    for _ in range(2):
        merger.merge(
            make_df(
                spark,
                [("new", time_at(2), 1, 3, "new"), ("new", time_at(2), 2, 4, "new")],
                BATCH_ROW_SCHEMA,
            )
        )
    actions_df = merger.actions_since(initial_commit_number).select("id", "action")
    assert_rows(
        actions_df, [(1, "updated"), (2, "deleted"), (3, "unchanged"), (4, "inserted")]
    )
    assert_rows(
        merger.table.read().select("id", "fecha"), [(1, "old"), (3, "new"), (4, "new")]
    )
    assert merger.quarantine.read().count() == 1
