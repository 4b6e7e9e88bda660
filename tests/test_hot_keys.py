"""Tests for the skew-handling operators that keep a hot key or a long graph chain from overloading a single task."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lakeweir.operators import ordered
from lakeweir.operators.components import (
    find_component_roots,
    group_sources_by_shared_keys,
)
from lakeweir.operators.history import Tracking, compute_scd2_changes
from lakeweir.operators.keyed import top_row_per_key, with_group_aggregates
from lakeweir.operators.ordered import OrderedGroups
from lakeweir.plans.analytics_sql import TRANSACTION_HISTORY
from lakeweir.plans.loads import split_into_loads
from lakeweir.schemas import STORED_OBJECT_SCHEMA, TRANSACTION_ID, TRANSACTION_VALUES
from lakeweir.session import session_settings
from lakeweir.sinks.partitioned import write_partitioned
from lakeweir.sources.objects import deduplicate_and_repartition
from lakeweir.sources.tables import read_table
from tests.support.compare import assert_matches_sql, assert_rows, get_query_plan

pytestmark = pytest.mark.usefixtures("as_if_large")

SMALL_PARTITION_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": 40,
}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which one key accounts for a third of the rows."""
    ids_df = spark.range(60_000, numPartitions=12)
    return ids_df.selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "sha2(string(id), 256) AS v"
    )


@pytest.mark.parametrize(
    "max_window_rows", [None, 50, 10_000], ids=["all cut", "hot ones cut", "none cut"]
)
def test_ordered_scans_match_python_reference(spark, max_window_rows):
    rng, groups = random.Random(3), defaultdict(list)
    names = [rng.choice(["hot", None, str(rng.randrange(30))]) for _ in range(600)]
    rows = [
        (name, position, rng.randrange(-5, 99)) for position, name in enumerate(names)
    ]
    for group, position, value in rows:
        groups[group].append((position, value))
    expected = []
    for group, group_rows in groups.items():
        values = [value for _, value in group_rows]
        for index, row in enumerate(group_rows):
            preceding = values[:index]
            next_value = [*values, None][index + 1]
            expected.append(
                (
                    group,
                    *row,
                    index,
                    sum(preceding),
                    max(preceding, default=None),
                    [None, *preceding][-1],
                    next_value,
                )
            )
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "name string, place bigint, value bigint"
    )
    ordered_groups = OrderedGroups(["name"], ["place"])
    if max_window_rows:
        ordered_groups = OrderedGroups.sized_for(
            df, ["name"], ["place"], max_window_rows
        )
    factories = [
        ordered.sum_before,
        ordered.max_before,
        ordered.previous,
        ordered.following,
    ]
    aggregations = {"rows_before": ordered.rows_before()} | {
        factory.__name__: factory(F.col("value")) for factory in factories
    }
    assert_rows(ordered_groups.scan(df, aggregations), expected)


def test_large_groups_are_detected_when_order_cardinality_exceeds_window_limit(skewed):
    ordered_groups = OrderedGroups.sized_for(
        skewed, ["key"], ["v"], max_window_rows=1000, order_values=60_000
    )
    assert_rows(ordered_groups.large, [(0,)])


def test_scd2_history_is_unchanged_when_hot_keys_exceed_window_limit(
    spark, lake, awkward_dir
):
    scd_config = Tracking(TRANSACTION_ID, TRANSACTION_VALUES)
    table = lake.keyed_table("t", [TRANSACTION_ID, "valid_from"])
    transactions_df = read_table(spark, awkward_dir, "transaction_rows")
    table.replace(
        compute_scd2_changes(
            split_into_loads(transactions_df)[0], scd_config, max_window_rows=5
        )
    )
    table.replace(
        compute_scd2_changes(
            transactions_df, scd_config, table.read(), max_window_rows=5
        )
    )
    assert_matches_sql(table.read(), TRANSACTION_HISTORY, awkward_dir)


def test_aqe_optimizes_skewed_lookup_join_without_being_forced(spark, skewed):
    with session_settings(spark, SMALL_PARTITION_CONF):
        counts_df = with_group_aggregates(skewed, ["key"], F.count("*").alias("rows"))
        assert sum(row["rows"] == 20_000 for row in counts_df.collect()) == 20_000
        assert "skew=true" in get_query_plan(counts_df)


def test_top_row_per_key_applies_partial_limit_before_shuffle(skewed):
    assert "row_number(), 1, Partial" in get_query_plan(
        top_row_per_key(skewed, ["key"], ["v"])
    )


def test_uploads_are_deduplicated_before_shuffle(skewed):
    uploads_df = skewed.selectExpr(
        "string(key)", "localtimestamp()", "0", "binary(v)"
    ).toDF(*STORED_OBJECT_SCHEMA.names)
    assert re.search(
        r"Exchange.*\n.*Aggregate",
        get_query_plan(deduplicate_and_repartition(uploads_df)),
    )


def test_writes_multiple_files_for_skewed_partition_and_one_for_small_partition(
    spark, skewed, tmp_path
):
    df = skewed.filter("key < 30").withColumn("minute", F.col("key") % 3)
    with session_settings(spark, SMALL_PARTITION_CONF):
        assert write_partitioned(df, str(tmp_path), ["minute"]) == [
            "minute=00",
            "minute=01",
            "minute=02",
        ]
    assert len(list(tmp_path.glob("minute=00/*.parquet"))) > 4
    assert len(list(tmp_path.glob("minute=01/*.parquet"))) == 1


def test_long_randomly_ordered_chain_is_one_connected_component(spark):
    nodes = random.Random(4).sample(range(200), 200)
    pairs = [*zip(nodes, nodes[1:]), (300, 301)]
    edges_df = spark.createDataFrame(
        [(max(pair), min(pair)) for pair in pairs], "high bigint, low bigint"
    )
    assert_rows(
        find_component_roots(edges_df),
        [*[(node, 0) for node in range(1, 200)], (301, 300)],
    )


def test_sources_sharing_one_id_are_grouped_without_pairwise_join(spark):
    df = spark.range(30_000).selectExpr(
        "format_string('%05d', id) AS source_key", "'shared' AS id"
    )
    groups_df = (
        group_sources_by_shared_keys(df, "id")
        .groupBy("group_key", "group_size", "shared_ids")
        .count()
    )
    assert_rows(groups_df, [("00000", 30_000, 1, 30_000)])
