"""Tests for SQL model projects, data tests, snapshots and incremental models."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from lakeweir.models import build
from lakeweir.models.build import build_project, run_sql
from lakeweir.models.project import Model, Project, ProjectError, Snapshot
from lakeweir.operators.history import Tracking
from lakeweir.operators.quality import DataTestError, NotNull, Unique, rule_report
from lakeweir.operators.versions import get_current_rows
from lakeweir.schemas import BATCH_ROW_SCHEMA, TRANSACTION_ROW_SCHEMA
from lakeweir.sinks.silver import SilverTable
from lakeweir.sources.tables import read_table
from tests.support.compare import assert_rows, get_query_plan, collect_sorted_rows
from tests.support.files import time_at, make_df

PROJECT_FILES = {
    "project.toml": """
        sources = ["prices"]
        inline = ["priced"]

        [snapshots.price_history]
        source = "priced"
        key = "id"
        tracked = ["valor"]
        observed_at = "seen"
        tie_break = []

        [tests.one_price_per_id]
        table = "priced"
        column = "id"
        check = "unique"
    """,
    "changes.sql": "SELECT count(*) AS periods FROM {{ ref('price_history') }} -- of all ids",
    "priced.sql": 'SELECT id, valor, source_modified AS seen FROM {{ref("prices")}} WHERE valor IS NOT NULL',
    "total.sql": "SELECT sum(valor) AS valor FROM {{ ref('priced') }}",
}


def make_passthrough_model(name, source):
    return Model(name, f"SELECT * FROM {{{{ ref('{source}') }}}}")


@pytest.mark.parametrize(
    ("nodes", "complaint"),
    [
        (
            {
                "models": [
                    make_passthrough_model("a", "b"),
                    make_passthrough_model("b", "a"),
                ]
            },
            "cycle",
        ),
        (
            {"models": [make_passthrough_model("a", "absent")]},
            "a reads unknown nodes: absent",
        ),
        ({"rules": [NotNull("filled", "absent", "id")]}, "filled reads unknown nodes"),
        ({"models": [make_passthrough_model("source", "source")]}, "more than once"),
    ],
)
def test_invalid_project_is_rejected(nodes, complaint):
    with pytest.raises(ProjectError, match=complaint):
        Project(["source"], **nodes)


def test_nodes_are_built_in_dependency_order():
    project = Project(
        ["source"],
        [
            make_passthrough_model("a", "b"),
            make_passthrough_model("b", "c"),
            make_passthrough_model("c", "source"),
        ],
    )
    assert [node.name for node in project.build_order()] == ["c", "b", "a"]


def test_project_loaded_from_folder_reflects_source_table_changes(
    spark, lake, tmp_path
):
    for name, text in PROJECT_FILES.items():
        (tmp_path / name).write_text(text)
    project = Project.from_folder(tmp_path)
    prices = SilverTable(lake, "prices", BATCH_ROW_SCHEMA)
    prices.append(
        make_df(spark, [("a", time_at(0), 1, 7, None, 1.0)], BATCH_ROW_SCHEMA)
    )
    build_project(project, lake, strict=True)
    prices.append(
        make_df(
            spark,
            [
                ("a", time_at(minute), 1, 7, None, price)
                for minute, price in [(1, 1.0), (2, 3.0)]
            ],
            BATCH_ROW_SCHEMA,
        )
    )
    assert_rows(run_sql(lake, "SELECT valor FROM total"), [(5.0,)])
    expected_report = [
        ("changes", "view", 1, "ok"),
        ("total", "view", 1, "ok"),
        ("price_history", "snapshot", 2, "ok"),
    ]
    for _ in range(2):
        assert_rows(
            build_project(project, lake),
            [*expected_report, ("one_price_per_id", "test", 3, "warn")],
        )
    assert_rows(
        lake.catalog.table("price_history"),
        [(7, 1.0, time_at(0), time_at(2), 1), (7, 3.0, time_at(2), None, 2)],
    )
    with pytest.raises(DataTestError, match="3 rows fail one_price_per_id"):
        build_project(project, lake, strict=True)


def test_incremental_snapshot_processes_only_new_loads_including_late_data(
    spark, lake, monkeypatch
):
    project = Project(
        ["prices"], snapshots=[Snapshot("history", "prices", Tracking("id", ["valor"]))]
    )
    prices = SilverTable(lake, "prices", BATCH_ROW_SCHEMA)
    original_update_snapshot = build.update_snapshot
    snapshot_inputs = []

    def spy_update_snapshot(snapshot, lake, df):
        snapshot_inputs.append(collect_sorted_rows(df.select("id", "valor")))
        return original_update_snapshot(snapshot, lake, df)

    monkeypatch.setattr(build, "update_snapshot", spy_update_snapshot)
    for batch in ([(5, 7, 1.0)], [(0, 8, 2.0), (9, 7, 3.0)], []):
        prices.append(
            make_df(
                spark,
                [
                    ("a", time_at(minute), 1, key, None, price)
                    for minute, key, price in batch
                ],
                BATCH_ROW_SCHEMA,
            )
        )
        build_project(project, lake)
    assert snapshot_inputs == [[(7, 1.0)], [(7, 3.0), (8, 2.0)]]
    assert_rows(
        lake.catalog.table("history").select("id", "valid_to"),
        [(7, time_at(9)), (7, None), (8, None)],
    )


def test_build_does_not_recount_distinct_load_timestamps_for_snapshot(spark, lake):
    project = Project(
        ["prices"], snapshots=[Snapshot("history", "prices", Tracking("id", ["valor"]))]
    )
    prices = [
        (time_at(0), 7, 1.0),
        (time_at(0), 7, 1.0),
        (time_at(1), 7, None),
        (time_at(2), None, 2.0),
        (None, 8, 3.0),
    ]
    prices_df = make_df(
        spark,
        [("a", timestamp, 1, key, None, price) for timestamp, key, price in prices],
        BATCH_ROW_SCHEMA,
    )
    prices_df.write.parquet(lake.path("prices"))
    lake.catalog.register_files("prices", lake.path("prices"))
    with patch.object(
        F, "approx_count_distinct", side_effect=AssertionError("counted again")
    ):
        build_project(project, lake)
    assert_rows(
        lake.catalog.table("history"),
        [(7, 1.0, time_at(0), time_at(1), 1), (7, None, time_at(1), None, 2)],
    )


def test_cached_view_is_reused_during_build_and_reflects_later_source_changes(
    spark, lake, monkeypatch
):
    def spy_rule_report(rules, read, strict):
        plans.extend(get_query_plan(read(name)) for name in ("staged", "parities"))
        return rule_report(rules, read, strict)

    plans = []
    monkeypatch.setattr(build, "rule_report", spy_rule_report)
    staged = Model(
        "staged",
        "WITH ids AS (SELECT id FROM {{ ref('prices') }}) SELECT DISTINCT * FROM ids",
        cached=True,
    )
    parities = Model(
        "parities",
        "SELECT DISTINCT id % 2 AS parity FROM {{ ref('staged') }} WHERE id > 0",
    )
    project = Project(
        ["prices"], [staged, parities], rules=[NotNull("filled", "staged", "id")]
    )
    prices = SilverTable(lake, "prices", BATCH_ROW_SCHEMA)
    prices.append(
        make_df(
            spark,
            [("a", time_at(0), key, key, None, 1.0) for key in range(5)],
            BATCH_ROW_SCHEMA,
        )
    )
    report_df = build_project(project, lake).select("node", "row_count")
    assert_rows(report_df, [("staged", 5), ("parities", 2), ("filled", 0)])
    assert ["InMemoryRelation" in plan for plan in plans] == [True, True]
    assert not spark.catalog.isCached(lake.catalog.full_name("staged"))
    prices.append(
        make_df(spark, [("a", time_at(1), 1, 9, None, 1.0)], BATCH_ROW_SCHEMA)
    )
    assert lake.catalog.table("staged").count() == 6


def test_multiple_unique_rules_are_evaluated_alongside_other_rules(spark):
    df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (None, "b"), (None, "b"), (2, None)],
        "id long, code string",
    )
    rules = [
        Unique("ids", "t", "id"),
        Unique("codes", "t", "code"),
        NotNull("filled", "t", "code"),
    ]
    report_df = rule_report(rules, lambda _: df).drop("passed")
    assert_rows(report_df, [("ids", 5, 2), ("codes", 5, 3), ("filled", 5, 1)])
    assert_rows(rule_report(rules[:1], lambda _: df.limit(0)), [("ids", 0, 0, True)])
