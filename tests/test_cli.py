"""Tests for the CLI, using a small lake of synthetic files."""

import pytest

from lakeweir.cli import main
from tests.support.compare import assert_rows
from tests.support.files import time_at, drop, make_parquet_file


@pytest.fixture
def run(spark, lake, tmp_path_factory):
    """Run a command with an empty catalog to simulate a new process, and return its result."""

    def run_command(name, *args):
        output_path = tmp_path_factory.mktemp("command") / "result"
        options = [
            "--database",
            f"{lake.catalog.database}_{output_path.parent.name}",
            "--output",
            str(output_path),
        ]
        assert main([name, lake.root, *args, *options], spark) == 0
        return spark.read.parquet(str(output_path))

    return run_command


def test_new_sessions_see_latest_merges_and_compactions_under_same_table_names(
    lake, run
):
    query = "SELECT (SELECT sum(cantidad) FROM merged_transactions) AS merged, sum(n) AS hourly FROM parquet_by_hour"
    for version, expected_totals in [(1, (1, 1)), (2, (2, 3))]:
        drop(
            lake,
            (
                "ingest/ventas.csv",
                time_at(version),
                b"id_transaccion,cantidad\nt1,%d\n" % version,
            ),
        )
        drop(
            lake,
            (
                f"landing/parquet/{version}.parquet",
                time_at(version),
                make_parquet_file(n=[version]),
            ),
        )
        run("load", "transaction_files")
        assert_rows(run("merge", "merged_transactions"), [(1,)])
        run("organize")
        assert_rows(run("sql", query), [expected_totals])


def test_hourly_dataset_maintenance_commands(lake, run):
    drop(
        lake,
        *[
            (f"loose/{name}.parquet", time_at(0), make_parquet_file(n=[1, 2]))
            for name in "ab"
        ],
    )
    drop(
        lake,
        (
            "hours/year=2025/month=10/day=20/hour=09_tmp/c.parquet",
            time_at(0),
            make_parquet_file(n=[3]),
        ),
    )
    run("organize", "--dataset", "hours", "--prefix", "loose", "--max-files", "1")
    run("relocate", "--dataset", "hours", "--prefix", "loose")
    run("repair", "--dataset", "hours")
    history_df = run("compact", "--dataset", "hours", "--every-hour").select(
        "fate", "files", "rows"
    )
    assert_rows(
        history_df,
        [
            ("absorbed", 1, 2),
            ("relocated", 1, None),
            ("promoted", 1, 1),
            ("rewritten", 3, 5),
        ],
    )


def test_query_command_prints_builtin_query_result(spark, awkward_dir, capsys):
    assert main(["query", "table_name_collisions", awkward_dir], spark) == 0
    assert "a_b" in capsys.readouterr().out


def test_sql_command_reports_missing_table(spark, lake, capsys):
    assert (
        main(
            [
                "sql",
                lake.root,
                "SELECT * FROM absent",
                "--database",
                lake.catalog.database,
            ],
            spark,
        )
        == 1
    )
    assert "absent" in capsys.readouterr().err
