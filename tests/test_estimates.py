"""Tests that compare sketch estimates with exact results and evaluate the duration model on held-out runs."""

import math
import statistics
from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lakeweir.functions.times import utc_literal
from lakeweir.operators import durations
from lakeweir.operators.discovery import get_listed_versions
from lakeweir.operators.versions import compute_approx_profile
from lakeweir.plans import common_sql, runs, runs_sql, silver
from lakeweir.sources.tables import read_table
from tests.support.compare import sort_rows, collect_sorted_rows, run_duckdb

EXAMPLE_SCHEMA = "format string, size_bytes bigint, actual_seconds double"


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_sql = f"""
        SELECT {common_sql.table_name("source_key")}, count(*), count(*) - count(id_transaccion),
               count(DISTINCT id_transaccion), count(DISTINCT id_cliente), count(DISTINCT id_producto)
        FROM transaction_rows GROUP BY 1
    """
    exact_rows = sort_rows(run_duckdb(exact_sql, data_dir)[1])
    for approx_row, exact_row in zip(
        collect_sorted_rows(silver.approx_table_profile(spark, data_dir)),
        exact_rows,
        strict=True,
    ):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05)


def test_distinct_counts_stay_accurate_when_cardinality_exceeds_sketch_size(spark):
    df = spark.range(900_000).selectExpr(
        "id % 7 || '/t.csv' AS source_key", "id % 300000 AS id", "NULL AS nothing"
    )
    ((_, row_count, _, id_cardinality, null_col_cardinality),) = collect_sorted_rows(
        compute_approx_profile(df, "id", {"ids": "id", "none": "nothing"})
    )
    assert (row_count, id_cardinality, null_col_cardinality) == (
        900_000,
        pytest.approx(300_000, rel=0.05),
        0,
    )


def test_delay_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    delays_sql = f"""
        SELECT ended_at, ingest_utc FROM run_history JOIN ({runs_sql.RUN_TAG_TIMES}) USING (run_id)
        WHERE status = 'SUCCESS' AND tag_state = 'valid' AND ended_at IS NOT NULL
    """
    delays_by_day = defaultdict(list)
    for ended_at, uploaded_at in run_duckdb(delays_sql, data_dir)[1]:
        delays_by_day[ended_at.date()].append((ended_at - uploaded_at).total_seconds())
    approx_rows = collect_sorted_rows(runs.approx_ingest_delay(spark, data_dir))
    assert {row[0] for row in approx_rows} == set(delays_by_day)
    for day, count, max_delay, *quantiles in approx_rows:
        delays = sorted(delays_by_day[day])
        assert (count, max_delay) == (len(delays), delays[-1])
        for probability, estimate in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            min_rank = math.floor((probability - 0.005) * count)
            max_rank = math.ceil((probability + 0.005) * count + 1)
            assert (
                delays[max(min_rank, 1) - 1]
                <= estimate
                <= delays[min(max_rank, count) - 1]
            )


def test_duration_model_outperforms_median_baseline_on_held_out_runs(
    spark, sample_root
):
    data_dir = str(sample_root / "sf0.01")
    versions_df = get_listed_versions(read_table(spark, data_dir, "bucket_listings"))
    examples_df = durations.get_run_durations(
        read_table(spark, data_dir, "run_history"), versions_df
    )
    train_df = examples_df.filter(
        F.col("started_at") < utc_literal(datetime(2025, 10, 29))
    )
    median = train_df.agg(F.median("actual_seconds")).first()[0]
    predictions = collect_sorted_rows(runs.run_duration_model(spark, data_dir))
    assert len(predictions) == examples_df.count() - train_df.count() > 50
    model_mae = statistics.mean(
        abs(actual - predicted) for *_, actual, predicted in predictions
    )
    assert model_mae <= 0.9 * statistics.mean(
        abs(actual - median) for *_, actual, _ in predictions
    )


def test_duration_model_is_robust_to_outliers(spark):
    typical_runs = [("csv", 2**power, 3 + 2**power / 1000) for power in range(8, 20)]
    model = durations.fit(
        spark.createDataFrame(
            [*typical_runs * 3, ("csv", 2**10, 90_000.0)], EXAMPLE_SCHEMA
        )
    )
    files_df = spark.createDataFrame(
        [("csv", 50_000, None), ("xlsx", 0, None)], EXAMPLE_SCHEMA
    )
    assert [
        row[-1] for row in collect_sorted_rows(durations.predict(files_df, model))
    ] == pytest.approx([53, 3])


def test_prediction_is_null_without_training_data(spark):
    files_df = spark.createDataFrame([("csv", 1, None)], EXAMPLE_SCHEMA)
    assert collect_sorted_rows(
        durations.predict(files_df, durations.fit(files_df.limit(0)))
    ) == [("csv", 1, None, None)]
