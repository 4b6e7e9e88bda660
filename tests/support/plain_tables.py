"""Expected results for the query across all stored tables, built from the reference implementations of their jobs."""

import math
import re
from collections import defaultdict
from contextlib import suppress
from datetime import date

from lakeweir.plans import silver_sql
from tests.support import plain_parquet, plain_uploads
from tests.support.compare import run_duckdb


def sql_across_stored_tables(data_dir):
    hourly_tables = [
        *plain_parquet.partitioned_tables_by_hour(data_dir).values(),
        *plain_parquet.landing_tables_by_hour(data_dir).values(),
    ]
    sales_by_table = [
        [row[5:8] for row in plain_uploads.ingest_transaction_files(data_dir)],
        [
            list(row.values())[2:5]
            for tables in hourly_tables
            for table in tables
            for row in plain_parquet.extract_transactions(table)
        ],
        [row[2:5] for row in run_duckdb(silver_sql.LATEST_TRANSACTIONS, data_dir)[1]],
    ]
    rows_by_day = defaultdict(list)
    for table_index, rows in enumerate(sales_by_table):
        for customer_id, sold_at, units in rows:
            rows_by_day[sold_at and sold_at.date()].append(
                (table_index, customer_id, units, None)
            )
    batches_sql = f"SELECT fecha, valor FROM ({silver_sql.BATCH_MERGE_ACTIONS}) WHERE action != 'deleted'"
    for date_text, value in run_duckdb(batches_sql, data_dir)[1]:
        rows_by_day[_parse_date(date_text)].append(
            (
                3,
                None,
                None,
                value if value is not None and math.isfinite(value) else None,
            )
        )
    for day, rows in rows_by_day.items():
        table_indices, customer_ids, *measures = (
            [value for value in column if value is not None] for column in zip(*rows)
        )
        yield day, *map(table_indices.count, range(4)), len(set(customer_ids)), *[
            sum(values) if values else None for values in measures
        ]


def _parse_date(text):
    if re.fullmatch(" *[0-9]{4}-[0-9]{2}-[0-9]{2} *", text or ""):
        with suppress(ValueError):
            return date.fromisoformat(text.strip())
    return None
