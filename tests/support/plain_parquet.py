"""Python reference implementations of the Parquet queries. They read file by file and share no logic with the library."""

import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from lakeweir.schemas import CHANNEL_TRANSACTION_SCHEMA

HOUR_KEY_PATTERN = (
    r"silver/parquet_by_hour/year=(\d{4})/month=(\d\d)/day=(\d\d)/hour=(\d\d)%s/[^/]*"
)


def data_files(data_dir, table_name):
    """Yield the key, modification time and Arrow table of every readable Parquet object."""
    for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist():
        if row["object_key"].lower().endswith(".parquet"):
            try:
                table = pq.ParquetFile(pa.BufferReader(row["content"])).read(
                    use_threads=False
                )
            except (pa.ArrowException, OSError):
                continue
            yield row["object_key"], row["last_modified"], table


def extract_transactions(table):
    def read_column(name):
        if name not in table.column_names:
            return [None] * len(table)
        if name != "fecha_evento":
            return table[name].to_pylist()
        ns_per_tick = {"ms": 10**6, "us": 10**3, "ns": 1}[table[name].type.unit]
        return [
            (
                None
                if ticks is None
                else datetime(1970, 1, 1)
                + timedelta(microseconds=ticks * ns_per_tick // 1000)
            )
            for ticks in table[name].cast(pa.int64()).to_pylist()
        ]

    return [
        dict(zip(CHANNEL_TRANSACTION_SCHEMA.names, row))
        for row in zip(*map(read_column, CHANNEL_TRANSACTION_SCHEMA.names))
    ]


def partitioned_tables_by_hour(data_dir, suffix=""):
    tables_by_hour = defaultdict(list)
    for key, _, table in data_files(data_dir, "hourly_objects"):
        if match := re.fullmatch(HOUR_KEY_PATTERN % suffix, key):
            tables_by_hour[tuple(map(int, match.groups()))].append(table)
    return tables_by_hour


def landing_tables_by_hour(data_dir):
    tables_by_hour = defaultdict(list)
    for _, modified, table in data_files(data_dir, "landing_objects"):
        tables_by_hour[modified.timetuple()[:4]].append(table)
    return tables_by_hour


def compute_totals(tables):
    rows = [row for table in tables for row in extract_transactions(table)]
    quantities, event_times, channels = (
        [row[name] for row in rows if row[name] is not None]
        for name in ("cantidad", "fecha_evento", "canal")
    )
    return (
        len(rows),
        sum(quantities) if quantities else None,
        max(event_times, default=None),
        len(channels),
    )


def parquet_read_merged(data_dir):
    for key, _, table in data_files(data_dir, "landing_objects"):
        yield from (
            (key, row_no, *row.values())
            for row_no, row in enumerate(extract_transactions(table), 1)
        )


def parquet_schema_census(data_dir):
    type_names = {
        "int32": "int",
        "int64": "bigint",
        "double": "double",
        "string": "string",
        "bool": "boolean",
    }

    def get_type_name(arrow_type):
        if pa.types.is_dictionary(arrow_type):
            return get_type_name(arrow_type.value_type)
        if pa.types.is_timestamp(arrow_type):
            return f"timestamp_{arrow_type.unit}"
        return type_names.get(str(arrow_type), "other")

    for hour, tables in landing_tables_by_hour(data_dir).items():
        file_counts, row_counts = Counter(), Counter()
        for table in tables:
            for column in table.schema:
                file_counts[column.name, get_type_name(column.type)] += 1
                row_counts[column.name, get_type_name(column.type)] += len(table)
        yield from (
            (datetime(*hour), *key, n, row_counts[key], len(tables), n == len(tables))
            for key, n in file_counts.items()
        )


def organize_hourly(data_dir):
    existing = partitioned_tables_by_hour(data_dir)
    landing = landing_tables_by_hour(data_dir)
    for hour in {*existing, *landing}:
        if (totals := compute_totals(existing[hour] + landing[hour]))[0]:
            yield *hour, len(landing[hour]), (
                1 if landing[hour] else len(existing[hour])
            ), *totals


def stream_organize_hourly(data_dir):
    return [
        (*hour, 1, *totals)
        for hour, tables in landing_tables_by_hour(data_dir).items()
        if (totals := compute_totals(tables))[0]
    ]


def organize_recover_after_stop(data_dir):
    existing = partitioned_tables_by_hour(data_dir)
    staged = partitioned_tables_by_hour(data_dir, "_tmp")
    for hour in {*existing, *staged}:
        action = (
            "none"
            if not staged[hour]
            else "discarded" if existing[hour] else "promoted"
        )
        tables = existing[hour] or staged[hour]
        yield *hour, action, len(tables), *compute_totals(tables)[:2]


def compact_hour_partitions(data_dir):
    """Yield the expected compacted rows. Each partition is small enough for one file, although the limit is two."""
    for hour, tables in partitioned_tables_by_hour(data_dir).items():
        yield from (
            (*hour, *row.values(), 1)
            for table in tables
            for row in extract_transactions(table)
        )
