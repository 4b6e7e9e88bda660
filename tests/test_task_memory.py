"""Tests that task memory stays low when processing many files or large files. All input files are synthetic."""

import io
import random
import tracemalloc

import pyarrow as pa
import pytest

from lakeweir import tasks
from lakeweir.plans import ingestion, uploads
from lakeweir.session import prefer_small_batches, session_settings
from lakeweir.sources.blocks import cut_into_blocks
from lakeweir.sources.csv import read_csv
from lakeweir.sources.tables import table_location
from lakeweir.sources.uploads import decode_uploads, extract_headers
from lakeweir.sources.xlsx import read_xlsx
from tests.support.compare import assert_rows
from tests.support.files import time_at, make_objects_df, make_workbook

MB = 1024 * 1024
MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
FILES, ROWS, TEXT_LENGTH = 300, 4, 30_000


@pytest.fixture
def one_task(spark):
    """Return a session with no explicit Arrow batch size and one shuffle partition, so one task processes all files."""
    session = spark.newSession()
    session.conf.unset(MAX_BATCH_BYTES_KEY)
    session.conf.set("spark.sql.shuffle.partitions", "1")
    return session


@pytest.fixture(scope="module")
def many_workbooks(spark, tmp_path_factory):
    """Return a data directory containing about 20 MB of workbook uploads for a single table."""
    rng = random.Random(1)
    data_dir = str(tmp_path_factory.mktemp("workbooks"))
    content = make_workbook(
        ["n", "note"],
        *[[n, "x" + rng.randbytes(TEXT_LENGTH // 2).hex()[1:]] for n in range(ROWS)],
    )
    files = [
        (f"ingest/{number}/notes.xlsx", time_at(0), content) for number in range(FILES)
    ]
    make_objects_df(spark, *files).write.parquet(
        table_location(data_dir, "ingest_objects")
    )
    return data_dir


@pytest.fixture
def limited_batches(spark, monkeypatch):
    """Patch mapInArrow to fail the task if any input or output batch exceeds 6 MB."""
    dataframe_cls = type(spark.range(0))
    max_bytes = 6 * MB
    original_map_in_arrow = dataframe_cls.mapInArrow

    def check_batch_sizes(batches):
        for batch in batches:
            if batch.nbytes > max_bytes:
                raise ValueError(f"a batch of {batch.nbytes} bytes")
            yield batch

    def map_in_arrow_with_limit(df, func, schema):
        return original_map_in_arrow(
            df,
            lambda batches: check_batch_sizes(func(check_batch_sizes(batches))),
            schema,
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_in_arrow_with_limit)


def test_iter_rows_materializes_large_batch_in_slices():
    batch = pa.record_batch({"n": range(2001), "content": [bytes(10_000)] * 2001})
    tracemalloc.start()
    numbers = [row["n"] for row in tasks.iter_rows([batch[:0], batch])]
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert numbers == list(range(2001))
    assert peak < batch.nbytes / 5


def test_iter_rows_uses_bounded_memory_with_skewed_file_sizes():
    sizes = [10] * 1000 + [2 * MB] * 15 + [10] * 1000
    batch = pa.record_batch(
        {"n": range(len(sizes)), "content": [bytes(size) for size in sizes]}
    )
    tracemalloc.start()
    actual = [(row["n"], len(row["content"])) for row in tasks.iter_rows([batch])]
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert actual == list(enumerate(sizes))
    assert peak < batch.nbytes / 5


def test_large_file_validation_buffers_rows_in_bounded_memory():
    values = [str(number) for number in range(500_000)]
    rows = read_csv(io.BytesIO("\n".join(["n", *values]).encode()))
    tracemalloc.start()
    blocks = cut_into_blocks(lambda: rows)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert [
        text for block in blocks for texts, _ in block["columns"] for text in texts
    ] == values
    assert peak < 32 * MB


@pytest.mark.parametrize("shared", [False, True])
def test_read_xlsx_streams_large_sheet_without_retaining_row_or_string_objects(shared):
    texts = [f"año {number}" for number in range(40_000)]
    stream = io.BytesIO(make_workbook(*[[text] for text in texts], shared=shared))
    tracemalloc.start()
    all_rows_match = all(
        row == (text,) for (row, _), text in zip(read_xlsx(stream), texts, strict=True)
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert all_rows_match
    assert peak < 2 * MB


def test_coalescing_small_batches_uses_bounded_memory():
    baseline_bytes = pa.total_allocated_bytes()
    memory_samples = []

    def generate_single_row_batches():
        for number in range(20_000):
            memory_samples.append(pa.total_allocated_bytes() - baseline_bytes)
            yield pa.record_batch({"n": [number]})

    (coalesced_batch,) = tasks.coalesce_batches(generate_single_row_batches())
    assert coalesced_batch["n"].to_pylist() == list(range(20_000))
    assert max(memory_samples) < 2 * coalesced_batch.nbytes


@pytest.mark.usefixtures("limited_batches")
def test_header_only_files_stay_within_batch_size_limit(one_task):
    files = [
        (f"ingest/{number}.csv", time_at(0), b"x" * TEXT_LENGTH)
        for number in range(FILES)
    ]
    headers_df = extract_headers(decode_uploads(make_objects_df(one_task, *files)))
    assert_rows(headers_df.selectExpr("length(raw_name)"), [(TEXT_LENGTH,)] * FILES)


def test_small_batch_default_survives_temporary_settings_and_respects_explicit_config(
    one_task,
):
    with session_settings(one_task, {MAX_BATCH_BYTES_KEY: 1000}):
        prefer_small_batches(one_task)
        assert one_task.conf.get(MAX_BATCH_BYTES_KEY) == "1000"
    assert one_task.conf.get(MAX_BATCH_BYTES_KEY) == str(4 * MB)
    one_task.conf.set(MAX_BATCH_BYTES_KEY, "2000")
    prefer_small_batches(one_task)
    assert one_task.conf.get(MAX_BATCH_BYTES_KEY) == "2000"


@pytest.mark.usefixtures("limited_batches")
def test_append_by_position_stays_within_batch_size_limit(one_task, many_workbooks):
    results_df = ingestion.append_by_position(one_task, many_workbooks).select(
        "verdict", "inserted_rows"
    )
    assert_rows(results_df, [("created", ROWS), *[("appended", ROWS)] * (FILES - 1)])


@pytest.mark.usefixtures("limited_batches")
def test_table_definitions_stays_within_batch_size_limit(one_task, many_workbooks):
    tables_df = ingestion.table_definitions(one_task, many_workbooks).select(
        "table_name", "object_key", "column_count"
    )
    assert_rows(tables_df, [("notes", "ingest/0/notes.xlsx", 7)])


@pytest.mark.usefixtures("limited_batches")
def test_file_profile_stays_within_batch_size_limit(one_task, many_workbooks):
    profiles_df = uploads.file_profile(one_task, many_workbooks).select(
        "row_count", "column_count", "null_cells"
    )
    assert_rows(profiles_df, [(ROWS, 2, 0)] * FILES)


@pytest.mark.usefixtures("limited_batches")
def test_xlsx_read_cells_stays_within_batch_size_limit(one_task, many_workbooks):
    cells_df = uploads.xlsx_read_cells(one_task, many_workbooks).selectExpr(
        "row_no", "kind", "length(text_value)"
    )
    expected = [
        (n + 1, *cell)
        for n in range(ROWS)
        for cell in [("number", None), ("text", TEXT_LENGTH)]
    ]
    assert_rows(cells_df, expected * FILES)
