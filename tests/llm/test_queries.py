"""Tests for the built-in corpus queries: SQL equivalence for exact queries and schema checks for the rest."""

import hashlib
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lakeweir.llm import queries, queries_sql
from tests.support.compare import assert_matches_sql, assert_rows

SQL_EQUIVALENTS = {
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.repeated_bytes: queries_sql.REPEATED_BYTES,
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP,
    queries.similar_embeddings: queries_sql.SIMILAR_EMBEDDINGS,
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES,
}
FIRST_COLUMNS = {
    queries.source_mix: "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
    queries.document_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.token_lengths: "n_tokens:bigint,documents:bigint",
    queries.toxicity_grades: "doc_id:bigint,severity:double,grade:bigint,p_toxic:double,toxic:boolean",
}


@pytest.fixture(scope="module")
def folder(sample_root, tmp_path_factory):
    """Copy the smallest sample dataset and append edge-case rows. The email/IP address is synthetic."""
    data_dir = tmp_path_factory.mktemp("corpus")
    sample_dir = sample_root / "sf0.001"
    vector = pq.read_table(sample_dir / "embeddings.parquet")["embedding"][0].as_py()
    vectors = [
        vector,
        vector,
        [value + 0.02 for value in vector],
        [value + 0.05 for value in vector],
        [0.0] * 64,
        None,
    ]
    extra_rows = {
        "documents": [
            {"doc_id": 900 + n, "text": text}
            for n, text in enumerate(["é 10.0.0.1@a.bc", None, "", "é"])
        ],
        "embeddings": [
            {"vec_id": 900 + n, "embedding": embedding}
            for n, embedding in enumerate(vectors)
        ],
    }
    for name, rows in extra_rows.items():
        table = pq.read_table(sample_dir / f"{name}.parquet")
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            data_dir / f"{name}.parquet",
        )
    for name in ("benchmark", "labels"):
        shutil.copy(sample_dir / f"{name}.parquet", data_dir)
    return str(data_dir)


@pytest.mark.parametrize("query", SQL_EQUIVALENTS)
def test_query_matches_sql(spark, folder, query):
    assert_matches_sql(query(spark, folder), SQL_EQUIVALENTS[query], folder)


@pytest.mark.parametrize("query", FIRST_COLUMNS)
def test_query_returns_expected_schema_and_document_count(spark, folder, query):
    result_df = query(spark, folder)
    assert result_df.schema.simpleString().startswith(f"struct<{FIRST_COLUMNS[query]}")
    assert sum(row.asDict().get("documents", 1) for row in result_df.collect()) == 204


def test_pii_report_sorts_spans_by_start_then_kind(spark, folder):
    def make_row(doc_id, counts, spans):
        return doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans

    expected = [
        make_row(900, (1, 1, 0, 0), "email:2:15,ip:2:10"),
        make_row(901, (0, 0, 0, 0), ""),
    ]
    assert_rows(
        queries.pii_report(spark, folder).filter("doc_id IN (900, 901)"), expected
    )
