"""Tests for filtering documents by id with broadcast and shuffle joins."""

import pytest

from lakeweir.llm import corpus
from lakeweir.llm.corpus import join_findings, semi_join_ids, anti_join_ids
from lakeweir.scratch import materialize
from tests.support.compare import assert_rows, get_query_plan

IDS = [
    None,
    -(2**63),
    -65,
    -64,
    -1,
    0,
    1,
    1,
    31,
    32,
    63,
    64,
    127,
    2**32,
    2**32 + 1,
    2**63 - 1,
]


@pytest.mark.parametrize("limit", [100, 20, -1], ids=["ids", "masks", "shuffle"])
@pytest.mark.parametrize("listed", [IDS[0::2], IDS[1::2]])
def test_semi_anti_and_left_joins_match_rows_by_id(spark, monkeypatch, listed, limit):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", limit)
    listed = [*listed, *range(1000, 1040)]
    docs = spark.createDataFrame(
        [(doc_id, "a", "b") for doc_id in IDS],
        "doc_id long, stretch string, mask string",
    )
    docs = materialize(docs)
    findings = materialize(
        spark.createDataFrame(
            [(doc_id, True) for doc_id in listed], "doc_id long, found boolean"
        )
    )
    lookup_ids = set(listed) - {None}
    assert_rows(
        semi_join_ids(docs, findings),
        [(doc_id, "a", "b") for doc_id in IDS if doc_id in lookup_ids],
    )
    assert_rows(
        anti_join_ids(docs, findings),
        [(doc_id, "a", "b") for doc_id in IDS if doc_id not in lookup_ids],
    )
    assert_rows(
        join_findings(docs, findings, ["doc_id"]),
        [(doc_id, "a", "b", doc_id in lookup_ids or None) for doc_id in IDS],
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("step", "join"), [(2, "BroadcastHashJoin"), (64, "SortMergeJoin")]
)
def test_shuffles_documents_only_when_id_bitmasks_exceed_broadcast_limit(
    spark, monkeypatch, step, join
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", 10)
    matched = semi_join_ids(
        spark.range(100_000).toDF("doc_id"),
        spark.range(0, 320 * step, step).toDF("doc_id"),
    )
    assert join in get_query_plan(matched) and matched.count() == 320
