import pytest

from lakeweir.llm import corpus, excerpts, jaccard_join, postings


@pytest.fixture
def cramped(monkeypatch, as_if_large):
    """Lower size limits to force large-corpus code paths: hot keys, many tiles and blocks, and no broadcast."""
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr(postings, "HELD_POSTINGS", 200)
    monkeypatch.setattr(excerpts, "CROWDED_HOLDERS", 6)
    monkeypatch.setattr(excerpts, "BLOCK_BYTES", 8000)
    monkeypatch.setattr(jaccard_join, "TILE_SHINGLES", 500)


@pytest.fixture(params=["roomy", "cramped"])
def any_room(request):
    if request.param == "cramped":
        request.getfixturevalue("cramped")
