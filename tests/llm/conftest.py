"""Fixtures that lower batch size limits so small tables exercise the large-table code paths."""

import pytest

from blocktally.llm import batches
from blocktally.llm.jaccard import verify


@pytest.fixture
def small_batches(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_SIZE", 20_000)
    monkeypatch.setattr(verify, "BLOCK_SETS", 24)
