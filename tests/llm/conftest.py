"""Fixtures for the corpus tests."""

import pytest

from clicktide.llm import embedding_dedup, jaccard_links
from clicktide.llm.links import compare_in_tiles


@pytest.fixture
def compared_rows(monkeypatch):
    """Return a list that records the input row count of each ``compare_in_tiles`` call."""
    row_counts = []

    def compare_spy(members, *args):
        row_counts.append(members.count())
        return compare_in_tiles(members, *args)

    for module in (embedding_dedup, jaccard_links):
        monkeypatch.setattr(module, "compare_in_tiles", compare_spy)
    return row_counts
