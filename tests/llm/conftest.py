"""Fixtures that make small corpora exercise the code paths used for large ones."""

import pytest

from martwright.llm import blocks


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(blocks, "MIN_BLOCK_BYTES", 500)
