"""Shared fixtures for the corpus operator tests."""

import pytest

from gridseries.llm import hot_keys


@pytest.fixture(autouse=True)
def narrow_lanes(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the hot-key threshold to a few dozen rows so that small corpora also exercise salted joins."""
    monkeypatch.setattr(hot_keys, "_LANE_ROWS", 32)
    monkeypatch.setattr(hot_keys, "_ONE_IN", 2)
