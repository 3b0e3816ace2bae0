import random

import pytest

from roadplume.llm import layout


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)


@pytest.fixture
def no_broadcasts(monkeypatch):
    """Force lookups to use the code path for tables that are too large to broadcast."""
    monkeypatch.setattr(layout, "MAX_BROADCAST_FILE_BYTES", -1)
