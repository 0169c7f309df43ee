"""Shared fixtures for the corpus tests."""

import random

import pytest

from reelkin.llm import simhash
from reelkin.operators import tiles


@pytest.fixture
def draw():
    return random.Random(7)


@pytest.fixture
def small_tiles(monkeypatch):
    """Lower the tile size limits so that a few dozen rows trigger tiling."""
    monkeypatch.setattr(simhash, "TILE_SIDE", 40)
    monkeypatch.setattr(tiles, "MEMBERS_PER_TILE", 60)
    monkeypatch.setattr(tiles, "VISITORS_PER_TILE", 45)
