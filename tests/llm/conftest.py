"""Shared fixtures for the corpus tests."""

import pytest

from barvault.llm import joins
from barvault.llm.pieces import PieceModel
from barvault.llm.queries import load_piece_model


@pytest.fixture(params=["broadcast", "salted"])
def join_strategy(
    request: pytest.FixtureRequest, monkeypatch: pytest.MonkeyPatch
) -> None:
    """Run a test once with broadcast joins, and once with broadcasting disabled and many keys salted as hot keys."""
    if request.param == "salted":
        monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
        monkeypatch.setattr(joins, "ROWS_PER_SALT", 5)


@pytest.fixture(scope="session")
def piece_model() -> PieceModel:
    return load_piece_model()


@pytest.fixture(scope="session")
def corpus_dir(sample_root) -> str:
    return str(sample_root / "sf0.01")
