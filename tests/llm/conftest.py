import pytest

from barloom.llm.frames import BROADCAST_BYTES_KEY


@pytest.fixture(scope="session")
def sample_corpus(sample_market) -> str:
    return sample_market


@pytest.fixture
def no_broadcasts(settings):
    """Disable broadcast joins so small inputs use the same join strategies as a large corpus."""
    settings(BROADCAST_BYTES_KEY, -1)
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
