import pytest


@pytest.fixture(scope="session")
def sample_corpus(data_root) -> str:
    """Return the path to a sample dataset of about 1,000 documents."""
    return str(data_root / "sf0.01")
