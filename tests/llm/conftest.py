import pytest

from housebook.llm.queries import load_default_tokenizer


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure({"spark.sql.shuffle.partitions": 3})


@pytest.fixture(scope="session")
def tokenizer():
    return load_default_tokenizer()


@pytest.fixture
def no_broadcasts(monkeypatch, configure):
    """Disable broadcast joins to exercise the query plans used for large tables."""
    monkeypatch.setattr("housebook.operators.joins.BROADCAST_LIMIT_BYTES", -1)
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
