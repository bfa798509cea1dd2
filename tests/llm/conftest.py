import pytest

from creditloom.llm import relations


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Disable size-based broadcasting so joins use the same plans as on a large corpus."""
    monkeypatch.setattr(relations, "MAX_BROADCAST_ROWS", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
