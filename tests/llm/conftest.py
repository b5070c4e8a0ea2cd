import pytest

SCHEMA = "doc_id long, text string, lang string, source string, kept string, key string"


@pytest.fixture(scope="session")
def corpus(spark):
    """Makes a corpus of (doc_id, text) rows, with columns whose names the operators use themselves."""

    def make(rows, source=lambda i: f"s{i % 3}"):
        return spark.createDataFrame(
            [(i, t, "en", source(i or 0), None, "x") for i, t in rows], SCHEMA
        )

    return make
