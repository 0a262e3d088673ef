import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Make a documents table from texts; ids count from 0."""

    def made(texts, start=0):
        return spark.createDataFrame([(start + n, t, "en", "s", len(t or "")) for n, t in enumerate(texts)], DOCUMENTS)

    return made
