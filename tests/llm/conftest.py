import pytest


@pytest.fixture(scope="session")
def documents(spark, small):
    return spark.read.parquet(f"{small}/documents.parquet")


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) pairs, with columns whose names the operators use themselves."""

    def make(rows):
        return spark.createDataFrame(
            [(i, t, "en", "web", None if t is None else len(t), "x", 1) for i, t in rows],
            "doc_id long, text string, lang string, source string, n_chars long, row string, score int")

    return make
