import pytest

ROW = "doc_id bigint, text string, lang string, source string, n_chars bigint, doc string, hash string, part string"


@pytest.fixture()
def docs(spark):
    """Documents invented for a test, with columns whose names the operators use inside."""

    def make(texts, ids=None):
        ids = range(len(texts)) if ids is None else ids
        rows = [(i, t, None, "s", len(t or ""), "x", None, "y") for i, t in zip(ids, texts)]
        return spark.createDataFrame(rows, ROW).repartition(3)

    return make
