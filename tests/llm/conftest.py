import pytest


@pytest.fixture()
def documents(spark):
    """A function that makes a document table; every further column clashes with a name that operators add."""

    def make(rows):
        kinds = "doc_id long, text string, source string, shard string, size int, target string, score int, id int, row string, copies int"
        return spark.createDataFrame([(i, text, source, "x", 1, "y", 2, 3, "z", 4) for i, text, source in rows], kinds)

    return make
