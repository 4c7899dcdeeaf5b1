"""Small document tables with the odd rows every corpus operator must take."""

import pytest

SCHEMA = "doc_id bigint, text string, score string, rule string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """NULLs in each column, an empty and a very long text, a repeated row, and columns named like results."""
    prose = " ".join(f"word{n} stands here" for n in range(40))
    rows = [(1, prose, "a", None), (2, None, None, None), (3, "", "b", "x"), (4, "one", "c", "y"), (5, prose, "d", "z"),
            (6, "many words " * 30_000, "e", None), (7, "row twice", "f", None), (7, "row twice", "f", None),
            (None, prose + " more", "g", None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
