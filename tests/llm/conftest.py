"""Small odd rows that every corpus operator must take."""

import pytest

ROWS = "doc_id long, text string, lang string, source string, n_chars long, words string, fp string, key string"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Nulls in every column, an empty text, repeated rows and ids, clashing column names, a long text."""
    plain = " ".join(f"word{i} goes here" for i in range(40))
    rows = [(1, plain, "en", "a", len(plain), "x", "y", "z"), (1, plain, "en", "a", len(plain), "x", "y", "z"),
            (1, "another text", "en", "a", 12, None, None, None), (2, "", "en", None, 0, "x", "y", "z"),
            (3, None, None, "b", None, None, None, None), (None, plain + " end", None, None, None, None, None, None),
            (4, "long " * 200_000, "en", "b", 1_000_000, "x", "y", "z")]
    return spark.createDataFrame(rows, ROWS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], ROWS)
