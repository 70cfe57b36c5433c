import pytest

# Invented words only; every text below is made up for the tests.
ODD_TEXTS = [None, "", " \n\t ", "one", "a b", "é" * 3000, "word " * 3000, "!!! ###", "line\n\n\nline\n"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """NULLs everywhere, repeated rows, an empty and a very long text, and columns named like results."""
    rows = [(i if i != 3 else None, x, None if i % 2 else "en", None if i % 3 == 0 else "host", "x", 7) for i, x in enumerate(ODD_TEXTS)]
    rows += [rows[4], rows[4]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score string, removed_lines int")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
