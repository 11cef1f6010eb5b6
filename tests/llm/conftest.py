import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [f"w{i}x{i * 7 % 13}" for i in range(400)]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: null and empty texts, ties, near and exact copies, and a very long text."""
    base = " ".join(WORDS[:120])
    texts = [None, "", "  \n\t ", "123 !!", base, base, base.replace("w7x", "changed", 1), "one two", "one two",
             "\n".join(f"line {i} of this text" for i in range(9)), "\n".join(f"line {i} of this text" for i in range(3, 9)) + "\nend",
             " ".join(WORDS) * 60, "Released under the MIT License. " * 3]
    rows = [(i, t, "en" if i % 2 else None, ["a", "b", None][i % 3], None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
