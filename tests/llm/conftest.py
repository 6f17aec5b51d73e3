import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, part int"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up rows: null, empty, blank, very long, equal and nearly equal texts, and columns with clashing names."""
    base = " ".join(f"word{i}" for i in range(60))
    long = " ".join(f"w{i * i % 9973}" for i in range(30_000))
    texts = [None, "", " \n\t ", "one", "ONE", "one two three", base, base, base.replace("word30", "other"), "x " + base, "aaaa" * 200, long, long + " end", "naïve Ünï " * 30]
    return spark.createDataFrame([(i, t, "en", None, None, 1.0, 7) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
