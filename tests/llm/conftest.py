import pytest

# Made up for the tests: nulls, an empty text, repeated rows, a long text, and columns named like internal ones.
SCHEMA = "doc_id long, text string, lang string, source string, score double, row string, key long"


@pytest.fixture(scope="session")
def odd_docs(spark):
    base = "one two three four five six seven eight nine ten eleven twelve"
    long = " ".join(f"word{i % 900}" for i in range(20_000))
    texts = [(1, base), (1, base), (2, base + " thirteen"), (3, None), (4, ""), (5, long), (None, "alone"), (6, "x" * 3000),
             (7, " \n\t "), (8, "É ß İ 漢字 \U0001f600")]
    return spark.createDataFrame(
        [(i, t, None if i == 4 else "en", "a" if i != 2 else None, 0.5, "r", 7) for i, t in texts], SCHEMA
    )


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
