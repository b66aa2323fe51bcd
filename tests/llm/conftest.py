import pytest


@pytest.fixture(scope="session")
def documents(spark, sf_mid):
    return spark.read.parquet(f"{sf_mid}/documents.parquet")


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Texts made up for the tests: nulls, blanks, repeated rows, a very long text, a clashing column."""
    long_text = " ".join(f"w{i % 997} x{i}" for i in range(30_000))
    base = "one two three four five six seven eight nine ten eleven twelve"
    texts = [None, "", "  \n\t ", "word", "two words", base, base, base.upper(), f"{base} {base} {base}",
             long_text, long_text + " end", "a  b\n\n c d été, don't 12.5!", "### " * 50, "!!!"]
    rows = [(i, t, None if i % 4 == 0 else "en", i) for i, t in enumerate(texts)]
    rows += [(None, base, "en", 1), (3, "word", "en", 3), (3, "word", "en", 3)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score long")


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string, score long")
