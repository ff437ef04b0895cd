import pytest


@pytest.fixture
def documents(spark):
    """Make a documents table, with an extra column whose name operators use themselves."""
    def make(texts, source="web", start=0):
        rows = [(start + i if i is not None else None, t, "en", source, len(t or ""), "kept") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, copies string")
    return make


@pytest.fixture
def words():
    """Made-up sentences of distinct words: words(seed, n)."""
    def make(seed, n):
        return " ".join(f"w{(seed * 7919 + i * 104729) % 1000003}" for i in range(n))
    return make
