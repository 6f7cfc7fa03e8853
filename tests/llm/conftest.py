import pytest

CLASHING = ["score", "size", "copies", "row", "key", "digest", "bits", "kept", "rank", "length", "gone_id", "taken_id", "label_id"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents with null, empty, very long and repeated texts, and columns named like an operator's own."""
    long_text = " ".join(f"word{i % 977} and{i}" for i in range(60_000))
    texts = [(1, None), (2, ""), (3, " \n\t "), (4, long_text), (5, "Hello World again, my friend"), (6, "hello world AGAIN, my friend"),
             (7, "hello world again, my friend\n"), (8, "one"), (9, "one"), (9, "one"), (None, "one"), (11, "É é   ß 語 \U0001f600"), (12, "é É   ß 語")]
    rows = [(d, t, None if i % 4 == 0 else "en", None if i % 3 == 0 else f"src{i % 2}", *[str(i)] * len(CLASHING)) for i, (d, t) in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, " + ", ".join(f"{c} string" for c in CLASHING)
    return spark.createDataFrame(rows, schema)
