import pytest


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents made up for the tests: nulls, empty and long texts, repeats, and columns named like results."""
    words = " ".join(f"w{i}" for i in range(4000))
    texts = [None, "", " ", "\n\n", "same text here", "same text here", "Same text here", "the cat sat on the mat " * 30, words, words + " end",
             "été  à\tla plage\n\nline\nline\nline", "<|endoftext|> x<|endoftext|>", "日本語 テスト \U0001f600", "a \x1c b\x85 c  d \t\n e"]
    rows = [(i, t, "x", 1, True) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "no id", "x", 1, True), rows[4]],
                                 "doc_id long, text string, digest string, n_words int, kept boolean").repartition(3)
