import os

import pytest

from made_up import DOCUMENT, rows, words


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up documents with nulls, empty, tiny and very long texts, and repeated rows."""
    long = " ".join(words(1, 60_000))
    return rows((None, None, None, None), (None, "some text without an id", "en", "a"), (1, None, "en", "a"), (2, "", None, None),
                (3, " \t\n ", "en", "b"), (4, "x", "en", "b"), (5, "é  ß   z<|endoftext|> a  b\n\n\nc ", "de", "b"),
                (6, long, "en", "a"), (7, long, "en", "c"), (8, "same row", "en", "a"), (8, "same row", "en", "a"),
                (9, "!!! ??? 123", "en", "a"), (10, "a" * 300_000, "en", "a"))


@pytest.fixture(scope="session")
def odd(spark, odd_rows):
    return spark.createDataFrame(odd_rows, DOCUMENT)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENT)


@pytest.fixture(scope="session")
def tokenizer_folder():
    return os.environ["TOKENIZER_DIR"]
