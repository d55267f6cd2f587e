import os
import tempfile

import pytest


@pytest.fixture(scope="module")
def documents(spark):
    """Make a documents table; the extra column clashes with names used inside operators."""

    def make(rows):
        rows = [(i, text, "en" if i is None or i % 2 else None, "s1", None, "x") for i, text in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, digest string")

    return make


@pytest.fixture(scope="module")
def odd_rows():
    """Null ids, null, empty, blank and very long texts, and repeated rows."""
    long = " ".join(f"word{i % 977}" for i in range(30_000))
    return [(1, "One two three four five."), (2, None), (3, ""), (4, " \n\t "), (5, long), (5, long), (6, long + " end"), (None, "No id here"), (7, "a  b   c")]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="ratewise-llm-")
