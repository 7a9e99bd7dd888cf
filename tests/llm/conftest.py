"""Fixtures of the corpus tests: the tokenizer file and a table of awkward documents."""

from __future__ import annotations

import os

import pytest

from vecsearch.llm.queries import byte_bpe


@pytest.fixture(scope="session")
def bpe():
    return byte_bpe()


@pytest.fixture(scope="session")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Made-up documents: null, empty, long, repeated, odd white space and special strings."""
    prose = "The quiet harbour waited for the tide, and small boats turned with it. "
    return {0: None, 1: "", 2: " ", 3: "one", 4: prose * 3, 5: prose * 3, 6: prose * 400, 7: "a" * 3000, 8: "two  spaces\n\n and\ttabs ",
            9: "x<|endoftext|> y", 10: "日本語 écrit ß 😀 \u0085\x1c", 11: prose * 8 + "tail", 12: "head " + prose * 8, 13: prose * 3 + "!"}


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The documents with an extra column whose name an operator also uses."""
    rows = [(i, t, "en", i) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING, kept BIGINT").repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
