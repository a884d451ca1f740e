"""Helpers for comparing operators with plain Python versions of what they compute."""

from __future__ import annotations

import os
import random

import pytest


@pytest.fixture(scope="session")
def documents(spark, sf_small):
    """The documents table as a DataFrame and as plain rows."""
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet"))
    return docs, docs.collect()


#: Texts made up for the tests: null, empty, blank, very short, repeated, odd white space and letters.
ODD_TEXTS = [
    None, "", "   \n\t ", "word", "word", "123 !!! ###", "a\x1cb c\u0085d   e", "é ́ ß İ ﬁ 漢字",
    "one two three four five six seven eight nine ten",
    "one two three four five six seven eight nine ten",
    "a b c d e a b c d e\n\na b\na b", "x" * 5000, "the end\n", "<|endoftext|> it's 's",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts under numbers, a null key, a repeated key and columns with clashing names."""
    rows = [(i, t, "en" if i % 2 else None, 0.5, "x", i) for i, t in enumerate(ODD_TEXTS)]
    rows += [(None, "one two three four five", "en", None, None, None), (3, "another version of it", "en", 1.0, "", 1)]
    schema = "doc_id long, text string, lang string, score double, host string, n long"
    return spark.createDataFrame(random.Random(1).sample(rows, len(rows)), schema)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
