"""Small document tables with the odd rows that real corpora have."""

from __future__ import annotations

import os

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"

#: Nulls in every column, empty and blank texts, copies that differ in case, a repeated row, accents and a long text.
ODD = [
    (1, "The cat sat on the mat", "en", "a", 22),
    (2, "the CAT sat on the mat", "en", "b", 22),
    (3, None, None, None, None),
    (4, "", "en", "a", 0),
    (5, " \t\n", "fr", None, 3),
    (6, "École É", "fr", "b", 7),
    (7, "école É", "fr", "b", 7),
    (8, "5", None, "c", 1),
    (9, "word " * 20_000, "en", "c", 100_000),
    (10, "the cat sat on the mat", "en", "c", 22),
    (10, "the cat sat on the mat", "en", "c", 22),
    (None, "the cat sat on the mat", "en", "c", 22),
]


def odd_documents(spark):
    return spark.createDataFrame(ODD, DOCUMENTS)


def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)


def data_folder(name: str) -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, name)


def documents_at(spark, name: str) -> list:
    """(doc_id, text) of every document of a test folder."""
    return [tuple(r) for r in spark.read.parquet(os.path.join(data_folder(name), "documents.parquet")).select("doc_id", "text", "source").collect()]
