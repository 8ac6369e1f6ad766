"""Exact duplicates against a plain dictionary of texts."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from aerolake.llm import exact_dedup, jobs
from tests.llm.rows import data_folder, documents_at, no_documents, odd_documents

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_document_is_judged(spark, folder):
    groups = defaultdict(list)
    rows = documents_at(spark, folder)
    for doc_id, text, _ in rows:
        groups[(text or "").translate(LOWER)].append(doc_id)
    want = set()
    for doc_id, text, _ in rows:
        text = (text or "").translate(LOWER)
        ids = groups[text]
        want.add((doc_id, max(ids), len(ids), doc_id == max(ids), hashlib.sha256(text.encode()).hexdigest()))
    got = [tuple(r) for r in jobs.exact_duplicates(spark, data_folder(folder)).collect()]
    assert len(got) == len(rows)
    assert set(got) == want


def test_frequent_texts_are_settled_before_the_shuffle(spark):
    rows = [(i, "copied everywhere" if i % 3 else f"text {i}") for i in range(3000)]
    keys = spark.createDataFrame(rows, "doc_id long, text string").select("doc_id", exact_dedup.text_digest("text").alias("digest"))
    winner = exact_dedup.frequent_winners(keys).filter("copies > 1").collect()
    assert [(r["winner"], r["copies"]) for r in winner] == [(2999, 2000)]
    marked = exact_dedup.mark_copies(keys)
    assert marked.filter("kept").count() == 1001
    assert marked.filter("group_size = 2000 and keep_id = 2999").count() == 2000


def test_one_row_of_each_text_stays_with_all_its_columns(spark):
    # columns named like those that the operator works with
    docs = odd_documents(spark).withColumns({"digest": F.lit("mine"), "winner": F.lit(7), "place": F.lit(None).cast("string")})
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] for r in kept.collect())) == [4, 5, 6, 7, 8, 9, 10]
    assert {r["digest"] for r in kept.collect()} == {"mine"}


def test_empty_table(spark):
    assert exact_dedup.drop_copies(no_documents(spark)).count() == 0
