"""Fingerprints: successors, edits and order."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from aerolake.llm import fingerprints, jobs
from tests.llm.rows import data_folder, documents_at, no_documents, odd_documents


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_document_meets_its_successor(spark, folder):
    rows = sorted((i, t or "") for i, t, _ in documents_at(spark, folder))
    want = {}
    for (i, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        changed = text[:len(text) - len(text) // 2] + following[:len(text) // 2]
        want[i] = (len(text), hashlib.sha256(changed.encode()).hexdigest())
    got = jobs.neighbour_fingerprints(spark, data_folder(folder)).collect()
    assert len(got) == len(rows)
    assert {r["doc_id"]: (r["n_chars"], r["edited_sha256"]) for r in got} == want
    assert sum(r["near_edited"] for r in got) > 5 * sum(r["near_next"] for r in got)


def test_order_counts():
    lines = [hashlib.sha256(bytes([i])).hexdigest() + ". " for i in range(60)]
    text = fingerprints.signature("".join(lines).encode())
    near = fingerprints.signature("".join(lines[:30] + ["One new line. "] + lines[30:]).encode())
    shuffled = fingerprints.signature("".join(lines[::-1]).encode())
    assert fingerprints.likeness(text, text) == 1
    assert fingerprints.likeness(text, near) > 0.8 > 0.6 > fingerprints.likeness(text, shuffled)


def test_odd_rows(spark):
    assert fingerprints.compare_neighbours(odd_documents(spark)).count() == 12
    assert fingerprints.compare_neighbours(no_documents(spark)).count() == 0
    prints = odd_documents(spark).select("text", fingerprints.fingerprint().alias("f")).collect()
    assert len({r["f"] for r in prints if not r["text"]}) == 1


def test_sparse_ids_make_few_ranges(spark):
    rows = spark.range(3000).selectExpr("xxhash64(id) as doc_id", "'a' as text")
    laid = fingerprints.with_successors(rows).filter("not borrowed")
    spans = sorted((r["low"], r["high"]) for r in laid.groupBy("range").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).collect())
    assert 5 < len(spans) < 20
    assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


def test_repeated_ids_give_one_result(spark):
    rows = spark.range(300).selectExpr("id div 3 as doc_id", "concat('text ', sha2(string(id), 256)) as text")
    runs = [sorted(map(tuple, fingerprints.compare_neighbours(rows.repartition(n)).collect())) for n in (1, 3, 7)]
    assert len(runs[0]) == 300 and runs[0] == runs[1] == runs[2]


def test_more_documents_make_more_ranges(spark, monkeypatch):
    rows = spark.range(3000).selectExpr("id * 7 as doc_id", "concat('text ', id) as text")
    want = sorted(map(tuple, fingerprints.compare_neighbours(rows).collect()))
    monkeypatch.setattr(fingerprints, "RANGES", 8)
    monkeypatch.setattr(fingerprints, "RANGE_ROWS", 50)
    largest = fingerprints.with_successors(rows).groupBy("range").count().agg(F.max("count"), F.count("*")).first()
    assert largest[0] <= 60 and largest[1] >= 50
    assert sorted(map(tuple, fingerprints.compare_neighbours(rows).collect())) == want
