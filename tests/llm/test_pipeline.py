"""Stages of the corpus pipeline on small tables."""

from __future__ import annotations

import random

import corpus_pipeline
from aerolake.llm.storage import stored
from tests.llm.rows import DOCUMENTS
from tests.llm.test_packing import check_plan


def test_near_copies_are_dropped_one_by_one(spark):
    """Made-up texts: documents that share an id, or have none, stay unless they are near copies themselves."""
    near, other = "the cat sat on the mat and slept", "a train left the station late at night"
    third, fourth = "seven boats lay in the old harbour", "rain fell on the hills all through may"
    rows = [(1, near), (None, near.upper()), (None, other), (5, near.title()), (5, third), (None, fourth), (None, fourth.upper())]
    docs = stored(spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in rows], DOCUMENTS), "near_copies")
    left = corpus_pipeline.without_near_copies(spark, docs, "")
    assert left.columns == docs.columns
    got = [(r["doc_id"], r["text"].lower()) for r in left.collect()]
    assert sorted(got, key=str) == sorted([(1, near), (None, other), (5, third), (None, fourth)], key=str)


def test_sequences_follow_the_training_order(spark):
    rng = random.Random(3)
    sizes = {i: rng.randrange(1, 900) for i in range(12_000)}
    rows = spark.createDataFrame([(i, "w " * n, "en", "a", 2 * n) for i, n in sizes.items()], DOCUMENTS)
    docs = stored(rows.repartitionByRange(5, "doc_id").sortWithinPartitions("doc_id"), "ordered")
    plan = corpus_pipeline.packed(spark, docs, "").collect()
    assert check_plan(plan, sizes) > 0.97
    trained = [r["doc_id"] for r in sorted(plan, key=lambda r: (r["sequence"], r["offset"]))]
    assert max(abs(place - doc_id) for place, doc_id in enumerate(trained)) < 4_000


def test_targets_are_met_without_ids(spark):
    """Made-up documents, half of them without an id and some sharing one."""
    rng = random.Random(6)
    rows = [(None if i % 2 else i % 500, "w " * rng.randrange(20, 60), "en", "abc"[i % 3], i) for i in range(6_000)]
    docs = stored(spark.createDataFrame(rows, DOCUMENTS), "unnamed")
    taken = {}
    for r in corpus_pipeline.mixed(spark, docs, "").collect():
        taken[r["source"]] = taken.get(r["source"], 0) + len(r["text"].split())
    total = sum(len(text.split()) for _, text, *_ in rows)
    for source, share in (("a", 1 / 6), ("b", 2 / 6), ("c", 3 / 6)):
        assert abs(taken[source] / (share * total) - 1) < 0.02
