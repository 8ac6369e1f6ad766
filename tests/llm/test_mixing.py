"""Source targets, words taken and curriculum order."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from aerolake.llm import jobs, mixing
from tests.llm.rows import data_folder, documents_at, no_documents, odd_documents


def slow_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Share by weight, stop full sources, share their excess again until none is above."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + ([None] if None in sizes else [])
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    full: set = set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        among = sum(w for s, w in weight.items() if s not in full) or 1
        target = {s: 3 * sizes[s] if s in full else left * weight[s] / among for s in names}
        over = {s for s in names if s not in full and target[s] > 3 * sizes[s]}
        if not over:
            return target
        full |= over


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_sources_reach_their_targets(spark, folder):
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, _ in documents_at(spark, folder)}
    totals: dict = defaultdict(int)
    source = {i: s for i, _, s in documents_at(spark, folder)}
    for i, s in source.items():
        totals[s] += size[i]
    want = slow_targets(totals)
    taken: dict = defaultdict(int)
    rows = jobs.source_mix(spark, data_folder(folder)).collect()
    assert len(rows) == len(size)
    for r in rows:
        s = source[r["doc_id"]]
        assert (r["size"], r["source_size"]) == (size[r["doc_id"]], totals[s])
        assert r["target"] == pytest.approx(want[s])
        assert r["taken"] in {k * r["size"] for k in range(4)}
        taken[s] += r["taken"]
    for s in totals:
        assert taken[s] == pytest.approx(want[s], rel=0.02), s


def test_full_sources_pass_their_excess_on(spark):
    sizes = {"a": 10, "b": 1000, "c": 20, "d": 5, None: 400, "é": 0}
    frame = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(mixing.ranked_weights(frame)).collect()}
    assert got == pytest.approx(slow_targets(sizes))


def test_weights_change_over_training(spark):
    """Words asked for up to a time follow the integral of each source's line."""
    rows = spark.createDataFrame([(i, "abc"[i % 3], 10) for i in range(3000)], "doc_id long, source string, size long")
    times = (mixing.mix(rows, jobs.weighted_targets(rows)).filter("passes > 0")
             .withColumn("n", F.explode(F.sequence(F.lit(0), F.col("passes") - 1)))
             .select("source", mixing.demand_time(F.col("n")).alias("t")).collect())
    for source, begin in (("a", 1.5), ("b", 1.0), ("c", 0.5)):
        own = [r["t"] for r in times if r["source"] == source]
        for t in (0.25, 0.5, 0.75):
            assert sum(x < t for x in own) / len(own) == pytest.approx(begin * t + (1 - begin) * t * t, abs=0.01)


def test_documents_are_repeated_and_ordered(spark):
    docs = odd_documents(spark).withColumns({"passes": F.lit("mine"), "time": F.lit(1)})
    sizes = docs.select("doc_id", "source", mixing.word_count("text").alias("size"))
    mixed = mixing.mix(sizes, jobs.weighted_targets(sizes))
    assert mixed.count() == docs.count()
    ordered = mixing.in_training_order(docs, mixed)
    assert ordered.columns == docs.columns
    assert {r["passes"] for r in ordered.collect()} <= {"mine"}
    none = no_documents(spark).select("doc_id", "source", F.lit(1).cast("long").alias("size"))
    assert mixing.mix(none, jobs.weighted_targets(none)).count() == 0
