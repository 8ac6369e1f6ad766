"""Shards: equal texts together, sizes near equal, slots without gaps."""

from __future__ import annotations

import zlib
from collections import defaultdict

import pytest

from aerolake.llm import jobs, sharding
from tests.llm.rows import data_folder, documents_at


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_whole_table(spark, folder):
    texts = {i: (t or "").encode() for i, t, _ in documents_at(spark, folder)}
    rows = jobs.balanced_shards(spark, data_folder(folder)).collect()
    assert len(rows) == len(texts)
    load, slots, home = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in rows:
        text = texts[r["doc_id"]]
        assert (r["size"], r["text_crc32"]) == (len(text) + 1, zlib.crc32(text))
        load[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        home[text].add(r["shard"])
    assert set(load) == set(range(16))
    assert all(len(s) == 1 for s in home.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(load.values()) - min(load.values()) < 0.01 * sum(load.values()) / 16


def test_longest_first_takes_the_least_loaded():
    assert sharding.longest_first([("a", 7), ("b", 6), ("c", 5), ("d", 4), ("e", 3)], 2) == {"a": 0, "b": 1, "c": 1, "d": 0, "e": 0}


def test_one_group_may_hold_most_rows(spark):
    rows = spark.createDataFrame([(i if i % 7 else None, "same" if i % 3 else f"g{i}", 5) for i in range(600)], "doc_id long, group_key string, size long")
    got = sharding.assign_shards(rows, 4).collect()
    assert len(got) == 600
    assert len({r["shard"] for r in got if r["group_key"] == "same"}) == 1
    for shard in range(4):
        own = sorted(r["slot"] for r in got if r["shard"] == shard)
        assert own == list(range(len(own)))
    assert sharding.assign_shards(rows.limit(0), 4).count() == 0
