"""SimHash fingerprints and components against all-pairs comparison."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from aerolake.llm import components, jobs, simhash
from tests.llm.rows import data_folder, documents_at, no_documents, odd_documents


def slow_fingerprint(text: str | None) -> int:
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    votes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in votes) > len(votes)) if votes else 0


def slow_components(prints: dict[int, int], bits: int = 2) -> dict[int, int]:
    """Smallest key reachable over fingerprints that differ in few bits."""
    root = {k: k for k in prints}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    keys = sorted(prints)
    for i, a in enumerate(keys):
        for b in keys[:i]:
            if (prints[a] ^ prints[b]).bit_count() <= bits:
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {k: find(k) for k in keys}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table(spark, folder):
    prints = {i: slow_fingerprint(t) for i, t, _ in documents_at(spark, folder)}
    want = slow_components(prints)
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in jobs.simhash_components(spark, data_folder(folder)).collect()}
    assert got == {i: (f"{prints[i]:016x}", want[i]) for i in prints}


def test_crowded_neighbourhoods_lose_no_link(spark):
    """Chains and clouds of fingerprints that share one half, too many to compare in pairs."""
    rng = random.Random(3)
    prints = []
    for centre in (rng.getrandbits(64) for _ in range(4)):
        prints += [centre ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(60)]
        prints += [centre & ~0xFFFFFFFF | rng.getrandbits(32) for _ in range(60)]
    table = dict(enumerate(prints))
    rows = spark.createDataFrame([(i, p - (1 << 64) if p >> 63 else p) for i, p in table.items()], "doc_id long, print long")
    got = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(rows).collect()}
    assert got == slow_components(table)


def test_odd_rows(spark):
    rows = odd_documents(spark).select("doc_id", simhash.fingerprint("text").alias("print"))
    got = simhash.near_duplicates(rows).collect()
    assert len(got) == 12
    same = {r["doc_id"]: r["component_id"] for r in got}
    assert same[1] == same[2] == same[10] == same[None] == 1
    assert same[3] == same[4] == same[5] == 3  # no words: fingerprint zero, linked like any other
    empty = no_documents(spark).select("doc_id", simhash.fingerprint("text").alias("print"))
    assert simhash.near_duplicates(empty).count() == 0


def test_long_chains_shrink_to_one_component(spark):
    links = [(i, i + 1) for i in range(200)] + [(500, 501), (501, 500), (7, 7)]
    got = {r["node"]: r["root"] for r in components.smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 201)}, 501: 500}
