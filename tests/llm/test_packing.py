"""Packed sequences hold every piece once, without overlap, at permitted lengths."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from aerolake.llm import jobs, packing
from aerolake.llm.mixing import word_count
from tests.llm.rows import data_folder, documents_at, no_documents, odd_documents


def check_plan(rows, sizes: dict[int, int]) -> float:
    """Assert that a plan is whole and valid; return the share of sequence tokens that hold text."""
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append((r["start"], r["size"]))
        sequences[r["sequence"]].append((r["offset"], r["size"], r["sequence_length"]))
    assert pieces.keys() == sizes.keys()
    for doc_id, own in pieces.items():
        at = 0
        for start, size in sorted(own):
            assert start == at
            at += size
        assert at == sizes[doc_id]
    held = room = 0
    for own in sequences.values():
        (length,) = {s[2] for s in own}
        at = 0
        for offset, size, _ in sorted(own):
            assert offset == at
            at += size
        assert at <= length == next(n for n in packing.LENGTHS if n >= at)
        held, room = held + at, room + length
    return held / room


def test_whole_table_is_packed_tightly(spark):
    sizes = {i: len((t or "").encode().split()) for i, t, _ in documents_at(spark, "sf0.1")}
    assert check_plan(jobs.packed_sequences(spark, data_folder("sf0.1")).collect(), sizes) > 0.97


def test_best_fit_takes_the_fullest_sequence():
    where, offset, capacity = packing.pack_block([300, 60, 39, 200], (100, 400))
    assert where[0] == 0 and capacity == [400, 400]
    assert where[1] == 0 and offset[1] == 300  # 100 tokens left there, 200 in the other
    assert where[2] == 0 and offset[2] == 360


def test_sequences_shrink_to_their_contents():
    assert packing.pack_block([10], (16, 64, 256))[2] == [16]


@pytest.mark.parametrize("seed", range(3))
def test_random_blocks(seed):
    rng = random.Random(seed)
    sizes = [rng.randrange(0, 4097) for _ in range(500)]
    where, offset, capacity = packing.pack_block(sizes)
    spans = sorted((w, o, s) for w, o, s in zip(where, offset, sizes))
    for (w, o, s), (v, p, _) in zip(spans, spans[1:]):
        assert w != v or o + s <= p
    assert all(o + s <= capacity[w] for w, o, s in spans)


def test_odd_rows(spark):
    rows = odd_documents(spark).filter("doc_id < 10").select("doc_id", word_count("text").alias("size"))
    check_plan(packing.pack(rows).collect(), {r["doc_id"]: r["size"] for r in rows.collect()})
    both = odd_documents(spark).filter("doc_id = 10 or doc_id is null").select("doc_id", word_count("text").alias("size"))
    assert packing.pack(both).count() == 3  # repeated rows and null ids are placed one by one
    assert packing.pack(no_documents(spark).selectExpr("doc_id", "n_chars as size")).count() == 0


@pytest.mark.parametrize("sizes", [[500] * 40, [1000] * 30 + [20] * 5, [2040] * 9, [300, 700, 900, 1500] * 20, [4096, 1, 1], []])
def test_lengths_are_chosen_for_the_pieces_at_hand(sizes):
    cost = lambda capacity: sum(map(packing.sequence_cost, capacity))
    together = cost(packing.pack_block(sizes)[2])
    for usual in packing.LENGTHS:
        one = packing._best_fit(sizes, packing.LENGTHS, lambda size: max(usual, next(n for n in packing.LENGTHS if n >= size)))
        assert together <= cost(one[2])


def test_every_length_can_open():
    for length in packing.LENGTHS:
        choose = packing._least_cost([length - 9], packing.LENGTHS)
        assert choose(length - 9) == length


def brute_force_cost(sizes, lengths):
    """The least cost over all ways to share few pieces among sequences."""
    def share(rest, bins):
        if not rest:
            return sum(packing.sequence_cost(next(n for n in lengths if n >= b)) for b in bins)
        options = [bins[:i] + [b + rest[0]] + bins[i + 1:] for i, b in enumerate(bins) if b + rest[0] <= lengths[-1]]
        return min(share(rest[1:], o) for o in [*options, [*bins, rest[0]]])
    return share(sizes, [])


def test_cost_is_near_the_least_possible():
    rng = random.Random(5)
    for _ in range(40):
        sizes = [rng.randrange(1, 4097) for _ in range(7)]
        assert sum(map(packing.sequence_cost, packing.pack_block(sizes)[2])) <= 1.25 * brute_force_cost(sizes, packing.LENGTHS)
