"""Repeated passages against a dictionary of all strings."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from aerolake.llm import jobs, repeated_spans
from tests.llm.rows import data_folder, documents_at, no_documents, odd_documents


def slow_removal(texts: list[bytes], length: int = 200) -> list[tuple]:
    seen = Counter(hash(t[i:i + length]) for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        cut = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[hash(t[i:i + length])] > 1:
                cut[i:i + length] = b"\1" * length
        kept = bytes(c for c, gone in zip(t, cut) if not gone)
        spans = sum(1 for i, gone in enumerate(cut) if gone and not (i and cut[i - 1]))
        out.append((len(t), sum(cut), spans, hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_table(spark, folder):
    rows = documents_at(spark, folder)
    want = {r[0]: w for r, w in zip(rows, slow_removal([(t or "").encode() for _, t, _ in rows]))}
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in jobs.without_repeated_passages(spark, data_folder(folder)).collect()}
    assert got == want


def test_passages_of_all_lengths_and_places(spark):
    """Made-up letters: passages around the threshold, at the edges, overlapping, and repeated within one text."""
    rng = random.Random(5)
    letters = lambda n: "".join(rng.choice("abcdefghij é") for _ in range(n))
    shared = [letters(n) for n in (150, 180, 200, 230, 600)]
    texts = [letters(rng.randrange(400)) + rng.choice(shared) + letters(rng.randrange(300)) + rng.choice(shared)[rng.randrange(60):] for _ in range(80)]
    texts += ["ab" * 300, shared[4], shared[4], "x" * 199, "x" * 200, "x" * 201, ""]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sorted(tuple(r) for r in repeated_spans.remove_repeated(frame).drop("text").collect())
    assert [g[1:] for g in got] == slow_removal([t.encode() for t in texts])


def test_documents_keep_their_spans_when_scans_are_split_anew(spark, tmp_path, monkeypatch):
    """Made-up letters; each pass reads the files in splits of another size."""
    rng = random.Random(8)
    letters = lambda n: "".join(rng.choice("abcdefghij") for _ in range(n))
    shared = letters(300)
    texts = [letters(rng.randrange(300, 900)) + (shared if i % 3 == 0 else "") for i in range(24)]
    folder = str(tmp_path / "documents")
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8).write.parquet(folder)
    store, setting = repeated_spans.stored, "spark.sql.files.maxPartitionBytes"
    sizes = iter(["1k"] + ["128m"] * 20)

    def stored_and_resplit(*args, **options):
        table = store(*args, **options)
        spark.conf.set(setting, next(sizes))
        return table

    monkeypatch.setattr(repeated_spans, "stored", stored_and_resplit)
    try:
        got = sorted(tuple(r) for r in repeated_spans.remove_repeated(spark.read.parquet(folder)).drop("text").collect())
    finally:
        spark.conf.unset(setting)
    assert [g[1:] for g in got] == slow_removal([t.encode() for t in texts])


def test_odd_rows(spark):
    got = repeated_spans.remove_repeated(odd_documents(spark)).collect()
    assert len(got) == 12
    assert {r["doc_id"]: r["n_removed"] for r in got}[9] == 100_000
    assert repeated_spans.remove_repeated(no_documents(spark)).count() == 0
