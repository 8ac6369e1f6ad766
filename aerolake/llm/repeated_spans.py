"""Removing passages that occur more than once anywhere in a corpus.

A byte goes when some string of ``LENGTH`` bytes that covers it also starts
at another place, in any document. A suffix array would find such strings, but
their order doesn't matter, only which are equal. So nothing is sorted by its
leading bytes: strings are grouped by hashes of ever more of their bytes, and
whatever stands alone is dropped after each pass:

1. The first key is one gram of ``GRAM`` bytes inside each string: the one
   with the smallest hash. Neighbouring strings mostly share it, so a whole run
   of them makes one row, and equal strings always have equal grams.
2. The next key is the text that a run covers. Runs that agree are repeated as
   a whole, and one of them stands for all from here on.
3. Runs that share the gram and not the text may still have some strings in
   common, as where a copied passage begins. They are cut into blocks of
   ``BLOCK`` strings, whose keys are the bytes common to the whole block, then
   the text it covers; what is still open is compared string by string.

Strings are compared by 64-bit hashes of their bytes. Before each shuffle a
bitmap of fixed size leaves out most rows that have no partner; it only saves
work, the result doesn't depend on it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.llm.storage import stored
from aerolake.llm.textbytes import byte_chunks

LENGTH = 200
GRAM = 64
#: Bytes hashed at once; the running sums and ranks take some fifty times as much memory.
CHUNK_BYTES = 1 << 19
BLOCK = 16
#: Bitmaps have 2 ** WORD_BITS words of 64 bits, 8 MB.
WORD_BITS = 20

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_TABLE = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=_U) * _U(2) + _U(1)
_POWERS = [np.ones(1, _U), np.ones(1, _U)]


def _powers(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least n of each; kept for the next call."""
    if len(_POWERS[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            factors = np.full(n, base, _U)
            factors[0] = 1
            _POWERS[i] = np.multiply.accumulate(factors)
    return _POWERS


class _Hashes:
    """Hashes of any strings of one byte array, from running sums."""

    def __init__(self, data: np.ndarray):
        up, self.down = _powers(len(data) + 1)
        self.sums = np.concatenate([np.zeros(1, _U), np.cumsum(_TABLE[data] * up[:len(data)], dtype=_U)])

    def __call__(self, start: np.ndarray | slice, stop: np.ndarray | slice) -> np.ndarray:
        found = (self.sums[stop] - self.sums[start]) * self.down[start]
        found ^= found >> _U(32)
        found *= _U(0xD6E8FEB86659FD93)
        return found ^ (found >> _U(29))


def runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cut the places where strings of LENGTH bytes start into runs with the same gram.

    Returns per run: the text it is in, its first place there, its number of
    places, how far the gram is from the first place, and the hashes of the gram
    and of all the text it covers.
    """
    places = len(data) - LENGTH + 1
    # a place is good if its string ends within the same text
    length = np.diff(offsets)
    starts = np.maximum(length - LENGTH + 1, 0)
    total = int(starts.sum())
    if places <= 0 or not total:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    text = np.repeat(np.arange(len(length)), starts)
    at = np.arange(total) - np.repeat(np.cumsum(starts) - starts, starts) + offsets[text]
    hashes = _Hashes(data)
    grams = len(data) - GRAM + 1
    bits = _U(grams.bit_length())
    rank = hashes(slice(0, grams), slice(GRAM, GRAM + grams))
    low = ((rank >> bits) << bits) | np.arange(grams, dtype=_U)
    span, want = 1, LENGTH - GRAM + 1
    while span < want:  # the smallest of twice as many grams each time
        step = min(span, want - span)
        low = np.minimum(low[:len(low) - step], low[step:])
        span += step
    chosen = (low[at] & ((_U(1) << bits) - _U(1))).astype(np.int64)
    new = np.ones(total, bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, total))
    begin = at[first]
    return text[first], begin - offsets[text[first]], count, chosen[first] - begin, rank[chosen[first]].astype(np.int64), hashes(begin, begin + count + LENGTH - 1).astype(np.int64)


_RUN = "row long, place int, count int, anchor int, gram long, covered long"


def _run_batch(*columns: np.ndarray) -> pa.RecordBatch:
    kinds = (np.int64, np.int32, np.int32, np.int32, np.int64, np.int64)
    return pa.RecordBatch.from_arrays([pa.array(c.astype(k)) for c, k in zip(columns, kinds)], [f.split()[0] for f in _RUN.split(", ")])


def _runs_of(bitmap: np.ndarray | None):
    """Runs of each text; only those whose gram the bitmap has, if there is one."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["row"].to_numpy()
            for row, data, offsets in byte_chunks(batch["text"], CHUNK_BYTES):
                found = runs(data, offsets)
                if bitmap is not None:
                    kept = _has(bitmap, found[4])
                    found = tuple(c[kept] for c in found)
                yield _run_batch(ids[row + found[0]], *found[1:])
    return find


def _blocks_of(width: int):
    """The runs listed for each text, cut into blocks of ``width`` strings at fixed distances from the gram."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text, listed in zip(batch["row"].to_pylist(), batch["text"], batch["listed"]):
                hashes = _Hashes(np.frombuffer(text.as_py().encode(), np.uint8))
                begin, count, anchor = (np.array(c, np.int64) for c in zip(*(r.values() for r in listed.as_py())))
                place = np.repeat(begin - (np.cumsum(count) - count), count) + np.arange(count.sum())
                gram = np.repeat(begin + anchor, count)
                number = (gram - place) // width
                new = np.ones(len(place), bool)
                new[1:] = (number[1:] != number[:-1]) | (gram[1:] != gram[:-1])
                first = np.flatnonzero(new)
                size = np.diff(np.append(first, len(place)))
                start, core = place[first], gram[first] - number[first] * width
                yield _run_batch(np.full(len(first), row), start, size, gram[first] - start,
                                 hashes(core, core + LENGTH - width + 1), hashes(start, start + size + LENGTH - 1))
    return cut


def _bitmap(keys: DataFrame) -> np.ndarray:
    """Mark well-mixed longs ``key`` in a bitmap of fixed size."""
    word, bit = F.shiftrightunsigned("key", 64 - WORD_BITS), F.expr("shiftleft(1L, cast(key & 63 as int))")
    marked = keys.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bitmap = np.zeros(1 << WORD_BITS, np.int64)
    bitmap[marked["word"].to_numpy()] = marked["bits"].to_numpy()
    return bitmap


def _has(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return (bitmap[keys.view(_U) >> _U(64 - WORD_BITS)] >> (keys & 63) & 1).astype(bool)


def _marked(bitmap: np.ndarray, key: Column) -> Column:
    def look(keys: pa.Array) -> pa.Array:
        return pa.array(_has(bitmap, keys.to_numpy()))

    look.__annotations__ = {"keys": pa.Array, "return": pa.Array}
    return F.arrow_udf(look, "boolean")(key)


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "text", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    for batch in batches:
        out = []
        for doc_id, text, spans in zip(batch["doc_id"].to_pylist(), batch["text"], batch["spans"].to_pylist()):
            data, kept, at, removed, count = (text.as_py() or "").encode(), [], 0, 0, 0
            for start, stop in sorted((s["start"], s["stop"]) for s in spans or ()):
                if start > at or not count:
                    kept.append(data[at:start])
                    count += 1
                    at = start
                removed += max(0, stop - at)
                at = max(at, stop)
            kept.append(data[at:])
            rest = b"".join(kept)
            out.append((doc_id, rest, len(data), removed, count, hashlib.sha256(rest).hexdigest()))
        columns = zip(*out) if out else [()] * len(names)
        types = [batch.schema.field("doc_id").type, pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def _repeated_grams(found: DataFrame) -> DataFrame:
    """Grams of more than one run, and whether all their runs cover the same text."""
    return (found.groupBy("gram").agg(F.count("*").alias("n"), (F.min("covered") == F.max("covered")).alias("alike"))
            .filter("n > 1").select("gram", "alike"))


def _settled(shared: DataFrame) -> tuple[DataFrame, DataFrame]:
    """From runs with repeated grams: the spans repeated as a whole, and by text the runs still to be cut."""
    span = [F.col("place").alias("start"), (F.col("place") + F.col("count") + (LENGTH - 1)).alias("stop")]
    mixed = shared.filter("NOT alike")
    covered = mixed.groupBy("gram", "covered").agg(F.count("*").alias("n"), F.min(F.struct("row", "place", "count", "anchor")).alias("one"))
    copied = covered.filter("n > 1").select("gram", "covered")
    whole = shared.filter("alike").select("row", *span).unionByName(mixed.join(copied, ["gram", "covered"], "left_semi").select("row", *span))
    return whole, covered.groupBy("one.row").agg(F.collect_list(F.struct("one.place", "one.count", "one.anchor")).alias("listed"))


def repeated(texts: DataFrame) -> DataFrame:
    """Where strings of LENGTH bytes recur, for rows (row, text) with distinct numbers ``row``.

    Returns (row, start, stop) in bytes; spans may touch and overlap.
    """
    grams = stored(_repeated_grams(texts.mapInArrow(_runs_of(None), _RUN)), "repeated_grams")
    bitmap = _bitmap(grams.select(F.col("gram").alias("key")))
    shared = stored(texts.mapInArrow(_runs_of(bitmap), _RUN).join(grams, "gram"), "repeated_runs")
    spans, rest = _settled(shared)
    for width in (BLOCK, 1):
        rest = stored(rest, "repeated_rest")
        asked = texts.filter(_marked(_bitmap(rest.select(F.xxhash64("row").alias("key"))), F.xxhash64("row")))
        blocks = stored(asked.join(rest, "row").select("row", "text", "listed").mapInArrow(_blocks_of(width), _RUN), "repeated_blocks")
        whole, rest = _settled(blocks.join(_repeated_grams(blocks), "gram"))
        spans = spans.unionByName(whole)
    return spans


def remove_repeated(documents: DataFrame) -> DataFrame:
    """Cut all repeated passages out of the documents.

    Returns one row per document: doc_id, text (the remaining bytes), n_bytes,
    n_removed, n_spans (runs of removed bytes) and kept_sha256. Nulls count as
    empty texts, repeated rows and ids as documents of their own. A cut may
    split a character, so the remaining text is binary.
    """
    # numbered once and stored: a scan that is planned again may be split, and so numbered, in another way
    numbered = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("row", F.monotonically_increasing_id())
    rows = stored(numbered, "repeated_texts", compression="zstd")
    spans = stored(repeated(rows.select("row", "text")).groupBy("row").agg(F.collect_list(F.struct("start", "stop")).alias("spans")), "repeated_spans")
    touched = _marked(_bitmap(spans.select(F.xxhash64("row").alias("key"))), F.xxhash64("row"))
    marked = rows.withColumn("touched", touched)
    cut = marked.filter("touched").join(spans, "row", "left").select("doc_id", "text", "spans")
    untouched = marked.filter("NOT touched").select("doc_id", "text", F.lit(None).cast(spans.schema["spans"].dataType).alias("spans"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    return cut.unionByName(untouched).mapInArrow(
        _without, f"doc_id {kind}, text binary, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
