"""Document fingerprints that feel edits: order MinHash.

A set-based MinHash can't tell a text from its own shuffled sentences. Here
each k-mer is numbered by its occurrence, hashed, and dealt to one of ``BINS``
bins; each bin selects its ``SELECTED`` smallest, puts them back in the order
in which they stand in the text and hashes that sequence. Two bins agree only
where both the k-mers and their order agree, so the share of agreeing bins
falls with edit distance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm.storage import stored

#: Bytes in a k-mer.
KMER = 8
BIN_BITS = 6
BINS = 1 << BIN_BITS
#: K-mers whose order a bin records; the selection below is written for two.
SELECTED = 2
#: Ranges of ids that documents are dealt to, whatever the ids are.
RANGES = 2000
#: Documents that one task lays out at most, unless ids are very uneven.
RANGE_ROWS = 100_000

_U = np.uint64
_EDGES = np.arange(BINS, dtype=_U) << _U(64 - BIN_BITS)


def _mix(x: np.ndarray) -> np.ndarray:
    x = x * _U(0x9E3779B97F4A7C15)
    x ^= x >> _U(32)
    x *= _U(0xD6E8FEB86659FD93)
    return x


def signature(text: bytes) -> np.ndarray:
    """One 16-bit number per bin; 0 for a bin without k-mers, so all 0 for an empty text.

    A text shorter than a k-mer counts as one, filled up with zeros.
    """
    if not text:
        return np.zeros(BINS, np.uint16)
    n = max(1, len(text) - KMER + 1)
    content = _mix(np.ndarray(n, "<u8", text.ljust(KMER, b"\0"), strides=(1,)))
    place_bits = _U(n.bit_length())
    place = (_U(1) << place_bits) - _U(1)
    index = np.arange(n, dtype=_U)
    # sorted by content, then place: the distance from the first of a run is the occurrence
    runs = np.sort((content & ~place) | index)
    at = runs & place
    runs >>= place_bits
    first = np.zeros(n, _U)
    first[1:] = np.where(runs[1:] != runs[:-1], index[1:], _U(0))
    numbered = _mix(content[at] + (index - np.maximum.accumulate(first)))
    ranked = np.sort((numbered & ~place) | at)
    start = np.searchsorted(ranked, _EDGES)
    stop = np.append(start[1:], n)
    one = ranked[np.minimum(start, n - 1)] & place
    two = np.where(stop - start > 1, ranked[np.minimum(start + 1, n - 1)] & place, one)
    earlier, later = content[np.minimum(one, two)], content[np.maximum(one, two)]
    sequence = (_mix(earlier * _U(3) + later) >> _U(48)).astype(np.uint16)
    return np.where(stop > start, np.maximum(sequence, 1), 0).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of bins that agree, of those that either text fills; 1 for two empty texts."""
    filled = (a != 0) | (b != 0)
    return float(((a == b) & filled).sum() / filled.sum()) if filled.any() else 1.0


def written(sig: np.ndarray) -> str:
    return sig.astype(">u2").tobytes().hex()


def fingerprint(text: str | Column = "text") -> Column:
    """The signature of each text as 256 hex digits; null counts as empty."""
    def signatures(texts: pa.Array) -> pa.Array:
        return pa.array([written(signature((t.as_py() or "").encode())) for t in texts], pa.string())

    signatures.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(signatures, "string")(text)


def id_ranges(documents: DataFrame) -> Column:
    """Number of the range that a doc_id is in, -1 for null.

    Up to RANGES ranges hold about equally many documents. Where they would hold
    more than RANGE_ROWS, each is cut further in even steps of the id.
    """
    shares = [i / RANGES for i in range(1, RANGES)]
    n, cuts, low, high = documents.agg(F.count("*"), F.percentile_approx("doc_id", shares), F.min("doc_id"), F.max("doc_id")).first()
    bounds = np.unique(np.array((cuts or [])[::max(1, 256 * RANGES // max(n, 1))], np.int64))
    steps = -(-n // (RANGES * RANGE_ROWS))
    if steps > 1 and cuts:
        edges = [low, *bounds.tolist(), high]
        between = [a + (b - a) * i // steps for a, b in zip(edges, edges[1:]) for i in range(1, steps)]
        bounds = np.unique(np.concatenate([bounds, np.array(between, np.int64)]))

    def number(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, ids.fill_null(0).to_numpy(zero_copy_only=False), "right").astype(np.int64))

    number.__annotations__ = {"ids": pa.Array, "return": pa.Array}
    return F.when(F.col("doc_id").isNull(), F.lit(-1).cast("long")).otherwise(F.arrow_udf(number, "long")("doc_id"))


def with_successors(documents: DataFrame) -> DataFrame:
    """Lay documents out so that each one's successor by doc_id follows it in the same partition.

    Returns (range, borrowed, doc_id, text), sorted by the first three. Ids are
    cut into ranges; the first document of each range also ends the range
    before, as a borrowed row, and the first of all ends the last one. So texts
    are shuffled once, and no task needs more than one range. Rows without an
    id come first, repeated ids follow each other in the order of their texts.
    """
    rows = documents.select(id_ranges(documents).alias("range"), "doc_id", "text")
    firsts = rows.groupBy("range").agg(F.min("doc_id").alias("first"))
    order = Window.orderBy("range")
    before = F.coalesce(F.lag("range").over(order), F.max("range").over(Window.partitionBy()))
    # stored, so that its size is known: a join planned without it would shuffle all texts once more
    firsts = stored(firsts.select("first", before.alias("range")), "range_starts")
    borrowed = rows.drop("range").join(firsts, F.col("doc_id").eqNullSafe(F.col("first"))).select("range", F.lit(True).alias("borrowed"), "doc_id", "text")
    laid = rows.select("range", F.lit(False).alias("borrowed"), "doc_id", "text").unionByName(borrowed)
    return laid.repartition("range").sortWithinPartitions("range", "borrowed", F.col("doc_id").asc_nulls_first(), F.col("text").asc_nulls_first())


def edited(text: str, following: str) -> str:
    """The text with its second half (rounded down) replaced by as much of the following one."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def compare_neighbours(documents: DataFrame) -> DataFrame:
    """Fingerprint each document, its edited text and its successor, and compare them.

    Returns one row per document: doc_id, n_chars, edited_sha256 (of the edited
    text), fingerprint, edited_fingerprint, near_edited, near_next.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_id = text = own = None
        waiting = False
        for batch in batches:
            out = []
            for borrowed, next_id, next_text in zip(batch["borrowed"].to_pylist(), batch["doc_id"].to_pylist(), batch["text"]):
                next_text = next_text.as_py() or ""
                if not waiting and borrowed:
                    continue  # a further borrowed row: the last document has its successor already
                following = signature(next_text.encode())
                if waiting:
                    changed = edited(text, next_text).encode()
                    sig = signature(changed)
                    out.append((doc_id, len(text), hashlib.sha256(changed).hexdigest(), written(own), written(sig), likeness(own, sig), likeness(own, following)))
                waiting = not borrowed
                doc_id, text, own = next_id, next_text, following
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * 7, types)], names)

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    return with_successors(documents).mapInArrow(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
