"""Finding passages of test questions and answers in a corpus.

A document is contaminated where it repeats ten words in a row of a test item,
or a whole item of fewer words. All such windows of all items go into one
Aho-Corasick automaton, which reads each document once, whatever the number of
windows, and reports every one of them.

Texts are compared as words: digits, letters and everything beyond ASCII, with
A-Z in lower case. While a text is normalised, the place of each byte is kept, so
matches are reported as stretches of the original text.

Every task builds the automaton from the items' texts. A test set with more than
``PART_BYTES`` of text is searched for in parts, one pass over the documents for
each, so tasks never need more memory for a larger set.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.llm.storage import stored
from aerolake.llm.textbytes import byte_chunks

WINDOW = 10
#: Text of test items in one automaton, which takes about 400 times as much memory.
PART_BYTES = 1 << 20

_WORD = np.zeros(256, np.uint8)
for _c in (*range(48, 58), *range(97, 123), *range(128, 256)):
    _WORD[_c] = _c
_WORD[65:91] = _WORD[97:123]
_SPACE, _BREAK = 32, 10

FOUND = "struct<n_words:bigint,spans:array<struct<start:int,stop:int,first_word:int,words:int>>,items:array<string>>"
_FOUND = pa.struct([
    ("n_words", pa.int64()),
    ("spans", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("first_word", pa.int32()), ("words", pa.int32())]))),
    ("items", pa.list_(pa.string()))])


def _normalised(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts as words between single spaces, each text after a line break, and every byte's place in ``raw``.

    The place of a space is the end of the word before it.
    """
    # a line break and a space before each text, a space after it
    at = np.stack([offsets[:-1], offsets[:-1], offsets[1:]], 1).ravel()
    letters = np.insert(_WORD[raw], at, np.tile(np.array([_BREAK, 0, 0], np.uint8), len(offsets) - 1))
    places = np.insert(np.arange(len(raw)), at, at)
    gap = letters == 0
    keep = ~gap
    keep[1:] |= ~gap[:-1]
    letters = np.where(gap, np.uint8(_SPACE), letters)
    return letters[keep], places[keep]


def _windows(text: str) -> set[str]:
    """The windows of a normalised text, each with a space on both sides."""
    words = text.split()
    return {f" {' '.join(words[i:i + WINDOW])} " for i in range(max(len(words) - WINDOW, 0) + 1)} if words else set()


class _Searcher:
    """The automaton over the windows of test items, and a scan of whole batches."""

    def __init__(self, items: list[tuple[str, str]]):
        texts = pa.array([text for _, text in items], pa.large_string())
        owners: dict[str, set[str]] = defaultdict(set)
        for row, raw, offsets in byte_chunks(texts):
            letters, _ = _normalised(raw, offsets)
            for (name, _), text in zip(items[row:], letters.tobytes().decode("latin-1").split("\n")[1:]):
                for window in _windows(text):
                    owners[window].add(name)
        self.items = [sorted(names) for names in owners.values()]
        self.words = np.array([window.count(" ") - 1 for window in owners], np.int64)
        self.automaton = ahocorasick.Automaton()
        for number, window in enumerate(owners):
            self.automaton.add_word(window, number)
        self.automaton.make_automaton()

    def scan(self, texts: pa.Array) -> Iterator[dict]:
        """For each text: its words, the stretches that test items share, and those items."""
        for _, raw, offsets in byte_chunks(texts):
            letters, places = _normalised(raw, offsets)
            breaks = np.flatnonzero(letters == _BREAK)
            ends = np.flatnonzero(letters == _SPACE)
            # the first space of a text stands before its first word
            first = np.searchsorted(ends, breaks)
            counts = np.diff(np.append(first, len(ends))) - 1
            hits: dict[int, list[tuple[int, int]]] = defaultdict(list)
            if len(self.words):
                for end, number in self.automaton.iter(letters.tobytes().decode("latin-1")):
                    hits[int(np.searchsorted(breaks, end)) - 1].append((end, number))
            for doc in range(len(counts)):
                found = {"n_words": int(counts[doc]), "spans": [], "items": []}
                if doc in hits:
                    end, number = np.array(hits[doc]).T
                    last = np.searchsorted(ends, end) - first[doc]
                    found["spans"] = self._stretches(last - self.words[number], last, ends[first[doc]:], places, raw, offsets[doc])
                    found["items"] = sorted({name for n in set(number.tolist()) for name in self.items[n]})
                yield found

    @staticmethod
    def _stretches(start: np.ndarray, stop: np.ndarray, ends: np.ndarray, places: np.ndarray, raw: np.ndarray, begin: int) -> list[dict]:
        """Overlapping windows of words as stretches, with their first and last character in the original."""
        order = np.argsort(start, kind="stable")
        start, reach = start[order], np.maximum.accumulate(stop[order])
        new = np.append(True, start[1:] > reach[:-1])
        stretches, done, at = [], 0, int(begin)
        for a, b in zip(start[new], reach[np.append(new[1:], True)]):
            # characters start at bytes other than 10xxxxxx
            place = [int(places[ends[a] + 1]), int(places[ends[b]])]
            for i, byte in enumerate(place):
                done += int(np.count_nonzero((raw[at:byte] & 0xC0) != 0x80))
                at, place[i] = byte, done
            stretches.append({"start": place[0], "stop": place[1], "first_word": int(a), "words": int(b - a)})
        return stretches


def _merged(old: Column, new: Column) -> Column:
    """What two parts of a test set have in common with a document."""
    return F.struct(new["n_words"].alias("n_words"), F.array_sort(F.concat(old["spans"], new["spans"])).alias("spans"),
                    F.array_sort(F.array_union(old["items"], new["items"])).alias("items"))


def _search(items: list[tuple[str, str]], text: str) -> Column:
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        searcher = _Searcher(items)
        for texts in batches:
            yield pa.array(searcher.scan(texts), _FOUND)

    scan.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(scan, FOUND)(text)


def with_test_passages(documents: DataFrame, items: DataFrame, text: str = "text", part_bytes: int = PART_BYTES) -> DataFrame:
    """Documents with a column ``found``: their words and what they share with test items.

    ``items`` has item_id and text. ``found`` holds n_words, the items' ids in
    text order, and spans: start and stop count characters of the original text,
    first_word and words count its words. Spans from different parts of a large test set may
    overlap. A null text has no words; items without words or id are never found. All other columns of
    the documents stay as they are, except one that is named ``found`` already.
    """
    named = stored(items.filter("item_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("item_id").cast("string").alias("item_id"), "text"), "test_items")
    size = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // part_bytes
    for part in range(parts):
        chosen = named.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        new = _search([tuple(r) for r in chosen], text)
        if not part:
            documents = documents.withColumn("found", new)
        else:
            rows = documents.select(F.struct("*").alias("row"), new.alias("new"), F.col("found").alias("old"))
            documents = rows.select("row.*", _merged(F.col("old"), F.col("new")).alias("merged")).drop("found").withColumnRenamed("merged", "found")
        if parts > 1:
            documents = stored(documents, "test_passages")
    return documents


def words_hit(found: Column) -> Column:
    """How many words lie in any span, those in several counted once."""
    # spans are sorted by their first character, so each adds what lies beyond the furthest one before it
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("words"))

    def add(seen: Column, span: Column) -> Column:
        stop = span["first_word"] + span["words"]
        new = F.greatest(stop - F.greatest(seen["end"], span["first_word"]), F.lit(0))
        return F.struct(F.greatest(seen["end"], stop).alias("end"), (seen["words"] + new).alias("words"))

    return F.aggregate(found["spans"], start, add, lambda seen: seen["words"])
