"""Language identification with bit-sliced Bloom filters.

Every language has a Bloom filter of its common n-grams, and all filters share
one table: a slot holds a bit mask with one bit per language. Looking an
n-gram up takes the slots of its hashes and combines their masks, which gives
all the languages that have it at once. A text's n-grams are counted per
language, less the hits that a filter this full gives by chance, and the
language with the most wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm.textbytes import byte_chunks

#: Bytes in an n-gram of letters and single spaces.
GRAM = 5
SLOT_BITS = 19
HASHES = 3
UNKNOWN = "und"

_LETTER = np.full(256, 32, np.uint8)
for _c in (*range(97, 123), *range(128, 256)):
    _LETTER[_c] = _c


def _grams(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (first row, n-grams as numbers, start and stop of each row's n-grams); none crosses two rows."""
    lowered = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    space, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    for row, raw, offsets in byte_chunks(pc.binary_join_element_wise(space, lowered, space, nothing)):
        text = _LETTER[raw]
        keep = np.ones(len(text), bool)
        keep[1:] = (text[1:] != 32) | (text[:-1] != 32)
        keep[offsets[:-1]] = True  # each row keeps its first space
        at = np.concatenate([[0], np.cumsum(keep)])[offsets]
        text = np.concatenate([text[keep], np.zeros(8, np.uint8)])
        grams = np.ndarray(len(text) - 8, "<u8", text, strides=(1,)) & np.uint64((1 << 8 * GRAM) - 1)
        yield row, grams, at[:-1], np.maximum(at[:-1], at[1:] - (GRAM - 1))


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    mixed = grams * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return [(mixed >> np.uint64(64 - SLOT_BITS * (i + 1))) & np.uint64((1 << SLOT_BITS) - 1) for i in range(HASHES)]


@dataclass(frozen=True)
class LanguageModel:
    """Languages and the shared filter table; half a megabyte for up to eight languages."""

    languages: tuple[str, ...]
    masks: tuple[np.ndarray, ...]  # one table per eight languages

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language and the share of corrected hits it has, per text."""
        count = len(self.languages)
        hits = np.zeros((len(texts), count))
        chance = np.array([np.mean(self.masks[i // 8] >> (i % 8) & 1) ** HASHES for i in range(count)])
        for row, grams, start, stop in _grams(texts):
            slots = _slots(grams)
            for table, masks in enumerate(self.masks):
                found = masks[slots[0]]
                for s in slots[1:]:
                    found &= masks[s]
                for i in range(8 * table, min(8 * table + 8, count)):
                    total = np.concatenate([[0], np.cumsum(found >> (i % 8) & 1, dtype=np.int64)])
                    hits[row:row + len(start), i] = total[stop] - total[start] - (stop - start) * chance[i]
        hits = np.maximum(hits / (1 - np.minimum(chance, 0.99)), 0)
        best = hits.argmax(1) if count else np.zeros(len(texts), int)
        total = hits.sum(1)
        share = np.where(total > 0, hits.max(1, initial=0) / np.where(total > 0, total, 1), 0.0)
        lettered = pc.fill_null(pc.match_substring_regex(texts.cast(pa.large_string()), r"\pL"), False).to_numpy(False)
        names = [self.languages[b] if ok and count else UNKNOWN for b, ok in zip(best, lettered)]
        return names, np.where(lettered & (count > 0), share, 0.0)


def _distinct_grams(texts: pa.Array) -> pa.Array:
    sets: list[np.ndarray] = []
    for _, grams, start, stop in _grams(texts):
        sets += [np.unique(grams[a:b]).astype(np.int64) for a, b in zip(start, stop)]
    return pa.array(sets, pa.list_(pa.int64()))


def train(labelled: DataFrame, per_language: int = 500, grams_per_language: int = 20_000) -> LanguageModel:
    """Build the filters from rows (doc_id, text, lang).

    Uses at most ``per_language`` documents of each language, picked by a hash
    of their ids, and keeps the ``grams_per_language`` n-grams that most of
    them have, leaving out those that only one has. Rows without a language are
    ignored; without any labelled row every text is of unknown language.
    """
    spark = labelled.sparkSession
    labels = labelled.filter(F.col("lang").isNotNull()).select("doc_id", "lang")
    order = F.xxhash64("doc_id", F.lit("language sample"))
    # hashes are spread evenly, so these few hold the smallest: one task never ranks a whole language;
    # there is one size a language, and joining by broadcast keeps the others out of the shuffle
    sizes = labels.groupBy(F.col("lang").alias("of")).agg(F.count("*").alias("docs"))
    few = labels.join(F.broadcast(sizes), F.col("lang") == F.col("of")).filter(order / F.lit(2.0 ** 64) + 0.5 <= F.lit(4.0 * per_language) / F.col("docs"))
    nth = F.row_number().over(Window.partitionBy("lang").orderBy(order, "doc_id"))
    picked = [tuple(r) for r in few.withColumn("nth", nth).filter(F.col("nth") <= per_language).select("doc_id", "lang").collect()]
    ids = spark.createDataFrame(picked, labels.schema).distinct().withColumnRenamed("lang", "of")
    sample = labelled.join(F.broadcast(ids), "doc_id").filter("lang = of")
    grams = sample.select("lang", F.explode(F.arrow_udf(_distinct_grams, "array<long>")("text")).alias("gram"))
    counted = grams.groupBy("lang", "gram").count().filter("count > 1")
    common = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "gram"))
    chosen = counted.withColumn("nth", common).filter(F.col("nth") <= grams_per_language).groupBy("lang").agg(F.collect_list("gram").alias("grams")).collect()

    languages = tuple(sorted({lang for _, lang in picked}))
    masks = tuple(np.zeros(1 << SLOT_BITS, np.uint8) for _ in range(0, len(languages), 8))
    for r in chosen:
        i = languages.index(r["lang"])
        for slots in _slots(np.array(r["grams"], np.uint64)):
            masks[i // 8][slots] |= np.uint8(1 << i % 8)
    return LanguageModel(languages, masks)


def language(model: LanguageModel, text: str | Column = "text") -> Column:
    """A struct (lang, score) for each text, from the whole text and nothing else.

    ``und`` with score 0 for null and for texts without letters.
    """
    def predict(texts: pa.Array) -> pa.Array:
        names, share = model.predict(texts)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(share, pa.float64())], ["lang", "score"])

    predict.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(predict, "lang string, score double")(text)
