"""Near-duplicate detection with SimHash fingerprints.

A fingerprint has 64 bits, each the majority vote of that bit over the hashes
of the text's word shingles. Two texts are linked when their fingerprints
differ in at most ``BITS`` bits.

With two bits to spare, a fingerprint is cut into just two halves: one of them
then differs by at most one bit. So the low half is indexed 32 times, each time
with one bit masked out. Where it differs by two, the high half is equal, and
indexing that as it is suffices. Equal entries are brought together:

* an entry shared by two fingerprints is checked by counting their bits;
* where more meet, checking all pairs would take forever. These fingerprints
  are instead listed under every value at most one bit away. Two that share
  such a value differ in at most two bits, and any two that do share one; so
  linking all to the smallest finds the same components without any pairs.

Equal fingerprints are merged before all that.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm.components import smallest_reachable
from aerolake.llm.storage import stored

SHINGLE_WORDS = 3
SEED = 42
BITS = 2


def fingerprint_bytes(text: bytes, shingle_words: int = SHINGLE_WORDS) -> bytes:
    """Majority bits of the XXH64 hashes of a text's word shingles, 8 bytes, highest bit first.

    Only A-Z are lowered, only ASCII white space separates words. A text with
    fewer words is one shingle; one without words gives zero.
    """
    words = text.lower().split()
    if not words:
        return bytes(8)
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_digest(joined, SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-shingle_words] + 1).tolist()]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], SEED) for a, b in zip(starts, ends[shingle_words - 1:].tolist())])
    votes = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return np.packbits(2 * votes > len(starts)).tobytes()


def _fingerprints(texts: pa.Array) -> pa.Array:
    found = b"".join(fingerprint_bytes(text.as_buffer().to_pybytes() if text.is_valid else b"") for text in texts.cast(pa.large_binary()))
    return pa.array(np.frombuffer(found, ">i8").astype(np.int64))


def fingerprint(text: str | Column) -> Column:
    """The fingerprint as a long; 0 for null and for texts without words."""
    return F.arrow_udf(_fingerprints, "long")(text)


def near_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that join all fingerprints within two bits; ``prints`` has distinct longs ``print``."""
    def entries(rows: DataFrame) -> DataFrame:
        # bits 0 to 31: the low half without that bit; 32: the high half as it is
        return rows.select("print", F.explode(F.sequence(F.lit(0), F.lit(32))).alias("bit")).select(
            "print", F.expr("""(bit * 4294967296L) | (CASE WHEN bit < 32 THEN print & 4294967295L & ~shiftleft(1L, bit)
                               ELSE shiftrightunsigned(print, 32) END)""").alias("entry"))

    met = entries(prints).groupBy("entry").agg(F.min("print").alias("a"), F.max("print").alias("b"), F.count("*").alias("n")).filter("n > 1")
    met = stored(met, "simhash_entries")
    pairs = met.filter((F.col("n") == 2) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= BITS)).select("a", "b")
    crowd = entries(prints).join(met.filter("n > 2").select("entry"), "entry", "left_semi").select("print").distinct()
    around = crowd.select("print", F.explode(F.sequence(F.lit(-1), F.lit(63))).alias("bit")).select(
        "print", F.expr("print ^ CASE WHEN bit < 0 THEN 0L ELSE shiftleft(1L, bit) END").alias("near"))
    # at most 65 fingerprints are that near to one value
    stars = around.select(F.min("print").over(Window.partitionBy("near")).alias("a"), F.col("print").alias("b")).filter("a <> b")
    return pairs.unionByName(stars)


def near_duplicates(prints: DataFrame) -> DataFrame:
    """Add ``component_id`` to rows (doc_id, print): the smallest doc_id reachable over links.

    Every row is returned. A document without links is its own component.
    Rows that share a doc_id share the component too, as far as their
    fingerprints are linked. ``prints`` is read several times: pass a stored table.
    """
    distinct = stored(prints.groupBy("print").agg(F.min("doc_id").alias("least")), "simhash_prints")
    roots = smallest_reachable(near_links(distinct.select("print")))
    rooted = distinct.join(roots, F.col("print") == F.col("node"), "left").withColumn("root", F.coalesce("root", "print"))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return prints.join(rooted.join(least, "root").select("print", "component_id"), "print")
