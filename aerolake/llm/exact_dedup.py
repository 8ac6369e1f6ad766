"""Exact duplicate removal that no frequent text can slow down.

Texts are compared by the SHA-256 digest of their normalised form. A text
copied millions of times would send all its rows to one task, so frequent
digests are settled first:

1. a Misra-Gries pass (``freqItems``) lists every digest that may hold more
   than ``FREQUENT_SHARE`` of the rows, at most 1 / share of them;
2. one aggregation over just those digests counts them exactly and finds the
   row that stays, so a wrong candidate does no harm;
3. these verified winners are broadcast, and every task drops its own losing
   copies where it reads them.

All other rows, and the winners themselves, are shuffled by digest and
compared as usual. Only built-in Spark functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bounds both the counters that Misra-Gries keeps and the rows that are broadcast.
FREQUENT_SHARE = 0.001

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised(text: str | Column) -> Column:
    """The text in which two copies must agree: A-Z in lower case, null as empty."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    # lower() is much faster and the same thing for plain ASCII
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def text_digest(text: str | Column) -> Column:
    """SHA-256 of the normalised text, as 32 bytes."""
    return F.unhex(F.sha2(normalised(text), 256))


def frequent_winners(keys: DataFrame) -> DataFrame:
    """Of rows (doc_id, digest): the frequent digests, their exact counts and the doc_id that stays.

    Returns (digest, winner, copies) with at most 1 / FREQUENT_SHARE rows.
    """
    spark = keys.sparkSession
    found = keys.select(F.hex("digest").alias("digest")).freqItems(["digest"], FREQUENT_SHARE).first()[0] or []
    candidates = spark.createDataFrame([(d,) for d in found], "digest string").select(F.unhex("digest").alias("digest"))
    return (keys.join(F.broadcast(candidates), "digest", "left_semi").groupBy("digest")
            .agg(F.max("doc_id").alias("winner"), F.count("*").alias("copies")))


def _settled(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows (row, doc_id, digest) with the winner of their digest, where it is a frequent one."""
    return rows.join(F.broadcast(frequent_winners(keys)), "digest", "left")


#: A copy that loses to a known winner. A null id loses to any other id.
_LOSES = "winner IS NOT NULL AND NOT (doc_id <=> winner)"


def drop_copies(documents: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Keep one row of every group of equal texts: the one with the largest id.

    Whole rows are kept with all their columns, whatever their names. Of rows
    that share text and id, one stays. A null text equals an empty one; a null
    id is smaller than any other. An empty table stays empty.
    """
    rows = documents.select(F.struct("*").alias("row"), F.col(doc_id).alias("doc_id"), text_digest(text).alias("digest"))
    keys = documents.select(F.col(doc_id).alias("doc_id"), text_digest(text).alias("digest"))
    rest = _settled(rows, keys).filter(f"NOT ({_LOSES})")
    best = Window.partitionBy("digest").orderBy(F.col("doc_id").desc_nulls_last())
    return rest.withColumn("place", F.row_number().over(best)).filter("place = 1").select("row.*")


def mark_copies(keys: DataFrame) -> DataFrame:
    """Say for every row (doc_id, digest) whether it stays, and which one stays for it.

    Returns doc_id, digest, keep_id, group_size and kept, under the same rules
    as ``drop_copies``. ``keys`` is read several times: pass a stored table.
    """
    rows = _settled(keys, keys)
    lost = rows.filter(_LOSES).select("doc_id", "digest", F.col("winner").alias("keep_id"), F.col("copies").alias("group_size"), F.lit(False).alias("kept"))
    group = Window.partitionBy("digest")
    rest = rows.filter(f"NOT ({_LOSES})").select(
        "doc_id", "digest", F.max("doc_id").over(group).alias("keep_id"),
        F.coalesce("copies", F.count("*").over(group)).alias("group_size"),
        (F.row_number().over(group.orderBy(F.col("doc_id").desc_nulls_last())) == 1).alias("kept"))
    return lost.unionByName(rest)
