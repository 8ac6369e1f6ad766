"""Connected components of a graph too large for one machine.

Alternates two steps, each a shuffle and a join: every node links its larger
neighbours to its smallest one, then its smaller ones. Any component turns into
a star around its smallest node after a number of rounds that grows with the
logarithm of its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.storage import stored


def _relinked(links: DataFrame, larger: bool) -> DataFrame:
    """One step over distinct links (a, b) with a > b."""
    sides = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else links
    least = sides.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).withColumn("least", F.least("node", "least"))
    met = sides.join(least, F.col("a") == F.col("node"))
    if larger:
        met = met.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        met = met.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("l")).select("l.*")
    return met.filter("a <> b").distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For links (a, b) between numbers: each linked node with the smallest node of its component.

    Returns (node, root) for nodes other than the roots themselves. Links may
    repeat, point either way or join a node to itself.
    """
    links = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        links = stored(_relinked(_relinked(links, True), False), "components")
