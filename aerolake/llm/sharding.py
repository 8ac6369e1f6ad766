"""Near-equal shards that keep equal texts together.

Groups of equal texts are scheduled largest first, each to the shard with the
fewest bytes so far (longest processing time first, with a heap). The
schedule itself is one sequential pass, so it must stay small however many
groups there are: only groups above a fixed fraction of a shard are scheduled
one by one, and there can't be many of those. The others are hashed into
bundles, which are scheduled like groups; their sizes then even out what the
large groups left uneven.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A group above 1 / LARGE of a shard's fair share is scheduled by itself: at most LARGE groups a shard.
LARGE = 500
#: Bundles of small groups for each shard.
BUNDLES = 250
#: Rows numbered together; a larger bundle or group is numbered in several cells.
CELL_ROWS = 100_000


def longest_first(sizes: list[tuple[str, int]], shards: int) -> dict[str, int]:
    """Give each (unit, size) the least loaded shard, largest first; ties go by unit name and shard number."""
    heap = [(0, shard) for shard in range(shards)]
    placed = {}
    for unit, size in sorted(sizes, key=lambda u: (-u[1], u[0])):
        load, shard = heapq.heappop(heap)
        placed[unit] = shard
        heapq.heappush(heap, (load + size, shard))
    return placed


def assign_shards(rows: DataFrame, shards: int) -> DataFrame:
    """Add ``shard`` and ``slot`` to rows (doc_id, group_key, size).

    All rows of a ``group_key`` (a string) get the same shard, shard sizes come
    out near equal, and slots number a shard's rows from 0 without gaps.
    Rerunning on the same rows gives the same shards; slots too, but for rows
    that agree in every column. ``rows`` is read several times: pass a
    stored table. One unit per large group or bundle passes Spark's driver, at
    most shards x (LARGE + BUNDLES) of them.
    """
    spark = rows.sparkSession
    total = rows.agg(F.sum("size")).first()[0] or 0
    groups = rows.groupBy("group_key").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    large = groups.filter(F.col("bytes") * shards * LARGE > total).select("group_key").collect()
    large_keys = spark.createDataFrame([(r[0], r[0]) for r in large], "group_key string, large string")

    bundle = F.concat(F.lit("bundle "), F.pmod(F.xxhash64("group_key"), F.lit(shards * BUNDLES)).cast("string"))
    united = rows.join(F.broadcast(large_keys), "group_key", "left").withColumn("unit", F.coalesce("large", bundle)).drop("large")
    units = united.groupBy("unit").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect()
    shard_of = longest_first([(u["unit"], u["bytes"]) for u in units], shards)

    # a unit of many rows is numbered in cells, so no task sorts more than a cell
    placed = [(u["unit"], shard_of[u["unit"]], -(-u["n"] // CELL_ROWS)) for u in units]
    plan = spark.createDataFrame(placed, "unit string, shard int, cells long")
    celled = united.join(F.broadcast(plan), "unit").withColumn("cell", F.pmod(F.xxhash64("doc_id", "unit"), F.col("cells")))
    counts = celled.groupBy("shard", "unit", "cell").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("unit", "cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "unit", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    in_cell = Window.partitionBy("shard", "unit", "cell").orderBy("doc_id", "size")
    numbered = celled.withColumn("place", F.row_number().over(in_cell) - 1)
    return (numbered.join(starts, ["shard", "unit", "cell"])
            .withColumn("slot", F.col("start") + F.col("place"))
            .drop("unit", "cells", "cell", "place", "start"))
