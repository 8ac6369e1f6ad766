"""Mixing sources to target weights, along a curriculum.

Each source gets a target number of words. Small sources are repeated and
large ones thinned, in whole documents, and every document taken gets a
position in training:

* the source's weight changes linearly over training, from ``begin`` to
  ``2 - begin`` times its mean, so the words asked of it up to time t are the
  integral of that line;
* a document stands at some point of its source's stream of words; solving
  the integral for that point gives the time when its words are wanted;
* sorting by that time puts the sources together in the changing proportions.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: No document is taken more often than this, and no source's target exceeds this many times its size.
MAX_PASSES = 3
#: A document above this share of its source is long: there are fewer than 1 / share of them.
LONG_SHARE = 0.002
#: Parts of a source whose running totals are taken side by side.
STRIPES = 1024


def word_count(text: str | Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Share all words out by weight, for rows (source, weight, source_size).

    A target stops at MAX_PASSES times its source's size and the excess goes
    to the others by weight, until none is above. Sorted by how soon they
    fill, sources fill one after another, so one running sum finds the level
    where the rest share what is left.
    """
    cap = F.col("source_size") * MAX_PASSES
    fill = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = fill.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    level = ((F.sum("source_size").over(whole) - F.coalesce(F.sum(cap).over(earlier), F.lit(0)))
             / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))))
    leveled = sizes.withColumn("nth", F.row_number().over(fill)).withColumn("level", level)
    first = F.min(F.when(F.col("level") * F.col("weight") <= cap, F.struct("nth", "level"))).over(whole)
    return (leveled.withColumn("rest", first["level"])
            .select("source", "weight", "source_size", F.least(cap.cast("double"), F.col("rest") * F.col("weight")).alias("target")))


def ranked_weights(sizes: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, 2, 3, ... for the sources in code point order, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return sizes.withColumn("weight", (F.row_number().over(order) - 1) % 3 + 1)


def _running(rows: DataFrame) -> DataFrame:
    """Add ``before``: the words of all rows of the same source that come earlier in hash order.

    One task never adds up a whole source: totals run within a stripe of it,
    on top of the sums of the stripes before.
    """
    stripes = rows.groupBy(F.col("source").alias("of"), F.col("stripe").alias("at")).agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("of").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    starts = stripes.select("of", "at", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("stripe_start"))
    within = Window.partitionBy("source", "stripe").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("run", F.coalesce(F.sum("size").over(within), F.lit(0)))
            .join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("stripe") == F.col("at")))
            .withColumn("before", F.col("stripe_start") + F.col("run")).drop("of", "at", "stripe_start", "run"))


def _thinned(long: pd.DataFrame) -> pd.DataFrame:
    """Passes for the long documents of one source, largest first.

    Each adds its share of the target to what is owed and is taken as often as
    comes closest to that; the rest is carried on to the next, smaller one.
    """
    long = long.sort_values(["size", "order"], ascending=[False, True], ignore_index=True)
    owed, passes = 0.0, []
    for size, ratio in zip(long["size"], long["target"] / long["source_size"]):
        owed += ratio * size
        passes.append(min(MAX_PASSES, max(0, int(owed / size + 0.5))))
        owed -= passes[-1] * size
    return long.assign(passes=np.array(passes, np.int32))


def mix(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Say how often a mix takes each of the rows (doc_id, source, size), and when.

    ``targets`` has (source, weight, source_size, target). Adds these and
    ``passes``, ``taken`` (words), ``first`` and ``step``. Long documents are
    thinned or repeated first, evenly over their sizes. The others, in an order
    given by a hash of their ids, then fill up what is missing: their stream is
    read again and again, and a document is taken each time its middle comes
    before the end. That leaves an error of half a short document.

    ``first`` is where the first pass of a document stands in what is taken of
    its source, 0 to 1, and ``step`` is how far each further pass is from the
    one before; ``demand_time`` turns them into a time in training.
    """
    joined = (rows.join(F.broadcast(targets.withColumnRenamed("source", "of")), F.col("source").eqNullSafe(F.col("of"))).drop("of")
              .withColumn("order", F.xxhash64("doc_id", F.lit("mix"))).withColumn("stripe", F.shiftrightunsigned("order", 54).cast("int")))
    is_long = F.coalesce(F.col("size") > F.col("source_size") * LONG_SHARE, F.lit(False))

    long = joined.filter(is_long)  # fewer than 1 / LONG_SHARE rows of each source
    long = long.groupBy("source").applyInPandas(_thinned, T.StructType([*long.schema.fields, T.StructField("passes", T.IntegerType())]))
    chance = F.shiftrightunsigned("order", 11) / F.lit(float(1 << 53))
    long = long.withColumns({"first": F.try_divide(chance, "passes"), "step": F.try_divide(F.lit(1.0), "passes")})
    done = long.groupBy(F.col("source").alias("of")).agg(F.sum(F.col("passes") * F.col("size")).alias("long_taken"), F.sum("size").alias("long_size"))

    short = (_running(joined.filter(~is_long))
             .join(F.broadcast(done), F.col("source").eqNullSafe(F.col("of")), "left").drop("of").na.fill(0, ["long_taken", "long_size"]))
    missing, stream = F.greatest(F.col("target") - F.col("long_taken"), F.lit(0.0)), F.col("source_size") - F.col("long_size")
    times = F.floor(F.try_divide(missing - F.col("before") - F.col("size") / 2, stream)) + 1
    short = short.withColumns({
        "passes": F.coalesce(F.greatest(F.lit(0), F.least(F.lit(MAX_PASSES), times)), F.lit(0)).cast("int"),
        "first": F.try_divide("before", missing), "step": F.try_divide(stream, missing)})

    columns = [*rows.columns, "weight", "source_size", "target", "passes", "first", "step"]
    return long.select(*columns).unionByName(short.select(*columns)).withColumn("taken", F.col("passes") * F.col("size"))


def demand_time(nth: Column) -> Column:
    """When, 0 to 1, the curriculum asks for pass ``nth`` (from 0) of a document that ``mix`` takes.

    A source of weight 1 begins at 1.5 times its mean weight and ends at half
    of it, one of weight 3 the other way round. The share of its words asked
    for up to time t is then b t + (1 - b) t^2, b being the first of these
    numbers; this solves for t.
    """
    place = F.least(F.lit(1.0), F.col("first") + nth * F.col("step"))
    begin = F.lit(2.0) - F.least(F.col("weight"), F.lit(3)) / 2
    return 2 * place / (begin + F.sqrt(begin * begin + 4 * (1 - begin) * place))


def in_training_order(documents: DataFrame, mixed: DataFrame, doc_id: str | Column = "doc_id") -> DataFrame:
    """The documents that ``mixed`` takes, repeated as often as it says, sorted by training time.

    All columns are kept, whatever their names. ``doc_id`` is what ``mixed`` knows
    them by; rows that share it are taken alike.
    """
    plan = F.first(F.struct("passes", "weight", "first", "step")).alias("plan")
    taken = mixed.filter("passes > 0").groupBy("doc_id").agg(plan).select("doc_id", "plan.*")
    rows = documents.select(F.struct("*").alias("row"), (F.col(doc_id) if isinstance(doc_id, str) else doc_id).alias("id"))
    timed = (rows.join(taken, F.col("id").eqNullSafe(F.col("doc_id")))
             .withColumn("nth", F.explode(F.sequence(F.lit(0), F.col("passes") - 1))).withColumn("time", demand_time(F.col("nth"))))
    return timed.orderBy("time", "id").select("row.*")
