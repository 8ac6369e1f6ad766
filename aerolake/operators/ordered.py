"""Order-dependent values computed without a global sort.

"The greatest value among all rows strictly before this one" needs an order
over the whole table. A window with no partition would pull every row into one
task, so the order is cut into buckets of a fixed width on the ordering value:

1. within a bucket, a window ordered by the value gives the running maximum
   over strictly earlier rows (a range frame ending one unit before the row);
2. per bucket, one summary row holds its maximum; a window over these few
   summaries gives, for each bucket, the maximum of all earlier buckets;
3. the two are joined on the bucket and combined.

Step 2 sees one row per bucket, so its size is set by the time span and the
bucket width, not by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def strict_prefix_max(df: DataFrame, order_col: str, value_col: str, out_col: str,
                      bucket_width: int) -> DataFrame:
    """Add ``out_col``: max of ``value_col`` over rows whose integral
    ``order_col`` is strictly smaller; null when there are none.

    Rows with a null ``order_col`` get a null result.
    """
    # whole-number steps that also hold at the ends of the long range
    bucket = F.expr(f"`{order_col}` DIV {bucket_width} - CASE WHEN `{order_col}` % {bucket_width} < 0 THEN 1 ELSE 0 END")
    rows = df.withColumn("_bucket", bucket)

    place = F.pmod(F.col(order_col), F.lit(bucket_width))
    inside = Window.partitionBy("_bucket").orderBy(place).rangeBetween(
        Window.unboundedPreceding, -1
    )
    rows = rows.withColumn("_inside", F.max(value_col).over(inside))

    summaries = (
        rows.filter(F.col("_bucket").isNotNull())
        .groupBy("_bucket")
        .agg(F.max(value_col).alias("_bucket_max"))
    )
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    summaries = summaries.select(
        "_bucket", F.max("_bucket_max").over(earlier).alias("_before")
    )

    return (
        rows.join(summaries, "_bucket", "left")
        .withColumn(
            out_col,
            F.when(F.col(order_col).isNotNull(), F.greatest("_inside", "_before")),
        )
        .drop("_bucket", "_inside", "_before")
    )
