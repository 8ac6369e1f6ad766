"""Date-partitioned export of the position fact.

The fact is written as one sub-folder per UTC event date
(``event_date=2024-03-10``), rows without a timestamp under Spark's null
partition. A reader filtering on ``event_date`` then lists and scans only the
matching sub-folders (partition pruning). Each run replaces the folder's
contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.functions import utc_date
from aerolake.schemas import POSITION_COLUMNS, POSITION_SCHEMA
from aerolake.sources.tables import overwrite_table

EXPORT_SCHEMA = T.StructType(
    POSITION_SCHEMA.fields + [T.StructField("event_date", T.DateType(), True)]
)


def export_positions_by_date(positions: DataFrame, path: str) -> None:
    """Replace ``path`` with the positions partitioned by UTC event date.

    Rows are range-partitioned on (date, aircraft, time) before writing: Spark
    samples the keys and cuts them into equal-sized ranges, so every task
    writes about the same number of rows, mostly into one date's sub-folder.
    A large date is spread over many tasks (hashing on the date alone would
    give each date to a single task), and the placeholder aircraft's rows are
    split by time. Sorting inside each range keeps every file's icao24
    min/max statistics narrow, so readers looking up aircraft skip row groups.
    """
    order = ["event_date", "icao24", "event_timestamp"]
    dated = positions.select(*POSITION_COLUMNS, utc_date("event_timestamp").alias("event_date"))
    laid_out = dated.repartitionByRange(*order).sortWithinPartitions(*order)
    overwrite_table(laid_out, path, partition_by=["event_date"])


def read_positions_by_date(spark: SparkSession, path: str,
                           event_date: str | None = None) -> DataFrame:
    """Read the export back; with a date, only that date's sub-folder."""
    df = spark.read.schema(EXPORT_SCHEMA).parquet(path)
    if event_date is not None:
        df = df.filter(F.col("event_date") == F.lit(event_date).cast("date"))
    return df.select(*POSITION_COLUMNS, "event_date")
