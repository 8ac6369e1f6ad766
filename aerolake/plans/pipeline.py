"""The whole refresh, from new landing files to a checked set of tables.

One call brings every layer up to date, in dependency order:

1. raw: new landing files are appended (the file source remembers which
   files it has read);
2. cleaned: new raw rows are filtered and deduplicated against every key
   seen before, then appended;
3. positions: new cleaned rows are appended;
4. metrics and the dimension are rebuilt in full from the cleaned table;
5. the 16 quality checks run on the four tables and are written as the
   report table; the verdict is read from it.

Steps 1 to 3 are streams with their own checkpoints under the pipeline root,
so a rerun without new files appends nothing; step 4 rewrites the same
contents. Tables and checkpoints live together under one root and must be
kept or discarded together.

The cleaned and position tables are partitioned by UTC event date, so a read
bounded to some days (a map replay, a daily report) lists and scans only
those days' folders.

With ``incremental=True`` step 4 no longer rescans the whole cleaned table:
a stream over newly cleaned rows rewrites only the metric dates and the
dimension buckets they touch (see ``aerolake.plans.incremental``); the
results equal a full rebuild.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.operators import analytics, marts, quality
from aerolake.plans import incremental as incremental_tables
from aerolake.schemas import POSITION_COLUMNS, POSITION_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA
from aerolake.sources import tables
from aerolake.streaming import stages


@dataclass(frozen=True)
class Layout:
    """Where the pipeline's tables and checkpoints live."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


@dataclass
class RefreshResult:
    raw: DataFrame
    silver: DataFrame
    positions: DataFrame
    metrics: DataFrame
    dimension: DataFrame
    report: DataFrame
    verdict: DataFrame


def _with_date(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(stages.DATE_PARTITION, T.DateType())])


def read_silver(spark: SparkSession, layout: Layout) -> DataFrame:
    """The cleaned table (date-partitioned on disk), in its 18 columns."""
    schema = _with_date(SILVER_SCHEMA)
    return spark.read.schema(schema).parquet(layout.table("silver")).select(*SILVER_COLUMNS)


def read_positions(spark: SparkSession, layout: Layout) -> DataFrame:
    """The position fact table (date-partitioned on disk), in its 10 columns."""
    schema = _with_date(POSITION_SCHEMA)
    return spark.read.schema(schema).parquet(layout.table("positions")).select(*POSITION_COLUMNS)


def run_streams(spark: SparkSession, landing_dir: str, layout: Layout,
                max_files_per_trigger: int | None = None, removed: DataFrame | None = None) -> None:
    """Steps 1 and 2: landing files to the raw and cleaned tables.

    ``max_files_per_trigger`` bounds each micro-batch of a large backlog.
    Aircraft listed in ``removed`` (icao24) are never stored.
    """
    stages.ingest_landing(spark, landing_dir, layout.table("raw"), layout.checkpoint("raw"),
                          max_files_per_trigger, removed)
    stages.refresh_silver(spark, layout.table("raw"), layout.table("silver"),
                          layout.checkpoint("silver"), by_date=True,
                          max_files_per_trigger=max_files_per_trigger)


def refresh_pipeline(spark: SparkSession, landing_dir: str, root: str,
                     incremental: bool = False,
                     max_files_per_trigger: int | None = None,
                     removed: DataFrame | None = None) -> RefreshResult:
    """Run the whole refresh and return the tables, report and verdict."""
    layout = Layout(root)
    run_streams(spark, landing_dir, layout, max_files_per_trigger, removed)
    stages.append_positions(spark, layout.table("silver"), layout.table("positions"),
                            layout.checkpoint("positions"), SILVER_SCHEMA, by_date=True,
                            max_files_per_trigger=max_files_per_trigger)

    silver = read_silver(spark, layout)
    if incremental:
        stages.maintain_gold(spark, layout.table("silver"), SILVER_SCHEMA,
                             layout.table("metrics"), layout.table("dimension"),
                             layout.checkpoint("gold"), f"{layout.root}/staging", max_files_per_trigger)
        metrics = incremental_tables.read_metrics(spark, layout.table("metrics"))
        dimension = incremental_tables.read_dimension(spark, layout.table("dimension"))
    else:
        tables.overwrite_table(marts.daily_country_metrics(silver), layout.table("metrics"))
        tables.overwrite_table(marts.aircraft_dimension(silver), layout.table("dimension"))
        metrics = spark.read.parquet(layout.table("metrics"))
        dimension = spark.read.parquet(layout.table("dimension"))

    raw = spark.read.schema(tables.EVENT_SCHEMA).parquet(layout.table("raw"))
    positions = read_positions(spark, layout)
    tables.overwrite_table(quality.quality_report(silver, positions, dimension, metrics),
                           layout.table("quality_report"))
    report = spark.read.parquet(layout.table("quality_report"))
    return RefreshResult(raw, silver, positions, metrics, dimension, report,
                         quality.quality_verdict(report))


def table_sizes(result: RefreshResult) -> DataFrame:
    """One row of table sizes after a refresh."""
    return analytics.single_row(
        result.raw.agg(F.count(F.lit(1)).alias("raw_rows")),
        result.silver.agg(F.count(F.lit(1)).alias("cleaned_rows")),
        result.positions.agg(F.count(F.lit(1)).alias("position_rows")),
        result.dimension.agg(F.count(F.lit(1)).alias("aircraft_rows")),
    ).select("raw_rows", "cleaned_rows", "position_rows", "aircraft_rows")
