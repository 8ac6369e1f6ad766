"""Saved API responses.

Each response is one JSON document ``{"time": ..., "states": [[...], ...]}``,
one per line of a file in a folder of saved responses. The state vectors mix
JSON types; with an array-of-string schema Spark keeps every element as its
JSON text (``"48.1"``, ``"false"``) and JSON null as null, which is what the
flattening step converts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolake.schemas import SNAPSHOT_SCHEMA


def read_snapshot_files(spark: SparkSession, folder: str, streaming: bool = False) -> DataFrame:
    """Saved responses from a folder of JSON files, as a batch or a stream."""
    reader = spark.readStream if streaming else spark.read
    return reader.schema(SNAPSHOT_SCHEMA).option("mode", "PERMISSIVE").json(folder)
