"""Intermediate tables in the cluster's shared folder.

A table that several steps read is written once and read back: that cuts its
lineage, so a lost executor repeats one step and not all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from aerolake.session import run_dir


def stored(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write a table to a new folder under the shared folder and read it back."""
    path = f"{run_dir(df.sparkSession, name)}/table"
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
