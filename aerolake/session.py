"""Session helpers shared by every job.

Jobs never own the SparkSession; they receive it. Two things are set or read
here: the session time zone (all dates and hours in this library are UTC) and
the shared work folder where streaming checkpoints, sinks and materialised
tables live. The work folder is the cluster's ``spark.checkpoint.dir``; only a
local session without one gets a private folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC so displayed timestamps are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, taken from the session.

    ``spark.checkpoint.dir`` (or a checkpoint folder already set on the
    context) wins. A local-mode session without one gets a private folder,
    which is set as its checkpoint folder; a cluster session without one is an
    error, because a machine-local folder would not survive a lost executor.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="aerolake-")
        spark.sparkContext.setCheckpointDir(local)
        return local
    raise RuntimeError(
        "spark.checkpoint.dir is not set; streaming jobs need a shared folder "
        "for their checkpoints and tables"
    )


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one run of one job.

    Made here only for a local master; elsewhere the path may belong to a
    store that only Spark reaches, and Spark makes the folder as it writes.
    """
    path = f"{shared_dir(spark)}/aerolake/{name}/{uuid.uuid4().hex}"
    if spark.sparkContext.master.startswith("local") and path.startswith(("/", "file:")):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def table_path(data_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
