"""Records of a live topic that don't land in time.

Each published record should soon be a line of a landing file. The topic and the
landed lines are joined as two streams, by partition and offset. Watermarks on
both say when a record's time is up: then Spark reports it without a line, and
forgets it. A line is remembered for as long as a record that it may belong to can
still come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.sources import tables, topic

#: A record must land within this time.
LANDING_TIME = "300 seconds"
#: How far out of order records and lines may come.
DISORDER = "300 seconds"
#: How far the clock of the landing files may lag behind that of the topic.
CLOCK_LAG = "3600 seconds"


def report_overdue(records: DataFrame, lines: DataFrame, out_path: str, checkpoint: str) -> None:
    """Append each readable record that no line followed in time, once, to a table.

    ``records`` is a stream of topic records, ``lines`` one of landed lines with
    partition, offset and modified. Reads what is available, then stops; the
    next run goes on from the checkpoint, where waiting records are kept.
    """
    published = (records.filter(topic.bad_message_reason("value").isNull())
                 .select("partition", "offset", F.col("timestamp").alias("published_at")).withWatermark("published_at", DISORDER))
    landed = (lines.select(F.col("partition").alias("line_partition"), F.col("offset").alias("line_offset"), "modified")
              .withWatermark("modified", DISORDER))
    in_time = F.expr(f"partition = line_partition AND offset = line_offset AND modified <= published_at + INTERVAL {LANDING_TIME}"
                     f" AND modified >= published_at - INTERVAL {CLOCK_LAG}")
    overdue = published.join(landed, in_time, "left_outer").filter("modified IS NULL").select("partition", "offset", "published_at")
    tables.run_available(overdue, out_path, checkpoint)
