"""aerolake: aircraft position analytics on Spark.

Raw API snapshots and topic messages become landing files, a raw event table,
a cleaned and deduplicated observation table, a position fact, daily metrics
and an aircraft dimension, with dashboard queries and data quality checks on
top. Everything runs as DataFrame plans and Structured Streaming queries.
"""

__version__ = "0.1.0"
