"""State store settings for the stateful streams.

The cleaning stream remembers every (icao24, event_time) it has emitted, so
its state grows with the data and never expires. The RocksDB state store
keeps that state on local disk instead of the JVM heap and checkpoints it
incrementally (changelog checkpointing), so large state neither exhausts
executor memory nor makes each micro-batch rewrite it whole.

The provider and the number of state partitions are fixed when a query's
checkpoint is first created; a session that has already chosen a provider
is left as it is.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
CHANGELOG_KEY = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Use the RocksDB state store unless the session names a provider."""
    if not spark.conf.get(PROVIDER_KEY, None):
        spark.conf.set(PROVIDER_KEY, ROCKSDB_PROVIDER)
        spark.conf.set(CHANGELOG_KEY, "true")
