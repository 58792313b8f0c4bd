"""A SparkSession configured the way the jobs expect.

Only settings that are unset are filled in, so a cluster's own
configuration (and in particular its shared ``spark.checkpoint.dir``) wins.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    # UTC so displayed timestamps agree with the UTC calendar keys
    "spark.sql.session.timeZone": "UTC",
    # runtime re-planning: broadcast small sides, split skewed partitions,
    # coalesce small shuffle partitions
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # effect tables of a few tens of MB are cheaper to broadcast than to shuffle
    "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # streaming state (per day and member, per movie) grows with the log: keep
    # it in RocksDB off the JVM heap and checkpoint only the changes per batch
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app: str = "ratecraft", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
