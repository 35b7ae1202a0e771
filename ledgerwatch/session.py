"""Spark session settings the jobs are tuned for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings for large inputs: adaptive execution re-plans joins and splits
# skewed partitions at runtime; ANSI mode makes bad casts and overflow fail
# loudly; wall-clock times are kept zone-free.
#
# Broadcasts: a Parquet scan's size estimate is its compressed file size, and
# rows take several times that in memory. Estimates are scaled by 4 before the
# 10 MB planning limit, so only inputs of a few MB on disk are broadcast from
# estimates; beyond that adaptive execution broadcasts a side only once its
# shuffle stage has run and its measured size is under 64 MB, and keeps the
# sort-merge join otherwise.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Shuffle partitions are coalesced toward this size; set spark.sql.shuffle.partitions
    # high for large inputs (about input size / 128 MB) and let small stages shrink.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "10MB",
    "spark.sql.sources.fileCompressionFactor": "4",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    # A day's few orders or fee headers meet whole tables: Spark then filters the
    # table's scan by a Bloom filter of their keys before it is shuffled.
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "1GB",
    # Checkpointed results are removed once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(app_name: str = "ledgerwatch", master: str | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
