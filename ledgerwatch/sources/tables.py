"""Table reads: declared-schema Parquet, month shards, catalog and JDBC."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.schemas import TABLES


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet`` under its declared schema (no inference)."""
    return spark.read.schema(TABLES[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the input tables below one folder: ``Tables(spark, root).bill_flows``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)


def read_month_shards(df: DataFrame, months: Iterable[int]) -> DataFrame:
    """Rows of the listed monthly shards. Filtering on ``shard_month`` lets Spark
    prune partitions (or Parquet row groups) before anything else is read."""
    months = sorted({int(m) for m in months})
    return df.where(F.col("shard_month").isin(months))


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """A table registered in the session catalog (Hive metastore or in-memory)."""
    return spark.table(name)


def read_jdbc_shards(
    spark: SparkSession,
    url: str,
    table_for_month: dict[int, str],
    id_column: str,
    bounds: dict[int, tuple[int, int]],
    partitions_per_shard: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read one JDBC table per monthly shard, each split into ranges of
    ``id_column`` that executors fetch in parallel, tagged with its month.

    ``bounds`` gives the (lower, upper) id of each shard; Spark's range split
    still returns rows outside them (first and last ranges are open), so no row
    is lost when the bounds are estimates.
    """
    frames = []
    for month, table in sorted(table_for_month.items()):
        lo, hi = bounds[month]
        part = spark.read.jdbc(
            url,
            table,
            column=id_column,
            lowerBound=lo,
            upperBound=max(hi, lo + 1),
            numPartitions=partitions_per_shard,
            properties=properties or {},
        )
        frames.append(part.withColumn("shard_month", F.lit(int(month))))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
