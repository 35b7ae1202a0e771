"""Report writers that are safe to rerun.

Plain Parquet has no transactions and no DELETE, so replacement is done with
Spark's own overwrite modes:

* ``replace_table``: the whole table is overwritten.
* ``replace_partitions``: listed partitions (days, months) are replaced; a
  listed partition with no new rows is cleared, others stay untouched.
* ``replace_since``: partitions at or after a cutoff are cleared, then the new
  rows are written under the cutoff.
* ``append_table``: rows are added.

The result is always computed and stored in the session's checkpoint folder
first (``DataFrame.checkpoint``), so a failure while computing leaves the old
report as it was; only a plain copy of already computed rows touches it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def workspace(spark: SparkSession, *parts: str) -> str:
    """A folder for lasting tables (reports, backlog, stream progress) below the
    warehouse (``spark.sql.warehouse.dir``), which every executor reaches and
    which clearing old checkpoints leaves alone."""
    return "/".join([spark.conf.get("spark.sql.warehouse.dir").rstrip("/"), "ledgerwatch", *parts])


def input_tag(root: str) -> str:
    """A short name for a folder of input tables; default working folders of a
    job end in it, so runs over different inputs never share state."""
    return hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:16]


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and store it reliably in the checkpoint folder (cuts the lineage)."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(df.sparkSession.conf.get("spark.checkpoint.dir", None) or workspace(df.sparkSession, "_checkpoints"))
    return df.checkpoint(eager=True)


def read_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a report table with the columns in ``schema`` order (Spark lists
    partition columns last); an absent table reads as empty."""
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(path).select(*schema.fieldNames())
    except Exception as exc:  # the table has not been written yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def _partition_literal(value) -> str:
    return value.isoformat() if hasattr(value, "isoformat") else str(value)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None, staged: bool = True) -> DataFrame:
    """Overwrite the whole table at ``path`` with ``df``; returns the written rows."""
    data = materialize(df) if staged else df
    writer = data.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return data


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Append ``df`` to the table at ``path`` (created when absent); returns the appended rows."""
    data = materialize(df)
    writer = data.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return data


# Empty partitions are cleared by concurrent small jobs; a backfill may clear hundreds of days.
CLEAR_THREADS = 16


def _clear_partition(spark: SparkSession, path: str, column: str, value, data_schema: T.StructType) -> None:
    """Replace one partition with no rows."""
    target = f"{path.rstrip('/')}/{column}={_partition_literal(value)}"
    # No partitions: one empty file, no tasks.
    spark.createDataFrame(spark.sparkContext.emptyRDD(), data_schema).write.mode("overwrite").parquet(target)


def _clear_partitions(spark: SparkSession, path: str, column: str, values: list, data_schema: T.StructType) -> None:
    """Replace each listed partition with no rows. Each clear is its own tiny job
    touching one folder, so they run side by side from a few driver threads."""
    if len(values) <= 1:
        for value in values:
            _clear_partition(spark, path, column, value, data_schema)
        return
    with ThreadPoolExecutor(max_workers=min(CLEAR_THREADS, len(values))) as pool:
        for done in [pool.submit(_clear_partition, spark, path, column, v, data_schema) for v in values]:
            done.result()


def replace_partitions(
    df: DataFrame,
    path: str,
    column: str,
    values: Iterable,
    staged: bool = True,
    present: Iterable | None = None,
) -> DataFrame:
    """Replace the partitions ``column = v`` for every ``v`` in ``values``.

    Rows of ``df`` must fall in the listed partitions. Partitions with new rows
    are swapped in by Spark's dynamic partition overwrite (at job commit);
    listed partitions without new rows are cleared; all others are untouched.
    ``present`` may name the partitions that have rows when the caller knows
    them, which saves a pass over ``df``. Returns the written rows.
    """
    spark = df.sparkSession
    values = sorted(set(values))
    data = materialize(df) if staged else df
    if present is None:
        present = {r[0] for r in data.select(column).distinct().collect()}
    else:
        present = set(present)
    stray = present - set(values)
    if stray:
        raise ValueError(f"rows outside the partitions being replaced: {sorted(stray)[:5]}")
    if present:
        # Rebalance on the partition column: about one file per partition, and
        # adaptive execution splits a partition holding a large share of rows.
        (
            data.hint("rebalance", column)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(column)
            .parquet(path)
        )
    data_schema = T.StructType([f for f in data.schema.fields if f.name != column])
    _clear_partitions(spark, path, column, [v for v in values if v not in present], data_schema)
    return data


def replace_since(df: DataFrame, path: str, column: str, cutoff, schema: T.StructType) -> DataFrame:
    """Clear every partition ``column >= cutoff``, then write ``df`` stamped ``column = cutoff``."""
    spark = df.sparkSession
    data = materialize(df.withColumn(column, F.lit(cutoff)))
    existing = read_report(spark, path, schema)
    later = [r[0] for r in existing.where(F.col(column) >= F.lit(cutoff)).select(column).distinct().collect()]
    data_schema = T.StructType([f for f in data.schema.fields if f.name != column])
    _clear_partitions(spark, path, column, [v for v in later if v != cutoff], data_schema)
    return replace_partitions(data, path, column, [cutoff], staged=False)
