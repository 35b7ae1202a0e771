"""Running sums and positions that no single task has to hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.operators.relational import join_null_safe
from ledgerwatch.sources.sinks import materialize


def running_total(
    rows: DataFrame, keys: list[str], order: list[str], values: dict[str, Column], parts: int | None = None
) -> DataFrame:
    """``rows`` with one column per entry of ``values``: its sum over the rows with the
    same ``keys``, in ``order``, up to and including each row. NULL is a key of its own.

    ``keys`` and ``order`` together must tell all rows apart. A distributed prefix
    sum, so that one key may hold most of the table:

    1. The rows are range-partitioned by keys and order; the sampled bounds split
       even one key over many partitions. The layout is checkpointed, so a
       recomputation cannot move rows between partitions.
    2. Each partition's total per key is carried into the key's later partitions
       (a window over at most one row per partition).
    3. The carried total is added to the running sum inside the partition.
    """
    n = parts or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ascending = [F.col(c).asc_nulls_first() for c in order]
    laid_out = rows.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in keys], *ascending)
    laid_out = materialize(laid_out.withColumns({**values, "_part": F.spark_partition_id()}))
    totals = laid_out.groupBy(*keys, "_part").agg(*[F.sum(v).alias(v) for v in values])
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(*keys, "_part", *[F.sum(v).over(earlier).alias(f"_{v}") for v in values])
    inside = Window.partitionBy(*keys, "_part").orderBy(*ascending).rowsBetween(Window.unboundedPreceding, 0)
    within = laid_out.withColumns({v: F.sum(v).over(inside) for v in values})
    return join_null_safe(within, carried, [*keys, "_part"], "left").select(
        *rows.columns, *[(F.col(v) + F.coalesce(f"_{v}", F.lit(0))).alias(v) for v in values]
    )
