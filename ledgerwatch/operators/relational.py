"""Set operators built from Spark aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rows_occurring_once(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of ``a`` + ``b`` (aligned by name) that occur exactly once, comparing
    every column with NULL equal to NULL. Any row seen twice is dropped
    entirely, unlike ``exceptAll`` or ``subtract``.

    One aggregation over all columns: Spark counts map-side, so even a row
    repeated very often costs one partial count per task.
    """
    cols = a.columns
    both = a.unionByName(b.select(*cols))
    counted = both.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return counted.where(F.col("_n") == 1).select(*cols)


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """An inner, left, semi or anti join on ``keys`` in which NULL equals NULL."""
    renamed = right.select(*[F.col(c).alias(f"_right_{c}") if c in keys else F.col(c) for c in right.columns])
    matches = [left[k].eqNullSafe(renamed[f"_right_{k}"]) for k in keys]
    joined = left.join(renamed, matches, how)
    return joined.drop(*[f"_right_{k}" for k in keys])
