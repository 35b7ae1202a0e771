"""Connected groups of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.sources.sinks import materialize


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("smallest"))


def connected_groups(links: DataFrame) -> DataFrame:
    """(a, b) with the smallest member ``b`` of the group of every linked ``a`` but ``b`` itself.

    ``links`` has two columns of one type; direction and repeats don't matter.
    Each pass ties the larger neighbours of every member to its smallest one,
    then the smaller ones likewise, which shortens chains of any length by a
    factor and ends with a star around each group's smallest member. Neighbours
    are never gathered: a member with very many of them costs one minimum per
    task and a join that adaptive execution can split.
    """
    links = links.toDF("a", "b").where("a <> b").distinct()
    links = materialize(links)
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(_smallest_neighbour(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("smallest").alias("b"))
        down = materialize(larger.distinct())  # every link now points to a smaller member
        smallest = _smallest_neighbour(down)
        smaller = down.join(smallest, "a").where("b <> smallest").select(F.col("b").alias("a"), F.col("smallest").alias("b"))
        links = materialize(smaller.unionByName(smallest.toDF("a", "b")).distinct())
        before, state = state, links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links
