"""Reading input tables and keeping intermediate results in shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of an input folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path not used before in the cluster's shared folder, ``spark.checkpoint.dir``.

    A local session that names none uses its warehouse. On a cluster that would
    be a folder of one machine, so there the setting is required.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.conf.get("spark.master", "local").startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/corpus/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    The copy survives lost executors, ends the lineage and has a size Spark
    knows, so a join broadcasts it only when it really is small.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(docs: DataFrame) -> Column:
    """A 64-bit hash of the doc_id and the text (white space runs as one blank)."""
    text = F.regexp_replace(F.coalesce(docs["text"], F.lit("")), r"\s+", " ")
    return F.xxhash64(docs["doc_id"], text)


def without_rows(docs: DataFrame, key: Column, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``key`` is in ``dropped`` (one column), each key once."""
    names = docs.columns
    keyed = docs.select("*", key.alias("_row_key"))
    dropped = dropped.toDF("_row_key").distinct()
    return keyed.join(dropped, "_row_key", "left_anti").dropDuplicates(["_row_key"]).select(*names)
