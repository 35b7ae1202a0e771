"""A watch over charged orders that billing doesn't receive in time.

Charges and billing orders arrive as streams, in any order. Each micro-batch
stores the first charge and first arrival of its orders under its batch id, and
then reports the orders whose waiting time is over by the run's clock, whether or
not anything new has arrived for them.

No watermark is used, so no row is ever too late. A tick that each run adds to the
stream gives it a batch to report in even when no new file has come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwatch.functions.calendar import ts_lit
from ledgerwatch.schemas import BIL_BUSINESS, BILL_ORDERS
from ledgerwatch.sources.sinks import input_tag, read_report, workspace
from ledgerwatch.streaming.ledger_stream import _current, _run, _summed, _write_parts, compact_changelog, read_stream, table_stream

TIMES = ["charge_time", "arrival_time"]
TIMES_SCHEMA = T.StructType([
    T.StructField("order_code", T.StringType()), *[T.StructField(c, T.TimestampNTZType()) for c in TIMES],
    T.StructField("batch_id", T.LongType()),
])
TICK = T.StructType([T.StructField("clock", T.TimestampNTZType())])


def _due(wait_days: int):
    return F.col("charge_time") + F.make_dt_interval(F.lit(wait_days))


def _is_late(wait_days: int):
    return F.col("arrival_time").isNull() | (F.col("arrival_time") > _due(wait_days))


def watch_orders(charges: DataFrame, arrivals: DataFrame, ticks: DataFrame, out_dir: str, clock, wait_days: int = 3):
    """Take in what the streams hold and store the orders overdue at ``clock``.

    An order is reported when its waiting time is over and it hasn't arrived within
    it. A reported order is stored again when an earlier charge or its arrival turns
    up; :func:`overdue_orders` gives the current state of each. A replayed batch
    rewrites its own partitions.
    """
    spark, none = charges.sparkSession, F.lit(None).cast("timestamp_ntz")
    events = (
        charges.where(F.col("ds_code") == "so")
        .select(F.col("bb_refer_code").alias("order_code"), F.col("bb_charge_time").alias("charge_time"), none.alias("arrival_time"))
        .unionByName(arrivals.where(F.col("BusinessType") == "so").select(
            F.col("OrderNumber").alias("order_code"), none.alias("charge_time"), F.col("AddTime").alias("arrival_time")))
        .unionByName(ticks.select(F.lit(None).cast("string").alias("order_code"), none.alias("charge_time"), none.alias("arrival_time")))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        timed = batch.where(F.col("charge_time").isNotNull() | F.col("arrival_time").isNotNull())
        _write_parts(_summed(timed, ["order_code"], TIMES, F.min), f"{out_dir}/changes", batch_id)
        current = _current(spark, out_dir, TIMES_SCHEMA, ["order_code"], TIMES, F.min)
        due = current.where(_due(wait_days) <= ts_lit(clock))
        reported = read_report(spark, f"{out_dir}/overdue", TIMES_SCHEMA).where(F.col("batch_id") < batch_id)
        # Only late orders and the few reported before meet here.
        known = _summed(reported, ["order_code"], TIMES, F.min).select(
            F.col("order_code").alias("_code"), F.struct(*TIMES).alias("_known"))
        changed = due.join(known, F.col("order_code").eqNullSafe(F.col("_code")), "left").where(
            F.when(F.col("_known").isNull(), _is_late(wait_days)).otherwise(~F.struct(*TIMES).eqNullSafe(F.col("_known"))))
        _write_parts(changed.select("order_code", *TIMES), f"{out_dir}/overdue", batch_id)

    return _run(events.writeStream.foreachBatch(write), f"{out_dir}/_checkpoints/orders")


def compact_order_times(spark: SparkSession, out_dir: str) -> int | None:
    return compact_changelog(spark, out_dir, TIMES_SCHEMA, ["order_code"], TIMES, F.min)


def overdue_orders(spark: SparkSession, out_dir: str, wait_days: int = 3) -> DataFrame:
    """The reported orders as last known; those that proved to be in time are left out."""
    latest = _summed(read_report(spark, f"{out_dir}/overdue", TIMES_SCHEMA), ["order_code"], TIMES, F.min)
    return latest.where(_is_late(wait_days)).select("order_code", "charge_time", _due(wait_days).alias("due_time"), "arrival_time")


def late_charge_watch(spark: SparkSession, charges: DataFrame, arrivals: DataFrame, out_dir: str, clock) -> DataFrame:
    """Take in what has arrived since the last run and report the orders overdue at ``clock``.

    Stored times, progress and reported rows live in ``out_dir``. A run that was
    stopped is continued by the next; no order is lost or reported twice.
    """
    spark.range(1).select(ts_lit(clock).alias("clock")).write.mode("append").parquet(f"{out_dir}/ticks")
    watch_orders(charges, arrivals, read_stream(spark, f"{out_dir}/ticks", TICK), out_dir, clock)
    return overdue_orders(spark, out_dir)


def run_late_charge_watch(spark: SparkSession, root: str, out_dir: str | None = None, clock="2021-01-01") -> DataFrame:
    charges = table_stream(spark, root, "bil_business", BIL_BUSINESS)
    arrivals = table_stream(spark, root, "bill_orders", BILL_ORDERS)
    return late_charge_watch(spark, charges, arrivals, out_dir or workspace(spark, "streams", "late_charges", input_tag(root)), clock)
