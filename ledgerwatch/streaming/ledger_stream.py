"""Streaming ledger jobs: validated ingest, daily volume, duplicate groups and
order matching, kept current as flow and fee files arrive.

Every query keeps its progress in a checkpoint folder, so a stopped query
restarts where it left off without losing or double counting rows. Sinks are
exactly-once: the Parquet file sink commits through its own log, and
``foreachBatch`` sinks write each micro-batch idempotently (a replayed batch
rewrites the same output).

No watermark is used: rows are never dropped as late. The daily volume keeps
one state row per day, currency and direction. Duplicate groups and order
matching keep no state store: each batch writes its own additive counts or sums
under its batch id, then the result rows of the keys it touched.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwatch.functions.codes import MONEY_IN, MONEY_OUT, signed
from ledgerwatch.plans.ingest import FLOW_COLUMNS, validate_flows
from ledgerwatch.plans.ledger import DUPLICATE_KEYS
from ledgerwatch.schemas import BIL_INCOME, BILL_FLOWS, MONEY_SUM, MONEY_WIDE
from ledgerwatch.sources.sinks import input_tag, read_report, replace_partitions, workspace
from ledgerwatch.sources.tables import read_month_shards, read_table


def read_stream(
    spark: SparkSession, folder: str, schema: T.StructType, max_files: int | None = None
) -> DataFrame:
    """Parquet files arriving in ``folder`` (a path or glob) as a stream, under a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def _run(query_writer, checkpoint: str, until_done: bool = True):
    q = query_writer.option("checkpointLocation", checkpoint)
    q = q.trigger(availableNow=True) if until_done else q
    handle = q.start()
    if until_done:
        handle.awaitTermination()
        if handle.exception() is not None:
            raise handle.exception()
    return handle


# -- validated ingest ----------------------------------------------------------------

def stream_ledger_ingest(flows: DataFrame, out_dir: str, until_done: bool = True):
    """Append valid flow rows by shard_month and rejected ones to a quarantine.

    Two file-sink queries read the same source, each with its own checkpoint;
    the file sink's commit log makes every row land exactly once."""
    checked = validate_flows(flows)
    valid = checked.where(F.col("reject_reason").isNull()).select(*FLOW_COLUMNS)
    rejected = checked.where(F.col("reject_reason").isNotNull())
    h1 = _run(
        valid.writeStream.format("parquet").option("path", f"{out_dir}/valid").partitionBy("shard_month").outputMode("append"),
        f"{out_dir}/_checkpoints/valid", until_done,
    )
    h2 = _run(
        rejected.writeStream.format("parquet").option("path", f"{out_dir}/quarantine").outputMode("append"),
        f"{out_dir}/_checkpoints/quarantine", until_done,
    )
    return h1, h2


def ingested_flows(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_report(spark, f"{out_dir}/valid", BILL_FLOWS).select(*FLOW_COLUMNS)


# -- daily ledger volume ----------------------------------------------------------------

DAILY_TOTALS_SCHEMA = T.StructType([
    T.StructField("flow_date", T.DateType()), T.StructField("CurrencyCode", T.StringType()),
    T.StructField("FlowType", T.IntegerType()), T.StructField("flow_count", T.LongType()),
    T.StructField("amount_sum", MONEY_SUM),
])


def stream_daily_ledger_totals(flows: DataFrame, out_dir: str, until_done: bool = True):
    """Per-day flow count and amount per currency and direction, updated as rows
    arrive. The state is one row per (day, currency, direction); each batch
    rewrites the result table whole, so a replayed batch rewrites the same rows."""
    totals = flows.groupBy(F.to_date("AddTime").alias("flow_date"), "CurrencyCode", "FlowType").agg(
        F.count(F.lit(1)).alias("flow_count"), F.sum("Amount").cast(MONEY_SUM).alias("amount_sum")
    )
    result = f"{out_dir}/result"

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result)

    return _run(totals.writeStream.outputMode("complete").foreachBatch(publish), f"{out_dir}/_checkpoints/totals", until_done)


def daily_totals_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_report(spark, f"{out_dir}/result", DAILY_TOTALS_SCHEMA)


# -- changelog helper -----------------------------------------------------------------

def _write_parts(parts: DataFrame, path: str, batch_id: int) -> None:
    """Store one micro-batch's partial values under its batch id; a replayed
    batch overwrites its own partition only."""
    (
        parts.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def _summed(parts: DataFrame, keys: list[str], values: list[str], total=F.sum) -> DataFrame:
    """Totals of every key over per-batch parts: sums, or with ``F.min`` the smallest values."""
    return parts.groupBy(*keys).agg(*[total(v).alias(v) for v in values])


def _current(spark: SparkSession, out_dir: str, schema: T.StructType, keys: list[str], values: list[str], total=F.sum) -> DataFrame:
    """Current totals from the newest compacted snapshot (if any) and the
    changelog batches after it; the batch filter prunes older partitions."""
    snapshots = read_report(spark, f"{out_dir}/snapshots", schema)
    covered = snapshots.agg(F.max("batch_id")).first()[0]
    changes = read_report(spark, f"{out_dir}/changes", schema)
    if covered is None:
        return _summed(changes, keys, values, total)
    base = snapshots.where(F.col("batch_id") == covered)
    return _summed(base.unionByName(changes.where(F.col("batch_id") > covered)), keys, values, total)


def compact_changelog(
    spark: SparkSession, out_dir: str, schema: T.StructType, keys: list[str], values: list[str], total=F.sum
) -> int | None:
    """Fold the changelog into a snapshot of current totals, stamped with the
    last batch id it covers, and return that id (None without batches).

    Readers then read that snapshot and only the batches after it, so their
    cost follows the number of keys, not the stream's age. A snapshot is
    written once per id; compacting again without new batches writes nothing.
    """
    changes = read_report(spark, f"{out_dir}/changes", schema)
    last = changes.agg(F.max("batch_id")).first()[0]
    if last is None:
        return None
    done = read_report(spark, f"{out_dir}/snapshots", schema).agg(F.max("batch_id")).first()[0]
    if done is not None and done >= last:
        return done
    current = _current(spark, out_dir, schema, keys, values, total)
    rows = current.withColumn("batch_id", F.lit(last).cast("long")).select(*schema.fieldNames())
    replace_partitions(rows, f"{out_dir}/snapshots", "batch_id", [last])
    return last


def _newest(stored: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Each key's values from the last batch that stored it."""
    newest = stored.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_newest"))
    return newest.select(*keys, *[F.col(f"_newest.{v}").alias(v) for v in values])


# -- duplicate groups -------------------------------------------------------------------

def stream_duplicate_charges(flows: DataFrame, out_dir: str, until_done: bool = True):
    """Keep the table of duplicate groups current as flows arrive.

    Each batch writes its own counts per candidate and FlowId under its batch id;
    counts are additive, so no state store grows with the number of flows. The
    groups the batch touched are then recomputed and stored under the same id,
    and readers take each group's newest row. A replayed batch rewrites its own
    partitions."""
    spark = flows.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(*DUPLICATE_KEYS, "FlowId").agg(F.count(F.lit(1)).alias("n"))
        _write_parts(counts, f"{out_dir}/changes", batch_id)
        touched = batch.select(*[F.col(k).alias(f"_{k}") for k in DUPLICATE_KEYS]).distinct()
        current = _current(spark, out_dir, DUPLICATE_CHANGES_SCHEMA, [*DUPLICATE_KEYS, "FlowId"], ["n"])
        same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in DUPLICATE_KEYS])
        _write_parts(_groups(current.join(touched, same, "left_semi")), f"{out_dir}/groups", batch_id)

    return _run(flows.writeStream.foreachBatch(write), f"{out_dir}/_checkpoints/duplicates", until_done)


def _groups(counts: DataFrame) -> DataFrame:
    """Repeat count and distinct FlowIds of every group with more than one row."""
    groups = counts.groupBy(*DUPLICATE_KEYS).agg(
        F.sum("n").cast("bigint").alias("repeat_cnt"), F.count(F.lit(1)).cast("bigint").alias("distinct_flow_ids")
    )
    return groups.where(F.col("repeat_cnt") > 1)


DUPLICATE_CHANGES_SCHEMA = T.StructType(
    [BILL_FLOWS[k] for k in DUPLICATE_KEYS]
    + [BILL_FLOWS["FlowId"], T.StructField("n", T.LongType()), T.StructField("batch_id", T.LongType())]
)


def compact_duplicate_changes(spark: SparkSession, out_dir: str) -> int | None:
    return compact_changelog(spark, out_dir, DUPLICATE_CHANGES_SCHEMA, [*DUPLICATE_KEYS, "FlowId"], ["n"])


DUPLICATE_GROUPS_SCHEMA = T.StructType(
    [BILL_FLOWS[k] for k in DUPLICATE_KEYS]
    + [T.StructField(c, T.LongType()) for c in ("repeat_cnt", "distinct_flow_ids", "batch_id")]
)


def duplicate_groups(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current duplicate groups: the newest row of each group."""
    stored = read_report(spark, f"{out_dir}/groups", DUPLICATE_GROUPS_SCHEMA)
    return _newest(stored, DUPLICATE_KEYS, ["repeat_cnt", "distinct_flow_ids"])


# -- order matching -----------------------------------------------------------------------

def stream_order_match_status(
    income: DataFrame, flows: DataFrame, business: DataFrame, bill_orders: DataFrame, out_dir: str, until_done: bool = True
):
    """Per-code fee and ledger sums, kept current as fee lines and flows stream in;
    headers and billing orders are read as they stand.

    Each micro-batch is summed per fee header and per billing order before it
    meets the static tables, of which it reads only its own shard months, and
    writes its per-code partial sums under its batch id. The status of the codes it touched is then recomputed and stored
    under the same id. A replayed batch rewrites its own partitions.
    """
    fees = income.select(
        F.lit("fee").alias("side"), "bb_id", "bi_amount",
        F.lit(None).cast("int").alias("shard_month"), F.lit(None).cast("string").alias("OrderNumber"),
        F.lit(None).cast("int").alias("FlowType"), F.lit(None).cast(BILL_FLOWS["Amount"].dataType).alias("Amount"),
    )
    ledger = flows.select(
        F.lit("ledger").alias("side"), F.lit(None).cast("bigint").alias("bb_id"),
        F.lit(None).cast(BIL_INCOME["bi_amount"].dataType).alias("bi_amount"),
        "shard_month", "OrderNumber", "FlowType", "Amount",
    )
    headers = business.where(F.col("bb_status") == "y").select("bb_id", "bb_refer_code")
    order_keys = bill_orders.select("shard_month", "OrderNumber")
    spark = income.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        fee_sums = (
            batch.where(F.col("side") == "fee").groupBy("bb_id").agg(F.sum("bi_amount").cast(MONEY_WIDE).alias("wms_sum"))
            .join(headers, "bb_id").select(F.col("bb_refer_code").alias("code"), "wms_sum")
        )
        flow_sums = batch.where(F.col("side") == "ledger").groupBy("shard_month", "OrderNumber").agg(
            F.sum(signed("FlowType", "Amount", MONEY_OUT, MONEY_IN)).cast(MONEY_WIDE).alias("ledger_sum")
        )
        # The batch's months: a few values of the calendar.
        months = [r[0] for r in flow_sums.select("shard_month").distinct().collect()]
        known = flow_sums.join(read_month_shards(order_keys, [m for m in months if m is not None]), ["shard_month", "OrderNumber"], "left_semi")
        parts = fee_sums.unionByName(known.select(F.col("OrderNumber").alias("code"), "ledger_sum"), allowMissingColumns=True)
        _write_parts(_summed(parts, ["code"], ["wms_sum", "ledger_sum"]), f"{out_dir}/changes", batch_id)
        touched = read_report(spark, f"{out_dir}/changes", MATCH_CHANGES_SCHEMA).where(F.col("batch_id") == batch_id).select("code")
        sums = _current(spark, out_dir, MATCH_CHANGES_SCHEMA, ["code"], ["wms_sum", "ledger_sum"])
        # Only the batch's codes go through the distinct and the outer join.
        own = business.join(touched, F.col("bb_refer_code") == F.col("code"), "left_semi")
        codes = _known_codes(own, bill_orders.join(touched, F.col("OrderNumber") == F.col("code"), "left_semi"))
        _write_parts(_match_status(codes, sums.join(touched, "code", "left_semi")), f"{out_dir}/status", batch_id)
        batch.unpersist()

    return _run(fees.unionByName(ledger).writeStream.foreachBatch(write), f"{out_dir}/_checkpoints/match", until_done)


MATCH_CHANGES_SCHEMA = T.StructType([
    T.StructField("code", T.StringType()), T.StructField("wms_sum", MONEY_WIDE),
    T.StructField("ledger_sum", MONEY_WIDE), T.StructField("batch_id", T.LongType()),
])


def compact_match_changes(spark: SparkSession, out_dir: str) -> int | None:
    return compact_changelog(spark, out_dir, MATCH_CHANGES_SCHEMA, ["code"], ["wms_sum", "ledger_sum"])


MATCH_STATUS_SCHEMA = T.StructType([
    T.StructField("order_code", T.StringType()), T.StructField("wms_money", MONEY_SUM),
    T.StructField("ledger_money", MONEY_WIDE), T.StructField("status", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])


def _known_codes(business: DataFrame, bill_orders: DataFrame) -> DataFrame:
    """Order codes with whether the warehouse (valid headers) and the ledger know them."""
    wms_codes = business.where(F.col("bb_status") == "y").select(F.col("bb_refer_code").alias("code")).distinct()
    ledger_codes = bill_orders.select(F.col("OrderNumber").alias("code")).distinct()
    return wms_codes.withColumn("in_wms", F.lit(True)).join(
        ledger_codes.withColumn("in_ledger", F.lit(True)), "code", "full_outer"
    )


def _match_status(codes: DataFrame, sums: DataFrame) -> DataFrame:
    joined = codes.join(sums, "code", "left")
    wms_money = F.when(F.col("in_wms"), F.col("wms_sum").cast(MONEY_SUM))
    ledger_money = F.when(F.col("in_ledger"), F.coalesce(F.col("ledger_sum"), F.lit(0)).cast(MONEY_WIDE))
    status = (
        F.when(F.col("in_wms").isNull(), "ledger_only")
        .when(F.col("in_ledger").isNull(), "wms_only")
        .when(wms_money == ledger_money, "matched")
        .otherwise("amount_diff")
    )
    return joined.select(
        F.col("code").alias("order_code"), wms_money.alias("wms_money"), ledger_money.alias("ledger_money"),
        status.alias("status"),
    )


def order_match_result(spark: SparkSession, out_dir: str, business: DataFrame, bill_orders: DataFrame) -> DataFrame:
    """Current match status per code: the newest stored row, or the status without
    sums of a code that no fee line or flow has reached yet."""
    stored = read_report(spark, f"{out_dir}/status", MATCH_STATUS_SCHEMA)
    current = _newest(stored, ["order_code"], ["wms_money", "ledger_money", "status"])
    untouched = _known_codes(business, bill_orders).join(current, F.col("code") == F.col("order_code"), "left_anti")
    no_sums = spark.createDataFrame([], MATCH_CHANGES_SCHEMA).drop("batch_id")
    return current.unionByName(_match_status(untouched, no_sums))


# -- jobs over a folder of tables -------------------------------------------------------------

def table_stream(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """The table ``{root}/{name}.parquet``, a file or a folder of part files, as a
    stream source (a glob, since a stream takes no single file's path)."""
    return read_stream(spark, f"{root.rstrip('/')}/{name}.parquet*", schema)


def run_stream_ledger_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or workspace(spark, "streams", "ledger_ingest", input_tag(root))
    stream_ledger_ingest(table_stream(spark, root, "bill_flows", BILL_FLOWS), out)
    return ingested_flows(spark, out)


def run_stream_daily_ledger_totals(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or workspace(spark, "streams", "daily_ledger_totals", input_tag(root))
    stream_daily_ledger_totals(table_stream(spark, root, "bill_flows", BILL_FLOWS), out)
    return daily_totals_result(spark, out)


def run_stream_duplicate_charges(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or workspace(spark, "streams", "duplicate_charges", input_tag(root))
    stream_duplicate_charges(table_stream(spark, root, "bill_flows", BILL_FLOWS), out)
    return duplicate_groups(spark, out)


def run_stream_order_match_status(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or workspace(spark, "streams", "order_match_status", input_tag(root))
    business, bill_orders = read_table(spark, root, "bil_business"), read_table(spark, root, "bill_orders")
    stream_order_match_status(
        table_stream(spark, root, "bil_income", BIL_INCOME),
        table_stream(spark, root, "bill_flows", BILL_FLOWS),
        business, bill_orders, out,
    )
    return order_match_result(spark, out, business, bill_orders)
