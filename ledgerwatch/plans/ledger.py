"""Ledger integrity: duplicate charges, balance roll-forward, period totals.

The billing ledger keeps ``bill_orders`` headers and their ``bill_flows`` in
monthly shards (``shard_month``); a flow belongs to the order row of the same
shard and OrderNumber. FlowType 0 is money in, 1 money out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwatch.functions.calendar import (
    as_date,
    billing_period,
    billing_period_end_col,
    billing_period_start_col,
    date_lit,
    month_of,
    period_containing_col,
    shift_days,
    ts_lit,
    year_month,
)
from ledgerwatch.functions.codes import MONEY_IN, MONEY_OUT, OPEN_CHARGE, signed, when_type
from ledgerwatch.schemas import MONEY, MONEY_SUM, MONEY_WIDE
from ledgerwatch.sources.sinks import input_tag, materialize, replace_partitions, replace_since, read_report, workspace
from ledgerwatch.sources.tables import Tables, read_month_shards

DUPLICATE_KEYS = ["CustomerCode", "OrderNumber", "TypesOfFee", "FlowType", "CurrencyCode", "Amount", "AddTime"]


# -- duplicate charges -------------------------------------------------------------

def duplicate_charges(flows: DataFrame, as_of) -> DataFrame:
    """Flows charged more than once since D-6: groups of identical customer, order,
    fee type, direction, currency, amount and time with more than one row, over
    the shards of D-6 and D. NULL is a value of its own."""
    d = as_date(as_of)
    since = shift_days(d, -6)
    recent = read_month_shards(flows, {month_of(since), month_of(d)}).where(F.col("AddTime") >= ts_lit(since))
    groups = recent.groupBy(*DUPLICATE_KEYS).agg(F.count(F.lit(1)).alias("repeat_cnt"))
    return groups.where(F.col("repeat_cnt") > 1).select(date_lit(d).alias("dtdate"), *DUPLICATE_KEYS, "repeat_cnt")


def duplicate_charges_all(flows: DataFrame) -> DataFrame:
    """Every group of identical flows over the whole ledger, with the number of
    distinct FlowIds: 1 means re-extracted copies, more means separate charges.

    Counted in two steps (per FlowId, then per group) so a very large group is
    still summed map-side instead of being collected in one task.
    """
    per_id = flows.groupBy(*DUPLICATE_KEYS, "FlowId").agg(F.count(F.lit(1)).alias("n"))
    groups = per_id.groupBy(*DUPLICATE_KEYS).agg(
        F.sum("n").alias("repeat_cnt"), F.count(F.col("FlowId")).alias("ids")
    )
    return groups.where(F.col("repeat_cnt") > 1).select(
        *DUPLICATE_KEYS,
        F.col("repeat_cnt").cast("bigint").alias("repeat_cnt"),
        F.col("ids").cast("bigint").alias("distinct_flow_ids"),
    )


# Alert text: prefix, count, suffix.
ALERT_PREFIX = "BSC系统有"
ALERT_SUFFIX = "单重复计费"


def duplicate_alert_summary(report: DataFrame, as_of) -> DataFrame:
    """One row: report rows with dtdate >= D-1 and an alert message when any exist."""
    d = as_date(as_of)
    counted = report.where(F.col("dtdate") >= date_lit(shift_days(d, -1))).agg(F.count(F.lit(1)).alias("icnt"))
    return counted.select(
        date_lit(d).alias("dtdate"),
        F.col("icnt").cast("bigint").alias("icnt"),
        F.when(
            F.col("icnt") > 0, F.concat(F.lit(ALERT_PREFIX), F.col("icnt").cast("string"), F.lit(ALERT_SUFFIX))
        ).alias("message"),
    )


# -- balance roll-forward ----------------------------------------------------------

def _open_order_flows(bill_orders: DataFrame, flows: DataFrame) -> DataFrame:
    """Flows paired with their open (ChargeType 0) order rows; every pair counts,
    so flows are weighted by how many matching order rows their shard holds."""
    weights = (
        bill_orders.where(F.col("ChargeType") == OPEN_CHARGE)
        .groupBy("shard_month", "OrderNumber")
        .agg(F.count(F.lit(1)).alias("order_rows"))
    )
    return flows.join(weights, ["shard_month", "OrderNumber"], "inner")


def _weighted_net(weight: str = "order_rows"):
    net = signed("FlowType", "Amount", MONEY_IN, MONEY_OUT)
    return F.sum(net * F.col(weight)).cast(MONEY_WIDE)


def period_net_flow(bill_orders: DataFrame, flows: DataFrame, as_of) -> DataFrame:
    """Net ledger money (in minus out) per account and currency over the billing
    period of ``as_of``, for flows of open orders in the period's two shards."""
    start, end = billing_period(as_of)
    shards = {month_of(start), month_of(end)}
    in_period = read_month_shards(flows, shards).where(
        (F.col("AddTime") >= ts_lit(start)) & (F.col("AddTime") < ts_lit(end))
    )
    pairs = _open_order_flows(read_month_shards(bill_orders, shards), in_period)
    return pairs.groupBy("AccountCode", "CurrencyCode").agg(
        F.min("CustomerCode").alias("CustomerCode"), _weighted_net().alias("FlowAmount")
    ).select("AccountCode", "CustomerCode", "CurrencyCode", "FlowAmount")


def latest_closing_balance(bill_funds: DataFrame) -> DataFrame:
    """Closing balance per currency on each account's highest approved bill."""
    approved = bill_funds.where(F.col("ExamineStatus") == 1)
    latest = approved.groupBy("AccountCode").agg(F.max("BillId").alias("BillId"))
    return (
        approved.join(latest, ["AccountCode", "BillId"], "left_semi")
        .select("AccountCode", "CurrencyCode", "EndBalance", "BillId")
        .distinct()
        .select("AccountCode", "CurrencyCode", "EndBalance")
    )


def _null_safe_left(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, "left").drop(*[f"_r_{k}" for k in keys])


def balance_rollforward(net_flow: DataFrame, balances: DataFrame, closing: DataFrame) -> DataFrame:
    """Accounts whose last closing balance plus the period's net flows differs
    from the current balance. Only accounts with flows are checked."""
    keys = ["AccountCode", "CurrencyCode"]
    joined = _null_safe_left(_null_safe_left(net_flow, balances.select(*keys, "Balance"), keys), closing, keys)
    zero = F.lit(0).cast(MONEY)
    filled = joined.select(
        "AccountCode", "CustomerCode", "CurrencyCode",
        F.coalesce("FlowAmount", zero).cast(MONEY_WIDE).alias("FlowAmount"),
        F.coalesce("Balance", zero).cast(MONEY).alias("Balance"),
        F.coalesce("EndBalance", zero).cast(MONEY).alias("EndBalance"),
    )
    dif = (F.col("EndBalance") + F.col("FlowAmount") - F.col("Balance")).cast(MONEY_WIDE)
    return filled.withColumn("DifAmount", dif).where(F.col("DifAmount") != 0)


def balance_rollforward_for(t: Tables, as_of) -> DataFrame:
    return balance_rollforward(
        period_net_flow(t.bill_orders, t.bill_flows, as_of), t.account_balances, latest_closing_balance(t.bill_funds)
    )


def unapproved_latest_bills(bill_funds: DataFrame) -> DataFrame:
    """Accounts whose newest bill is not approved, with their newest approved bill."""
    per_account = bill_funds.groupBy("AccountCode").agg(
        F.max("BillId").alias("latest_bill_id"),
        F.max(F.when(F.col("ExamineStatus") == 1, F.col("BillId"))).alias("latest_approved_bill_id"),
    )
    latest_status = bill_funds.groupBy("AccountCode", "BillId").agg(
        F.max((F.col("ExamineStatus") != 1).cast("int")).alias("unapproved")
    )
    joined = per_account.join(
        latest_status.withColumnRenamed("BillId", "latest_bill_id"), ["AccountCode", "latest_bill_id"], "inner"
    )
    return joined.where(F.col("unapproved") == 1).select("AccountCode", "latest_bill_id", "latest_approved_bill_id")


def accounts_without_balance(flows: DataFrame, balances: DataFrame) -> DataFrame:
    """Account and currency pairs with flows but no current balance row."""
    keyed = flows.where(F.col("AccountCode").isNotNull() & F.col("CurrencyCode").isNotNull())
    counts = keyed.groupBy("AccountCode", "CurrencyCode").agg(F.count(F.lit(1)).alias("flow_count"))
    return counts.join(balances.select("AccountCode", "CurrencyCode"), ["AccountCode", "CurrencyCode"], "left_anti")


def period_net_flow_history(bill_orders: DataFrame, flows: DataFrame) -> DataFrame:
    """Net money of open orders per account, currency and half-month period, for every period."""
    start, end = period_containing_col(F.col("AddTime"))
    pairs = _open_order_flows(bill_orders, flows).withColumn("period_start", start.cast("timestamp_ntz")).withColumn(
        "period_end", end.cast("timestamp_ntz")
    )
    return pairs.groupBy("AccountCode", "CurrencyCode", "period_start").agg(
        F.max("period_end").alias("period_end"),
        F.min("CustomerCode").alias("CustomerCode"),
        _weighted_net().alias("FlowAmount"),
    )


def balance_rollforward_history(bill_funds: DataFrame, bill_orders: DataFrame, flows: DataFrame) -> DataFrame:
    """Bill-to-bill check: each approved bill's closing balance against its
    predecessor's plus the open-order flows of its period.

    Flows are first summed per account, currency and day, so the join to the
    bills' period bounds works on calendar-sized inputs however many flows a
    single account has. Bill periods start and end at midnight.
    """
    approved = bill_funds.where(F.col("ExamineStatus") == 1)
    kept_ids = approved.groupBy("BillTaskId").agg(F.max("BillId").alias("BillId"))
    bills = (
        approved.join(kept_ids, ["BillTaskId", "BillId"], "left_semi")
        .groupBy("AccountCode", "BillId")
        .agg(F.min("PeriodStart").alias("PeriodStart"), F.max("PeriodEnd").alias("PeriodEnd"))
    )
    # Consecutive kept bills of an account; bills per account grow with time, not with data volume.
    seq = bills.withColumn("prev_bill_id", F.lag("BillId").over(Window.partitionBy("AccountCode").orderBy("BillId")))
    seq = seq.where(F.col("prev_bill_id").isNotNull())
    balances = approved.select("BillId", "CurrencyCode", "EndBalance").distinct()
    cur_b = balances.select(F.col("BillId"), F.col("CurrencyCode"), F.col("EndBalance").alias("end_balance"))
    cur_p = balances.select(
        F.col("BillId").alias("prev_bill_id"), F.col("CurrencyCode").alias("p_cur"), F.col("EndBalance").alias("prev_end")
    )
    with_b = seq.join(cur_b, "BillId", "left")
    b_side = with_b.select("AccountCode", "BillId", "prev_bill_id", "PeriodStart", "PeriodEnd", "CurrencyCode", "end_balance")
    p_side = seq.join(cur_p, "prev_bill_id", "inner").select(
        "AccountCode", "BillId", "prev_bill_id", "PeriodStart", "PeriodEnd",
        F.col("p_cur").alias("CurrencyCode"), "prev_end",
    )
    rows = b_side.where(F.col("CurrencyCode").isNotNull()).join(
        p_side, ["AccountCode", "BillId", "prev_bill_id", "PeriodStart", "PeriodEnd", "CurrencyCode"], "full_outer"
    )
    daily = (
        _open_order_flows(bill_orders, flows)
        .withColumn("flow_day", F.to_date("AddTime"))
        .groupBy("AccountCode", "CurrencyCode", "flow_day")
        .agg(_weighted_net().alias("day_net"))
    )
    keys = ["AccountCode", "CurrencyCode", "BillId", "prev_bill_id"]
    # Flows of a period: the running total before its end less the one before its start.
    # Bounds are sorted in among the daily totals, so no bill is paired with days.
    bounds = rows.select(
        "AccountCode", "CurrencyCode", "BillId", "prev_bill_id",
        F.explode(F.array(
            F.struct(F.to_date("PeriodStart").alias("flow_day"), F.lit(-1).alias("sign")),
            F.struct(F.to_date("PeriodEnd").alias("flow_day"), F.lit(1).alias("sign")),
        )).alias("bound"),
    ).select(*keys, "bound.flow_day", "bound.sign")
    before = Window.partitionBy("AccountCode", "CurrencyCode").orderBy("flow_day").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    events = bounds.withColumn("flow_day", F.date_sub("flow_day", 1)).unionByName(daily, allowMissingColumns=True)
    flow_sums = (
        events.withColumn("running", F.sum("day_net").over(before)).where(F.col("sign").isNotNull())
        .groupBy(*keys).agg(F.sum(F.col("sign") * F.coalesce("running", F.lit(0))).alias("period_net"))
    )
    in_period = rows.join(flow_sums, keys, "left")
    zero = F.lit(0).cast(MONEY)
    totals = in_period.groupBy(*keys).agg(
        F.coalesce(F.max("prev_end"), zero).cast(MONEY).alias("prev_end_balance"),
        F.coalesce(F.max("period_net"), zero).cast(MONEY_WIDE).alias("flow_amount"),
        F.coalesce(F.max("end_balance"), zero).cast(MONEY).alias("end_balance"),
    )
    dif = (F.col("end_balance") - F.col("prev_end_balance") - F.col("flow_amount")).cast(MONEY_WIDE)
    return totals.withColumn("dif_amount", dif).where(F.col("dif_amount") != 0).select(
        "AccountCode", "CurrencyCode", "BillId", "prev_bill_id", "prev_end_balance", "flow_amount", "end_balance", "dif_amount"
    )


# -- ledger volume and running balances ---------------------------------------------

def daily_ledger_totals(flows: DataFrame) -> DataFrame:
    """Flow count and amount per day, currency and direction."""
    return flows.groupBy(F.to_date("AddTime").alias("flow_date"), "CurrencyCode", "FlowType").agg(
        F.count(F.lit(1)).alias("flow_count"), F.sum("Amount").cast(MONEY_SUM).alias("amount_sum")
    )


def running_account_balance(flows: DataFrame, parts: int | None = None) -> DataFrame:
    """Running net balance (in minus out) of each account and currency after every
    flow, ordered by (AddTime, FlowId); rows sharing both share their value.

    A distributed prefix sum, so no account, hour or group of copies meets in
    one task:

    1. Rows sharing (account, currency, AddTime, FlowId) are folded into one
       key with their net (map-side, so a large group of copies costs one
       partial row per task).
    2. The keys are range-partitioned in running order; the sampled bounds
       split even one account's keys over many partitions. The layout is
       checkpointed, so a recomputation cannot move keys between partitions.
    3. Each partition's total per account is carried into the later
       partitions of that account (a window over at most one row per
       partition), and added to the running sum inside the partition.
    4. The keys' values are joined back to the rows; adaptive execution splits
       a key shared by very many rows.
    """
    spark = flows.sparkSession
    n = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    acct = ["AccountCode", "CurrencyCode"]
    order = ["AddTime", "FlowId"]
    keyed = flows.where(F.col("AccountCode").isNotNull() & F.col("CurrencyCode").isNotNull())
    peers = keyed.groupBy(*acct, *order).agg(F.sum(signed("FlowType", "Amount", MONEY_IN, MONEY_OUT)).alias("key_net"))
    ranged = materialize(
        peers.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in [*acct, *order]]).withColumn(
            "part", F.spark_partition_id()
        )
    )
    part_totals = ranged.groupBy(*acct, "part").agg(F.sum("key_net").alias("part_net"))
    carried = part_totals.select(
        *acct, "part",
        F.coalesce(
            F.sum("part_net").over(Window.partitionBy(*acct).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("carried"),
    )
    inside = Window.partitionBy(*acct, "part").orderBy(*[F.col(c).asc_nulls_first() for c in order]).rowsBetween(
        Window.unboundedPreceding, 0
    )
    key_running = ranged.withColumn("within", F.sum("key_net").over(inside)).join(carried, [*acct, "part"]).select(
        *acct, *order, (F.col("carried") + F.col("within")).cast(MONEY_WIDE).alias("running_net")
    )
    joined = keyed.join(key_running.select(*[F.col(c).alias(f"_k_{c}") for c in [*acct, *order]], "running_net"),
                        [keyed[c].eqNullSafe(F.col(f"_k_{c}")) for c in [*acct, *order]])
    return joined.select("FlowId", "AccountCode", "CurrencyCode", "AddTime", "FlowType", "Amount", "running_net")


def running_account_balance_by_day(flows: DataFrame) -> DataFrame:
    """Closing net balance (in minus out) of each account and currency at the end
    of every day it has flows, with that day's flow count and net.

    Flows are summed per account, currency and day first (map-side), so the
    running sum is a window over one row per active day of an account: its
    size follows the calendar, not the account's flow volume.
    """
    keyed = flows.where(F.col("AccountCode").isNotNull() & F.col("CurrencyCode").isNotNull())
    acct = ["AccountCode", "CurrencyCode"]
    days = keyed.groupBy(*acct, F.to_date("AddTime").alias("flow_date")).agg(
        F.count(F.lit(1)).alias("flow_count"),
        F.sum(signed("FlowType", "Amount", MONEY_IN, MONEY_OUT)).cast(MONEY_WIDE).alias("day_net"),
    )
    to_date = Window.partitionBy(*acct).orderBy("flow_date").rowsBetween(Window.unboundedPreceding, 0)
    return days.select(
        *acct, "flow_date", "flow_count", "day_net", F.sum("day_net").over(to_date).cast(MONEY_WIDE).alias("closing_net")
    )


# -- shard hygiene -------------------------------------------------------------------

def misrouted_flows(flows: DataFrame) -> DataFrame:
    """Flows filed in a shard other than the month of their AddTime."""
    expected = year_month("AddTime")
    return flows.where(F.col("shard_month") != expected).select(
        "FlowId", "OrderNumber", "shard_month", "AddTime", expected.alias("expected_shard")
    )


def flows_without_order(flows: DataFrame, bill_orders: DataFrame) -> DataFrame:
    """Flows with no billing order row in their own shard."""
    keys = bill_orders.select("shard_month", "OrderNumber")
    return flows.join(keys, ["shard_month", "OrderNumber"], "left_anti").select(
        "FlowId", "shard_month", "OrderNumber", "AddTime", "Amount"
    )


def multi_shard_orders(bill_orders: DataFrame) -> DataFrame:
    """Billing orders present in more than one monthly shard."""
    per_shard = bill_orders.groupBy("OrderNumber", "shard_month").agg(F.count(F.lit(1)).alias("n"))
    per_order = per_shard.groupBy("OrderNumber").agg(
        F.count(F.lit(1)).alias("shard_count"),
        F.min("shard_month").alias("first_shard"),
        F.max("shard_month").alias("last_shard"),
        F.sum("n").alias("row_count"),
    )
    return per_order.where(F.col("shard_count") > 1).select(
        "OrderNumber", F.col("shard_count").cast("bigint"), "first_shard", "last_shard", F.col("row_count").cast("bigint")
    )


def billing_period_bounds(flows: DataFrame) -> DataFrame:
    """Billing period and shards the balance check uses on each date flows were added."""
    days = flows.select(F.to_date("AddTime").alias("run_date")).distinct()
    start, end = billing_period_start_col(F.col("run_date")), billing_period_end_col(F.col("run_date"))
    return days.select(
        "run_date",
        start.cast("timestamp_ntz").alias("period_start"),
        end.cast("timestamp_ntz").alias("period_end"),
        year_month(start).alias("shard_from"),
        year_month(end).alias("shard_to"),
    )


def preview_flows(flows: DataFrame, month: int = 202010, n: int = 10) -> DataFrame:
    """The first ``n`` outgoing flows of one shard by FlowId: a fixed preview."""
    return read_month_shards(flows, [month]).where(F.col("FlowType") == MONEY_OUT).orderBy("FlowId").limit(n)


# -- jobs over a folder of tables ---------------------------------------------------

DUPLICATE_REPORT_COLUMNS = ["dtdate", *DUPLICATE_KEYS, "repeat_cnt"]


def run_duplicate_charges(spark: SparkSession, root: str, as_of="2020-10-04", report_dir: str | None = None) -> DataFrame:
    """Store the duplicate charge report of ``as_of`` as that day of the report."""
    result = duplicate_charges(Tables(spark, root).bill_flows, as_of).select(*DUPLICATE_REPORT_COLUMNS)
    path = report_dir or workspace(spark, "reports", "duplicate_charges", input_tag(root))
    return replace_partitions(result, path, "dtdate", [as_date(as_of)])


def run_duplicate_alert_summary(spark: SparkSession, root: str, as_of="2020-10-04", report_dir: str | None = None) -> DataFrame:
    """Write the duplicate report for D-1 and D, then count its rows of the last two days."""
    path = report_dir or workspace(spark, "reports", "duplicate_charges", input_tag(root))
    for day in (shift_days(as_of, -1), as_date(as_of)):
        run_duplicate_charges(spark, root, day, path)
    flows_schema = Tables(spark, root).bill_flows.schema
    schema = T.StructType(
        [T.StructField("dtdate", T.DateType())]
        + [flows_schema[k] for k in DUPLICATE_KEYS]
        + [T.StructField("repeat_cnt", T.LongType())]
    )
    return duplicate_alert_summary(read_report(spark, path, schema), as_of)


BALANCE_REPORT_COLUMNS = ["AccountCode", "CustomerCode", "CurrencyCode", "FlowAmount", "Balance", "EndBalance", "DifAmount"]


def run_balance_rollforward(spark: SparkSession, root: str, as_of="2020-10-04", report_dir: str | None = None) -> DataFrame:
    """Store the roll-forward differences stamped with load date ``as_of``,
    first removing rows loaded on or after that date."""
    result = balance_rollforward_for(Tables(spark, root), as_of).select(*BALANCE_REPORT_COLUMNS)
    path = report_dir or workspace(spark, "reports", "balance_rollforward", input_tag(root))
    schema = T.StructType(list(result.schema.fields) + [T.StructField("load_date", T.DateType())])
    written = replace_since(result, path, "load_date", as_date(as_of), schema)
    return written.select(*BALANCE_REPORT_COLUMNS)


def run_period_net_flow(spark: SparkSession, root: str, as_of="2020-10-04") -> DataFrame:
    t = Tables(spark, root)
    return period_net_flow(t.bill_orders, t.bill_flows, as_of)


def run_latest_closing_balance(spark: SparkSession, root: str) -> DataFrame:
    return latest_closing_balance(Tables(spark, root).bill_funds)


def run_unapproved_latest_bills(spark: SparkSession, root: str) -> DataFrame:
    return unapproved_latest_bills(Tables(spark, root).bill_funds)


def run_accounts_without_balance(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return accounts_without_balance(t.bill_flows, t.account_balances)


def run_period_net_flow_history(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return period_net_flow_history(t.bill_orders, t.bill_flows)


def run_balance_rollforward_history(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return balance_rollforward_history(t.bill_funds, t.bill_orders, t.bill_flows)


def run_duplicate_charges_all(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_charges_all(Tables(spark, root).bill_flows)


def run_daily_ledger_totals(spark: SparkSession, root: str) -> DataFrame:
    return daily_ledger_totals(Tables(spark, root).bill_flows)


def run_running_account_balance(spark: SparkSession, root: str) -> DataFrame:
    return running_account_balance(Tables(spark, root).bill_flows)


def run_running_account_balance_by_day(spark: SparkSession, root: str) -> DataFrame:
    return running_account_balance_by_day(Tables(spark, root).bill_flows)


def run_misrouted_flows(spark: SparkSession, root: str) -> DataFrame:
    return misrouted_flows(Tables(spark, root).bill_flows)


def run_flows_without_order(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return flows_without_order(t.bill_flows, t.bill_orders)


def run_multi_shard_orders(spark: SparkSession, root: str) -> DataFrame:
    return multi_shard_orders(Tables(spark, root).bill_orders)


def run_billing_period_bounds(spark: SparkSession, root: str) -> DataFrame:
    return billing_period_bounds(Tables(spark, root).bill_flows)


def run_preview_flows(spark: SparkSession, root: str) -> DataFrame:
    return preview_flows(Tables(spark, root).bill_flows)


def run_load_month_shards(spark: SparkSession, root: str, months=(202009, 202010)) -> DataFrame:
    return read_month_shards(Tables(spark, root).bill_flows, months)
