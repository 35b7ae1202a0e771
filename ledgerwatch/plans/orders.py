"""Order fees against the ledger: the daily mismatch, unsynced and orphan reports.

Warehouse fees hang off orders: ``wms_orders.order_code = bil_business.bb_refer_code``
and ``bil_business.bb_id = bil_income.bb_id``. The ledger keeps one shard per
month: ``bill_orders`` rows and their ``bill_flows`` share ``(shard_month,
OrderNumber)``. Ledger joins and totals always stay inside one shard, so an
order present in two shards is reported per shard.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.calendar import (
    as_date,
    date_lit,
    date_range,
    month_of,
    shift_days,
    ts_lit,
    year_month,
)
from ledgerwatch.functions.codes import MONEY_IN, MONEY_OUT, ORDER_LABEL, when_type
from ledgerwatch.schemas import MONEY_SUM
from ledgerwatch.sources.sinks import append_table, input_tag, replace_partitions, workspace
from ledgerwatch.sources.tables import Tables, read_month_shards

FEE_KEYS = ["warehouse_id", "customer_code", "order_code", "ship_time", "create_currency_code"]
MISMATCH_COLUMNS = [
    "dtdate", "customer_code", "ds_code", "order_code", "create_currency_code",
    "ship_time", "wms_money", "in_money", "out_money",
]
UNSYNCED_COLUMNS = ["dtdate", "customer_code", "ds_code", "order_code", "bb_charge_time"]


def _fee_lines(orders: DataFrame, business: DataFrame, income: DataFrame, how: str) -> DataFrame:
    """Orders joined to their fee headers and then (left) to the headers' lines."""
    headers = business.select("bb_id", "bb_refer_code", "bb_charge_time")
    lines = income.select("bb_id", "bi_amount", "create_currency_code")
    joined = orders.join(headers, orders["order_code"] == headers["bb_refer_code"], how)
    return joined.join(lines, "bb_id", "left")


def _flow_totals(flows: DataFrame, keys: list[str]) -> DataFrame:
    """Money in and out per key, summed map-side before any join fans it out."""
    return flows.groupBy(*keys).agg(
        F.sum(when_type("FlowType", MONEY_IN, "Amount")).alias("in_part"),
        F.sum(when_type("FlowType", MONEY_OUT, "Amount")).alias("out_part"),
    )


# -- order fee totals --------------------------------------------------------------

def shipped_orders(orders: DataFrame, as_of) -> DataFrame:
    """Orders shipped on day D-2."""
    d = as_date(as_of)
    return orders.where(
        (F.col("ship_time") >= ts_lit(shift_days(d, -2))) & (F.col("ship_time") < ts_lit(shift_days(d, -1)))
    ).select("order_id", "order_code", "customer_code", "warehouse_id", "ship_time")


def order_fee_totals(orders: DataFrame, business: DataFrame, income: DataFrame, as_of) -> DataFrame:
    """Warehouse fee total per order shipped on day D-2.

    One row per (warehouse_id, customer_code, order_code, ship_time,
    create_currency_code); an order without fee headers or lines gives one row
    with NULL currency and amount. Two orders sharing a code each take all of
    that code's lines.
    """
    lines = _fee_lines(shipped_orders(orders, as_of), business, income, "left")
    return lines.groupBy(*FEE_KEYS).agg(F.sum("bi_amount").cast(MONEY_SUM).alias("order_amount")).select(
        "warehouse_id", "customer_code", F.lit(ORDER_LABEL).alias("ds_code"), "order_code",
        "ship_time", "create_currency_code", "order_amount",
    )


# -- ledger order totals -----------------------------------------------------------

def ledger_order_totals(bill_orders: DataFrame, flows: DataFrame, as_of) -> DataFrame:
    """Ledger money in and out per (shard_month, OrderNumber) for billing orders
    received since D-7, in the shards of D-2 and D-7.

    Every (order row, flow) pair counts, so an order row repeated k times counts
    its flows k times. Flows are summed per order before the join, which gives
    the same totals while shuffling one row per order instead of every flow.
    """
    d = as_date(as_of)
    shards = {month_of(shift_days(d, -2)), month_of(shift_days(d, -7))}
    received = read_month_shards(bill_orders, shards).where(
        F.col("AddTime") >= ts_lit(shift_days(d, -7))
    ).select("shard_month", "OrderNumber")
    totals = _flow_totals(read_month_shards(flows, shards), ["shard_month", "OrderNumber"])
    return (
        received.join(totals, ["shard_month", "OrderNumber"], "left")
        .groupBy("shard_month", "OrderNumber")
        .agg(
            F.coalesce(F.sum("in_part"), F.lit(0)).cast(MONEY_SUM).alias("in_money"),
            F.coalesce(F.sum("out_part"), F.lit(0)).cast(MONEY_SUM).alias("out_money"),
        )
    )


# -- fee mismatch ------------------------------------------------------------------

def _mismatch_rows(pairs: DataFrame, dtdate) -> DataFrame:
    kept = pairs.where(F.col("order_amount") != (F.col("out_money") - F.col("in_money")))
    return kept.select(
        (date_lit(dtdate) if not isinstance(dtdate, F.Column) else dtdate).alias("dtdate"),
        "customer_code",
        F.lit(ORDER_LABEL).alias("ds_code"),
        "order_code",
        "create_currency_code",
        "ship_time",
        F.col("order_amount").cast(MONEY_SUM).alias("wms_money"),
        F.col("in_money").cast(MONEY_SUM).alias("in_money"),
        F.col("out_money").cast(MONEY_SUM).alias("out_money"),
    )


def fee_mismatch(fee_totals: DataFrame, ledger_totals: DataFrame, as_of) -> DataFrame:
    """Orders whose warehouse fee total differs from the ledger's net charge
    (out minus in), matched on the order code alone.

    A NULL fee total or an order missing from the ledger never qualifies. An
    order present in two shards pairs twice.
    """
    d = as_date(as_of)
    pairs = fee_totals.join(ledger_totals, fee_totals["order_code"] == ledger_totals["OrderNumber"], "inner")
    return _mismatch_rows(pairs, shift_days(d, -2))


def fee_mismatch_for(t: Tables, as_of) -> DataFrame:
    """The report of one run date."""
    return fee_mismatch(
        order_fee_totals(t.wms_orders, t.bil_business, t.bil_income, as_of),
        ledger_order_totals(t.bill_orders, t.bill_flows, as_of),
        as_of,
    )


def fee_mismatch_history(
    orders: DataFrame, business: DataFrame, income: DataFrame,
    bill_orders: DataFrame, flows: DataFrame, first_run, last_run,
) -> DataFrame:
    """The fee mismatch report of every run date in [first_run, last_run], as one plan.

    Instead of one job per day, each order's ship date s fixes its run date
    D = s + 2, and the ledger condition of that run (shards of D-2 and D-7,
    order rows received since D-7) becomes a join condition. Rows with one
    dtdate equal the daily report of that dtdate + 2.
    """
    first, last = as_date(first_run), as_date(last_run)
    shipped = orders.where(
        (F.col("ship_time") >= ts_lit(shift_days(first, -2))) & (F.col("ship_time") < ts_lit(shift_days(last, -1)))
    ).select("order_id", "order_code", "customer_code", "warehouse_id", "ship_time")
    fees = (
        _fee_lines(shipped, business, income, "left")
        .groupBy(*FEE_KEYS)
        .agg(F.sum("bi_amount").cast(MONEY_SUM).alias("order_amount"))
        .withColumn("dtdate", F.to_date("ship_time"))
        .withColumn("since_day", F.date_sub("dtdate", 5))
    )
    shard_lo, shard_hi = month_of(shift_days(first, -7)), month_of(shift_days(last, -2))
    shard_range = (F.col("shard_month") >= shard_lo) & (F.col("shard_month") <= shard_hi)
    order_rows = bill_orders.where(shard_range).select("shard_month", "OrderNumber", "AddTime")
    totals = _flow_totals(flows.where(shard_range), ["shard_month", "OrderNumber"])
    ledger_rows = order_rows.join(totals, ["shard_month", "OrderNumber"], "left")
    cond = (
        (fees["order_code"] == ledger_rows["OrderNumber"])
        & (ledger_rows["AddTime"] >= fees["since_day"].cast("timestamp_ntz"))
        & (
            (ledger_rows["shard_month"] == year_month(fees["dtdate"]))
            | (ledger_rows["shard_month"] == year_month(fees["since_day"]))
        )
    )
    pairs = (
        fees.join(ledger_rows, cond, "inner")
        .groupBy(*FEE_KEYS, "order_amount", "dtdate", "shard_month")
        .agg(
            F.coalesce(F.sum("in_part"), F.lit(0)).alias("in_money"),
            F.coalesce(F.sum("out_part"), F.lit(0)).alias("out_money"),
        )
    )
    return _mismatch_rows(pairs, F.col("dtdate"))


# -- older per-currency variant ----------------------------------------------------

def fee_mismatch_by_currency(
    orders: DataFrame, business: DataFrame, income: DataFrame,
    bill_orders: DataFrame, flows: DataFrame, as_of,
) -> DataFrame:
    """Orders charged on D-1 whose fee total per currency differs from the ledger
    net of the same order and currency (orders received on D-1, shard of D-1)."""
    d = as_date(as_of)
    lo, hi = ts_lit(shift_days(d, -1)), ts_lit(d)
    keys = ["warehouse_id", "customer_code", "order_code", "bb_charge_time", "create_currency_code"]
    charged = business.where((F.col("bb_charge_time") >= lo) & (F.col("bb_charge_time") < hi))
    fees = (
        _fee_lines(orders.select("order_code", "customer_code", "warehouse_id"), charged, income, "inner")
        .groupBy(*keys)
        .agg(F.sum("bi_amount").cast(MONEY_SUM).alias("order_amount"))
    )
    shard = [month_of(shift_days(d, -1))]
    received = read_month_shards(bill_orders, shard).where(
        (F.col("AddTime") >= lo) & (F.col("AddTime") < hi)
    ).select("shard_month", "OrderNumber", "CurrencyCode")
    totals = _flow_totals(read_month_shards(flows, shard), ["shard_month", "OrderNumber"])
    ledger = (
        received.join(totals, ["shard_month", "OrderNumber"], "left")
        .groupBy("OrderNumber", "CurrencyCode")
        .agg(
            F.coalesce(F.sum("in_part"), F.lit(0)).alias("in_money"),
            F.coalesce(F.sum("out_part"), F.lit(0)).alias("out_money"),
        )
    )
    pairs = fees.join(
        ledger,
        (fees["order_code"] == ledger["OrderNumber"]) & (fees["create_currency_code"] == ledger["CurrencyCode"]),
        "inner",
    ).withColumn("ship_time", F.col("bb_charge_time"))
    return _mismatch_rows(pairs, shift_days(d, -1))


# -- unsynced orders ---------------------------------------------------------------

def _charged_fee_keys(orders, business, income, lo, hi) -> DataFrame:
    """Distinct fee keys of orders charged in [lo, hi)."""
    charged = business.where((F.col("bb_charge_time") >= lo) & (F.col("bb_charge_time") < hi))
    return (
        _fee_lines(orders.select("order_code", "customer_code", "warehouse_id"), charged, income, "inner")
        .select("warehouse_id", "customer_code", "order_code", "bb_charge_time", "create_currency_code")
        .distinct()
    )


def unsynced_orders(orders, business, income, bill_orders, as_of) -> DataFrame:
    """Orders charged in the warehouse on D-3 that no billing order of the shards
    of D-3 and D-13 received since D-13 carries (exact code match)."""
    d = as_date(as_of)
    fees = _charged_fee_keys(orders, business, income, ts_lit(shift_days(d, -3)), ts_lit(shift_days(d, -2)))
    shards = {month_of(shift_days(d, -3)), month_of(shift_days(d, -13))}
    billed = read_month_shards(bill_orders, shards).where(
        F.col("AddTime") >= ts_lit(shift_days(d, -13))
    ).select("OrderNumber")
    missing = fees.join(billed, fees["order_code"] == billed["OrderNumber"], "left_anti")
    return missing.select(
        date_lit(shift_days(d, -3)).alias("dtdate"), "customer_code",
        F.lit(ORDER_LABEL).alias("ds_code"), "order_code", "bb_charge_time",
    )


def unsynced_orders_history(orders, business, income, bill_orders, first_run, last_run) -> DataFrame:
    """The unsynced order report of every run date in [first_run, last_run], as one plan:
    a fee charged on day s belongs to run date s + 3, whose ledger window becomes
    the anti-join condition."""
    first, last = as_date(first_run), as_date(last_run)
    fees = _charged_fee_keys(orders, business, income, ts_lit(shift_days(first, -3)), ts_lit(shift_days(last, -2)))
    fees = fees.withColumn("dtdate", F.to_date("bb_charge_time")).withColumn("since_day", F.date_sub("dtdate", 10))
    shard_lo, shard_hi = month_of(shift_days(first, -13)), month_of(shift_days(last, -3))
    billed = bill_orders.where(
        (F.col("shard_month") >= shard_lo) & (F.col("shard_month") <= shard_hi)
    ).select("OrderNumber", "shard_month", "AddTime")
    cond = (
        (fees["order_code"] == billed["OrderNumber"])
        & (billed["AddTime"] >= fees["since_day"].cast("timestamp_ntz"))
        & (
            (billed["shard_month"] == year_month(fees["dtdate"]))
            | (billed["shard_month"] == year_month(fees["since_day"]))
        )
    )
    missing = fees.join(billed, cond, "left_anti")
    return missing.select(
        "dtdate", "customer_code", F.lit(ORDER_LABEL).alias("ds_code"), "order_code", "bb_charge_time"
    )


# -- billed orders unknown to the warehouse ----------------------------------------

def billed_order_first_seen(bill_orders: DataFrame, flows: DataFrame, months: Iterable[int], since) -> DataFrame:
    """Earliest order creation time of each sales order billed since ``since``,
    separately in each listed shard (an order billed in two shards gives two rows)."""
    sales = read_month_shards(bill_orders, months).where(F.col("BusinessType") == "so")
    recent = read_month_shards(flows, months).where(F.col("AddTime") >= ts_lit(since))
    billed = sales.join(recent.select("shard_month", "OrderNumber"), ["shard_month", "OrderNumber"], "left_semi")
    return billed.groupBy("shard_month", "OrderNumber").agg(F.min("OrderAddTime").alias("order_time")).select(
        F.col("OrderNumber").alias("order_code"), "order_time"
    )


def orphan_billed_orders(first_seen: DataFrame, orders: DataFrame) -> DataFrame:
    """Rows of ``first_seen`` whose code no warehouse order added since the earliest
    ``order_time`` carries. With no known time, no warehouse order qualifies."""
    t0 = first_seen.agg(F.min("order_time")).scalar()
    known = orders.where(F.col("add_time") >= t0).select("order_code")
    return first_seen.join(known, "order_code", "left_anti").select("order_code")


# -- jobs over a folder of tables ---------------------------------------------------

def _report_dir(spark, root, name, report_dir):
    return report_dir or workspace(spark, "reports", name, input_tag(root))


def run_order_fee_totals(spark: SparkSession, root: str, as_of="2020-10-04") -> DataFrame:
    t = Tables(spark, root)
    return order_fee_totals(t.wms_orders, t.bil_business, t.bil_income, as_of)


def run_ledger_order_totals(spark: SparkSession, root: str, as_of="2020-10-04") -> DataFrame:
    t = Tables(spark, root)
    return ledger_order_totals(t.bill_orders, t.bill_flows, as_of)


def run_fee_mismatch(spark: SparkSession, root: str, as_of="2020-10-04", report_dir: str | None = None) -> DataFrame:
    """Compute the fee mismatch report of ``as_of`` and store it as day D-2 of the report."""
    day = shift_days(as_of, -2)
    result = fee_mismatch_for(Tables(spark, root), as_of).select(*MISMATCH_COLUMNS)
    return replace_partitions(result, _report_dir(spark, root, "fee_mismatch", report_dir), "dtdate", [day])


def run_fee_mismatch_backfill(
    spark: SparkSession, root: str, first_run="2020-05-03", last_run="2021-01-02", report_dir: str | None = None
) -> DataFrame:
    """Rebuild the fee mismatch report for a range of run dates; each dtdate is its own day."""
    t = Tables(spark, root)
    result = fee_mismatch_history(
        t.wms_orders, t.bil_business, t.bil_income, t.bill_orders, t.bill_flows, first_run, last_run
    ).select(*MISMATCH_COLUMNS)
    days = [shift_days(d, -2) for d in date_range(first_run, last_run)]
    return replace_partitions(result, _report_dir(spark, root, "fee_mismatch", report_dir), "dtdate", days)


def run_fee_mismatch_by_currency(spark: SparkSession, root: str, as_of="2020-10-04") -> DataFrame:
    t = Tables(spark, root)
    return fee_mismatch_by_currency(t.wms_orders, t.bil_business, t.bil_income, t.bill_orders, t.bill_flows, as_of)


def unsynced_orders_for(t: Tables, as_of) -> DataFrame:
    return unsynced_orders(t.wms_orders, t.bil_business, t.bil_income, t.bill_orders, as_of)


def run_unsynced_orders(spark: SparkSession, root: str, as_of="2020-10-04", report_dir: str | None = None) -> DataFrame:
    """Compute the unsynced order report of ``as_of`` and store it as day D-3."""
    result = unsynced_orders_for(Tables(spark, root), as_of).select(*UNSYNCED_COLUMNS)
    return replace_partitions(
        result, _report_dir(spark, root, "unsynced_orders", report_dir), "dtdate", [shift_days(as_of, -3)]
    )


def run_unsynced_orders_backfill(
    spark: SparkSession, root: str, first_run="2020-05-04", last_run="2021-01-03", report_dir: str | None = None
) -> DataFrame:
    t = Tables(spark, root)
    result = unsynced_orders_history(
        t.wms_orders, t.bil_business, t.bil_income, t.bill_orders, first_run, last_run
    ).select(*UNSYNCED_COLUMNS)
    days = [shift_days(d, -3) for d in date_range(first_run, last_run)]
    return replace_partitions(result, _report_dir(spark, root, "unsynced_orders", report_dir), "dtdate", days)


FIRST_SEEN_MONTHS = (202009, 202010)
FIRST_SEEN_SINCE = "2020-09-20"


def run_billed_order_first_seen(
    spark: SparkSession, root: str, months=FIRST_SEEN_MONTHS, since=FIRST_SEEN_SINCE, table_dir: str | None = None
) -> DataFrame:
    """Append the billed sales orders of ``months`` to the billed-order staging table."""
    t = Tables(spark, root)
    rows = billed_order_first_seen(t.bill_orders, t.bill_flows, months, since)
    return append_table(rows, table_dir or workspace(spark, "staging", "billed_orders", input_tag(root)))


def run_orphan_billed_orders(
    spark: SparkSession, root: str, months=FIRST_SEEN_MONTHS, since=FIRST_SEEN_SINCE, report_dir: str | None = None
) -> DataFrame:
    """Append billed sales orders unknown to the warehouse to the orphan order report."""
    t = Tables(spark, root)
    rows = orphan_billed_orders(billed_order_first_seen(t.bill_orders, t.bill_flows, months, since), t.wms_orders)
    return append_table(rows, _report_dir(spark, root, "orphan_orders", report_dir))


def top_mismatch_customers(history: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` customers with the largest total absolute fee gap over the
    mismatch history (ties by customer code, NULL last), ranked 1..n."""
    gap = F.abs(F.col("wms_money") - (F.col("out_money") - F.col("in_money")))
    per_customer = history.groupBy("customer_code").agg(
        F.count(F.lit(1)).alias("mismatch_rows"), F.sum(gap).cast("decimal(38,4)").alias("abs_gap")
    )
    order = [F.col("abs_gap").desc(), F.col("customer_code").asc_nulls_last()]
    top = per_customer.orderBy(*order).limit(n)
    # The window sees only the n rows left after the limit.
    return top.withColumn("rank_no", F.row_number().over(Window.orderBy(*order)).cast("int"))


def run_top_mismatch_customers(spark: SparkSession, root: str, first_run="2020-05-03", last_run="2021-01-02") -> DataFrame:
    t = Tables(spark, root)
    history = fee_mismatch_history(
        t.wms_orders, t.bil_business, t.bil_income, t.bill_orders, t.bill_flows, first_run, last_run
    )
    return top_mismatch_customers(history)
