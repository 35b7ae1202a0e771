"""Proof of current account balances, and of the periods that bills cover."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.codes import MONEY_IN, MONEY_OUT, OPEN_CHARGE, signed
from ledgerwatch.schemas import MONEY, MONEY_WIDE
from ledgerwatch.sources.tables import Tables

ACCOUNT = ["AccountCode", "CurrencyCode"]


def balance_as_of(balances: DataFrame, bill_funds: DataFrame, bill_orders: DataFrame, flows: DataFrame) -> DataFrame:
    """Each current balance against the last approved bill before it plus the open-order flows since.

    The flow window runs from the bill's end to the moment the balance was taken,
    both inclusive; without a bill it starts with the ledger. Every balance stays,
    also where nothing differs. Each account and currency has one balance row, so
    flows meet one window each, and a busy account is a skewed side that adaptive
    execution splits; only sums leave the tasks.
    """
    bills = bill_funds.where(F.col("ExamineStatus") == 1).select(*ACCOUNT, "BillId", "PeriodEnd", "EndBalance")
    last_bill = (
        bills.join(balances.select(*ACCOUNT, "UpdateTime"), ACCOUNT).where(F.col("PeriodEnd") <= F.col("UpdateTime"))
        .groupBy(*ACCOUNT).agg(F.max(F.struct("BillId", "PeriodEnd", "EndBalance")).alias("bill"))
        .select(*ACCOUNT, "bill.*")
    )
    windows = balances.join(last_bill, ACCOUNT, "left")
    open_orders = bill_orders.where(F.col("ChargeType") == OPEN_CHARGE).select("shard_month", "OrderNumber")
    since = (
        flows.join(windows.select(*ACCOUNT, "PeriodEnd", "UpdateTime"), ACCOUNT)
        .where((F.col("AddTime") <= F.col("UpdateTime")) & (F.col("PeriodEnd").isNull() | (F.col("AddTime") >= F.col("PeriodEnd"))))
        .join(open_orders, ["shard_month", "OrderNumber"], "left_semi")
        .dropDuplicates(["FlowId"])
        .groupBy(*ACCOUNT).agg(F.sum(signed("FlowType", "Amount", MONEY_IN, MONEY_OUT)).alias("net"))
    )
    zero = F.lit(0).cast(MONEY)
    return windows.join(since, ACCOUNT, "left").select(
        *ACCOUNT, "UpdateTime", "Balance", "BillId",
        F.coalesce("EndBalance", zero).alias("EndBalance"),
        F.coalesce("net", zero).cast(MONEY_WIDE).alias("FlowAmount"),
    ).withColumn("DifAmount", (F.col("EndBalance") + F.col("FlowAmount") - F.col("Balance")).cast(MONEY_WIDE))


def bill_coverage(bill_funds: DataFrame) -> DataFrame:
    """AccountCode, from_time, to_time, bill_count: the longest stretches covered by one number of approved bills.

    A sweep over the bills' starts and ends between an account's first and last
    one. Rows of one bill that overlap cover any moment once, and bills that only
    touch leave no boundary. Windows hold the bills of one account, which grow
    with time and not with its flows.
    """
    periods = bill_funds.where((F.col("ExamineStatus") == 1) & (F.col("PeriodEnd") > F.col("PeriodStart"))).select(
        "AccountCode", "BillId", "PeriodStart", "PeriodEnd"
    ).distinct()
    earlier = Window.partitionBy("AccountCode", "BillId").orderBy("PeriodStart", "PeriodEnd").rowsBetween(
        Window.unboundedPreceding, -1
    )
    covered = F.max("PeriodEnd").over(earlier)
    own = periods.withColumn("PeriodStart", F.greatest("PeriodStart", covered)).where(F.col("PeriodEnd") > F.col("PeriodStart"))
    steps = (
        own.select("AccountCode", F.explode(F.array(
            F.struct(F.col("PeriodStart").alias("from_time"), F.lit(1).alias("step")),
            F.struct(F.col("PeriodEnd").alias("from_time"), F.lit(-1).alias("step")),
        )).alias("edge"))
        .groupBy("AccountCode", "edge.from_time").agg(F.sum("edge.step").alias("step"))
        .where(F.col("step") != 0)
    )
    in_time = Window.partitionBy("AccountCode").orderBy("from_time")
    return steps.select(
        "AccountCode", "from_time", F.lead("from_time").over(in_time).alias("to_time"),
        F.sum("step").over(in_time).alias("bill_count"),
    ).where(F.col("to_time").isNotNull())


def bill_period_gaps(bill_funds: DataFrame, flows: DataFrame) -> DataFrame:
    """Stretches of time that no approved bill covers, or several do, with the number of flows in each.

    Stretches are matched with flows by account and day, so the flows of a busy
    account are spread over tasks by their days.
    """
    stretches = bill_coverage(bill_funds).where(F.col("bill_count") != 1)
    days = F.sequence(F.to_date("from_time"), F.to_date(F.col("to_time") - F.expr("INTERVAL '0.000001' SECOND")))
    inside = (
        stretches.select("AccountCode", "from_time", "to_time", F.explode(days).alias("day"))
        .join(flows.select("AccountCode", "FlowId", "AddTime", F.to_date("AddTime").alias("day")), ["AccountCode", "day"])
        .where((F.col("AddTime") >= F.col("from_time")) & (F.col("AddTime") < F.col("to_time")))
        .select("AccountCode", "from_time", "FlowId").distinct()
        .groupBy("AccountCode", "from_time").agg(F.count("FlowId").alias("flow_count"))
    )
    return stretches.join(inside, ["AccountCode", "from_time"], "left").select(
        "AccountCode", "from_time", "to_time", F.col("bill_count").cast("bigint").alias("bill_count"),
        F.coalesce("flow_count", F.lit(0)).cast("bigint").alias("flow_count"),
    )


def run_balance_as_of(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return balance_as_of(t.account_balances, t.bill_funds, t.bill_orders, t.bill_flows)


def run_bill_period_gaps(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return bill_period_gaps(t.bill_funds, t.bill_flows)
