"""Month-end accruals: fees charged in one month that billing receives later, or never."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.schemas import MONEY_WIDE
from ledgerwatch.sources.tables import Tables

OWNER = ["customer_code", "currency_code"]


def _month_number(time: Column) -> Column:
    """Months since year 0, so that a month's successor is one more."""
    return F.year(time) * 12 + F.month(time) - 1


def month_end_accruals(business: DataFrame, income: DataFrame, bill_orders: DataFrame, last_month: int = 202012) -> DataFrame:
    """Opening balance, accrued and released fees and closing balance per customer, currency and month.

    A fee is accrued in its charge month unless billing received its code by the
    end of that month, and released in the month in which billing did. Every
    month from a customer's first accrual through ``last_month`` has a row.

    Fees are summed per customer, currency and month before anything is carried
    forward, so the running balance works on one row per month.
    """
    end = last_month // 100 * 12 + last_month % 100 - 1
    received = bill_orders.groupBy(F.col("OrderNumber").alias("bb_refer_code"), F.col("BusinessType").alias("ds_code")).agg(
        _month_number(F.min("AddTime")).alias("billed")
    )
    headers = (
        business.where(F.col("bb_status") == "y").join(received, ["bb_refer_code", "ds_code"], "left")
        .select("bb_id", _month_number(F.col("bb_charge_time")).alias("charged"), "billed")
        .where((F.col("charged") <= end) & (F.col("billed").isNull() | (F.col("billed") > F.col("charged"))))
    )
    amount = F.coalesce("bi_amount", F.lit(0).cast("decimal(18,4)"))
    lines = income.join(headers, "bb_id").groupBy(*OWNER, "charged", "billed").agg(F.sum(amount).alias("amount"))
    nothing = F.lit(0).cast("decimal(28,4)")
    moves = lines.select(*OWNER, F.explode(F.array(
        F.struct(F.col("charged").alias("month"), F.col("amount").alias("accrued"), nothing.alias("released")),
        F.struct(F.col("billed").alias("month"), nothing.alias("accrued"), F.col("amount").alias("released")),
    )).alias("move")).select(*OWNER, "move.*").where(F.col("month") <= end)
    # A row of zeros for every month makes the series whole.
    series = lines.groupBy(*OWNER).agg(F.min("charged").alias("first")).select(
        *OWNER, F.explode(F.sequence("first", F.lit(end))).alias("month"), nothing.alias("accrued"), nothing.alias("released")
    )
    months = moves.unionByName(series).groupBy(*OWNER, "month").agg(
        F.sum("accrued").cast(MONEY_WIDE).alias("accrued"), F.sum("released").cast(MONEY_WIDE).alias("released")
    )
    so_far = Window.partitionBy(*OWNER).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    closing = F.sum(F.col("accrued") - F.col("released")).over(so_far).cast(MONEY_WIDE)
    year_month = (F.floor(F.col("month") / 12) * 100 + F.col("month") % 12 + 1).cast("int")
    return months.withColumn("closing", closing).select(
        *OWNER, year_month.alias("year_month"),
        (F.col("closing") - F.col("accrued") + F.col("released")).cast(MONEY_WIDE).alias("opening"),
        "accrued", "released", "closing",
    )


def run_month_end_accruals(spark: SparkSession, root: str, last_month: int = 202012) -> DataFrame:
    t = Tables(spark, root)
    return month_end_accruals(t.bil_business, t.bil_income, t.bill_orders, last_month)
