"""Which ledger charge posted which warehouse fee line.

The totals reports tell that an order's fees and charges differ; this one tells
which line was never charged, which was split or changed, and which charge has
no line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.codes import MONEY_OUT
from ledgerwatch.operators.relational import join_null_safe
from ledgerwatch.operators.running import running_total
from ledgerwatch.sources.tables import Tables

GROUP = ["order_code", "fee_type", "currency_code"]


def fee_line_matching(business: DataFrame, income: DataFrame, flows: DataFrame) -> DataFrame:
    """One row per fee line and per surplus charge, with a status.

    Lines and charges of one order code, fee type, currency and amount pair one to
    one in order of their ids ('posted'). What is left over in a group of code,
    fee type and currency is 'missing' (no charge left), 'split' (the left-over
    charges add up to the lines), 'amount_diff' or, without a line left, 'surplus'.

    Positions come from a distributed running count, and a pair is found by
    grouping on its position, so a group of any size is spread over tasks.
    """
    headers = business.where(F.col("bb_status") == "y").select("bb_id", F.col("bb_refer_code").alias("order_code"))
    lines = income.where(F.col("bi_amount").isNotNull()).join(headers, "bb_id").select(
        "order_code", F.col("ft_code").alias("fee_type"), "currency_code", F.col("bi_amount").alias("amount"),
        F.lit(True).alias("is_line"), F.col("bi_id").alias("id"),
    )
    charges = flows.where(F.col("FlowType") == MONEY_OUT).dropDuplicates(["FlowId"]).select(
        F.col("OrderNumber").alias("order_code"), F.col("TypesOfFee").alias("fee_type"),
        F.col("CurrencyCode").alias("currency_code"), F.col("Amount").alias("amount"),
        F.lit(False).alias("is_line"), F.col("FlowId").alias("id"),
    )
    placed = running_total(
        lines.unionByName(charges), [*GROUP, "amount", "is_line"], ["id"], {"position": F.lit(1).cast("bigint")}
    )
    pairs = placed.groupBy(*GROUP, "amount", "position").agg(
        F.max(F.when(F.col("is_line"), F.col("id"))).alias("bi_id"),
        F.max(F.when(~F.col("is_line"), F.col("id"))).alias("flow_id"),
    )
    paired = F.col("bi_id").isNotNull() & F.col("flow_id").isNotNull()
    left_over = pairs.where(~paired)
    rests = left_over.groupBy(*GROUP).agg(
        F.sum(F.when(F.col("bi_id").isNotNull(), F.col("amount"))).alias("line_rest"),
        F.sum(F.when(F.col("flow_id").isNotNull(), F.col("amount"))).alias("charge_rest"),
    )
    status = (
        F.when(F.col("line_rest").isNull(), "surplus")
        .when(F.col("charge_rest").isNull(), "missing")
        .when(F.col("charge_rest") == F.col("line_rest"), "split")
        .otherwise("amount_diff")
    )
    columns = [*GROUP, "bi_id", "flow_id", "amount", "status"]
    judged = join_null_safe(left_over, rests, GROUP).withColumn("status", status)
    return pairs.where(paired).withColumn("status", F.lit("posted")).select(*columns).unionByName(
        judged.where(F.col("bi_id").isNotNull() | (F.col("status") == "surplus")).select(*columns)
    )


def run_fee_line_matching(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return fee_line_matching(t.bil_business, t.bil_income, t.bill_flows)
