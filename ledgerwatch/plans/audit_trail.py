"""The history of every order across warehouse and billing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.codes import MONEY_IN, MONEY_OUT
from ledgerwatch.operators.running import running_total
from ledgerwatch.schemas import MONEY
from ledgerwatch.sources.tables import Tables


def _events(rows: DataFrame, code: str, time: str, event: Column | str, source: str | None, money: tuple[str, str] | None = None) -> DataFrame:
    amount, currency = money or (None, None)
    column = lambda name, kind: F.col(name) if name else F.lit(None).cast(kind)
    return rows.select(
        F.col(code).alias("order_code"), F.col(time).alias("event_time"),
        (F.lit(event) if isinstance(event, str) else event).alias("event"), column(source, "bigint").alias("source_id"),
        column(amount, MONEY).alias("amount"), column(currency, "string").alias("currency_code"),
    )


def order_audit_trail(
    orders: DataFrame, business: DataFrame, income: DataFrame, bill_orders: DataFrame, flows: DataFrame, returns: DataFrame
) -> DataFrame:
    """One row per event of an order, numbered by time: creation, shipment, fees, billing, money and returns.

    Fees and billing rows of a return belong to the trail of the returned order.
    Codes that the warehouse doesn't know have trails too. Positions come from a
    distributed count, so a code with very many events is spread over tasks.
    """
    lines = income.join(business.where(F.col("bb_status") == "y"), "bb_id").select(
        "bb_refer_code", "bb_charge_time", "bi_id", "bi_amount", income["currency_code"]
    )
    money = F.when(F.col("FlowType") == MONEY_IN, "money_in").when(F.col("FlowType") == MONEY_OUT, "money_out")
    coded = (
        _events(lines, "bb_refer_code", "bb_charge_time", "charged", "bi_id", ("bi_amount", "currency_code"))
        .unionByName(_events(bill_orders.select("OrderNumber", "AddTime").distinct(), "OrderNumber", "AddTime", "billed", None))
        .unionByName(_events(flows.where(money.isNotNull()).dropDuplicates(["FlowId"]), "OrderNumber", "AddTime", money, "FlowId", ("Amount", "CurrencyCode")))
    )
    returned = returns.select(F.col("asro_code").alias("return_code"), F.col("order_code").alias("returned_order")).distinct()
    events = (
        coded.join(returned, F.col("order_code") == F.col("return_code"), "left")
        .withColumn("order_code", F.coalesce("returned_order", "order_code")).drop("return_code", "returned_order")
        .unionByName(_events(orders, "order_code", "add_time", "ordered", "order_id"))
        .unionByName(_events(orders.where(F.col("ship_time").isNotNull()), "order_code", "ship_time", "shipped", "order_id"))
        .unionByName(_events(returns, "order_code", "asro_add_time", "returned", "asro_id"))
    )
    placed = running_total(events, ["order_code"], ["event_time", "event", "source_id"], {"position": F.lit(1).cast("bigint")})
    return placed.select("order_code", "position", "event_time", "event", "source_id", "amount", "currency_code")


def run_order_audit_trail(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return order_audit_trail(t.wms_orders, t.bil_business, t.bil_income, t.bill_orders, t.bill_flows, t.return_orders)
