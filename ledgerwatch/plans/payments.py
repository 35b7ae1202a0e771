"""Which payment settled which charge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.codes import MONEY_IN, MONEY_OUT
from ledgerwatch.operators.running import running_total
from ledgerwatch.schemas import MONEY_WIDE
from ledgerwatch.sources.sinks import materialize
from ledgerwatch.sources.tables import Tables

ACCOUNT = ["AccountCode", "CurrencyCode"]


def payment_allocation(flows: DataFrame) -> DataFrame:
    """Parts of charges and the payments that settle them, first in, first out.

    Per account and currency, charges laid end to end in order of time form a
    line, and so do payments. Every end of a charge or a payment closes a part,
    which belongs to the charge and the payment that lie above it: their numbers
    are the counts of ends before it, plus one. Running sums and counts are
    distributed, and parts find their charge and payment by number, so no task
    holds an account. An unpaid rest has no payment; unspent payments give no row.
    """
    signed = flows.where(F.col("FlowType").isin(MONEY_IN, MONEY_OUT) & (F.col("Amount") != 0)).dropna(subset=ACCOUNT)
    moves = signed.dropDuplicates(["FlowId"]).select(
        *ACCOUNT, "FlowId", "AddTime", F.abs("Amount").cast(MONEY_WIDE).alias("amount"),
        ((F.col("FlowType") == MONEY_OUT) == (F.col("Amount") > 0)).alias("is_charge"),
    )
    line = materialize(running_total(
        moves, [*ACCOUNT, "is_charge"], ["AddTime", "FlowId"], {"end": F.col("amount"), "number": F.lit(1).cast("bigint")}
    ).withColumn("end", F.col("end").cast(MONEY_WIDE)))
    ends = line.groupBy(*ACCOUNT, "end").agg(
        F.count(F.when(F.col("is_charge"), 1)).alias("charge"), F.count(F.when(~F.col("is_charge"), 1)).alias("payment")
    )
    parts = running_total(ends, ACCOUNT, ["end"], {"charges": F.col("charge"), "payments": F.col("payment")}).select(
        *ACCOUNT, F.col("end").alias("part_end"),
        (F.col("charges") - F.col("charge") + 1).alias("charge_number"),
        (F.col("payments") - F.col("payment") + 1).alias("payment_number"),
    )

    def side(is_charge: bool, name: str) -> DataFrame:
        return line.where(F.col("is_charge") == is_charge).select(
            *ACCOUNT, F.col("number").alias(f"{name}_number"), F.col("FlowId").alias(f"{name}_flow_id"),
            F.col("AddTime").alias(f"{name}_time"), (F.col("end") - F.col("amount")).alias(f"{name}_start"),
        )

    paid = line.where(~F.col("is_charge")).groupBy(*ACCOUNT).agg(F.max("end").alias("paid"))
    return (
        parts.join(side(True, "charge"), [*ACCOUNT, "charge_number"])
        .join(side(False, "payment"), [*ACCOUNT, "payment_number"], "left")
        .join(paid, ACCOUNT, "left")
        .select(
            *ACCOUNT, "charge_flow_id", "payment_flow_id",
            (F.col("part_end") - F.greatest("charge_start", F.coalesce("payment_start", "paid"))).cast(MONEY_WIDE).alias("amount"),
            F.when(F.col("payment_flow_id").isNotNull(), F.greatest("charge_time", "payment_time")).alias("settled_time"),
        )
    )


def run_payment_allocation(spark: SparkSession, root: str) -> DataFrame:
    return payment_allocation(Tables(spark, root).bill_flows)
