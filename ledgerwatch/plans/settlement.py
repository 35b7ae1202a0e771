"""Receipts, reservations and storage charges that must be settled together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.operators.components import connected_groups
from ledgerwatch.plans.inbound import RECEIPT_TYPES, RESERVATION_TYPE
from ledgerwatch.sources.sinks import materialize
from ledgerwatch.sources.tables import Tables


def _member(kind: str, code: str) -> Column:
    return F.concat(F.lit(f"{kind}:"), F.col(code))


def settlement_groups(receipts: DataFrame, lines: DataFrame, charges: DataFrame) -> DataFrame:
    """Every receipt, reservation and charge with its group and the group's size.

    A charge hangs together with the receipt or reservation it refers to, and a
    reservation with the receipts on its lines, through chains of any length. A
    group is named by its smallest ``kind:code``. Codes that no receipt row knows
    are members too; a NULL code is none.
    """
    refers = F.when(F.col("wsc_type").isin(*RECEIPT_TYPES), _member("receipt", "reference_code")).when(
        F.col("wsc_type") == RESERVATION_TYPE, _member("reservation", "reference_code")
    )
    known = charges.where(F.col("wsc_type").isin(*RECEIPT_TYPES, RESERVATION_TYPE))
    pairs = known.select(_member("charge", "wsc_code").alias("a"), refers.alias("b")).unionByName(
        lines.select(_member("reservation", "reservation_number").alias("a"), _member("receipt", "receiving_code").alias("b"))
    )
    members = (
        pairs.select(F.explode(F.array("a", "b")).alias("member"))
        .unionByName(receipts.select(_member("receipt", "receiving_code").alias("member")))
        .where(F.col("member").isNotNull()).distinct()
    )
    groups = connected_groups(pairs.where(F.col("a").isNotNull() & F.col("b").isNotNull()))
    named = materialize(
        members.join(groups.toDF("member", "group_code"), "member", "left")
        .withColumn("group_code", F.coalesce("group_code", "member"))
    )
    sizes = named.groupBy("group_code").agg(F.count(F.lit(1)).alias("group_size"))
    kind = F.substring_index("member", ":", 1)
    return named.join(sizes, "group_code").select(
        kind.alias("member_type"), F.expr("substring(member, instr(member, ':') + 1)").alias("member_code"), "group_code", "group_size"
    )


def run_settlement_groups(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return settlement_groups(t.receipts, t.reservation_lines, t.storage_charges)
