"""Inbound receipts, their reservations and storage charges.

A storage charge points at a receipt directly (types 1 and 3) or at a
reservation (type 2), which covers every receipt its lines list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.calendar import year_month
from ledgerwatch.operators.relational import join_null_safe, rows_occurring_once
from ledgerwatch.schemas import MONEY_SUM
from ledgerwatch.sources.sinks import input_tag, replace_table, workspace
from ledgerwatch.sources.tables import Tables

RECEIPT_TYPES = (1, 3)
RESERVATION_TYPE = 2

RECEIPT_COLUMNS = [
    "receiving_code", "reservation_number", "is_fight", "cabinet_type", "receiving_status", "receiving_type",
    "wp_code", "warehouse_code", "customer_code", "receiving_shipping_type", "container_number",
    "tracking_number", "first_sign_time", "deliveried_time", "shelved_time", "actual_ship_mode",
]


def receipts_with_reservations(receipts: DataFrame, lines: DataFrame) -> DataFrame:
    """Every receipt with the reservation details of each line that lists it."""
    res = lines.select("receiving_code", "reservation_number", "is_fight", "cabinet_type")
    return receipts.join(res, "receiving_code", "left").select(*RECEIPT_COLUMNS)


def resolve_storage_charges(charges: DataFrame, lines: DataFrame) -> DataFrame:
    """The receipts each storage charge covers: directly, or through its reservation."""
    direct = charges.where(F.col("wsc_type").isin(*RECEIPT_TYPES)).select(
        "wsc_code", F.col("reference_code").alias("receiving_code")
    )
    via = charges.where(F.col("wsc_type") == RESERVATION_TYPE).select("wsc_code", "reference_code")
    res = lines.select(F.col("reservation_number"), F.col("receiving_code"))
    fanned = via.join(res, via["reference_code"] == res["reservation_number"], "left").select("wsc_code", "receiving_code")
    return direct.unionByName(fanned)


def charged_receipts(receipt_rows: DataFrame, resolved: DataFrame) -> DataFrame:
    """Receipt rows paired with each charge that covers them (NULL codes match).

    Charges without a receipt all have a NULL code. They are joined apart, so they
    don't pile up under one key, and cost nothing where every receipt has a code.
    """
    rows, pairs = F.col("receiving_code"), resolved.select("receiving_code", "wsc_code")
    coded = receipt_rows.where(rows.isNotNull()).join(pairs.where(rows.isNotNull()), "receiving_code")
    uncoded = join_null_safe(receipt_rows.where(rows.isNull()), pairs.where(rows.isNull()), ["receiving_code"])
    return coded.select(*RECEIPT_COLUMNS, "wsc_code").unionByName(uncoded.select(*RECEIPT_COLUMNS, "wsc_code"))


def uncharged_receipts(receipt_rows: DataFrame, charged: DataFrame) -> DataFrame:
    """Receipt rows no charge covers; a row occurring more than once is dropped
    entirely, as the set difference by "occurs exactly once" defines it."""
    return rows_occurring_once(receipt_rows, charged.select(*RECEIPT_COLUMNS))


def unresolved_storage_charges(charges: DataFrame, lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Storage charges that resolve to no known receipt, with the reason."""
    known_receipts = receipts.select("receiving_code").distinct()
    direct = charges.where(F.col("wsc_type").isin(*RECEIPT_TYPES)).join(
        known_receipts, F.col("reference_code") == F.col("receiving_code"), "left_anti"
    ).select("wsc_code", "wsc_type", "reference_code", F.lit("unknown_receipt").alias("reason"))
    reservations = lines.select("reservation_number").distinct()
    resolved = lines.join(known_receipts, "receiving_code", "left_semi").select("reservation_number").distinct()
    via = charges.where(F.col("wsc_type") == RESERVATION_TYPE)
    flagged = (
        via.join(reservations.withColumn("known", F.lit(True)), F.col("reference_code") == F.col("reservation_number"), "left")
        .drop("reservation_number")
        .join(resolved.withColumn("resolved", F.lit(True)), F.col("reference_code") == F.col("reservation_number"), "left")
    )
    reason = F.when(F.col("known").isNull(), "unknown_reservation").when(F.col("resolved").isNull(), "no_known_receipt")
    indirect = flagged.select("wsc_code", "wsc_type", "reference_code", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )
    return direct.unionByName(indirect)


def receipt_charge_coverage(receipts: DataFrame, resolved: DataFrame) -> DataFrame:
    """Share of receipts covered by a storage charge, per warehouse and month."""
    charged_codes = resolved.where(F.col("receiving_code").isNotNull()).select("receiving_code").distinct()
    flagged = receipts.select("receiving_code", "warehouse_code", year_month("first_sign_time").alias("year_month")).join(
        charged_codes.withColumn("charged", F.lit(True)), "receiving_code", "left"
    )
    per_code = flagged.groupBy("warehouse_code", "year_month", "receiving_code").agg(
        F.max(F.col("charged").isNotNull().cast("int")).alias("is_charged")
    )
    return per_code.groupBy("warehouse_code", "year_month").agg(
        F.count(F.lit(1)).alias("receipt_count"), F.sum("is_charged").cast("bigint").alias("charged_count")
    ).withColumn("uncharged_count", F.col("receipt_count") - F.col("charged_count"))


def _receipt_rows(t: Tables) -> DataFrame:
    return receipts_with_reservations(t.receipts, t.reservation_lines)


def receipt_charge_amounts(charges: DataFrame, resolved: DataFrame) -> DataFrame:
    """Storage charge lines and their total amount per receipt and currency: every
    charge line covering the receipt (directly or through its reservation) with
    its full amount, each charge counted once per receipt it covers.

    Charge lines are summed per charge code and currency first, so a code with
    many lines meets its receipts as one row.
    """
    per_code = charges.groupBy("wsc_code", "currency_code").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("wsc_amount").alias("amount")
    )
    pairs = resolved.where(F.col("receiving_code").isNotNull()).select("wsc_code", "receiving_code").distinct()
    return (
        pairs.join(per_code, "wsc_code", "inner")
        .groupBy("receiving_code", "currency_code")
        .agg(F.sum("lines").cast("bigint").alias("charge_lines"), F.sum("amount").cast(MONEY_SUM).alias("charge_amount"))
    )


def _resolved(t: Tables) -> DataFrame:
    return resolve_storage_charges(t.storage_charges, t.reservation_lines)


def run_receipts_with_reservations(spark: SparkSession, root: str) -> DataFrame:
    return _receipt_rows(Tables(spark, root))


def run_resolve_storage_charges(spark: SparkSession, root: str) -> DataFrame:
    return _resolved(Tables(spark, root))


def run_charged_receipts(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """Replace the charged receipt table."""
    t = Tables(spark, root)
    rows = charged_receipts(_receipt_rows(t), _resolved(t))
    return replace_table(rows, table_dir or workspace(spark, "reports", "charged_receipts", input_tag(root)))


def run_uncharged_receipts(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """Replace the uncharged receipt table."""
    t = Tables(spark, root)
    rows = _receipt_rows(t)
    result = uncharged_receipts(rows, charged_receipts(rows, _resolved(t)))
    return replace_table(result, table_dir or workspace(spark, "reports", "uncharged_receipts", input_tag(root)))


def run_unresolved_storage_charges(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return unresolved_storage_charges(t.storage_charges, t.reservation_lines, t.receipts)


def run_receipt_charge_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return receipt_charge_coverage(t.receipts, _resolved(t))


def run_receipt_charge_amounts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return receipt_charge_amounts(t.storage_charges, _resolved(t))
