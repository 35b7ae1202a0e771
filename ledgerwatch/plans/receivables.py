"""Manual receivables and marketplace fee lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.calendar import add_months, ts_lit, year_month
from ledgerwatch.functions.codes import LOG_IN, LOG_OUT
from ledgerwatch.schemas import MONEY, MONEY_SUM
from ledgerwatch.sources.sinks import input_tag, replace_table, workspace
from ledgerwatch.sources.tables import Tables, read_month_shards

# Fee header codes of manually created receivables: other fees and value-added services.
MANUAL_DS_CODES = ("ot", "va")
VERIFIED_STATUS = 2
MANUAL_CREATE_TYPE = 1

MANUAL_COLUMNS = [
    "bi_amount", "bi_verify_time", "bi_add_time", "customer_code", "bi_note", "create_currency_code",
    "bb_refer_code", "bb_reference_no", "ft_code", "bi_creator_id", "bi_verifier_id", "warehouse_id", "charge_type",
]


def _verified_manual_lines(income: DataFrame, business: DataFrame) -> DataFrame:
    headers = business.where(
        (F.col("bb_status") == "y") & F.col("ds_code").isin(*MANUAL_DS_CODES)
    ).select("bb_id", "bb_refer_code", "bb_reference_no", "ds_code", F.col("warehouse_id"))
    lines = income.where(
        (F.col("bi_status") >= VERIFIED_STATUS) & (F.col("bi_create_type") == MANUAL_CREATE_TYPE)
    ).drop("warehouse_id")
    return lines.join(headers, "bb_id", "inner")


def manual_receivables(income: DataFrame, business: DataFrame, flows: DataFrame, month: int) -> DataFrame:
    """Verified manual receivables of one month, with the ledger charge types their
    order has in that month's shard (one row per line and charge type), newest first."""
    start = f"{month // 100:04d}-{month % 100:02d}-01"
    end = add_months(start, 1)
    lines = _verified_manual_lines(income, business).where(
        (F.col("bi_verify_time") >= ts_lit(start)) & (F.col("bi_verify_time") < ts_lit(end))
    )
    charge_types = read_month_shards(flows, [month]).select("OrderNumber", "ChargeType").distinct()
    joined = lines.join(charge_types, lines["bb_refer_code"].eqNullSafe(charge_types["OrderNumber"]), "left")
    return joined.select(
        *[c for c in MANUAL_COLUMNS if c != "charge_type"], F.col("ChargeType").alias("charge_type")
    ).orderBy(F.col("bi_add_time").desc_nulls_last())


def manual_receivable_month_totals(income: DataFrame, business: DataFrame) -> DataFrame:
    """Line count and amount of verified manual receivables per verify month, type,
    customer and currency, over all months."""
    lines = _verified_manual_lines(income, business).where(F.col("bi_verify_time").isNotNull())
    return lines.groupBy(
        year_month("bi_verify_time").alias("year_month"), "ds_code", "customer_code", "create_currency_code"
    ).agg(F.count(F.lit(1)).alias("line_count"), F.sum("bi_amount").cast(MONEY_SUM).alias("amount_sum"))


# Fee type of the marketplace fulfilment fee, and the order type it applies to.
FBA_FEE_CODE = "FBAO"
FBA_ORDER_TYPE = 10


def fba_fee_lines(orders: DataFrame, balance_log: DataFrame) -> DataFrame:
    """Balance-log FBAO fee lines of marketplace orders, split into money out and in."""
    fba_orders = orders.where(F.col("order_type") == FBA_ORDER_TYPE).select("order_code")
    lines = balance_log.where(F.col("ft_code") == FBA_FEE_CODE).join(
        fba_orders, F.col("cbl_refer_code") == F.col("order_code"), "left_semi"
    )
    zero = F.lit(0).cast(MONEY)
    return lines.select(
        "cbl_refer_code",
        "currency_code",
        F.when(F.col("cbl_type") == LOG_OUT, F.col("cbl_value")).otherwise(zero).cast(MONEY).alias("out_amount"),
        F.when(F.col("cbl_type") == LOG_IN, F.col("cbl_value")).otherwise(zero).cast(MONEY).alias("in_amount"),
    )


def run_manual_receivables(spark: SparkSession, root: str, month: int = 202009, table_dir: str | None = None) -> DataFrame:
    """Replace the manual receivables table; rows are stored newest bi_add_time first."""
    t = Tables(spark, root)
    rows = manual_receivables(t.bil_income, t.bil_business, t.bill_flows, month)
    return replace_table(rows, table_dir or workspace(spark, "reports", "manual_receivables", input_tag(root)))


def run_manual_receivable_month_totals(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return manual_receivable_month_totals(t.bil_income, t.bil_business)


def run_fba_fee_lines(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """Replace the marketplace fee table."""
    t = Tables(spark, root)
    rows = fba_fee_lines(t.wms_orders, t.balance_log)
    return replace_table(rows, table_dir or workspace(spark, "reports", "fba_fee_lines", input_tag(root)))
