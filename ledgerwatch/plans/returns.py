"""Return fees: the fee lines of returns the ledger holds as open return orders,
their totals and per-carrier summaries, and return checklists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.calendar import ts_lit, year_month
from ledgerwatch.functions.codes import MONEY_IN, MONEY_OUT, decode_status, signed
from ledgerwatch.schemas import MONEY_SUM, MONEY_WIDE
from ledgerwatch.sources.tables import Tables

RETURN_LABEL_COLUMNS = ["order_code", "customer_code", "tracking_no", "sm_code", "asro_status", "asro_add_time", "currency_code"]
# Ledger charge types of return orders still to be settled.
RETURN_CHARGE_TYPES = (0, 2)


def _return_lines(business: DataFrame, income: DataFrame, lo=None, hi=None) -> DataFrame:
    headers = business.where(F.col("ds_code") == "as")
    lines = income.select("bb_id", "ft_code", "currency_code", "bi_amount")
    if lo is not None:
        headers = headers.where((F.col("bb_charge_time") >= lo) & (F.col("bb_charge_time") <= hi))
    return lines.join(headers.select("bb_id", "bb_refer_code"), "bb_id", "inner")


def return_fee_lines(returns, business, income, bill_orders, start, end) -> DataFrame:
    """Fee lines of returns added in [start, end] that the ledger holds as open
    return orders received in [start, end]; both bounds inclusive timestamps."""
    lo, hi = ts_lit(start), ts_lit(end)
    billed = bill_orders.where(
        (F.col("BusinessType") == "as")
        & F.col("ChargeType").isin(*RETURN_CHARGE_TYPES)
        & (F.col("AddTime") >= lo) & (F.col("AddTime") <= hi)
    ).select("OrderNumber")
    held = returns.where((F.col("asro_add_time") >= lo) & (F.col("asro_add_time") <= hi)).join(
        billed, F.col("asro_code") == F.col("OrderNumber"), "left_semi"
    )
    lines = _return_lines(business, income, lo, hi)
    rows = held.join(lines, held["asro_code"] == lines["bb_refer_code"], "inner")
    return rows.select(
        "asro_code", "order_code", "customer_code", "tracking_no", "sm_code",
        decode_status(F.col("asro_status")).alias("asro_status"),
        "asro_add_time", "ft_code", "currency_code", "bi_amount",
    )


def return_fee_totals(fee_lines: DataFrame) -> DataFrame:
    """Total fee per return across currencies; the descriptive columns come from
    one row, the one whose tuple of them is smallest."""
    picked = fee_lines.groupBy("asro_code").agg(
        F.sum("bi_amount").cast(MONEY_SUM).alias("bi_amount"),
        F.min(F.struct(*[F.col(c) for c in RETURN_LABEL_COLUMNS])).alias("_row"),
    )
    return picked.select("asro_code", *[F.col(f"_row.{c}").alias(c) for c in RETURN_LABEL_COLUMNS], "bi_amount")


def return_fee_by_carrier(returns: DataFrame, business: DataFrame, income: DataFrame) -> DataFrame:
    """Return fees per carrier, month of the return and line currency."""
    lines = _return_lines(business, income)
    rows = returns.select("asro_code", "sm_code", year_month("asro_add_time").alias("year_month")).join(
        lines, F.col("asro_code") == F.col("bb_refer_code"), "inner"
    )
    keys = ["sm_code", "year_month", "currency_code"]
    per_return = rows.groupBy(*keys, "asro_code").agg(
        F.count(F.lit(1)).alias("n"), F.sum("bi_amount").alias("s")
    )
    return per_return.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("return_count"),
        F.sum("n").cast("bigint").alias("line_count"),
        F.sum("s").cast(MONEY_SUM).alias("fee_sum"),
    )


def return_checklist_status(checklist: DataFrame, returns: DataFrame, exported: DataFrame, start, end) -> DataFrame:
    """Returns on a hand-made checklist matched, with NULL equal to NULL, on return,
    order and tracking number to the decoded status of returns added in
    [start, end], then on the return number to exported warehouse and billing statuses."""
    lo, hi = ts_lit(start), ts_lit(end)
    recent = returns.where((F.col("asro_add_time") >= lo) & (F.col("asro_add_time") <= hi)).select(
        F.col("asro_code").alias("_r_code"), F.col("order_code").alias("_r_order"),
        F.col("tracking_no").alias("_r_track"), decode_status(F.col("asro_status")).alias("return_status"),
    )
    first = checklist.join(
        recent,
        checklist["return_number"].eqNullSafe(recent["_r_code"])
        & checklist["order_number"].eqNullSafe(recent["_r_order"])
        & checklist["tracking_number"].eqNullSafe(recent["_r_track"]),
        "left",
    ).select(
        "return_number", F.col("order_number").alias("order_number_x"),
        F.col("tracking_number").alias("tracking_number_x"), "return_status",
    )
    exp = exported.select(
        F.col("return_number").alias("_e_code"), F.col("order_number").alias("order_number_y"),
        F.col("tracking_number").alias("tracking_number_y"), "wms_status", "bsc_status",
    )
    return first.join(exp, first["return_number"].eqNullSafe(exp["_e_code"]), "left").select(
        "return_number", "order_number_x", "tracking_number_x", "return_status",
        "order_number_y", "tracking_number_y", "wms_status", "bsc_status",
    )


CHARGE_CHECKLIST_COLUMNS = [
    "return_number", "order_number", "track_number", "warehouse_code", "order_add_time",
    "customer_amount", "total_amount", "charged_amount",
]


def carrier_return_status(checklist: DataFrame, returns: DataFrame, sm_code: str, start, end) -> DataFrame:
    """Charge checklist rows with the decoded status of their return, filled only
    for returns of carrier ``sm_code`` added in [start, end]; amounts pass through."""
    lo, hi = ts_lit(start), ts_lit(end)
    carrier = returns.where(
        (F.col("sm_code") == sm_code) & (F.col("asro_add_time") >= lo) & (F.col("asro_add_time") <= hi)
    ).select(F.col("asro_code").alias("_code"), decode_status(F.col("asro_status")).alias("return_status"))
    return checklist.join(carrier, checklist["return_number"].eqNullSafe(carrier["_code"]), "left").select(
        *CHARGE_CHECKLIST_COLUMNS, "return_status"
    )


RETURN_START = "2020-09-01 00:00:00"
RETURN_END = "2020-09-30 00:00:00"


def return_charge_audit(checklist: DataFrame, returns: DataFrame, business: DataFrame, income: DataFrame, flows: DataFrame) -> DataFrame:
    """Every checklist row with the warehouse's fees and the ledger's net charge of its return, and which of the three stands apart.

    Fees and flows are summed per code first, so a return listed often costs no
    more than one. A checklist row without an amount equals nothing.
    """
    fees = _return_lines(business.where(F.col("bb_status") == "y"), income).groupBy(F.col("bb_refer_code").alias("return_number")).agg(
        F.sum("bi_amount").alias("fee_amount")
    )
    charges = flows.dropDuplicates(["FlowId"]).groupBy(F.col("OrderNumber").alias("return_number")).agg(
        F.sum(signed("FlowType", "Amount", MONEY_OUT, MONEY_IN)).alias("ledger_amount")
    )
    known = returns.select(F.col("asro_code").alias("return_number"), F.lit(True).alias("known")).distinct()
    zero = F.lit(0).cast(MONEY_WIDE)
    rows = checklist.select("return_number", "charged_amount")
    for side in (fees, charges, known):
        rows = rows.join(side, "return_number", "left")
    rows = rows.withColumns({c: F.coalesce(F.col(c).cast(MONEY_WIDE), zero) for c in ("fee_amount", "ledger_amount")})
    equal = lambda a, b: F.coalesce(F.col(a) == F.col(b), F.lit(False))
    fee, ledger = equal("charged_amount", "fee_amount"), equal("charged_amount", "ledger_amount")
    verdict = (
        F.when(F.col("known").isNull(), "unknown_return").when(fee & ledger, "agreed")
        .when(equal("fee_amount", "ledger_amount"), "checklist_differs")
        .when(ledger, "fees_differ").when(fee, "ledger_differs").otherwise("all_differ")
    )
    return rows.select("return_number", "charged_amount", "fee_amount", "ledger_amount", verdict.alias("verdict"))


def run_return_fee_lines(spark: SparkSession, root: str, start=RETURN_START, end=RETURN_END) -> DataFrame:
    t = Tables(spark, root)
    return return_fee_lines(t.return_orders, t.bil_business, t.bil_income, t.bill_orders, start, end)


def run_return_fee_totals(spark: SparkSession, root: str, start=RETURN_START, end=RETURN_END) -> DataFrame:
    return return_fee_totals(run_return_fee_lines(spark, root, start, end))


def run_return_fee_by_carrier(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return return_fee_by_carrier(t.return_orders, t.bil_business, t.bil_income)


def run_return_checklist_status(spark: SparkSession, root: str, start=RETURN_START, end=RETURN_END) -> DataFrame:
    t = Tables(spark, root)
    checklist = t.return_charge_checklist.withColumnRenamed("track_number", "tracking_number")
    return return_checklist_status(checklist, t.return_orders, t.return_status_export, start, end)


def run_carrier_return_status(spark: SparkSession, root: str, sm_code="UPSRT", start=RETURN_START, end=RETURN_END) -> DataFrame:
    t = Tables(spark, root)
    return carrier_return_status(t.return_charge_checklist, t.return_orders, sm_code, start, end)


def run_return_charge_audit(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return return_charge_audit(t.return_charge_checklist, t.return_orders, t.bil_business, t.bil_income, t.bill_flows)
