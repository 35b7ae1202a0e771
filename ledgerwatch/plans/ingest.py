"""Loading raw ledger and fee files: validation with a quarantine, shard
partitioning, and publishing the ledger in the snake_case layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.calendar import year_month
from ledgerwatch.schemas import BIL_INCOME, BILL_FLOWS
from ledgerwatch.sources.sinks import input_tag, materialize, workspace
from ledgerwatch.sources.tables import read_table

FLOW_COLUMNS = [f.name for f in BILL_FLOWS.fields]
FEE_LINE_COLUMNS = [f.name for f in BIL_INCOME.fields]


def first_failing_rule(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule whose check fails (a NULL check counts as failing); NULL when all pass."""
    expr = None
    for name, ok in rules:
        failed = ~F.coalesce(ok, F.lit(False))
        expr = F.when(failed, name) if expr is None else expr.when(failed, name)
    return expr.otherwise(F.lit(None).cast("string"))


def flow_rules() -> list[tuple[str, Column]]:
    """Validation rules of a ledger flow row, checked in this order."""
    return [
        ("order_number", F.col("OrderNumber").isNotNull() & (F.length(F.btrim(F.col("OrderNumber"))) > 0)),
        ("account_code", F.col("AccountCode").isNotNull()),
        ("currency_code", F.col("CurrencyCode").isNotNull()),
        ("flow_type", F.col("FlowType").isin(0, 1)),
        ("charge_type", F.col("ChargeType").isin(0, 1, 2)),
        ("amount", F.col("Amount").isNotNull()),
        ("add_time", F.col("AddTime").isNotNull()),
    ]


def validate_flows(raw: DataFrame) -> DataFrame:
    """Raw flow rows with ``reject_reason`` (NULL for valid rows)."""
    return raw.withColumn("reject_reason", first_failing_rule(flow_rules()))


def _write_split(
    checked: DataFrame, valid_cols: list[str], part_col: str, valid_path: str, quarantine_path: str, load_id: str
) -> DataFrame:
    """Write valid rows by partition and the rejected rows with their reason, both
    below the load they came with. Loading the same load again replaces its rows
    and no others, so over all loads both tables hold every row delivered.
    The checked rows are computed once, before anything is replaced. Returns the
    valid rows of this load."""
    checked = materialize(checked)
    valid = checked.where(F.col("reject_reason").isNull()).select(*valid_cols)
    valid.hint("rebalance", part_col).write.mode("overwrite").partitionBy(part_col).parquet(f"{valid_path}/load_id={load_id}")
    rejected = checked.where(F.col("reject_reason").isNotNull())
    rejected.write.mode("overwrite").parquet(f"{quarantine_path}/load_id={load_id}")
    return valid


def ingest_ledger_flows(raw: DataFrame, valid_path: str, quarantine_path: str, load_id: str = "first") -> DataFrame:
    """Validate raw flows; store valid rows by shard_month and rejects in a quarantine."""
    return _write_split(validate_flows(raw), FLOW_COLUMNS, "shard_month", valid_path, quarantine_path, load_id)


def validate_fee_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Fee lines with the charge month of their header and ``reject_reason``."""
    months = headers.select("bb_id", year_month("bb_charge_time").alias("charge_month"), F.lit(True).alias("_known"))
    joined = lines.join(months, "bb_id", "left")
    rules = [
        ("no_header", F.col("_known").isNotNull()),
        ("amount", F.col("bi_amount").isNotNull()),
        ("currency", F.col("currency_code").isNotNull()),
    ]
    return joined.withColumn("reject_reason", first_failing_rule(rules)).drop("_known")


def ingest_fee_lines(
    lines: DataFrame, headers: DataFrame, valid_path: str, quarantine_path: str, load_id: str = "first"
) -> DataFrame:
    """Validate fee lines against their headers; store valid ones by charge month."""
    checked = validate_fee_lines(lines, headers)
    return _write_split(checked, FEE_LINE_COLUMNS + ["charge_month"], "charge_month", valid_path, quarantine_path, load_id)


# Snake_case names of the ledger copy, in column order.
SNAKE_CASE_NAMES = {
    "FlowId": "flow_id", "shard_month": "shard_month", "OrderNumber": "order_number",
    "SerialNumber": "serial_number", "AccountCode": "account_code", "CustomerCode": "customer_code",
    "CurrencyCode": "currency_code", "TypesOfFee": "types_of_fee", "FlowType": "flow_type",
    "ChargeType": "charge_type", "Amount": "amount", "AddTime": "add_time",
}


def to_snake_case_layout(flows: DataFrame) -> DataFrame:
    return flows.select(*[F.col(src).alias(dst) for src, dst in SNAKE_CASE_NAMES.items()])


def from_snake_case_layout(copy: DataFrame) -> DataFrame:
    """The published copy under the ledger's own column names."""
    return copy.select(*[F.col(dst).alias(src) for src, dst in SNAKE_CASE_NAMES.items()])


def export_ledger_flows(flows: DataFrame, table: str, location: str | None = None) -> DataFrame:
    """Publish the ledger as catalog table ``table`` partitioned by shard_month,
    replacing it as a whole.

    The table's files live at ``location`` (default: below the workspace), so a
    session whose catalog does not know the table yet, such as one with an
    in-memory catalog, still replaces the earlier files instead of failing on them.
    """
    spark = flows.sparkSession
    path = location or workspace(spark, "catalog", table)
    (
        to_snake_case_layout(flows).hint("rebalance", "shard_month").write.mode("overwrite").partitionBy("shard_month").format("parquet")
        .option("path", path).saveAsTable(table)
    )
    return spark.table(table).select(*SNAKE_CASE_NAMES.values())


def run_ingest_ledger_flows(spark: SparkSession, root: str, out_dir: str | None = None, load_id: str = "first") -> DataFrame:
    """Load the delivered flow files under the declared schema and store them validated, as load ``load_id``."""
    base = out_dir or workspace(spark, "lake", "ledger_flows", input_tag(root))
    return ingest_ledger_flows(read_table(spark, root, "bill_flows"), f"{base}/valid", f"{base}/quarantine", load_id)


def run_ingest_fee_lines(spark: SparkSession, root: str, out_dir: str | None = None, load_id: str = "first") -> DataFrame:
    base = out_dir or workspace(spark, "lake", "fee_lines", input_tag(root))
    return ingest_fee_lines(
        read_table(spark, root, "bil_income"), read_table(spark, root, "bil_business"),
        f"{base}/valid", f"{base}/quarantine", load_id,
    )


def run_ledger_flows_export(spark: SparkSession, root: str, table: str = "ledger_flows") -> DataFrame:
    return export_ledger_flows(read_table(spark, root, "bill_flows"), table)


