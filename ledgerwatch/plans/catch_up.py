"""Catching up after an outage: the daily reports of every missed run date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwatch.functions.calendar import as_date, date_lit, date_range, shift_days
from ledgerwatch.plans.daily import REPORTS, run_daily_reconciliation
from ledgerwatch.plans.ledger import duplicate_alert_summary
from ledgerwatch.sources.sinks import input_tag, read_report, replace_partitions, workspace

# Partition column of each standing report and the days its stored day lies before the run date.
STORED_DAYS = {
    "fee_mismatch": ("dtdate", 2), "unsynced_orders": ("dtdate", 3),
    "duplicate_charges": ("dtdate", 0), "balance_rollforward": ("load_date", 0),
}
ALERTS = T.StructType([
    T.StructField("dtdate", T.DateType()), T.StructField("icnt", T.LongType()), T.StructField("message", T.StringType()),
])


def _table(spark: SparkSession, root: str, name: str, reports_dir: str | None) -> str:
    return f"{reports_dir}/{name}" if reports_dir else workspace(spark, "reports", name, input_tag(root))


def _days(spark: SparkSession, path: str, column: str) -> DataFrame:
    """The day of every row of a standing report; nothing else is read."""
    return read_report(spark, path, T.StructType([T.StructField(column, T.DateType())]))


def store_duplicate_alert(spark: SparkSession, root: str, as_of, reports_dir: str | None = None) -> None:
    """Store the alert of ``as_of``, raised from the standing report's rows of that day and the
    one before; a date without such rows has no alert."""
    day = as_date(as_of)
    reported = _days(spark, _table(spark, root, "duplicate_charges", reports_dir), "dtdate")
    alert = duplicate_alert_summary(reported.where(F.col("dtdate") <= date_lit(day)), day)
    replace_partitions(
        alert.where(F.col("message").isNotNull()), _table(spark, root, "duplicate_alerts", reports_dir), "dtdate", [day]
    )


def run_reconciliation_catch_up(
    spark: SparkSession, root: str, first_run="2020-09-28", last_run="2020-10-04", reports_dir: str | None = None
) -> DataFrame:
    """Run the four daily reports and the duplicate alert for each run date, in date order.

    Every date writes its own days of the standing reports, which the single daily
    jobs share. A date that fails ends the run and leaves the earlier ones stored;
    continue with it as ``first_run``. Running dates again changes nothing.

    Returns, per run date and report, the stored day and how many rows the
    standing report holds for it at the end; for the alert, the rows it counted.
    """
    runs = date_range(first_run, last_run)
    for day in runs:
        try:
            run_daily_reconciliation(spark, root, day, reports_dir)
            store_duplicate_alert(spark, root, day, reports_dir)
        except Exception as error:
            error.add_note(f"Stopped at run date {day}; earlier dates are stored. Continue with first_run={day}.")
            raise
    counts = [
        _days(spark, _table(spark, root, name, reports_dir), STORED_DAYS[name][0]).toDF("report_date")
        .groupBy("report_date").agg(F.count(F.lit(1)).alias("row_count")).withColumn("report", F.lit(name))
        for name in REPORTS
    ]
    alerts = read_report(spark, _table(spark, root, "duplicate_alerts", reports_dir), ALERTS)
    stored = alerts.select(F.col("dtdate").alias("report_date"), F.col("icnt").alias("row_count"), F.lit("duplicate_alert").alias("report"))
    for count in counts:
        stored = stored.unionByName(count)
    expected = [(day, name, shift_days(day, -STORED_DAYS[name][1])) for day in runs for name in REPORTS]
    expected += [(day, "duplicate_alert", day) for day in runs]
    return spark.createDataFrame(expected, "run_date date, report string, report_date date").join(
        stored, ["report", "report_date"], "left"
    ).select("run_date", "report", "report_date", F.coalesce("row_count", F.lit(0)).alias("row_count"))
