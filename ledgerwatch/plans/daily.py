"""One run date of the daily reconciliation: the four daily reports, each
written on its own so one failing report leaves the others' content intact.

The reports share no output and are submitted side by side from driver
threads, so the small jobs of one report (key checks, writes of single days)
overlap with the scans of the others instead of leaving executors idle."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.functions.calendar import as_date, shift_days
from ledgerwatch.plans import ledger, orders

REPORTS = ("fee_mismatch", "unsynced_orders", "duplicate_charges", "balance_rollforward")


class ReportFailures(RuntimeError):
    """Raised after the run when one or more reports could not be written."""


def run_daily_reconciliation(spark: SparkSession, root: str, as_of="2020-10-04", reports_dir: str | None = None) -> DataFrame:
    """Write the fee mismatch (day D-2), unsynced order (D-3), duplicate charge (D)
    and balance roll-forward (loaded D) reports for run date ``as_of``.

    Returns one row per report with the day written and its row count. Each
    report is computed before it replaces anything, and a rerun rewrites the
    same content.
    """
    d = as_date(as_of)

    def folder(name: str) -> str | None:
        return f"{reports_dir}/{name}" if reports_dir else None  # by default the single jobs' own tables

    steps = {
        "fee_mismatch": (shift_days(d, -2), lambda: orders.run_fee_mismatch(spark, root, d, folder("fee_mismatch"))),
        "unsynced_orders": (shift_days(d, -3), lambda: orders.run_unsynced_orders(spark, root, d, folder("unsynced_orders"))),
        "duplicate_charges": (d, lambda: ledger.run_duplicate_charges(spark, root, d, folder("duplicate_charges"))),
        "balance_rollforward": (d, lambda: ledger.run_balance_rollforward(spark, root, d, folder("balance_rollforward"))),
    }
    summary: list[tuple[str, dt.date, int]] = []
    failures: dict[str, Exception] = {}
    with ThreadPoolExecutor(max_workers=len(REPORTS)) as pool:
        running = {name: pool.submit(lambda step=steps[name][1]: step().count()) for name in REPORTS}
        for name in REPORTS:
            try:
                summary.append((name, steps[name][0], running[name].result()))
            except Exception as exc:  # the other reports are still written; the failure is raised after
                failures[name] = exc
    if failures:
        raise ReportFailures(f"reports not written: {sorted(failures)}") from next(iter(failures.values()))
    return spark.createDataFrame(summary, "report string, report_date date, row_count bigint")
