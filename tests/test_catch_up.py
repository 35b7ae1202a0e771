"""Catching up writes what the single daily jobs write, date by date."""

import datetime as dt

import pytest
from conftest import normalize

from ledgerwatch.plans import catch_up, daily, ledger, orders
from ledgerwatch.sources.tables import Tables

FIRST, LAST = "2020-10-02", "2020-10-04"


def _stored(spark, reports):
    return {name: normalize(spark.read.parquet(f"{reports}/{name}").collect()) for name in [*daily.REPORTS, "duplicate_alerts"]}


def test_catch_up_equals_the_single_jobs_and_a_rerun_changes_nothing(spark, odd, tmp_path):
    got = catch_up.run_reconciliation_catch_up(spark, odd, FIRST, LAST, str(tmp_path)).collect()
    t, expected, before = Tables(spark, odd), [], 0
    for day in (dt.date(2020, 10, 2), dt.date(2020, 10, 3), dt.date(2020, 10, 4)):
        back = lambda n: day - dt.timedelta(days=n)
        duplicates = ledger.duplicate_charges(t.bill_flows, day).count()
        expected += [
            (day, "fee_mismatch", back(2), orders.fee_mismatch_for(t, day).count()),
            (day, "unsynced_orders", back(3), orders.unsynced_orders_for(t, day).count()),
            (day, "duplicate_charges", day, duplicates), (day, "duplicate_alert", day, before + duplicates),
            (day, "balance_rollforward", day, ledger.balance_rollforward_for(t, day).count())]
        before = duplicates
    assert normalize(got) == normalize(expected)
    stored = _stored(spark, tmp_path)
    alerts = {r["dtdate"]: r["message"] for r in spark.read.parquet(f"{tmp_path}/duplicate_alerts").collect()}
    assert alerts == {day: f"BSC系统有{n}单重复计费" for day, name, _, n in expected if name == "duplicate_alert" and n}
    assert normalize(catch_up.run_reconciliation_catch_up(spark, odd, FIRST, LAST, str(tmp_path)).collect()) == normalize(got)
    assert _stored(spark, tmp_path) == stored


def test_a_failed_date_leaves_earlier_dates_and_can_be_continued(spark, odd, tmp_path, monkeypatch):
    whole, parts = tmp_path / "whole", tmp_path / "parts"
    catch_up.run_reconciliation_catch_up(spark, odd, FIRST, LAST, str(whole))
    run = ledger.duplicate_charges

    def fails(flows, as_of):
        if str(as_of) == "2020-10-03":
            raise OSError("storage is away")
        return run(flows, as_of)

    monkeypatch.setattr(ledger, "duplicate_charges", fails)
    with pytest.raises(daily.ReportFailures) as stopped:
        catch_up.run_reconciliation_catch_up(spark, odd, FIRST, LAST, str(parts))
    assert "first_run=2020-10-03" in stopped.value.__notes__[0]
    days = {r["dtdate"] for r in spark.read.parquet(f"{parts}/duplicate_charges").select("dtdate").distinct().collect()}
    assert days == {dt.date(2020, 10, 2)}
    monkeypatch.setattr(ledger, "duplicate_charges", run)
    catch_up.run_reconciliation_catch_up(spark, odd, "2020-10-03", LAST, str(parts))
    assert _stored(spark, parts) == _stored(spark, whole)
