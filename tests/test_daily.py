import pytest

from ledgerwatch.plans import daily, ledger

AS_OF = "2020-08-17"


def _contents(spark, base):
    out = {}
    for name in daily.REPORTS:
        path = f"{base}/{name}"
        try:
            out[name] = sorted(map(tuple, spark.read.parquet(path).collect()))
        except Exception:
            out[name] = None
    return out


def test_one_failing_report_leaves_the_others_written_and_its_own_intact(spark, odd, tmp_path, monkeypatch):
    base = str(tmp_path / "reports")
    first = daily.run_daily_reconciliation(spark, odd, AS_OF, base)
    assert sorted(r["report"] for r in first.collect()) == sorted(daily.REPORTS)
    before = _contents(spark, base)

    def broken(*args, **kwargs):
        raise RuntimeError("made up for the test: the duplicate report cannot be computed")

    monkeypatch.setattr(ledger, "run_duplicate_charges", broken)
    with pytest.raises(daily.ReportFailures, match="duplicate_charges"):
        daily.run_daily_reconciliation(spark, odd, AS_OF, base)
    assert _contents(spark, base) == before


def test_rerunning_a_date_leaves_every_report_unchanged(spark, odd, tmp_path):
    base = str(tmp_path / "reports")
    first = sorted(map(tuple, daily.run_daily_reconciliation(spark, odd, AS_OF, base).collect()))
    before = _contents(spark, base)
    second = sorted(map(tuple, daily.run_daily_reconciliation(spark, odd, AS_OF, base).collect()))
    assert first == second
    assert _contents(spark, base) == before
