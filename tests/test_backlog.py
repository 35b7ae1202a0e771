import pytest
from pyspark.sql import functions as F

from ledgerwatch.plans import backlog
from ledgerwatch.sources.tables import Tables

FIRST, LAST = "2020-08-01", "2020-08-24"


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def flows(spark, odd):
    return Tables(spark, odd).bill_flows


def test_set_based_replay_equals_daily_steps(spark, flows, tmp_path):
    fast = backlog.BacklogStore(spark, str(tmp_path / "fast"))
    slow = backlog.BacklogStore(spark, str(tmp_path / "slow"))
    backlog.replay_backlog(fast, flows, FIRST, LAST)
    backlog.replay_backlog_stepwise(slow, flows, FIRST, LAST)
    from ledgerwatch.functions.calendar import date_range

    for day in date_range(FIRST, LAST):
        assert _same(fast.read(day), slow.read(day)), day


def test_replay_resumes_after_a_stop_with_the_same_result(spark, flows, tmp_path):
    whole = backlog.BacklogStore(spark, str(tmp_path / "whole"))
    expected = backlog.replay_backlog(whole, flows, FIRST, LAST)
    stopped = backlog.BacklogStore(spark, str(tmp_path / "stopped"))
    backlog.replay_backlog(stopped, flows, FIRST, "2020-08-10")
    assert stopped.latest() is not None
    assert spark.read.parquet(f"{whole.path}/version=1").count() == expected.count(), "each row is stored once"
    resumed = backlog.replay_backlog(stopped, flows, FIRST, LAST)
    assert _same(resumed, expected)
    again = backlog.replay_backlog(stopped, flows, FIRST, LAST)
    assert _same(again, expected)


def test_rerunning_a_date_reads_its_predecessor(spark, flows, tmp_path):
    store = backlog.BacklogStore(spark, str(tmp_path / "b"))
    backlog.replay_backlog(store, flows, FIRST, LAST)
    # Collected first: the re-run replaces the files a lazy read would list.
    before = store.read(LAST).collect()
    rerun = backlog.advance_backlog(store, flows, LAST)
    assert sorted(rerun.collect()) == sorted(before)


def test_empty_previous_gives_only_the_new_day(spark, flows):
    empty = spark.createDataFrame([], backlog.BACKLOG_SCHEMA)
    state = backlog.advance_open_flows(empty, flows, "2020-12-30")
    assert state.where("AddTime < TIMESTAMP_NTZ '2020-09-30 00:00:00'").count() == 0
    assert state.where("AddTime >= TIMESTAMP_NTZ '2020-10-01 00:00:00'").count() == 0


def _bucket(age):
    for label, upper in backlog.AGE_BUCKETS:
        if age <= upper:
            return label
    return backlog.OLDEST_BUCKET


def test_age_profile_counts_every_snapshot_row_once(spark, flows, tmp_path):
    from ledgerwatch.functions.calendar import date_range

    store = backlog.BacklogStore(spark, str(tmp_path / "b"))
    backlog.replay_backlog_stepwise(store, flows, FIRST, LAST)
    expected = {}
    for day in date_range(FIRST, LAST):
        for r in store.read(day).collect():
            key = (day, _bucket((day - r["AddTime"].date()).days))
            rows, orders = expected.get(key, (0, set()))
            expected[key] = (rows + 1, orders | ({r["OrderNumber"]} - {None}))
    got = {
        (r["snapshot_date"], r["age_bucket"]): (r["backlog_rows"], r["open_orders"])
        for r in backlog.backlog_age_profile(store.snapshots(FIRST, LAST)).collect()
    }
    assert expected, "the sample range has backlog rows"
    assert got == {k: (n, len(o)) for k, (n, o) in expected.items()}


def test_failed_rewrite_keeps_the_old_snapshot(spark, flows, tmp_path):
    store = backlog.BacklogStore(spark, str(tmp_path / "b"))
    kept = sorted(backlog.replay_backlog(store, flows, FIRST, LAST).collect())
    broken = store.read(LAST).withColumn("ChargeType", F.expr("raise_error('made up for the test')").cast("int"))
    with pytest.raises(Exception, match="made up"):
        store.write(broken, LAST)
    assert sorted(store.read(LAST).collect()) == kept and kept


def test_finished_replay_follows_the_ledger_as_it_now_is(spark, flows, tmp_path):
    store = backlog.BacklogStore(spark, str(tmp_path / "b"))
    backlog.replay_backlog(store, flows.where("FlowId % 2 = 0"), FIRST, LAST)
    fresh = backlog.BacklogStore(spark, str(tmp_path / "fresh"))
    assert _same(backlog.replay_backlog(store, flows, FIRST, LAST), backlog.replay_backlog(fresh, flows, FIRST, LAST))


def test_daily_step_continues_from_a_rebuild(spark, odd, flows, tmp_path):
    folder = str(tmp_path / "b")
    rebuilt = backlog.run_backfill_open_flows(spark, odd, backlog_dir=folder)
    stepped = backlog.advance_backlog(backlog.BacklogStore(spark, folder), flows, "2020-12-30")
    assert _same(stepped, backlog.advance_open_flows(rebuilt, flows, "2020-12-30"))


def test_carried_rebuild_equals_single_steps(spark, odd, flows, tmp_path):
    rows = backlog.backfill_open_flows(flows, "2019-01-01", "2020-07-10", Tables(spark, odd).wms_orders, live_only=True)
    store = backlog.BacklogStore(spark, str(tmp_path / "b"))
    got = backlog.carry_forward(store, rows, "2020-07-10", flows, "2020-10-09", "2020-10-16")
    state = rows
    for day in range(9, 17):
        state = backlog.materialize(backlog.advance_open_flows(state, flows, f"2020-10-{day:02d}"))
    assert _same(got, state) and got.count() > 0
    newest = spark.read.parquet(store.path).agg(F.max("version")).first()[0]
    assert spark.read.parquet(f"{store.path}/version={newest}").count() == got.count(), "each carried row is stored once"


def test_replay_profiles_each_row_once_whatever_the_number_of_dates(spark, flows, tmp_path):
    last = "2020-08-05"
    store = backlog.BacklogStore(spark, str(tmp_path / "b"))
    state = backlog.replay_backlog(store, flows, FIRST, last)
    assert store.snapshots(FIRST, last).count() == state.count() > 0
    steps = backlog.BacklogStore(spark, str(tmp_path / "steps"))
    backlog.replay_backlog_stepwise(steps, flows, FIRST, last)
    profile = lambda s: backlog.backlog_age_profile(s.snapshots(FIRST, last))
    assert _same(profile(store), profile(steps))
    # One date written anew splits the ranges of its rows and changes no count.
    backlog.advance_backlog(store, flows, "2020-08-03")
    assert _same(profile(store), profile(steps))
