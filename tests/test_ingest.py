"""Every delivered row stays in one of the two tables over several loads."""

from conftest import normalize

from ledgerwatch.plans import backlog, ingest
from ledgerwatch.sources.tables import Tables


def test_two_loads_keep_all_rows_and_a_repeated_load_replaces_its_own(spark, odd, tmp_path):
    flows = Tables(spark, odd).bill_flows
    halves = {"monday": flows.where("FlowId % 2 = 0"), "tuesday": flows.where("FlowId % 2 = 1")}
    for load_id in ("monday", "tuesday", "monday"):
        ingest.ingest_ledger_flows(halves[load_id], f"{tmp_path}/valid", f"{tmp_path}/rejected", load_id)
    stored = [spark.read.parquet(f"{tmp_path}/{table}").select(*flows.columns) for table in ("valid", "rejected")]
    assert all(table.count() for table in stored)
    assert normalize(stored[0].unionByName(stored[1]).collect()) == normalize(flows.collect())


def test_the_daily_backlog_step_goes_on_from_the_standing_backlog(spark, odd, tmp_path):
    store, flows = str(tmp_path / "backlog"), Tables(spark, odd).bill_flows
    standing = backlog.run_seed_open_flows(spark, odd, "2020-07-01", "2020-07-31", store).collect()
    expected = spark.createDataFrame(standing, backlog.BACKLOG_SCHEMA)
    for day in ("2020-11-01", "2020-11-02"):
        expected = backlog.advance_open_flows(expected, flows, day)
        assert normalize(backlog.run_daily_backlog_step(spark, odd, day, store).collect()) == normalize(expected.collect())
