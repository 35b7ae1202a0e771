from ledgerwatch.plans import ingest
from ledgerwatch.sources.tables import read_table


def test_export_replaces_files_a_fresh_catalog_does_not_know(spark, odd, tmp_path):
    flows = read_table(spark, odd, "bill_flows")
    location = str(tmp_path / "ledger_flows")
    first = ingest.export_ledger_flows(flows, "ledger_flows_rerun", location).count()
    # The catalog forgets the table while its files stay, as in a new session.
    spark.sql("DROP TABLE ledger_flows_rerun")
    second = ingest.export_ledger_flows(flows, "ledger_flows_rerun", location).count()
    assert first == second == flows.count()
    assert spark.read.parquet(location).count() == flows.count()
