import os

from conftest import assert_same_rows

from ledgerwatch.plans import ingest, ledger
from ledgerwatch.schemas import BILL_FLOWS
from ledgerwatch.sources.tables import Tables
from ledgerwatch.streaming import ledger_stream


def _land(flows, folder, part):
    """Deliver one slice of the flows as a new file in the landing folder."""
    flows.where(f"FlowId % 3 = {part}").coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"batch{part}"))


def test_stream_restart_neither_loses_nor_doubles_rows(spark, odd, tmp_path):
    flows = Tables(spark, odd).bill_flows
    landing = str(tmp_path / "landing")
    out = str(tmp_path / "out")
    totals_out = str(tmp_path / "totals")
    dup_out = str(tmp_path / "dups")
    for part in range(3):
        _land(flows, f"{landing}", part)
        stream = ledger_stream.read_stream(spark, f"{landing}/batch*", BILL_FLOWS)
        ledger_stream.stream_ledger_ingest(stream, out)
        ledger_stream.stream_daily_ledger_totals(ledger_stream.read_stream(spark, f"{landing}/batch*", BILL_FLOWS), totals_out)
        ledger_stream.stream_duplicate_charges(ledger_stream.read_stream(spark, f"{landing}/batch*", BILL_FLOWS), dup_out)
    expected = ingest.validate_flows(flows).where("reject_reason IS NULL").drop("reject_reason")
    assert_same_rows(ledger_stream.ingested_flows(spark, out), expected.collect(), None)
    assert_same_rows(ledger_stream.daily_totals_result(spark, totals_out), ledger.daily_ledger_totals(flows).collect())
    assert_same_rows(ledger_stream.duplicate_groups(spark, dup_out), ledger.duplicate_charges_all(flows).collect())


def test_compacted_changelog_reads_the_same_current_values(spark, odd, tmp_path):
    flows = Tables(spark, odd).bill_flows
    landing = str(tmp_path / "landing")
    dup_out = str(tmp_path / "dups")
    assert ledger_stream.compact_duplicate_changes(spark, dup_out) is None
    covered = []
    for part in range(3):
        _land(flows, landing, part)
        ledger_stream.stream_duplicate_charges(ledger_stream.read_stream(spark, f"{landing}/batch*", BILL_FLOWS), dup_out)
        if part < 2:
            covered.append(ledger_stream.compact_duplicate_changes(spark, dup_out))
            # Compacting again without new batches changes nothing.
            assert ledger_stream.compact_duplicate_changes(spark, dup_out) == covered[-1]
    assert covered[0] < covered[1]
    assert_same_rows(ledger_stream.duplicate_groups(spark, dup_out), ledger.duplicate_charges_all(flows).collect())
    ledger_stream.compact_duplicate_changes(spark, dup_out)
    assert_same_rows(ledger_stream.duplicate_groups(spark, dup_out), ledger.duplicate_charges_all(flows).collect())


def test_default_stream_folders_keep_runs_over_different_inputs_apart(spark, sf0001, sf001):
    from conftest import duck_rows

    from ledgerwatch.plans import reference_sql

    ledger_stream.run_stream_duplicate_charges(spark, sf0001)
    got = ledger_stream.run_stream_duplicate_charges(spark, sf001)
    assert_same_rows(got, duck_rows(sf001, reference_sql("duplicate_charges_all")))


def test_a_table_folder_streams_like_a_single_file(spark, odd, tmp_path):
    from ledgerwatch.schemas import TABLES

    for name in ("bill_flows", "bil_income", "bil_business", "bill_orders"):
        assert name in TABLES
        getattr(Tables(spark, odd), name).repartition(3).write.parquet(f"{tmp_path}/parts/{name}.parquet")
    for job in (
        ledger_stream.run_stream_ledger_ingest, ledger_stream.run_stream_daily_ledger_totals,
        ledger_stream.run_stream_duplicate_charges, ledger_stream.run_stream_order_match_status,
    ):
        parts = job(spark, f"{tmp_path}/parts", f"{tmp_path}/{job.__name__}-parts").collect()
        assert_same_rows(job(spark, odd, f"{tmp_path}/{job.__name__}-file"), parts)
        assert parts
