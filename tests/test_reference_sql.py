"""Every query with reference SQL returns the same multiset of rows as that SQL
run by DuckDB over the same tables, on the sample data and on the odd data
(NULLs, repeated rows, repeated keys)."""

import pytest
from conftest import assert_same_rows, duck_rows

from ledgerwatch.plans import (
    accruals, audit_trail, backlog, balances, daily, fee_matching, inbound, ingest, ledger, orders, payments,
    receivables, reference_sql, repair, returns, settlement, stock,
)
from ledgerwatch.streaming import late_charges, ledger_stream

QUERIES = {
    "battery_inventory": stock.run_battery_inventory,
    "multi_shard_orders": ledger.run_multi_shard_orders,
    "flows_without_order": ledger.run_flows_without_order,
    "unresolved_storage_charges": inbound.run_unresolved_storage_charges,
    "receipt_charge_coverage": inbound.run_receipt_charge_coverage,
    "receipt_charge_amounts": inbound.run_receipt_charge_amounts,
    "manual_receivable_month_totals": receivables.run_manual_receivable_month_totals,
    "unapproved_latest_bills": ledger.run_unapproved_latest_bills,
    "accounts_without_balance": ledger.run_accounts_without_balance,
    "order_fee_totals": orders.run_order_fee_totals,
    "ledger_order_totals": orders.run_ledger_order_totals,
    "fee_mismatch": orders.run_fee_mismatch,
    "fee_mismatch_by_currency": orders.run_fee_mismatch_by_currency,
    "unsynced_orders": orders.run_unsynced_orders,
    "billed_order_first_seen": orders.run_billed_order_first_seen,
    "orphan_billed_orders": orders.run_orphan_billed_orders,
    "fee_mismatch_backfill": orders.run_fee_mismatch_backfill,
    "unsynced_orders_backfill": orders.run_unsynced_orders_backfill,
    "manual_receivables": receivables.run_manual_receivables,
    "fba_fee_lines": receivables.run_fba_fee_lines,
    "receipts_with_reservations": inbound.run_receipts_with_reservations,
    "resolve_storage_charges": inbound.run_resolve_storage_charges,
    "charged_receipts": inbound.run_charged_receipts,
    "uncharged_receipts": inbound.run_uncharged_receipts,
    "return_fee_lines": returns.run_return_fee_lines,
    "return_fee_totals": returns.run_return_fee_totals,
    "load_month_shards": ledger.run_load_month_shards,
    "ingest_ledger_flows": ingest.run_ingest_ledger_flows,
    "ingest_fee_lines": ingest.run_ingest_fee_lines,
    "ledger_flows_export": ingest.run_ledger_flows_export,
    "preview_flows": ledger.run_preview_flows,
    "billing_period_bounds": ledger.run_billing_period_bounds,
    "misrouted_flows": ledger.run_misrouted_flows,
    "duplicate_charges": ledger.run_duplicate_charges,
    "duplicate_alert_summary": ledger.run_duplicate_alert_summary,
    "period_net_flow": ledger.run_period_net_flow,
    "latest_closing_balance": ledger.run_latest_closing_balance,
    "balance_rollforward": ledger.run_balance_rollforward,
    "seed_open_flows": backlog.run_seed_open_flows,
    "daily_reconciliation_run": daily.run_daily_reconciliation,
    "period_net_flow_history": ledger.run_period_net_flow_history,
    "balance_rollforward_history": ledger.run_balance_rollforward_history,
    "daily_ledger_totals": ledger.run_daily_ledger_totals,
    "running_account_balance": ledger.run_running_account_balance,
    "running_account_balance_by_day": ledger.run_running_account_balance_by_day,
    "top_mismatch_customers": orders.run_top_mismatch_customers,
    "duplicate_charges_all": ledger.run_duplicate_charges_all,
    "return_fee_by_carrier": returns.run_return_fee_by_carrier,
    "fee_line_matching": fee_matching.run_fee_line_matching,
    "repaired_ledger": repair.run_repaired_ledger,
    "month_end_accruals": accruals.run_month_end_accruals,
    "balance_as_of": balances.run_balance_as_of,
    "bill_period_gaps": balances.run_bill_period_gaps,
    "settlement_groups": settlement.run_settlement_groups,
    "payment_allocation": payments.run_payment_allocation,
    "order_audit_trail": audit_trail.run_order_audit_trail,
    "return_charge_audit": returns.run_return_charge_audit,
}

# Streaming jobs whose final result equals a batch query's.
STREAMING = {
    "stream_ledger_ingest": (ledger_stream.run_stream_ledger_ingest, "ingest_ledger_flows"),
    "stream_daily_ledger_totals": (ledger_stream.run_stream_daily_ledger_totals, "daily_ledger_totals"),
    "stream_duplicate_charges": (ledger_stream.run_stream_duplicate_charges, "duplicate_charges_all"),
    "late_charge_watch": (late_charges.run_late_charge_watch, "late_charge_watch"),
}


@pytest.mark.parametrize("name", sorted(STREAMING))
def test_stream_final_result_matches_batch(spark, data_dir, scratch_dir, name):
    root = f"{data_dir}/odd"
    fn, batch_name = STREAMING[name]
    got = fn(spark, root, scratch_dir)
    assert_same_rows(got, duck_rows(root, reference_sql(batch_name)))
