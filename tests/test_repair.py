"""Repairing a ledger and comparing ledger copies, over made-up rows."""

import datetime as dt
from decimal import Decimal as D

from conftest import normalize

from ledgerwatch import schemas
from ledgerwatch.plans import repair
from ledgerwatch.sources.tables import Tables

DAY = dt.datetime(2020, 10, 31, 23, 59)


def _flow(i, code, month=202010, currency="USD", account="A"):
    return (i, month, code, f"S{i}", account, "C", currency, "OPF", 1, 0, D("1.5000"), DAY)


def _orders(spark, codes):
    return spark.createDataFrame([(i, c, "C", 1, DAY, None, i % 2, 1) for i, c in enumerate(codes)], schemas.WMS_ORDERS)


def test_codes_are_restored_only_where_one_order_agrees(spark):
    orders = _orders(spark, ["SO1", "SO2", "so2", "SO3", "SO3", " SO4", "SO\t5"])
    written = ["SO1", "so1 ", "So2", "so2", "SO2", " so3", "SO4", "SO\t5 ", "SO5", "SO9", ""]
    flows = spark.createDataFrame([_flow(i, c) for i, c in enumerate(written)] + [_flow(0, "SO1")], schemas.BILL_FLOWS)
    repaired = {r["FlowId"]: r["OrderNumber"] for r in repair.repaired_ledger(flows, orders).collect()}
    assert [repaired[i] for i in range(len(written))] == [
        "SO1", "SO1", "So2", "so2", "SO2", "SO3", " SO4", "SO\t5", "SO5", "SO9", ""]


def test_repairing_again_changes_nothing_and_a_rerun_replaces(spark, odd, tmp_path):
    t, path = Tables(spark, odd), str(tmp_path / "ledger")
    once = normalize(repair.publish_repaired_ledger(t.bill_flows, t.wms_orders, path).collect())
    published = spark.read.parquet(path).select(*schemas.BILL_FLOWS.fieldNames())
    assert normalize(repair.publish_repaired_ledger(published, t.wms_orders, path).collect()) == once
    assert {p.name for p in (tmp_path / "ledger").glob("shard_month=*")} == {f"shard_month={r[1]}" for r in t.bill_flows.selectExpr(
        "FlowId", "year(AddTime) * 100 + month(AddTime)").distinct().collect()}


def test_copy_check_finds_exactly_the_planted_changes(spark):
    rows = [_flow(i, f"SO{i}") for i in range(25_000)] + [_flow(7, "SO7"), _flow(8, "SO8", currency=None)]
    changed = [r for r in rows if r[0] != 3]  # one missing
    changed += [_flow(7, "SO7"), _flow(30_000, "new"), _flow(None, "no id")]  # one more copy, two new rows
    changed[changed.index(_flow(20_001, "SO20001"))] = _flow(20_001, "SO20001 ")
    # The same values with the NULL in another column.
    rows.append(_flow(24_999, "x", currency=None, account="USD"))
    changed.append(_flow(24_999, "x", currency="USD", account=None))
    table = lambda r: spark.createDataFrame(r, schemas.BILL_FLOWS).repartition(5)
    found = {(r["FlowId"], r["OrderNumber"], r["CurrencyCode"]): (r["source_rows"], r["copy_rows"])
             for r in repair.ledger_copy_diff(table(rows), table(changed)).collect()}
    expected = {(3, "SO3", "USD"): (1, 0), (7, "SO7", "USD"): (2, 3), (30_000, "new", "USD"): (0, 1), (None, "no id", "USD"): (0, 1),
                (20_001, "SO20001", "USD"): (1, 0), (20_001, "SO20001 ", "USD"): (0, 1),
                (24_999, "x", None): (1, 0), (24_999, "x", "USD"): (0, 1)}
    assert found == expected
    swapped = repair.ledger_copy_diff(table(changed), table(rows)).collect()
    assert {(r["source_rows"], r["copy_rows"]) for r in swapped} == {(b, a) for a, b in expected.values()}
    assert repair.ledger_copy_diff(table(rows), table(rows[::-1])).count() == 0


def test_copy_check_deals_a_larger_ledger_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(repair, "FEW_ROWS", 100)
    monkeypatch.setattr(repair, "MOST_ROWS", 100)
    table = lambda codes: spark.createDataFrame([_flow(i, f"{codes}{i}") for i in range(1000)], schemas.BILL_FLOWS).coalesce(1)
    found = repair.ledger_copy_diff(table("SO"), table("so"))
    assert found.rdd.getNumPartitions() == 21
    assert found.count() == 2000
