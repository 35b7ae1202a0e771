"""Reports over small made-up tables with answers worked out by hand."""

import datetime as dt
from decimal import Decimal as D

from ledgerwatch import schemas
from ledgerwatch.plans import orders, returns, stock

SHIPPED = dt.datetime(2020, 10, 2, 9)


def test_fee_mismatch_counts_shards_repeats_and_shared_codes(spark):
    order = lambda i, code: (i, code, "C1", 1, SHIPPED, SHIPPED, 1, 1)
    placed = [order(1, "two-shards"), order(2, "repeated"), order(3, "shared"), order(4, "shared"), order(5, "null"), order(6, "equal")]
    codes = ["two-shards", "repeated", "shared", "null", "equal"]
    headers = [(i, code, None, 1, "so", "y", SHIPPED) for i, code in enumerate(codes)]
    line = lambda bb_id, amount: (bb_id * 10, bb_id, amount, "C1", "USD", "USD", "OPF", 2, 0, SHIPPED, None, 1, None, None)
    lines = [line(i, D(10)) for i in range(3)] + [line(3, None), line(4, D(10))]
    bill = lambda month, code: (code, month, SHIPPED, SHIPPED, "USD", "so", 0, "C1", "A1")
    billed = [bill(202010, c) for c in codes] + [bill(202009, "two-shards"), bill(202010, "repeated")]
    flow = lambda i, month, code, amount: (i, month, code, "S", "A1", "C1", "USD", "OPF", 1, 0, D(amount), SHIPPED)
    flows = [flow(1, 202010, "two-shards", 4), flow(2, 202009, "two-shards", 6), flow(3, 202010, "repeated", 10),
             flow(4, 202010, "shared", 7), flow(5, 202010, "null", 5), flow(6, 202010, "equal", 10)]
    table = lambda rows, schema: spark.createDataFrame(rows, schema)
    income = spark.createDataFrame(
        [(r[1], r[2], r[4]) for r in lines], "bb_id long, bi_amount decimal(18,4), create_currency_code string"
    )
    fees = orders.order_fee_totals(table(placed, schemas.WMS_ORDERS), table(headers, schemas.BIL_BUSINESS), income, "2020-10-04")
    ledger = orders.ledger_order_totals(table(billed, schemas.BILL_ORDERS), table(flows, schemas.BILL_FLOWS), "2020-10-04")
    got = sorted((r["order_code"], r["wms_money"], r["out_money"]) for r in orders.fee_mismatch(fees, ledger, "2020-10-04").collect())
    assert got == [
        ("repeated", D(10), D(20)),  # the order row stands twice in the ledger
        ("shared", D(20), D(7)),  # two orders share the code, the day and so the group
        ("two-shards", D(10), D(4)),
        ("two-shards", D(10), D(6)),
    ]


def test_battery_stock_belongs_to_the_customer(spark):
    product = spark.createDataFrame(
        [("p", "A", 2, D(1), D(2), D(3), D(4)), ("p", "B", 2, D(1), D(2), D(3), D(4)), ("p", None, 2, D(1), None, None, None),
         ("q", "A", 1, D(1), D(2), D(3), D(4)), ("r", "A", 2, D(0), D(2), D(3), D(4))], schemas.PRODUCT)
    inventory = spark.createDataFrame(
        [(1, "p", "A", 1, 5, 1, 1, 1), (2, "p", "A", 2, 2, 0, 0, 0), (3, "p", "A", 3, 9, None, 0, 0), (4, "p", None, 1, 7, 0, 0, 0)],
        schemas.PRODUCT_INVENTORY)
    got = {(r[0], r[1]): (r["quantity"], r["product_real_length"]) for r in stock.battery_inventory(product, inventory).collect()}
    assert got == {("p", "A"): (10, D(4)), ("p", "B"): (None, D(4)), ("p", None): (None, None)}


def _returns(spark):
    day = dt.datetime(2020, 9, 5)
    return spark.createDataFrame(
        [(1, "RT1", "SO1", "C", "T1", "UPSRT", 13, day, 1), (2, "RT2", "SO2", "C", None, "DHL", 10, day, 1),
         (3, "RT3", "SO3", "C", "T3", "UPSRT", 13, dt.datetime(2020, 10, 5), 1)], schemas.RETURN_ORDERS)


def test_checklist_matches_null_with_null(spark):
    checklist = spark.createDataFrame(
        [("RT1", "SO1", "T1"), ("RT2", "SO2", None), ("RT3", "SO3", "T3"), ("RT1", "SO9", "T1")],
        "return_number string, order_number string, tracking_number string")
    exported = spark.createDataFrame(
        [("RT2", "SO2", None, "a", "b"), ("RT2", "SO2", "x", "c", None)], schemas.RETURN_STATUS_EXPORT)
    rows = returns.return_checklist_status(checklist, _returns(spark), exported, "2020-09-01", "2020-09-30").collect()
    assert sorted(map(str, map(tuple, rows))) == sorted(map(str, [
        ("RT1", "SO1", "T1", "收货完成", None, None, None, None), ("RT1", "SO9", "T1", None, None, None, None, None),
        ("RT2", "SO2", None, "废弃", "SO2", None, "a", "b"), ("RT2", "SO2", None, "废弃", "SO2", "x", "c", None),
        ("RT3", "SO3", "T3", None, None, None, None, None)]))


def test_carrier_status_is_filled_for_one_carrier_and_period(spark):
    rows = [(code, "SO", None, "W", None, D("1.0000"), D("2.0000"), None) for code in ("RT1", "RT2", "RT3", "RT1")]
    checklist = spark.createDataFrame(rows, schemas.RETURN_CHARGE_CHECKLIST)
    got = returns.carrier_return_status(checklist, _returns(spark), "UPSRT", "2020-09-01", "2020-09-30").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [
        (*rows[0], "收货完成"), (*rows[1], None), (*rows[2], None), (*rows[3], "收货完成")]))
