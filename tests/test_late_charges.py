"""The late charge watch over several runs, over made-up orders."""

import datetime as dt

from conftest import assert_same_rows, duck_rows

from ledgerwatch.plans import reference_sql
from ledgerwatch.schemas import BIL_BUSINESS, BILL_ORDERS
from ledgerwatch.sources.tables import Tables
from ledgerwatch.streaming import late_charges
from ledgerwatch.streaming.ledger_stream import read_stream

DAY = lambda d, hour=0: dt.datetime(2020, 10, d, hour)


def test_orders_are_reported_when_their_time_is_over(spark, tmp_path):
    def deliver(n, charges, arrivals):
        headers = [(n * 100 + i, code, None, 1, kind, "y", time) for i, (code, time, kind) in enumerate(charges)]
        orders = [(code, 202010, time, time, "USD", "so", 0, "C", "A") for code, time in arrivals]
        spark.createDataFrame(headers, BIL_BUSINESS).write.parquet(f"{tmp_path}/charges/{n}")
        spark.createDataFrame(orders, BILL_ORDERS).write.parquet(f"{tmp_path}/orders/{n}")

    def run(clock):
        found = late_charges.late_charge_watch(
            spark, read_stream(spark, f"{tmp_path}/charges/*", BIL_BUSINESS), read_stream(spark, f"{tmp_path}/orders/*", BILL_ORDERS),
            f"{tmp_path}/out", clock)
        return {r["order_code"]: (r["charge_time"], r["arrival_time"]) for r in found.collect()}

    deliver(1, [("never", DAY(1), "so"), ("late", DAY(1), "so"), ("in-time", DAY(1), "so"), ("return", DAY(1), "as"),
                ("slow-file", DAY(1), "so"), ("young", DAY(3, 5), "so")], [("in-time", DAY(4)), ("before", DAY(1))])
    assert run("2020-10-03") == {}
    # Nothing new arrives, but three days have passed: the timers report, the order due this moment too.
    late = {"never": (DAY(1), None), "late": (DAY(1), None), "slow-file": (DAY(1), None)}
    assert run("2020-10-04") == late
    assert run("2020-10-04") == late
    # Old rows still count: one order was in time after all, another was charged earlier than known.
    deliver(2, [("before", DAY(2), "so"), ("young", DAY(1, 7), "so")], [("late", DAY(5)), ("slow-file", DAY(2)), ("young", DAY(6))])
    assert run("2020-10-20") == {"never": (DAY(1), None), "late": (DAY(1), DAY(5)), "young": (DAY(1, 7), DAY(6))}


def test_slices_in_any_order_end_like_the_whole_tables(spark, odd, tmp_path):
    t = Tables(spark, odd)
    for part, clock in ((2, "2020-08-01"), (0, "2020-11-01"), (1, "2021-01-01")):
        t.bil_business.where(f"bb_id % 3 = {part}").coalesce(1).write.parquet(f"{tmp_path}/charges/{part}")
        t.bill_orders.where(f"abs(hash(OrderNumber, AddTime)) % 3 = {part}").coalesce(1).write.parquet(f"{tmp_path}/orders/{part}")
        found = late_charges.late_charge_watch(
            spark, read_stream(spark, f"{tmp_path}/charges/*", BIL_BUSINESS), read_stream(spark, f"{tmp_path}/orders/*", BILL_ORDERS),
            f"{tmp_path}/out", clock)
    assert_same_rows(found, duck_rows(odd, reference_sql("late_charge_watch")))


def test_order_times_are_kept_in_tables_and_can_be_compacted(spark, tmp_path):
    def run(n, charges, arrivals, clock):
        headers = [(n * 100 + i, code, None, 1, "so", "y", time) for i, (code, time) in enumerate(charges)]
        orders = [(code, 202010, time, time, "USD", "so", 0, "C", "A") for code, time in arrivals]
        spark.createDataFrame(headers, BIL_BUSINESS).write.parquet(f"{tmp_path}/charges/{n}")
        spark.createDataFrame(orders, BILL_ORDERS).write.parquet(f"{tmp_path}/orders/{n}")
        found = late_charges.late_charge_watch(
            spark, read_stream(spark, f"{tmp_path}/charges/*", BIL_BUSINESS), read_stream(spark, f"{tmp_path}/orders/*", BILL_ORDERS),
            f"{tmp_path}/out", clock)
        return {r["order_code"]: r["arrival_time"] for r in found.collect()}

    assert run(1, [("a", DAY(1)), ("b", DAY(2))], [], "2020-10-04") == {"a": None}
    assert late_charges.compact_order_times(spark, f"{tmp_path}/out") == 0
    assert run(2, [("c", DAY(3))], [("a", DAY(7)), ("c", DAY(3))], "2020-10-08") == {"a": DAY(7), "b": None}
    assert not list((tmp_path / "out").rglob("state")), "no state store holds the orders"
