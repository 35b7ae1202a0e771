"""Balance proofs, bill coverage and accruals against plain versions, over made-up rows."""

import datetime as dt
import random
from decimal import Decimal as D

from ledgerwatch import schemas
from ledgerwatch.plans import accruals, balances

START = dt.datetime(2020, 9, 1)
HOUR = dt.timedelta(hours=1)


def _flow(i, account, time, amount=D(1), direction=0, order="o", month=202009, currency="USD"):
    return (i, month, order, "S", account, "C", currency, "OPF", direction, 0, amount, time)


def _bill(i, account, start, end, approved=1, currency="USD", balance=D(0)):
    return (i, i, account, approved, start, end, currency, balance)


def test_balance_takes_the_last_approved_bill_and_the_flows_since(spark):
    at = lambda hours: START + hours * HOUR
    current = [("A", "USD", D(10), at(100)), ("A", "EUR", D(0), at(100)), ("B", "USD", D(3), at(100))]
    bills = [_bill(1, "A", at(0), at(10), balance=D(7)), _bill(2, "A", at(10), at(20), balance=D(5)),
             _bill(3, "A", at(20), at(30), approved=0, balance=D(99)), _bill(4, "A", at(90), at(101), balance=D(98)),
             _bill(5, "A", at(10), at(20), currency="EUR", balance=None)]
    order = lambda code, charge=0, month=202009: (code, month, START, START, "USD", "so", charge, "C", "A")
    orders = [order("o"), order("o"), order("closed", 1), order("both"), order("both", 1)]
    flows = [_flow(1, "A", at(20), D(4)), _flow(2, "A", at(100), D(1), 1), _flow(3, "A", at(19), D(50)), _flow(4, "A", at(101), D(50)),
             _flow(5, "A", at(50), D(50), order="closed"), _flow(6, "A", at(50), D(2), order="both"), _flow(6, "A", at(50), D(2), order="both"),
             _flow(7, "A", at(50), D(50), month=202010), _flow(8, None, at(50), D(50)), _flow(9, "B", at(0), D(3)), _flow(10, "C", at(50), D(9))]
    table = lambda rows, schema: spark.createDataFrame(rows, schema)
    found = balances.balance_as_of(table(current, schemas.ACCOUNT_BALANCES), table(bills, schemas.BILL_FUNDS),
                                   table(orders, schemas.BILL_ORDERS), table(flows, schemas.BILL_FLOWS))
    got = {(r["AccountCode"], r["CurrencyCode"]): (r["BillId"], r["EndBalance"], r["FlowAmount"], r["DifAmount"]) for r in found.collect()}
    assert got == {("A", "USD"): (2, D(5), D(5), D(0)), ("A", "EUR"): (5, D(0), D(0), D(0)), ("B", "USD"): (None, D(0), D(3), D(0))}


def test_coverage_equals_counting_every_hour(spark):
    draw = random.Random(4)
    bills, accounts = [], [f"A{i}" for i in range(12)] + ["touching", "nested", "equal", "one"]
    for account in accounts[:12]:
        for _ in range(draw.randrange(1, 9)):
            start = draw.randrange(100)
            bills.append((draw.randrange(30), account, start, start + draw.randrange(-2, 40)))
    bills += [(100, "touching", 0, 10), (101, "touching", 10, 20), (102, "nested", 0, 40), (103, "nested", 10, 20),
              (104, "equal", 5, 9), (105, "equal", 5, 9), (106, "one", 0, 10), (106, "one", 5, 20), (106, "one", 30, 40)]
    flows = [(i, draw.choice(accounts), draw.randrange(140)) for i in range(2000)]
    flows += flows[:300]
    expected = []
    for account in accounts:
        own = [b for b in bills if b[1] == account and b[3] > b[2]]
        first, last = min((b[2] for b in own), default=0), max((b[3] for b in own), default=0)
        counts = [len({b[0] for b in own if b[2] <= hour < b[3]}) for hour in range(first, last)]
        hour = first
        while hour < last:
            stop = next((h for h in range(hour, last) if counts[h - first] != counts[hour - first]), last)
            if counts[hour - first] != 1:
                held = {i for i, a, h in flows if a == account and hour <= h < stop}
                expected.append((account, START + hour * HOUR, START + stop * HOUR, counts[hour - first], len(held)))
            hour = stop
    rows = [_bill(i, a, START + s * HOUR, START + e * HOUR, currency=draw.choice(["USD", "EUR"])) for i, a, s, e in bills]
    rows += [_bill(200, "one", START, START + 90 * HOUR, approved=0)]
    got = balances.bill_period_gaps(
        spark.createDataFrame(rows, schemas.BILL_FUNDS),
        spark.createDataFrame([_flow(i, a, START + h * HOUR) for i, a, h in flows] + [_flow(-1, None, START)], schemas.BILL_FLOWS))
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_accruals_carry_quiet_months_and_release_late_fees(spark):
    month = lambda m, day=15: dt.datetime(2020, m, day)
    headers = [(1, "late", None, 1, "so", "y", month(8)), (2, "never", None, 1, "so", "y", month(9)), (3, "in-time", None, 1, "so", "y", month(6)),
               (4, "void", None, 1, "so", "n", month(6)), (5, "other-type", None, 1, "as", "y", month(10)),
               (6, "next-year", None, 1, "so", "y", month(12)), (7, "too-new", None, 1, "so", "y", dt.datetime(2021, 1, 2))]
    line = lambda i, header, amount, customer="C": (i, header, amount, customer, "USD", "USD", "OPF", 2, 0, month(8), None, 1, None, None)
    lines = [line(1, 1, D(10)), line(2, 1, D("2.5")), line(3, 2, D(4)), line(4, 3, D(100)), line(5, 4, D(100)), line(6, 5, D(7), None),
             line(7, 6, None, "zero"), line(8, 7, D(100))]
    bill = lambda code, time, kind="so": (code, time.year * 100 + time.month, time, time, "USD", kind, 0, "C", "A")
    billed = [bill("late", month(10)), bill("late", month(12)), bill("in-time", month(6, 30)), bill("other-type", month(10)),
              bill("next-year", dt.datetime(2021, 1, 1)), bill("never", month(9), "as")]
    found = accruals.month_end_accruals(
        spark.createDataFrame(headers, schemas.BIL_BUSINESS), spark.createDataFrame(lines, schemas.BIL_INCOME),
        spark.createDataFrame(billed, schemas.BILL_ORDERS))
    got = sorted(((r["customer_code"], r["year_month"], *map(float, (r["opening"], r["accrued"], r["released"], r["closing"])))
                  for r in found.collect()), key=repr)
    assert got == sorted([
        ("C", 202008, 0, 12.5, 0, 12.5), ("C", 202009, 12.5, 4, 0, 16.5), ("C", 202010, 16.5, 0, 12.5, 4),
        ("C", 202011, 4, 0, 0, 4), ("C", 202012, 4, 0, 0, 4), ("zero", 202012, 0, 0, 0, 0),
        (None, 202010, 0, 7, 0, 7), (None, 202011, 7, 0, 0, 7), (None, 202012, 7, 0, 0, 7)], key=lambda r: repr((r[0], r[1], *map(float, r[2:]))))
