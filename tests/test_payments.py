"""Payments settle charges first in, first out: compared with a plain queue over made-up flows."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal as D

from conftest import normalize

from ledgerwatch import schemas
from ledgerwatch.plans import audit_trail, payments

START = dt.datetime(2020, 9, 1)


def _flow(i, account, hour, amount, direction, currency="USD"):
    return (i, 202009, "o", "S", account, "C", currency, "OPF", direction, 0, D(amount), START + dt.timedelta(hours=hour))


def _plain(flows):
    sides = defaultdict(lambda: ([], []))
    for row in sorted(dict.fromkeys(flows), key=lambda r: (r[11], r[0])):
        account, currency, direction, amount = row[4], row[6], row[8], row[10]
        if account and currency and amount and direction in (0, 1):
            sides[account, currency][(direction == 1) == (amount > 0)].append([row[0], row[11], abs(amount)])
    found = []
    for account, (paid, charged) in sides.items():
        for charge, charged_at, rest in charged:
            while rest and paid:
                part = min(rest, paid[0][2])
                found.append((*account, charge, paid[0][0], part, max(charged_at, paid[0][1])))
                rest, paid[0][2] = rest - part, paid[0][2] - part
                if not paid[0][2]:
                    paid.pop(0)
            if rest:
                found.append((*account, charge, None, rest, None))
    return found


def test_allocation_equals_a_plain_queue(spark):
    draw = random.Random(6)
    flows = [_flow(i, draw.choice(["hot"] * 6 + ["A", "B", None]), draw.randrange(500), draw.choice([1, 2, 2, 5, 5, -3, 0]),
                   draw.choice([0, 1, 1, 2]), draw.choice(["USD", "USD", "EUR", None])) for i in range(4000)]
    flows += flows[:500] + [_flow(9000, "only-charges", 1, 4, 1), _flow(9001, "only-payments", 1, 4, 0),
                            _flow(9002, "exact", 1, 4, 1), _flow(9003, "exact", 0, 4, 0)]
    got = payments.payment_allocation(spark.createDataFrame(flows, schemas.BILL_FLOWS))
    assert normalize(got.collect()) == normalize(_plain(flows))


def test_a_return_belongs_to_its_order(spark):
    at = lambda hour: START + dt.timedelta(hours=hour)
    table = lambda rows, schema: spark.createDataFrame(rows, schema)
    got = audit_trail.order_audit_trail(
        table([(1, "SO1", "C", 1, at(0), at(2), 1, 1), (2, "SO2", "C", 1, at(1), None, 0, 1)], schemas.WMS_ORDERS),
        table([(1, "SO1", None, 1, "so", "y", at(3)), (2, "RT1", None, 1, "as", "y", at(9)), (3, "SO1", None, 1, "so", "n", at(3))],
              schemas.BIL_BUSINESS),
        table([(i, b, D(i), "C", "EUR", "USD", "OPF", 2, 0, at(3), None, 1, None, None) for i, b in ((11, 1), (12, 2), (13, 3))],
              schemas.BIL_INCOME),
        table([("SO1", m, at(4), at(0), "USD", "so", 0, "C", "A") for m in (202009, 202010)], schemas.BILL_ORDERS),
        table([_flow(5, "A", 4, 7, 1)[:2] + ("SO1",) + _flow(5, "A", 4, 7, 1)[3:], _flow(6, "A", 10, 1, 0)[:2] + ("RT1",) + _flow(6, "A", 10, 1, 0)[3:]],
              schemas.BILL_FLOWS),
        table([(21, "RT1", "SO1", "C", None, "s", 1, at(8), 1), (22, "RT1", "SO9", "C", None, "s", 1, at(8), 1)], schemas.RETURN_ORDERS))
    trails = defaultdict(list)
    for r in sorted(got.collect(), key=lambda r: r["position"]):
        trails[r["order_code"]].append((r["position"], r["event"], r["source_id"], r["amount"]))
    assert trails == {
        "SO1": [(1, "ordered", 1, None), (2, "shipped", 1, None), (3, "charged", 11, D(11)), (4, "billed", None, None),
                (5, "money_out", 5, D(7)), (6, "returned", 21, None), (7, "charged", 12, D(12)), (8, "money_in", 6, D(1))],
        "SO2": [(1, "ordered", 2, None)],
        "SO9": [(1, "returned", 22, None), (2, "charged", 12, D(12)), (3, "money_in", 6, D(1))]}
