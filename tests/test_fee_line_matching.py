"""Fee lines and charges pair one to one; what is left over is told apart. All rows are made up."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal as D

from ledgerwatch import schemas
from ledgerwatch.operators.running import running_total
from ledgerwatch.plans import fee_matching
from pyspark.sql import functions as F

DAY = dt.datetime(2020, 10, 1)


def _match(spark, lines, charges, void=()):
    """lines: (bi_id, code, fee type, currency, amount); charges likewise with FlowId."""
    codes = sorted({line[1] for line in lines} | set(void))
    headers = [(i, code, None, 1, "so", "n" if code in void else "y", DAY) for i, code in enumerate(codes)]
    income = [(i, codes.index(code), amount, "C", "USD", currency, fee, 2, 0, DAY, None, 1, None, None)
              for i, code, fee, currency, amount in lines]
    flows = [(i, 202010, code, f"S{i}", "A", "C", currency, fee, 1, 0, amount, DAY) for i, code, fee, currency, amount in charges]
    table = lambda rows, schema: spark.createDataFrame(rows, schema)
    found = fee_matching.fee_line_matching(
        table(headers, schemas.BIL_BUSINESS), table(income, schemas.BIL_INCOME), table(flows, schemas.BILL_FLOWS))
    return sorted(((r["bi_id"], r["flow_id"], r["amount"], r["status"]) for r in found.collect()), key=repr)


def _plain(lines, charges):
    groups = defaultdict(lambda: (defaultdict(list), defaultdict(list)))
    for side, rows in enumerate((lines, dict.fromkeys(charges))):
        for i, *group, amount in rows:
            if amount is not None:
                groups[tuple(group)][side][amount].append(i)
    found = []
    for own, other in groups.values():
        rest = ([], [])
        for amount in own.keys() | other.keys():
            a, b = sorted(own[amount]), sorted(other[amount])
            pairs = min(len(a), len(b))
            found += [(x, y, amount, "posted") for x, y in zip(a, b)]
            rest[0].extend((x, amount) for x in a[pairs:])
            rest[1].extend((y, amount) for y in b[pairs:])
        total = [sum(amount for _, amount in side) for side in rest]
        status = "missing" if not rest[1] else "split" if total[0] == total[1] else "amount_diff"
        found += [(x, None, amount, status) for x, amount in rest[0]]
        found += [(None, y, amount, "surplus") for y, amount in rest[1]] if not rest[0] else []
    return sorted(found, key=repr)


def test_each_status(spark):
    lines = [(1, "posted", "OPF", "USD", D(5)), (2, "posted", "OPF", "USD", D(5)), (3, "posted", "OPF", "USD", D(5)),
             (4, "split", "OPF", "USD", D(9)), (5, "differs", "OPF", "USD", D(9)), (6, "null", "OPF", None, D(1)),
             (7, "unknown", "OPF", "USD", None), (8, "void", "OPF", "USD", D(3))]
    charges = [(12, "posted", "OPF", "USD", D(5)), (11, "posted", "OPF", "USD", D(5)), (11, "posted", "OPF", "USD", D(5)),
               (13, "split", "OPF", "USD", D(4)), (14, "split", "OPF", "USD", D(5)), (15, "differs", "OPF", "USD", D(8)),
               (16, "null", "OPF", None, D(1)), (17, "null", "OPF", "USD", D(1)), (18, "void", "OPF", "USD", D(3))]
    assert _match(spark, lines, charges, void=["void"]) == sorted([
        (1, 11, D(5), "posted"), (2, 12, D(5), "posted"), (3, None, D(5), "missing"), (4, None, D(9), "split"),
        (5, None, D(9), "amount_diff"), (6, 16, D(1), "posted"), (None, 17, D(1), "surplus"), (None, 18, D(3), "surplus")], key=repr)


def test_one_group_may_hold_most_rows(spark):
    draw = random.Random(2)
    row = lambda i: (i, "hot" if draw.random() < 0.7 else f"SO{draw.randrange(40)}", draw.choice(["OPF", "SHF"]),
                     draw.choice(["USD", None]), D(draw.choice([1, 1, 2, 3])))
    lines, charges = [row(i) for i in range(3000)], [row(i) for i in range(3100)]
    charges += charges[:200]  # copies of the same flows
    assert _match(spark, lines, charges) == _plain(lines, charges)


def test_running_total_over_split_keys(spark):
    draw = random.Random(3)
    rows = [(draw.choice(["a", "a", "a", None]), i, draw.randrange(-5, 9)) for i in range(2000)]
    got = running_total(spark.createDataFrame(rows, "k string, i long, v long"), ["k"], ["i"], {"sum": F.col("v")}, parts=16)
    totals, expected = defaultdict(int), []
    for k, i, v in rows:
        totals[k] += v
        expected.append((k, i, v, totals[k]))
    assert sorted(map(tuple, got.collect()), key=lambda r: r[1]) == expected
