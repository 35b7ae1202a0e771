import datetime as dt
import decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import normalize
from ledgerwatch.plans import ledger
from ledgerwatch.schemas import BILL_FLOWS


def _plain_window(flows):
    """The running balance by one window per account (the direct definition)."""
    net = F.when(F.col("FlowType") == 0, F.col("Amount")).when(F.col("FlowType") == 1, -F.col("Amount")).otherwise(0)
    w = Window.partitionBy("AccountCode", "CurrencyCode").orderBy("AddTime", "FlowId")
    keyed = flows.where(F.col("AccountCode").isNotNull() & F.col("CurrencyCode").isNotNull())
    return keyed.select(
        "FlowId", "AccountCode", "CurrencyCode", "AddTime", "FlowType", "Amount",
        F.sum(net).over(w).cast("decimal(38,4)").alias("running_net"),
    )


def test_hot_account_hour_and_copies_match_the_plain_window(spark):
    # Made-up flows: one account holds most rows, many within one hour, with a large group of copies.
    t0 = dt.datetime(2020, 9, 1, 10, 0, 0)
    rows = []
    for i in range(600):
        rows.append((i, "HOT", "USD", t0 + dt.timedelta(seconds=i % 50), i % 3, decimal.Decimal(i % 17) + decimal.Decimal("0.25")))
    rows += [(10_000, "HOT", "USD", t0 + dt.timedelta(seconds=7), 0, decimal.Decimal("5.0000"))] * 200
    rows += [(20_000 + i, "COLD", "EUR", t0 + dt.timedelta(days=i), 1, decimal.Decimal("1.5")) for i in range(20)]
    rows += [(30_000, None, "USD", t0, 0, decimal.Decimal("9")), (30_001, "HOT", None, t0, 0, decimal.Decimal("9"))]
    cols = ["FlowId", "AccountCode", "CurrencyCode", "AddTime", "FlowType", "Amount"]
    schema = ", ".join(f"{c} {BILL_FLOWS[c].dataType.simpleString()}" for c in cols)
    flows = spark.createDataFrame(rows, schema).repartition(5)
    got = ledger.running_account_balance(flows, parts=7).collect()
    expected = _plain_window(flows).collect()
    assert len(got) == len(rows) - 2
    assert normalize(got) == normalize(expected)
