import math

from pyspark.sql import functions as F

from ledgerwatch.plans import audit
from ledgerwatch.sources.tables import Tables


def test_distinct_order_estimates_are_within_tolerance(spark, sf001):
    flows = Tables(spark, sf001).bill_flows
    exact = flows.groupBy("CustomerCode", "shard_month").agg(F.countDistinct("OrderNumber").alias("exact"))
    est = audit.approx_distinct_orders_by_customer(flows)
    joined = exact.join(est, ["CustomerCode", "shard_month"], "full_outer").collect()
    assert all(r["exact"] is not None and r["approx_orders"] is not None for r in joined)
    errs = [abs(r["approx_orders"] - r["exact"]) for r in joined]
    assert all(e <= max(0.15 * r["exact"], 2) for e, r in zip(errs, joined))
    assert sum(e <= 0.05 * r["exact"] for e, r in zip(errs, joined)) >= 0.95 * len(joined)


def test_quantiles_are_values_of_the_right_rank(spark, sf001):
    flows = Tables(spark, sf001).bill_flows
    got = {(r["TypesOfFee"], r["CurrencyCode"]): r for r in audit.approx_fee_amount_quantiles(flows).collect()}
    pdf = flows.where("FlowType = 1").select("TypesOfFee", "CurrencyCode", "Amount").toPandas()
    for key, group in pdf.groupby(["TypesOfFee", "CurrencyCode"], dropna=False):
        key = tuple(None if isinstance(k, float) and math.isnan(k) else k for k in key)
        row = got[key]
        values = sorted(group["Amount"])
        n = len(values)
        assert row["n"] == n
        for q, v in ((0.5, row["p50"]), (0.99, row["p99"])):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_sample_is_reproducible_and_near_one_percent(spark, sf001):
    flows = Tables(spark, sf001).bill_flows
    a = audit.sampled_flows(flows).collect()
    b = audit.sampled_flows(flows).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    n = flows.count()
    assert abs(len(a) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n)


def test_sample_does_not_depend_on_how_files_are_split(spark, sf001):
    whole = sorted(map(tuple, audit.run_sampled_flow_audit(spark, sf001).collect()))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        assert sorted(map(tuple, audit.run_sampled_flow_audit(spark, sf001).collect())) == whole
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
