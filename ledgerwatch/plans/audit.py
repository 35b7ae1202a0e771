"""Approximate summaries and samples of the ledger for auditors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.codes import MONEY_OUT
from ledgerwatch.schemas import MONEY
from ledgerwatch.sources.tables import Tables

# Buckets of the distinct-count sketches as a power of two: about 1% standard error.
SKETCH_BUCKETS = 14
# Rank accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20201004


def approx_distinct_orders_by_customer(flows: DataFrame, buckets: int = SKETCH_BUCKETS) -> DataFrame:
    """Estimated distinct billed orders per customer and shard, from HyperLogLog
    sketches merged map-side: a customer with few orders has a small sketch, and
    one with a third of all flows costs no more than a fixed size."""
    return flows.groupBy("CustomerCode", "shard_month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("OrderNumber", buckets)).cast("bigint").alias("approx_orders")
    )


def approx_fee_amount_quantiles(flows: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 99th percentile of outgoing amounts per fee type and currency,
    from mergeable quantile sketches; ``n`` is exact."""
    out = flows.where(F.col("FlowType") == MONEY_OUT)
    return out.groupBy("TypesOfFee", "CurrencyCode").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("Amount", 0.5, accuracy).cast(MONEY).alias("p50"),
        F.percentile_approx("Amount", 0.99, accuracy).cast(MONEY).alias("p99"),
    )


def sampled_flows(flows: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """Each flow row kept independently with probability ``fraction``.

    The draw hashes the seed with the row's place in its file, so the same seed
    and files give the same sample however the files are split over tasks, and
    exact copies of a row are drawn separately. ``flows`` must be a table read
    from files.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    uniform = F.shiftrightunsigned(place, 11) / float(2**53)
    return flows.where(uniform < fraction)


def run_approx_distinct_orders_by_customer(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_orders_by_customer(Tables(spark, root).bill_flows)


def run_approx_fee_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_fee_amount_quantiles(Tables(spark, root).bill_flows)


def run_sampled_flow_audit(spark: SparkSession, root: str) -> DataFrame:
    return sampled_flows(Tables(spark, root).bill_flows)
