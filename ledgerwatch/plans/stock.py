"""Stock reports over the product master and inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.sources.tables import Tables

# contain_battery code of a pure battery product, and its label.
PURE_BATTERY = 2
PURE_BATTERY_LABEL = "纯电"

STOCK_TERMS = ["pi_sellable", "pi_reserved", "pi_unsellable", "pi_stocking"]


def battery_inventory(product: DataFrame, inventory: DataFrame, match_customer: bool = True) -> DataFrame:
    """Pure-battery products with a positive weight, per barcode and customer:
    label, weight, height, width, length and total stock.

    A stock row's quantity is the sum of its four terms (a NULL term voids the
    row); a product without stock, or without a customer, gives NULL. With
    ``match_customer`` False a product counts every customer's stock of its barcode. Stock is summed per
    barcode first, so a barcode held by very many rows is added map-side.
    """
    keys = ["product_barcode"] + (["customer_code"] if match_customer else [])
    quantity = sum((F.col(c) for c in STOCK_TERMS[1:]), F.col(STOCK_TERMS[0]))
    stock = inventory.groupBy(*[F.col(k).alias(f"_s_{k}") for k in keys]).agg(F.sum(quantity).alias("stock"))
    batteries = product.where((F.col("contain_battery") == PURE_BATTERY) & (F.col("product_real_weight") > 0))
    cond = None
    for k in keys:
        c = batteries[k] == stock[f"_s_{k}"]
        cond = c if cond is None else cond & c
    joined = batteries.join(stock, cond, "left")
    dims = ["product_real_weight", "product_real_height", "product_real_width", "product_real_length"]
    per_product = joined.groupBy("product_barcode", "customer_code").agg(
        F.min(F.struct(*[F.col(d) for d in dims])).alias("_dims"), F.sum("stock").cast("bigint").alias("quantity")
    )
    return per_product.select(
        "product_barcode", "customer_code", F.lit(PURE_BATTERY_LABEL).alias("battery_type"),
        *[F.col(f"_dims.{d}").alias(d) for d in dims], "quantity",
    )


def run_battery_inventory(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return battery_inventory(t.product, t.product_inventory)
