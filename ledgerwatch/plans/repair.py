"""A repaired ledger for analysis, and the check of a ledger copy against its source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.calendar import year_month
from ledgerwatch.operators.relational import join_null_safe
from ledgerwatch.schemas import BILL_FLOWS
from ledgerwatch.sources.sinks import input_tag, materialize, read_report, replace_table, workspace
from ledgerwatch.sources.tables import Tables


def _loose(code: Column) -> Column:
    """A code without its outer blanks and without regard to case."""
    return F.upper(F.trim(code))


def code_repairs(used: DataFrame, known: DataFrame) -> DataFrame:
    """(written, meant): the known code that each mistyped used code stands for.

    ``used`` and ``known`` hold one column of codes each. A used code that is known
    needs no repair; one that agrees with several known codes, or with none, gets none.
    """
    known = known.toDF("meant")
    mistyped = used.toDF("written").distinct().join(known, F.col("written") == F.col("meant"), "left_anti")
    spellings = known.groupBy(_loose(F.col("meant")).alias("loose")).agg(F.min("meant").alias("meant"), F.max("meant").alias("other"))
    unique = spellings.where(F.col("meant") == F.col("other")).drop("other")
    return mistyped.join(unique, _loose(F.col("written")) == F.col("loose")).select("written", "meant")


def repaired_ledger(flows: DataFrame, orders: DataFrame) -> DataFrame:
    """Each FlowId once, filed under the month of its AddTime, with mistyped order codes restored.

    Codes are compared first, one row per code; the flows meet only the map of
    repairs, which is small where few codes are mistyped. Repairing the result
    again changes nothing.
    """
    repairs = code_repairs(flows.select("OrderNumber"), orders.select("order_code"))
    once = flows.dropDuplicates(["FlowId"])
    return once.join(repairs, once["OrderNumber"] == repairs["written"], "left").withColumns({
        "OrderNumber": F.coalesce("meant", "OrderNumber"), "shard_month": year_month("AddTime"),
    }).select(*BILL_FLOWS.fieldNames())


def publish_repaired_ledger(flows: DataFrame, orders: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` by the repaired ledger, one partition per month."""
    replace_table(repaired_ledger(flows, orders), path, ["shard_month"])
    return read_report(flows.sparkSession, path, BILL_FLOWS)


# FlowIds whose rows are compared by one digest.
DIGEST_RANGE = 10_000
# Rows that one task counts, so that its memory doesn't grow with the ledger: few while that takes
# at most 200 tasks, up to which Spark's shuffle writers hold no rows back in memory.
FEW_ROWS, MOST_ROWS, FEW_TASKS = 200_000, 1_000_000, 200


def _digests(flows: DataFrame) -> DataFrame:
    """Row count and two order-free digests of each range of FlowIds.

    Spark's hash passes over NULLs, so it also gets which columns are NULL.
    """
    columns = [*BILL_FLOWS.fieldNames()]
    nulls = F.concat(*[F.col(c).isNull().cast("string") for c in columns])
    wide = lambda order: F.sum(F.xxhash64(*order, nulls).cast("decimal(38,0)"))
    return flows.groupBy(F.floor(F.col("FlowId") / DIGEST_RANGE).alias("id_range")).agg(
        F.count(F.lit(1)).alias("n"), wide(columns).alias("digest"), wide(columns[::-1]).alias("second_digest")
    )


def ledger_copy_diff(source: DataFrame, copy: DataFrame) -> DataFrame:
    """The distinct rows that source and copy hold unequally often, with both counts.

    All columns count and NULL equals NULL; order, files and partitions don't
    matter. Digests of ranges of FlowIds are compared first, and only rows in
    ranges that differ are shuffled and counted. They are dealt to tasks before
    they are counted: nearly all are distinct, so counting them where they are
    read would hold a whole file split in memory and save nothing.
    """
    columns = BILL_FLOWS.fieldNames()
    digest = ["id_range", "n", "digest", "second_digest"]
    both = _digests(source).unionByName(_digests(copy)).groupBy(*digest).agg(F.count(F.lit(1)).alias("holders"))
    differing = materialize(both.where(F.col("holders") < 2).groupBy("id_range").agg(F.sum("n").alias("n")))
    n_rows = differing.agg(F.sum("n")).first()[0] or 0
    tasks = max(min(n_rows // FEW_ROWS + 1, FEW_TASKS), n_rows // MOST_ROWS + 1)
    unequal = differing.select("id_range")
    rows = source.select(*columns, F.lit(1).alias("s"), F.lit(0).alias("c")).unionByName(
        copy.select(*columns, F.lit(0).alias("s"), F.lit(1).alias("c"))
    ).withColumn("id_range", F.floor(F.col("FlowId") / DIGEST_RANGE))
    dealt = join_null_safe(rows, unequal, ["id_range"], "left_semi").repartition(tasks, *columns)
    counted = dealt.groupBy(*columns).agg(
        F.sum("s").alias("source_rows"), F.sum("c").alias("copy_rows")
    )
    return counted.where(F.col("source_rows") != F.col("copy_rows"))


def run_repaired_ledger(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return publish_repaired_ledger(t.bill_flows, t.wms_orders, out_dir or workspace(spark, "lake", "repaired_ledger", input_tag(root)))
