"""Mixing document sources to target weights by Poisson replication.

Each source gets a mean repetition rate that brings its share of all text to
its target. A document's number of copies is drawn from the Poisson
distribution of that mean by inverting it at a uniform number hashed from a
seed and the document, so a rerun draws the same copies. The copies are then
shuffled over the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.storage import read_table, stored

SEED = 20_240_501


def source_sizes(docs: DataFrame) -> DataFrame:
    """Characters of text per source (a null source is a source of its own)."""
    return docs.groupBy("source").agg(F.sum(F.length(F.coalesce("text", F.lit("")))).alias("chars"))


def tempered_weights(sizes: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Weights that grow with a power of the source's size: 1 keeps the
    proportions of the corpus, 0 gives every source the same share."""
    return sizes.select("source", F.pow(F.col("chars"), F.lit(exponent)).alias("weight"))


def _poisson_steps(rate: Column) -> Column:
    """P(count <= k) for k = 0, 1, ... up to where the rest is negligible."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    start = F.struct((-rate).alias("log_p"), F.array(F.exp(-rate)).alias("steps"))

    def add(state: Column, k: Column) -> Column:
        log_p = state["log_p"] + F.log(rate) - F.log(k.cast("double"))
        total = F.element_at(state["steps"], -1) + F.exp(log_p)
        return F.struct(log_p.alias("log_p"), F.concat(state["steps"], F.array(total)).alias("steps"))

    return F.aggregate(F.sequence(F.lit(1), last), start, add, lambda state: state["steps"])


def repetition_rates(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    """Per source its mean number of copies (``rate``) and the distribution's ``steps``.

    The mixed corpus is expected to have as much text as the original. Sources
    without a positive weight, or without any text, get no rate.
    """
    targets = weights.select(F.col("source").alias("_source"), "weight").where("weight > 0")
    both = sizes.where("chars > 0").join(targets, F.col("source").eqNullSafe(F.col("_source")))
    totals = both.agg(F.sum("chars").alias("chars"), F.sum("weight").alias("weight")).first()
    scale = float(totals["chars"] or 0) / float(totals["weight"] or 1)
    rate = (F.col("weight") * scale / F.col("chars")).alias("rate")
    return both.select("source", rate).withColumn("steps", _poisson_steps(F.col("rate")))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, seed: int = SEED) -> DataFrame:
    """``docs`` with each row repeated by its drawn number of copies, in random order.

    ``weights`` has a row (source, weight) for each wanted source; the default
    is :func:`tempered_weights`. The result has all columns of ``docs`` and
    ``copy`` (from 1; replaces a column of that name). Rows of an unlisted
    source and rows that draw no copy are absent, as the mix asks. Repeated
    rows draw the same number of copies; a null text counts as empty.
    """
    names = [c for c in docs.columns if c != "copy"]
    sizes = stored(source_sizes(docs), "source-sizes")
    # A row per source: read back from storage, so that Spark knows its size and
    # sends it to the documents instead of dealing the documents out by source.
    rates = stored(repetition_rates(sizes, tempered_weights(sizes) if weights is None else weights), "source-rates")
    rates = rates.select(F.col("source").alias("_source"), F.col("steps").alias("_steps"))

    draw = F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"])
    uniform = (F.shiftrightunsigned(draw, 11) + 0.5) / float(2**53)
    copies = F.size(F.filter("_steps", lambda step: step < F.col("_uniform")))
    drawn = (
        docs.select(*names, uniform.alias("_uniform"), draw.alias("_draw"))
        .join(rates, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_copies", copies)
        .where("_copies > 0")
        .select(*names, "_draw", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("copy"))
    )
    place = F.xxhash64(F.lit(seed + 1), "_draw", "copy")
    return drawn.withColumn("_place", place).repartition("_place").sortWithinPartitions("_place").select(*names, "copy")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The table ``documents`` mixed so that small sources gain share (square-root weights)."""
    return mix_sources(read_table(spark, folder, "documents"))
