"""From raw documents to a mixed, deduplicated and tokenised training corpus.

Each stage takes ``(spark, docs, folder)`` and returns what it keeps; its result
is stored before the next stage reads it, so a lost executor costs no more than
the running stage. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.byte_bpe import encode_documents, rank_file
from ledgerwatch.llm.exact_dedup import drop_exact_duplicates
from ledgerwatch.llm.language_id import fit_languages, held_out, identify_languages
from ledgerwatch.llm.near_dedup import drop_near_duplicates
from ledgerwatch.llm.source_mixing import mix_sources
from ledgerwatch.llm.storage import read_table, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without a letter and texts unlike every known language.

    A table without any labelled text tells no language from another, so every
    text with a letter stays.
    """
    model = fit_languages(docs.where(~held_out()))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return identify_languages(docs, model).where("not lang_rejected").select(*docs.columns)


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each exact text."""
    return drop_exact_duplicates(docs).select(*docs.columns)


def keep_distinct_classes(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each near-duplicate class."""
    return drop_near_duplicates(docs).select(*docs.columns)


def repeat_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents so that each source reaches its target weight, in random order."""
    return mix_sources(docs).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids of each text (packed little-endian 32-bit integers)."""
    return encode_documents(docs, rank_file())


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", keep_distinct_texts),
    ("near deduplication", keep_distinct_classes),
    ("source mixing", repeat_by_source),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
