"""Exact deduplication of a new batch against an immutable snapshot.

A snapshot is stored once: its distinct texts in a table bucketed by digest, and
static binary-fuse filters of about nine bits per digest. Every later batch
reuses both. It is first grouped by digest on its own and stored in such buckets
too; a digest that its filter rejects is new for certain, and only the others
meet the snapshot, where texts are compared byte by byte. Each text is shuffled
once, when it is grouped.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.storage import new_folder, read_table, row_key, stored, without_rows

# Most digests of a snapshot in one filter, and of a batch that one task looks up in it, on average.
DIGESTS_PER_FILTER = 20_000

DIGEST = ["text_sha256", "n_bytes"]
GROUP_COLUMNS = [*DIGEST, "keep_id", "group_size"]
TEXT_SCHEMA = "text_sha256 binary, n_bytes int, keep_id long, group_size long, text string"
FILTER_SCHEMA = "bucket long, seed long, segment long, segments long, slots binary"


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """64-bit finaliser that makes each seed a new hash function."""
    x = keys + np.uint64(seed * 0x9E3779B97F4A7C15 & 2**64 - 1)
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def _slots(hashes: np.ndarray, segment: int, segments: int) -> np.ndarray:
    """Three slots per key, one in each of three neighbouring segments."""
    first = (hashes >> np.uint64(32)) * np.uint64(segment * segments) >> np.uint64(32)
    mask = np.uint64(segment - 1)
    second = first + np.uint64(segment) ^ hashes >> np.uint64(18) & mask
    third = first + np.uint64(2 * segment) ^ hashes & mask
    return np.stack([first, second, third]).astype(np.int64)


def _fingerprints(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ hashes >> np.uint64(32)).astype(np.uint8)


def build_filter(keys: np.ndarray) -> tuple[int, int, int, bytes]:
    """A binary-fuse filter over 64-bit keys: (seed, segment length, segments, table).

    Keys that alone occupy a slot are peeled off in rounds, and the table is
    filled in the opposite order so that a key's three slots XOR to its
    fingerprint. A seed that leaves keys unpeeled is replaced by the next.
    """
    keys = np.unique(keys)
    n = max(len(keys), 2)
    segment = 1 << int(np.log(n) / np.log(3.33) + 2.25)
    capacity = int(n * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(n)))
    segments = max(1, -(-capacity // segment) - 2)
    for seed in range(1, 1000):
        hashes = _mixed(keys, seed)
        slots = _slots(hashes, segment, segments)
        left, layers = np.arange(len(keys)), []
        while len(left):
            taken = np.bincount(slots[:, left].ravel(), minlength=(segments + 2) * segment)
            alone = taken[slots[:, left]] == 1
            peeled = alone.any(axis=0)
            if not peeled.any():
                break
            layers.append((left[peeled], alone[:, peeled].argmax(axis=0)))
            left = left[~peeled]
        if not len(left):
            table = np.zeros((segments + 2) * segment, np.uint8)
            for own, at in reversed(layers):
                rest = table[slots[(at + 1) % 3, own]] ^ table[slots[(at + 2) % 3, own]]
                table[slots[at, own]] = _fingerprints(hashes[own]) ^ rest
            return seed, segment, segments, table.tobytes()
    raise RuntimeError("no seed builds this filter")


def may_contain(keys: np.ndarray, seed: int, segment: int, segments: int, table: bytes) -> np.ndarray:
    """True for every key of the filter and for about one in 256 others."""
    hashes = _mixed(keys, seed)
    slots = np.frombuffer(table, np.uint8)[_slots(hashes, segment, segments)]
    return slots[0] ^ slots[1] ^ slots[2] == _fingerprints(hashes)


def _keys(digests: pa.ChunkedArray) -> np.ndarray:
    """The last eight of each digest's 32 bytes (the first ones choose the bucket)."""
    return np.frombuffer(b"".join(digests.to_pylist()), ">u8").astype(np.uint64)[3::4]


def normal_text(text: Column) -> Column:
    """Text with each run of ASCII white space as one blank; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def text_digests(docs: DataFrame) -> DataFrame:
    """doc_id, row_key, text_sha256 (binary), n_bytes and text of each row, for its normalised text."""
    normal = normal_text(F.col("text"))
    return docs.select(
        "doc_id",
        row_key(docs).alias("row_key"),
        F.unhex(F.sha2(normal, 256)).alias("text_sha256"),
        F.octet_length(normal).alias("n_bytes"),
        normal.alias("text"),
    )


def digest_groups(digests: DataFrame, *more: Column) -> DataFrame:
    """One row per distinct text: its smallest doc_id, its number of rows and ``more`` aggregates."""
    return digests.groupBy(*DIGEST).agg(
        F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"), *more
    )


def _digest_number(first_byte: int) -> Column:
    return F.conv(F.hex(F.substring("text_sha256", first_byte, 4)), 16, 10).cast("long")


class Snapshot(NamedTuple):
    """A stored snapshot: its distinct texts, its filters and their number."""

    texts: DataFrame
    filters: DataFrame
    n_filters: int


def _text_table(spark: SparkSession, path: str, n_buckets: int) -> str:
    """Name of the bucketed table over the texts in ``path``, registered if the session doesn't know it."""
    name = f"corpus_texts_{hashlib.sha256(path.encode()).hexdigest()[:32]}"
    place = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({TEXT_SCHEMA}) USING parquet "
        f"CLUSTERED BY ({', '.join(DIGEST)}) INTO {n_buckets} BUCKETS LOCATION '{place}'"
    )
    return name


def _n_buckets(spark: SparkSession) -> int:
    """As many as a shuffle has partitions, so that grouping texts also deals them into buckets."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def save_texts(docs: DataFrame, path: str) -> DataFrame:
    """The distinct texts of ``docs`` with their groups, stored in the new folder ``path`` in buckets by digest."""
    table = _text_table(docs.sparkSession, path, _n_buckets(docs.sparkSession))
    digest_groups(text_digests(docs), F.first("text").alias("text")).write.insertInto(table)
    return docs.sparkSession.table(table)


def save_snapshot(docs: DataFrame, path: str) -> Snapshot:
    """Store the distinct texts of ``docs`` and their filters in the new folder ``path`` (absolute).

    A snapshot never changes; a folder that already holds one is an error.
    """
    spark = docs.sparkSession
    n_filters = docs.count() // DIGESTS_PER_FILTER + 1
    sizes = spark.createDataFrame([(n_filters, _n_buckets(spark))], "n_filters long, n_buckets long")
    sizes.coalesce(1).write.parquet(f"{path}/sizes")
    texts = save_texts(docs, f"{path}/texts")

    def build(table: pa.Table) -> pa.Table:
        seed, segment, segments, slots = build_filter(_keys(table["text_sha256"]))
        row = {"bucket": table["bucket"][:1], "seed": [seed], "segment": [segment], "segments": [segments]}
        return pa.table(row | {"slots": pa.array([slots], pa.binary())})

    held = texts.select((_digest_number(1) % n_filters).alias("bucket"), "text_sha256")
    held.groupBy("bucket").applyInArrow(build, FILTER_SCHEMA).write.parquet(f"{path}/filters")
    return open_snapshot(spark, path)


def open_snapshot(spark: SparkSession, path: str) -> Snapshot:
    """The snapshot that :func:`save_snapshot` stored in ``path``."""
    filters = spark.read.schema(FILTER_SCHEMA).parquet(f"{path}/filters")  # written last: an unfinished snapshot has none
    sizes = spark.read.parquet(f"{path}/sizes").first()
    return Snapshot(spark.table(_text_table(spark, f"{path}/texts", sizes["n_buckets"])), filters, sizes["n_filters"])


def deal(groups: DataFrame, n_filters: int) -> tuple[DataFrame, int]:
    """``groups`` with their filter's ``bucket`` and a ``slice``, and the number of slices: a
    batch much larger than the snapshot meets each filter in several tasks."""
    slices = groups.count() // (n_filters * DIGESTS_PER_FILTER) + 1
    return groups.select(*GROUP_COLUMNS).withColumns({"bucket": _digest_number(1) % n_filters, "slice": _digest_number(5) % slices}), slices


def screen(snapshot: Snapshot, groups: DataFrame) -> DataFrame:
    """The :func:`digest_groups` of a batch that the snapshot's filters don't prove new."""
    dealt, slices = deal(groups, snapshot.n_filters)
    filters = snapshot.filters.withColumn("slice", F.explode(F.expr(f"sequence(0L, {slices - 1}L)")))

    def probe(batch: pa.Table, filters: pa.Table) -> pa.Table:
        known = np.zeros(len(batch), bool)
        for own in filters.drop_columns(["bucket", "slice"]).to_pylist() if len(batch) else []:
            known |= may_contain(_keys(batch["text_sha256"]), *own.values())
        return batch.select(GROUP_COLUMNS).filter(pa.array(known))

    keys = ["bucket", "slice"]
    return dealt.groupBy(*keys).cogroup(filters.groupBy(*keys)).applyInArrow(probe, groups.select(*GROUP_COLUMNS).schema)


def known_texts(snapshot: Snapshot, batch: DataFrame) -> DataFrame:
    """The groups of ``batch`` (see :func:`save_texts`) whose text the snapshot holds.

    Texts are read only for groups that pass the filters. Where digests and
    lengths agree and bytes don't, the stored snapshot is damaged, and the job stops.
    """
    maybe = stored(screen(snapshot, batch), "screened-digests")
    held = snapshot.texts.select(*DIGEST, F.col("text").alias("held_text"))
    met = maybe.join(batch.select(*DIGEST, "text"), DIGEST).join(held, DIGEST)
    damaged = F.raise_error(F.lit("a stored text differs from the text of its digest")).cast("boolean")
    return met.where(F.when(F.col("text") == F.col("held_text"), True).otherwise(damaged)).select(*GROUP_COLUMNS)


def merge_batch(snapshot: Snapshot, docs: DataFrame) -> DataFrame:
    """Groups of the snapshot and the new documents ``docs`` together, one row per distinct text."""
    batch = save_texts(docs, new_folder(docs.sparkSession, "batch-texts"))
    known = stored(known_texts(snapshot, batch), "known-texts")
    more = known.select(*DIGEST, F.col("keep_id").alias("new_id"), F.col("group_size").alias("new_size"))
    met = snapshot.texts.select(*GROUP_COLUMNS).join(more, DIGEST, "left").select(
        *DIGEST,
        F.least("keep_id", "new_id").alias("keep_id"),
        (F.col("group_size") + F.coalesce("new_size", F.lit(0))).alias("group_size"),
    )
    return met.unionByName(batch.select(*GROUP_COLUMNS).join(known, DIGEST, "left_anti"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Each row's group of equal texts: doc_id, keep_id, group_size, kept, text_sha256,
    n_bytes and row_key (a hash of doc_id and text).

    Texts are equal when identical after :func:`normal_text`; of a group, the
    row with the smallest doc_id is kept. The rows up to the middle of the
    doc_id range are taken as the snapshot, the later ones as the new batch.
    Rows without a doc_id belong to the batch and are kept only where no row
    of their group has one; repeated rows with the kept doc_id are all kept.
    """
    bounds = docs.agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).first()
    middle = 0 if bounds["low"] is None else (bounds["low"] + bounds["high"]) // 2
    older = F.coalesce(F.col("doc_id") <= middle, F.lit(False))
    snapshot = save_snapshot(docs.where(older), new_folder(docs.sparkSession, "snapshot"))
    groups = merge_batch(snapshot, docs.where(~older))
    digests = stored(text_digests(docs).drop("text"), "text-digests")
    return digests.join(groups, DIGEST).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("text_sha256")).alias("text_sha256"),
        "n_bytes",
        "row_key",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row per distinct text, the one :func:`exact_duplicates` keeps.

    Different texts may share a doc_id or have none; repeated rows count as one.
    """
    return without_rows(docs, row_key(docs), exact_duplicates(docs).where("not kept").select("row_key"))


def exact_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`exact_duplicates` of the table ``documents``."""
    return exact_duplicates(read_table(spark, folder, "documents")).drop("row_key")
