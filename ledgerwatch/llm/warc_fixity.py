"""Fixity audit of WARC archive replicas with Merkle trees.

Every record is hashed, the records that start within one range of offsets are
hashed together in order, and neighbouring ranges are hashed in turn up to one
root per archive. Replicas with equal roots are identical. Otherwise only the
branches that differ are followed down to the damaged records.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.storage import stored

# Bytes of an archive behind one lowest node, and children of each higher node.
RANGE_BYTES = 65_536
FANOUT = 16

RECORDS = "archive string, offset long, record binary"


def warc_record(url: str | None, page_id: int | None, body: str | None, date: str) -> bytes:
    """A WARC/1.0 resource record; nulls count as empty."""
    payload = (body or "").encode()
    uri = "".join((url or "").split())
    head = (
        f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: {uri}\r\nWARC-Date: {date}\r\n"
        f"WARC-Record-ID: <urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {uri}')}>\r\n"
        f"Content-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    )
    return head.encode() + payload + b"\r\n\r\n"


def pack_archives(pages: DataFrame, archive_bytes: int = 64 << 20, date: str = "2020-01-01T00:00:00Z") -> DataFrame:
    """``pages`` (page_id, url, html) as WARC records laid out one after another.

    Each task fills archives of about ``archive_bytes``, so no key decides where
    a page goes. Returns archive, offset and record.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, offset = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            rows = []
            for page in batch.to_pylist():
                record = warc_record(page["url"], page["page_id"], page["html"], date)
                if offset >= archive_bytes:
                    number, offset = number + 1, 0
                rows.append({"archive": f"pages-{part:05d}-{number:05d}.warc", "offset": offset, "record": record})
                offset += len(record)
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    return pages.select("page_id", "url", "html").mapInArrow(pack, RECORDS)


def record_hashes(records: DataFrame) -> DataFrame:
    """archive, offset, length and hash of each record. A null record counts as
    empty; rows without archive or offset have no place and are ignored."""
    content = F.coalesce("record", F.lit(b""))
    return records.where("archive is not null and offset is not null").select(
        "archive", "offset", F.octet_length(content).alias("length"), F.sha2(content, 256).alias("hash")
    )


def _joined(entries: str) -> F.Column:
    """Hash of a node's children in order."""
    return F.sha2(F.array_join(F.array_sort(F.collect_list(entries))["entry"], "\n"), 256).alias("hash")


def merkle_tree(hashes: DataFrame, levels: int) -> DataFrame:
    """archive, level, range and hash of all nodes; the root is range 0 of the highest level.

    A group holds the records that start in one range of :data:`RANGE_BYTES`
    bytes, or at most :data:`FANOUT` nodes, so groups stay small in any archive.
    """
    entry = F.struct("offset", F.concat_ws(" ", "offset", "length", "hash").alias("entry"))
    level = (
        hashes.select("archive", F.expr(f"offset div {RANGE_BYTES}").alias("range"), entry.alias("child"))
        .groupBy("archive", "range")
        .agg(_joined("child"))
    )
    tree = level.withColumn("level", F.lit(0))
    for height in range(1, levels):
        child = F.struct("range", F.concat_ws(" ", "range", "hash").alias("entry"))
        level = (
            level.select("archive", F.expr(f"range div {FANOUT}").alias("range"), child.alias("child"))
            .groupBy("archive", "range")
            .agg(_joined("child"))
        )
        tree = tree.unionByName(level.withColumn("level", F.lit(height)))
    return tree


def _differing(ours: DataFrame, theirs: DataFrame, key: str) -> DataFrame:
    """Keys whose hashes differ or that only one side has."""
    other = theirs.select("archive", key, F.col("hash").alias("other_hash"))
    return ours.select("archive", key, "hash").join(other, ["archive", key], "full_outer").where(
        ~F.col("hash").eqNullSafe(F.col("other_hash"))
    )


def audit_replica(records: DataFrame, replica: DataFrame) -> DataFrame:
    """Damage of ``replica`` against ``records`` (both archive, offset, record).

    One row per record that differs: archive, offset, length, replica_length and
    damage (``changed``, ``missing`` from the replica or ``extra`` in it). Equal
    replicas give no rows. Several records at one offset are compared as a set.
    """
    sides = [stored(record_hashes(side), "record-hashes") for side in (records, replica)]
    last = max((side.agg(F.max("offset")).first()[0] or 0) for side in sides)
    levels = 1
    while last // RANGE_BYTES >= FANOUT ** (levels - 1):
        levels += 1
    trees = [stored(merkle_tree(side, levels), "merkle-tree") for side in sides]

    suspects = _differing(*(tree.where(F.col("level") == levels - 1) for tree in trees), "range")
    for height in range(levels - 2, -1, -1):
        above = suspects.select("archive", F.col("range").alias("above"))
        children = [
            tree.where(F.col("level") == height)
            .withColumn("above", F.expr(f"range div {FANOUT}"))
            .join(above, ["archive", "above"], "left_semi")
            for tree in trees
        ]
        suspects = _differing(*children, "range")

    damaged = suspects.select("archive", "range")
    ours, theirs = (
        side.withColumn("range", F.expr(f"offset div {RANGE_BYTES}"))
        .join(damaged, ["archive", "range"], "left_semi")
        .groupBy("archive", "offset")
        .agg(F.sum("length").alias("length"), F.array_join(F.sort_array(F.collect_list("hash")), " ").alias("hash"))
        for side in sides
    )
    theirs = theirs.select("archive", "offset", F.col("length").alias("replica_length"), F.col("hash").alias("other_hash"))
    damage = F.when(F.col("other_hash").isNull(), "missing").when(F.col("hash").isNull(), "extra").otherwise("changed")
    return (
        ours.join(theirs, ["archive", "offset"], "full_outer")
        .where(~F.col("hash").eqNullSafe(F.col("other_hash")))
        .select("archive", "offset", "length", "replica_length", damage.alias("damage"))
    )
