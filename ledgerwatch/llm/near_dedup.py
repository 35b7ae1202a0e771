"""Near-duplicate documents by consistent weighted sampling over TF-IDF shingles.

A text's shingles are its runs of five words, weighted by their number and by
the mean inverse document frequency of their words. Improved consistent weighted
sampling draws one shingle per hash function, and two texts draw the same one
with a probability equal to their weighted Jaccard similarity. Bands of four
draws group likely pairs, pairs are verified by their exact weighted Jaccard
similarity, and linked documents form classes.

Equal texts are one node throughout. In a band, each node first meets one head
drawn at random, a different one in each band, which links most copies. Where
that leaves several classes in a band, its nodes outside the largest class are
compared with all others in small cells, so no link between different texts that
share a band is lost.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.storage import read_table, stored, without_rows

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
BANDS, DRAWS_PER_BAND = 12, 4
DRAWS = BANDS * DRAWS_PER_BAND
# Pairs that agree in fewer draws are far below the least similarity (four standard deviations).
LEAST_DRAWS = round(DRAWS * (LEAST_SIMILARITY - 4 * (LEAST_SIMILARITY * (1 - LEAST_SIMILARITY) / DRAWS) ** 0.5))

# Document frequencies are counted in so many hashed columns, whatever the vocabulary.
FREQUENCY_BITS = 18
# Random variables of the sampling are drawn from tables of this many rows.
TABLE_BITS = 16
# Bits of the filter that keeps texts outside all pairs from being shuffled (4 MB).
FILTER_BITS = 25
# Nodes on either side of a cell.
CELL_NODES = 500
# Shingles handled at once, so that a very long text needs little memory.
CHUNK = 512

_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def _shift(values: np.ndarray, bits: int) -> np.ndarray:
    return values >> np.uint64(bits)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    x = (x ^ _shift(x, 30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ _shift(x, 27)) * np.uint64(0x94D049BB133111EB)
    return x ^ _shift(x, 31)


class _Tables:
    """Random numbers shared by all tasks (fixed seed)."""

    def __init__(self):
        random = np.random.default_rng(5)
        self.letters = random.integers(1, 2**63, 256, dtype=np.uint64)
        self.letters[32] = 0
        self.places = random.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
        self.functions = random.integers(1, 2**63, DRAWS, dtype=np.uint64) | np.uint64(1)
        size = 1 << TABLE_BITS
        gamma = random.gamma(2, 1, (2, size))
        self.r = gamma[0].astype(np.float32)
        self.inverse_r = (1 / gamma[0]).astype(np.float32)
        self.log_c = np.log(gamma[1]).astype(np.float32)
        self.beta = random.random(size).astype(np.float32)


@functools.lru_cache(maxsize=1)
def _tables() -> _Tables:
    return _Tables()


@functools.lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2^64."""
    base = 0x9E3779B97F4A7C15
    bases = np.full((2, size), [[base], [pow(base, -1, 2**64)]], np.uint64)
    bases[:, 0] = 1
    return tuple(np.cumprod(bases, axis=1, dtype=np.uint64))


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash per word: runs of ASCII letters, digits and non-ASCII characters, lower-cased.

    All words are hashed at once: each is a difference of running sums over
    letters times powers, moved back to power zero.
    """
    raw = np.frombuffer(b" " + (text or "").encode().translate(_WORD_BYTES) + b" ", np.uint8)
    letters = raw != 32
    starts = np.flatnonzero(letters[1:] & ~letters[:-1]) + 1
    ends = np.flatnonzero(letters[:-1] & ~letters[1:])
    up, down = _powers(max(1 << 16, 1 << len(raw).bit_length()))
    sums = np.cumsum(_tables().letters[raw] * up[: len(raw)], dtype=np.uint64)
    return _mix((sums[ends] - sums[starts - 1]) * down[starts])


def counted_shingles(words: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingle hashes in ascending order, their numbers and the weight of one occurrence.

    A text of fewer than five words is one shingle; one without words has none.
    """
    n = max(len(words) - SHINGLE_WORDS + 1, min(len(words), 1))
    used = min(len(words), SHINGLE_WORDS)
    rarity = idf[_shift(words, 64 - FREQUENCY_BITS).astype(np.int64)]
    hashes, weights = np.zeros(n, np.uint64), np.zeros(n)
    for place in range(used):
        hashes += words[place : place + n] * _tables().places[place]
        weights += rarity[place : place + n]
    shingles, first, counts = np.unique(_mix(hashes), return_index=True, return_counts=True)
    return shingles, counts, weights[first] / max(used, 1)


def weighted_shingles(words: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes in ascending order and their TF-IDF weights."""
    shingles, counts, weights = counted_shingles(words, idf)
    return shingles, counts * weights


def draw_sketch(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One consistent weighted sample per hash function, as 32-bit integers."""
    tables = _tables()
    best, sketch = np.full(DRAWS, np.inf, np.float32), np.zeros(DRAWS, np.uint64)
    log_weights = np.log(weights).astype(np.float32)
    draws = np.arange(DRAWS)
    for start in range(0, len(shingles), CHUNK):
        # One line per draw, worked on in place: most of the time goes into these few arrays.
        own = shingles[start : start + CHUNK]
        row = _shift(own * tables.functions[:, None], 64 - TABLE_BITS).view(np.int64)
        beta = tables.beta[row]
        step = tables.inverse_r[row]
        step *= log_weights[start : start + CHUNK]
        step += beta
        np.floor(step, out=step)
        rank = step - beta
        rank += 1
        rank *= -tables.r[row]
        rank += tables.log_c[row]
        least = rank.argmin(axis=1)
        lowest = rank[draws, least]
        value = _mix(own[least] + step[draws, least].astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        better = lowest < best
        best = np.where(better, lowest, best)
        sketch = np.where(better, value, sketch)
    return _shift(sketch, 32).astype(np.uint32).view(np.int32)


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Sum of the smaller over the sum of the larger weights of two shingle sets."""
    _, in_a, in_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    common = np.minimum(a[1][in_a], b[1][in_b]).sum()
    return float(common / max(a[1].sum() + b[1].sum() - common, 1e-12))


def word_rarity(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency by hashed word, from 1 (in every text) to 2 (in one).

    All texts are counted. Tasks send one count per column at most, so the
    result has the same bounded size for every corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = np.zeros(1 << FREQUENCY_BITS, np.int64), 0
        for batch in batches:
            for text in batch.column("text").to_pylist():
                found[np.unique(_shift(word_hashes(text), 64 - FREQUENCY_BITS)).astype(np.int64)] += 1
                n += 1
        used = np.flatnonzero(found)
        buckets, counts = np.append(used, -1), np.append(found[used], n)
        yield pa.RecordBatch.from_arrays([pa.array(buckets), pa.array(counts)], ["bucket", "n"])

    counts = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    table = counts.toArrow()
    buckets, numbers = table["bucket"].to_numpy(), table["n"].to_numpy()
    total = numbers[buckets < 0].sum()
    frequency = np.zeros(1 << FREQUENCY_BITS)
    frequency[buckets[buckets >= 0]] = numbers[buckets >= 0]
    return (1 + np.log((1 + total) / (1 + frequency)) / np.log(2 + total)).astype(np.float32)


def sketches(docs: DataFrame, idf: np.ndarray) -> DataFrame:
    """doc_id, words_key (equal for equal word sequences, null without words) and sketch."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, drawn = [], []
            for text in batch.column("text").to_pylist():
                words = word_hashes(text)
                keys.append(hashlib.md5(words.tobytes()).digest() if len(words) else None)
                drawn.append(draw_sketch(*weighted_shingles(words, idf)) if len(words) else None)
            columns = [batch.column("doc_id"), pa.array(keys, pa.binary()), pa.array(drawn, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "words_key", "sketch"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id long, words_key binary, sketch array<int>"
    )


def _pairs(a: Column | str, b: Column | str) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def _maybe_wanted(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``docs`` without most rows whose doc_id is not in ``wanted``, before any shuffle.

    The wanted ids set bits of a bitmap of fixed size, which is small enough to
    broadcast for any corpus; the caller's join removes what it lets through.
    """
    bit = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - FILTER_BITS)
    bitmaps = wanted.groupBy(F.bitmap_bucket_number(bit).alias("_part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("_bits")
    )
    position = F.bitmap_bit_position(bit)
    octet = F.conv(F.hex(F.expr("substring(_bits, cast(_position div 8 as int) + 1, 1)")), 16, 10).cast("int")
    marked = docs.withColumns({"_part": F.bitmap_bucket_number(bit), "_position": position}).join(
        F.broadcast(bitmaps), "_part"
    )
    return marked.where(octet.bitwiseAND(F.expr("shiftleft(1, cast(_position % 8 as int))")) != 0).select(*docs.columns)


def node_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """doc_id and text of the ``wanted`` doc_ids, one row each."""
    texts = _maybe_wanted(docs.select(F.col("doc_id").cast("long"), "text"), wanted).join(wanted, "doc_id")
    return stored(texts.dropDuplicates(["doc_id"]), "candidate-texts")


def verified_links(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, idf: np.ndarray) -> DataFrame:
    """The pairs (a, b) of node ids whose texts reach the least similarity."""
    agree = F.aggregate(
        F.zip_with("sketch_a", "sketch_b", lambda x, y: (x == y).cast("int")), F.lit(0), lambda total, x: total + x
    )
    for side in ("a", "b"):
        pairs = pairs.join(nodes.select(F.col("node").alias(side), F.col("sketch").alias(f"sketch_{side}")), side)
    likely = stored(pairs.where(agree >= LEAST_DRAWS).select("a", "b"), "likely-pairs")
    wanted = likely.select(F.col("a").alias("doc_id")).union(likely.select("b")).distinct()
    texts = node_texts(docs, wanted)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @functools.lru_cache(maxsize=256)
        def shingles(text: str) -> tuple[np.ndarray, np.ndarray]:
            return weighted_shingles(word_hashes(text), idf)

        for batch in batches:
            texts = zip(batch.column("text_a").to_pylist(), batch.column("text_b").to_pylist())
            near = pa.array([weighted_jaccard(shingles(a), shingles(b)) >= LEAST_SIMILARITY for a, b in texts], pa.bool_())
            yield batch.select(["a", "b"]).filter(near)

    for side in ("a", "b"):
        likely = likely.join(texts.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}")), side)
    return likely.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def connected_classes(links: DataFrame) -> DataFrame:
    """(node, class_id) of all linked nodes; a class is named by its smallest node.

    Alternates two steps until nothing changes: every node hands its larger, then
    its smaller neighbours to the smallest node it knows. Each round about
    halves the distance to it, and no group is collected in one task.
    """
    links = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("class_id"))
        before = state
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        links = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.least("m", "u").alias("v"))
        links = links.distinct()
        least = links.groupBy("u").agg(F.min("v").alias("m"))
        handed = links.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = stored(handed.unionByName(least.withColumnRenamed("m", "v")).distinct(), "links")


def _unsettled(shared: DataFrame, links: DataFrame) -> DataFrame:
    """Members of bands that hold several classes: band, node, class_id and the band's ``largest`` class."""
    classes = connected_classes(links)
    placed = shared.where("size > 2").join(classes, "node", "left").withColumn("class_id", F.coalesce("class_id", "node"))
    sizes = placed.groupBy("band", "class_id").count()
    largest = sizes.groupBy("band").agg(
        F.max(F.struct("count", "class_id"))["class_id"].alias("largest"), F.count(F.lit(1)).alias("classes")
    )
    unsettled = placed.join(largest.where("classes > 1"), "band").select("band", "node", "class_id", "largest")
    return stored(unsettled, "unsettled-bands")


def similarities(rows: list[np.ndarray], others: list[np.ndarray], idf: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of every row with every other, all given by their word hashes.

    Each occurrence of a shingle counts as a feature of its own, so the smaller
    of two weights is the weight of the common features: a matrix product over
    the features that several texts have.
    """
    features, weights, owners = [], [], []
    for owner, words in enumerate([*rows, *others]):
        shingles, counts, own = counted_shingles(words, idf)
        nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        features.append(_mix(np.repeat(shingles, counts) + nth.astype(np.uint64)))
        weights.append(np.repeat(own, counts))
        owners.append(np.full(len(nth), owner))
    totals = np.array([own.sum() for own in weights])
    owner, weight = np.concatenate(owners), np.concatenate(weights)
    _, column, times = np.unique(np.concatenate(features), return_inverse=True, return_counts=True)
    column = np.where(times > 1, np.cumsum(times > 1) - 1, -1)[column]
    order = np.argsort(column, kind="stable")
    order = order[column[order] >= 0]
    common = np.zeros((len(rows), len(others)))
    width = 1024
    ends = np.searchsorted(column[order], np.arange(0, column.max(initial=0) + 1 + width, width))
    for start, stop in zip(ends, ends[1:]):
        own = order[start:stop]
        block = np.zeros((len(totals), width))
        block[owner[own], column[own] % width] = np.sqrt(weight[own])
        common += block[: len(rows)] @ block[len(rows) :].T
    return common / np.maximum(totals[: len(rows), None] + totals[None, len(rows) :] - common, 1e-12)


def _links_in_cells(unsettled: DataFrame, docs: DataFrame, idf: np.ndarray) -> DataFrame:
    """Links between different classes of a band, at least one for each node and class that have any.

    A band's nodes outside its largest class form one side of a grid and all its
    nodes the other; each cell holds at most about :data:`CELL_NODES` of either.
    Texts are copied once per row or column, so a band with few nodes outside
    costs little more than its texts.
    """
    texts = node_texts(docs, unsettled.select(F.col("node").alias("doc_id")).distinct())
    sizes = unsettled.groupBy("band").agg(
        F.expr(f"cast(count_if(class_id != largest) div {CELL_NODES} as int)").alias("last_row"),
        F.expr(f"cast(count(1) div {CELL_NODES} as int)").alias("last_column"),
    )
    placed = unsettled.join(sizes, "band").join(texts.withColumnRenamed("doc_id", "node"), "node")
    one = lambda last: F.pmod(F.xxhash64("node"), F.col(last) + 1).cast("int")
    every = lambda last: F.explode(F.sequence(F.lit(0), F.col(last)))
    columns = ["band", "node", "class_id", "text"]
    outside = placed.where("class_id != largest").select(
        *columns, one("last_row").alias("row"), every("last_column").alias("column")
    )
    members = placed.select(*columns, every("last_row").alias("row"), one("last_column").alias("column"))

    def compare(rows: pa.Table, others: pa.Table) -> pa.Table:
        found: dict[str, np.ndarray] = {"a": np.zeros(0, np.int64), "b": np.zeros(0, np.int64)}
        if len(rows) and len(others):
            sides = [[word_hashes(text) for text in side["text"].to_pylist()] for side in (rows, others)]
            classes = [side["class_id"].to_numpy() for side in (rows, others)]
            near = (similarities(*sides, idf) >= LEAST_SIMILARITY) & (classes[0][:, None] != classes[1])
            row, other = np.nonzero(near)
            _, first = np.unique(np.stack([row, classes[1][other]]), axis=1, return_index=True)
            found = {"a": rows["node"].to_numpy()[row[first]], "b": others["node"].to_numpy()[other[first]]}
        return pa.table(found)

    cell = ["band", "row", "column"]
    members = members.toDF(*members.columns)  # both sides come from one table: give this one names of its own
    links = outside.groupBy(*cell).cogroup(members.groupBy(*cell)).applyInArrow(compare, "a long, b long")
    return links.select(*_pairs("a", "b")).distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id and class_id (the smallest doc_id of its class) of every row of ``docs``.

    Null and empty texts and texts without words stand alone, as do rows
    without a doc_id, whose class is null. Repeated rows share their class; a
    doc_id is taken to name one text.
    """
    idf = word_rarity(docs)
    drawn = stored(sketches(docs, idf), "sketches")
    copies = drawn.where("words_key is not null and doc_id is not null").groupBy("words_key")
    nodes = stored(copies.agg(F.min("doc_id").alias("node"), F.first("sketch").alias("sketch")), "distinct-texts")

    bands = F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda band: F.xxhash64(band, F.slice("sketch", band * DRAWS_PER_BAND + 1, F.lit(DRAWS_PER_BAND))),
    )
    members = nodes.select("node", F.explode(bands).alias("band"))
    head = F.min(F.struct(F.xxhash64("node", "band").alias("draw"), "node"))["node"]
    heads = members.groupBy("band").agg(head.alias("head"), F.count(F.lit(1)).alias("size")).where("size > 1")
    # The heads are stored first: Spark can then split the join where a band has very many members.
    shared = stored(members.join(stored(heads, "band-heads"), "band"), "shared-bands")

    met = shared.where("node != head").select(*_pairs("node", "head")).distinct()
    links = stored(verified_links(met, nodes, docs, idf), "verified-links")
    links = links.unionByName(_links_in_cells(_unsettled(shared, links), docs, idf))
    classes = connected_classes(links)

    named = nodes.join(classes, "node", "left").select("words_key", F.coalesce("class_id", "node").alias("class_id"))
    return drawn.join(named, "words_key", "left").select(
        "doc_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("class_id", "doc_id")).alias("class_id")
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with only the first document (smallest doc_id) of each class.

    Different texts may share a doc_id: the classes are formed over a hash of
    both. Rows without a doc_id are kept, and repeated rows count as one.
    """
    key = F.xxhash64("doc_id", "text")
    named = docs.where("doc_id is not null").select(key.alias("node"), F.col("doc_id").alias("first_id")).distinct()
    texts = docs.select(F.when(F.col("doc_id").isNotNull(), key).alias("doc_id"), "text")
    classes = near_duplicates(texts).where("doc_id is not null").distinct().toDF("node", "class_id")
    classes = stored(classes.join(named, "node"), "named-classes")
    firsts = classes.groupBy("class_id").agg(F.min(F.struct("first_id", "node"))["node"].alias("node"))
    return without_rows(docs, key, classes.select("node").join(firsts, "node", "left_anti"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))
