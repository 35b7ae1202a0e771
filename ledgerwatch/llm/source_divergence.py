"""How the vocabulary of each source departs from the other sources of its language.

Terms are counted by sorting pointers to word starts. Each slice of the texts
stays in its Arrow buffer; the pointers are put in order by a multikey quicksort
whose characters are seven bytes wide, so only slices of words that are still
equal are sorted further. Runs of equal words then give the number of places and
documents of each term and source, and Spark adds the runs of all slices up.

Every pair of sources of a language is compared over the whole vocabulary, in
blocks of terms by tiles of sources. All figures are integers and exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.storage import read_table, stored

# Text sorted at a time.
SLICE_BYTES = 16 << 20

# Terms and sources that meet in one task of the comparison of sources.
BLOCK_TERMS = 10_000
TILE_SOURCES = 64

# Probabilities are integers in units of one in PARTS.
PARTS = 1_000_000_000

# Lower-case form of each byte of a term, 0 for bytes that separate terms: all of ASCII but letters.
TERM_BYTES = np.array(
    [b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 0 for b in range(256)], np.uint8
)


def word_pointers(letters: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of every word; a word ends at a zero byte or where the next text starts."""
    inside = letters != 0
    joined = inside[1:] & inside[:-1]
    cuts = text_starts[(text_starts > 0) & (text_starts < len(letters))]
    joined[cuts - 1] = False
    starts = np.flatnonzero(inside & ~np.concatenate([[False], joined]))
    ends = np.flatnonzero(inside & ~np.concatenate([joined, [False]]))
    return starts, ends - starts + 1


def sort_pointers(letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the pointers by their words, and for each place in it the first place of its run of equal words.

    A character is seven bytes of the word followed by the number of bytes left
    (8 for more than seven), so words that end are told from those that go on.
    """
    padded = np.concatenate([letters, np.zeros(8, np.uint8)])
    wide = np.ndarray(len(letters) + 1, ">u8", padded, strides=(1,))  # the eight bytes from each place on
    order, run = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    tied, depth = np.arange(len(starts)), 0  # places whose words aren't told apart yet
    while len(tied):
        words, slices = order[tied], run[tied]
        left = np.minimum(lengths[words] - depth, 8).astype(np.uint64)
        unused = (8 - np.minimum(left, 7)) * 8
        key = wide[starts[words] + depth].astype(np.uint64) >> unused << unused | left
        ranked = np.lexsort((key, slices)) if depth else np.argsort(key)
        order[tied], key = words[ranked], key[ranked]
        fresh = np.concatenate([[True], (key[1:] != key[:-1]) | (slices[1:] != slices[:-1])])
        run[tied] = tied[np.flatnonzero(fresh)][np.cumsum(fresh) - 1]
        alone = fresh & np.concatenate([fresh[1:], [True]])
        tied = tied[(key & 15 == 8) & ~alone]
        depth += 7
    return order, run


def count_slice(texts: pa.Array, groups: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """(term, group, places, documents) of each term in each group of texts; ``groups`` must ascend."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    letters = TERM_BYTES[np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]]
    text_starts = bounds[:-1] - bounds[0]
    starts, lengths = word_pointers(letters, text_starts)
    order, run = sort_pointers(letters, starts, lengths)
    text = np.searchsorted(text_starts, starts, "right") - 1
    pair = np.sort(run * len(texts) + text[order])
    first = np.flatnonzero(np.diff(pair, prepend=-1))
    places = np.diff(first, append=len(pair))
    run, group = pair[first] // len(texts), groups[pair[first] % len(texts)]
    first = np.flatnonzero((np.diff(run, prepend=-1) != 0) | (np.diff(group, prepend=-1) != 0))
    example = order[run[first]]
    length = lengths[example]
    ends = np.cumsum(length)
    bytes_ = letters[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[example] - ends + length, length)]
    terms = pa.Array.from_buffers(
        pa.large_string(), len(first), [None, pa.py_buffer(np.concatenate([[0], ends]).astype(np.int64)), pa.py_buffer(bytes_)]
    )
    total = np.add.reduceat(places, first) if len(first) else places
    return terms, group[first], total, np.diff(first, append=len(run))


def term_counts(docs: DataFrame) -> DataFrame:
    """lang, source, term, places, documents: partial counts, several rows per term and source.

    Null texts, languages and sources count as empty ones.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            batch = batch.sort_by([("lang", "ascending"), ("source", "ascending")])
            texts = batch.column("text").cast(pa.large_string())
            names = [batch.column(c).dictionary_encode() for c in ("lang", "source")]
            codes = [name.indices.to_numpy().astype(np.int64) for name in names]
            groups = np.cumsum((np.diff(codes[0], prepend=-1) != 0) | (np.diff(codes[1], prepend=-1) != 0))
            firsts = np.flatnonzero(np.diff(groups, prepend=0))
            sizes = np.cumsum(np.diff(np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][: len(texts) + 1]))
            start = 0
            while start < len(texts):
                before = sizes[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(sizes, before + SLICE_BYTES, "right")))
                terms, group, places, documents = count_slice(texts.slice(start, stop - start), groups[start:stop])
                row = pa.array(firsts[group - 1])
                columns = [batch.column("lang").take(row), batch.column("source").take(row), terms.cast(pa.string())]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(places), pa.array(documents)], schema.names)
                start = stop

    plain = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    schema = plain.selectExpr("lang", "source", "text AS term", "0L AS places", "0L AS documents").schema
    return plain.mapInArrow(count, schema)


def probability(places: Column, total: Column, n_terms: Column) -> Column:
    """1 + floor(PARTS * (places + 1) / (total + n_terms)); a language without terms gives 1 + floor(PARTS)."""
    smoothed = (places + 1).cast("decimal(28,0)") * PARTS
    return 1 + F.call_function("div", smoothed, F.greatest(total + n_terms, F.lit(1)).cast("decimal(28,0)"))


def _departure(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def vocabulary_counts(docs: DataFrame, least_docs: int = 3) -> DataFrame:
    """lang, source, term, places, lang_places, first_source of the terms that at least ``least_docs`` documents of a language hold.

    ``first_source`` marks one row of each term of a language.
    """
    counts = term_counts(docs).groupBy("lang", "source", "term").agg(
        F.sum("places").alias("places"), F.sum("documents").alias("documents")
    )
    own = Window.partitionBy("lang", "term")  # one row per source
    return counts.select(
        "lang", "source", "term", "places",
        F.sum("places").over(own).alias("lang_places"),
        F.sum("documents").over(own).alias("lang_documents"),
        (F.col("source") == F.min("source").over(own)).alias("first_source"),
    ).where(F.col("lang_documents") >= least_docs).drop("lang_documents")


def source_groups(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """lang, source, n_terms, total, lang_total and absent_p of every source, also of those without terms."""
    every = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    held = counts.groupBy("lang", "source").agg(
        F.sum("places").alias("total"), F.sum(F.col("first_source").cast("long")).alias("terms")
    )
    known = every.join(held, ["lang", "source"], "left").fillna(0)
    langs = known.groupBy("lang").agg(F.sum("terms").alias("n_terms"), F.sum("total").alias("lang_total"))
    absent = probability(F.lit(0), F.col("total"), F.col("n_terms"))
    return known.join(langs, "lang").select("lang", "source", "n_terms", "total", "lang_total", absent.alias("absent_p"))


def compare_sources(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """lang, source, item, value: the departure of each source from each other source of its language.

    ``terms`` has lang, source, term and p of every term a source holds,
    ``groups`` has lang, source, n_terms and absent_p (the p of a term it lacks).
    The terms of a language are dealt into blocks and its sources into tiles;
    each group compares two tiles over one block.
    """
    tiles = groups.groupBy("lang").agg((F.count(F.lit(1)) / TILE_SOURCES).cast("int").alias("last_tile"))
    tiled = groups.join(tiles, "lang").withColumn("tile", F.pmod(F.xxhash64("source"), F.col("last_tile") + 1).cast("int"))
    tiled = stored(tiled.withColumn("last_block", (F.col("n_terms") / BLOCK_TERMS).cast("int")), "source-tiles")
    pairs_of_tiles = F.explode(F.transform(
        F.sequence(F.lit(0), F.col("last_tile")),
        lambda other: F.struct(F.least("tile", other).alias("low"), F.greatest("tile", other).alias("high")),
    )).alias("pair")
    dealt = (
        terms.join(tiled.drop("n_terms", "absent_p"), ["lang", "source"])
        .withColumn("block", F.pmod(F.xxhash64("term"), F.col("last_block") + 1).cast("int"))
        .select("lang", "block", "source", "term", "p", "tile", pairs_of_tiles)
        .select("lang", "block", "pair.low", "pair.high", "source", "term", "p")
    )
    sources = tiled.select(
        "lang", F.explode(F.sequence(F.lit(0), F.col("last_block"))).alias("block"), "source", "absent_p", "tile",
        "last_tile",
    ).select("lang", "block", "source", "absent_p", "tile", pairs_of_tiles).select(
        "lang", "block", "pair.low", "pair.high", "source", "absent_p", "tile"
    )

    def compare(terms: pa.Table, sources: pa.Table) -> pa.Table:
        found: dict[str, list] = {name: [] for name in ("lang", "source", "item", "value", "seen", "unseen_value")}
        names, absent = sources["source"].to_pylist(), sources["absent_p"].to_numpy()
        at = {name: number for number, name in enumerate(names)}
        term = terms["term"].combine_chunks().dictionary_encode().indices.to_numpy() if len(terms) else np.empty(0, np.int64)
        seen = int(term.max(initial=-1)) + 1
        p = np.repeat(absent[:, None], seen, axis=1)
        p[[at[name] for name in terms["source"].to_pylist()], term] = terms["p"].to_numpy()
        tile, within = sources["tile"].to_numpy(), sources["low"][0].as_py() == sources["high"][0].as_py()
        for own, name in enumerate(names):
            others = np.flatnonzero((tile == tile[own]) == within)
            others = others[others != own]
            found["source"] += [name] * len(others)
            found["item"] += [names[other] for other in others]
            found["value"] += ((p[own] - p[others]) ** 2 // p[others]).sum(axis=1).tolist()
            found["unseen_value"] += ((absent[own] - absent[others]) ** 2 // absent[others]).tolist()
        found["seen"] = [seen] * len(found["source"])
        found["lang"] = sources["lang"][:1].to_pylist() * len(found["source"])
        return pa.table(found, types)

    kinds = (pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64())
    types = pa.schema(list(zip(("lang", "source", "item", "value", "seen", "unseen_value"), kinds)))
    keys = ["lang", "block", "low", "high"]
    parts = (
        dealt.groupBy(*keys).cogroup(sources.groupBy(*keys))
        .applyInArrow(compare, "lang string, source string, item string, value long, seen long, unseen_value long")
    )
    totals = parts.groupBy("lang", "source", "item").agg(
        F.sum("value").alias("value"), F.sum("seen").alias("seen"), F.max("unseen_value").alias("unseen_value")
    )
    sizes = groups.groupBy("lang").agg(F.max("n_terms").alias("n_terms"))
    unseen = (F.col("n_terms") - F.col("seen")) * F.col("unseen_value")
    return totals.join(sizes, "lang").select("lang", "source", "item", (F.col("value") + unseen).alias("value"))


def source_divergence(docs: DataFrame, top_terms: int = 200) -> DataFrame:
    """How far each source of a language departs from the others, and by which terms.

    Rows of part ``pair`` hold the other source and the departure summed over the
    vocabulary; rows of part ``term`` the ``top_terms`` terms that a source uses
    more than its language does. Both are ranked per source, the largest value
    first, ties by the item. Null languages, sources and texts count as empty
    ones; a source without terms is compared all the same, and a language with
    one source has no pairs.
    """
    counts = stored(vocabulary_counts(docs), "vocabulary-counts")
    groups = stored(source_groups(docs, counts), "source-groups")
    p = probability(F.col("places"), F.col("total"), F.col("n_terms"))
    q = probability(F.col("lang_places"), F.col("lang_total"), F.col("n_terms"))
    terms = counts.join(groups, ["lang", "source"]).select("lang", "source", "term", p.alias("p"), q.alias("q"))
    above = terms.where("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        _departure(F.col("p"), F.col("q")).alias("value"),
    )
    pairs = compare_sources(terms.drop("q"), groups.select("lang", "source", "n_terms", "absent_p")).select(
        "lang", "source", F.lit("pair").alias("part"), "item", "value"
    )
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(above.withColumn("rank", rank).where(F.col("rank") <= top_terms))


def document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`source_divergence` of the table ``documents``."""
    return source_divergence(read_table(spark, folder, "documents"))
