"""Finding benchmark passages in documents by Wu-Manber search over words.

Every run of ten consecutive words of a benchmark item is a search pattern; a
shorter item is one pattern as a whole. A cursor looks at the last two words
below it. The shift table tells how far the next pattern end can be at the
nearest, and the cursor skips that far. Where the shift is zero, the bucket of
these two words (told apart by a hash of the words before them) names the
candidates, which are compared word by word.

Each document is cut into strips with a cursor of its own, and all cursors of a
batch move at once. Benchmarks are searched in blocks of bounded size, one pass
over the documents per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.licence_scan import words_of
from ledgerwatch.llm.storage import read_table, stored

# Item text whose patterns are held in each task at a time; larger benchmarks take further passes.
BLOCK_BYTES = 16 << 20

# Words of an item in one piece; each piece carries the words its last pattern needs.
PIECE_WORDS = 5_000

# Characters of a text that are split into words at a time.
PIECE_CHARS = 1 << 20

# Words that one cursor covers, and words that are searched at a time.
STRIP = 512
SEARCH_WORDS = 1 << 20

SPANS = "array<struct<first_word:bigint,last_word:bigint>>"


def coded_words(text: str | None, vocabulary: dict[bytes, int]) -> np.ndarray:
    """The words of a text as their numbers in ``vocabulary``, 0 for words it lacks."""
    text, start, parts = text or "", 0, [np.empty(0, np.int32)]
    while start < len(text):
        stop = text.find(" ", start + PIECE_CHARS)
        stop = len(text) if stop < 0 else stop
        words = words_of(text[start:stop])
        parts.append(np.fromiter(map(vocabulary.get, words, repeat(0)), np.int32, len(words)))
        start = stop
    return np.concatenate(parts)


def _hashed(words: np.ndarray) -> np.ndarray:
    """One 64-bit hash of each row of word numbers."""
    value = np.full(len(words), 0x9E3779B97F4A7C15, np.uint64)
    for column in words.T:
        value = (value ^ column.astype(np.uint64)) * np.uint64(0xFF51AFD7ED558CCD)
        value ^= value >> np.uint64(32)
    return value


class WindowTable:
    """Shift table and suffix buckets of distinct windows of one length."""

    def __init__(self, windows: np.ndarray):
        self.length = windows.shape[1]
        self.suffix = min(2, self.length)
        self.slot_bits = int(np.log2(len(windows))) + 4  # consecutive windows share their word pairs
        self.shift = np.full(1 << self.slot_bits, self.length - self.suffix + 1, np.uint8)
        for end in range(self.suffix, self.length + 1):  # later ends mean smaller shifts
            self.shift[self._slots(windows[:, end - self.suffix : end])] = self.length - end
        keys = self._buckets(windows)
        order = np.argsort(keys, kind="stable")
        self.keys, self.windows, self.numbers = keys[order], windows[order], order

    def _slots(self, words: np.ndarray) -> np.ndarray:
        return (_hashed(words) >> np.uint64(64 - self.slot_bits)).astype(np.int64)

    def _buckets(self, windows: np.ndarray) -> np.ndarray:
        """The suffix's slot, followed by a hash of the words before it."""
        before = _hashed(windows[:, : -self.suffix]) >> np.uint64(self.slot_bits)
        return self._slots(windows[:, -self.suffix :]).astype(np.uint64) << np.uint64(64 - self.slot_bits) | before

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of the last word and number of the window, for every occurrence."""
        cursor = np.arange(self.length - 1, len(words), STRIP)
        limit = np.minimum(cursor + STRIP, len(words))
        back = np.arange(1 - self.suffix, 1)
        possible = [np.empty(0, np.int64)]
        while len(cursor):
            shift = self.shift[self._slots(words[cursor[:, None] + back])]
            possible.append(cursor[shift == 0])
            cursor = cursor + np.maximum(shift, 1)
            cursor, limit = cursor[cursor < limit], limit[cursor < limit]
        ends = np.concatenate(possible)
        seen = words[ends[:, None] + np.arange(1 - self.length, 1)]
        keys = self._buckets(seen)
        first = np.searchsorted(self.keys, keys, "left")
        size = np.searchsorted(self.keys, keys, "right") - first
        place = np.repeat(np.arange(len(ends)), size)
        candidate = np.arange(len(place)) - np.repeat(np.cumsum(size) - size, size) + np.repeat(first, size)
        equal = (seen[place] == self.windows[candidate]).all(axis=1)
        return ends[place[equal]], self.numbers[candidate[equal]]


class ItemBlock:
    """The windows of some benchmark items with the items that hold them."""

    def __init__(self, pieces: list[tuple[str | None, bytes]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        self.items = [item for item, _ in pieces]
        self.tables: list[WindowTable] = []
        self.owners: list[tuple[np.ndarray, np.ndarray]] = []  # per window: where its owners start, all owners
        by_length: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for number, (_, text) in enumerate(pieces):
            words = [self.vocabulary.setdefault(word, len(self.vocabulary) + 1) for word in text.split()]
            length = min(window, len(words))
            own = np.lib.stride_tricks.sliding_window_view(np.array(words, np.int32), length)
            by_length.setdefault(length, []).append((own, np.full(len(own), number)))
        for _, found in sorted(by_length.items()):
            windows, which = np.unique(np.concatenate([own for own, _ in found]), axis=0, return_inverse=True)
            pairs = np.unique(np.stack([which.ravel(), np.concatenate([number for _, number in found])]), axis=1)
            self.tables.append(WindowTable(windows))
            self.owners.append((np.searchsorted(pairs[0], np.arange(len(windows) + 1)), pairs[1]))

    def scan(self, texts: list[np.ndarray], hits: list[list[dict]], items: list[list[str]], first_row: int) -> None:
        """Add what occurs in ``texts`` (coded words) to the ``hits`` and ``items`` of their rows."""
        starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        words = np.concatenate([part for text in texts for part in (text, np.zeros(1, np.int32))])
        edge = np.zeros(len(words) + 1, np.int64)
        touched: dict[int, set[int]] = {}
        for table, (first, owners) in zip(self.tables, self.owners):
            ends, windows = table.find(words)
            np.add.at(edge, ends - table.length + 1, 1)
            np.add.at(edge, ends + 1, -1)
            for text, window in np.unique(np.stack([np.searchsorted(starts, ends, "right") - 1, windows]), axis=1).T.tolist():
                touched.setdefault(text, set()).update(owners[first[window] : first[window + 1]].tolist())
        for text, numbers in touched.items():
            row = first_row + text
            for span in hits[row]:
                edge[starts[text] + span["first_word"]] += 1
                edge[starts[text] + span["last_word"] + 1] -= 1
            hit = np.cumsum(edge[starts[text] : starts[text + 1]]) > 0
            change = np.flatnonzero(np.diff(hit, prepend=False)).tolist()
            hits[row] = [{"first_word": a, "last_word": b - 1} for a, b in zip(change[::2], change[1::2])]
            items[row] = sorted({self.items[number] for number in numbers}.difference([None]).union(items[row]))


def item_pieces(benchmark: DataFrame, window: int) -> DataFrame:
    """Distinct (item_id, words): items in pieces that together hold each of their windows."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: dict[str, list] = {"item_id": [], "words": []}
            for item, text in zip(*(column.to_pylist() for column in batch.columns)):
                words = words_of(text)
                for start in range(0, max(len(words) - window, 0) + 1 if words else 0, PIECE_WORDS):
                    rows["item_id"].append(item)
                    rows["words"].append(b" ".join(words[start : start + PIECE_WORDS + window - 1]))
            yield pa.RecordBatch.from_pydict(rows, pa.schema([("item_id", pa.string()), ("words", pa.binary())]))

    plain = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    return plain.mapInArrow(cut, "item_id string, words binary").distinct()


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with ``n_words``, ``hits`` and ``items``.

    ``hits`` are the stretches of words that stand in some occurrence of a window
    (first and last word, from 0), ``items`` the ids of the items with an
    occurring window as strings. Null and empty texts have no words; an item
    without words is never found, one without an id marks words but isn't
    listed. Other columns pass through; columns already so named are replaced.
    """
    added = {"n_words": F.lit(0).cast("long"), "hits": F.array().cast(SPANS), "items": F.array().cast("array<string>")}
    found = docs.select(*[c for c in docs.columns if c not in added]).withColumns(added)
    schema, text_at = found.schema, found.columns.index("text")
    types = [pa.int64(), pa.list_(pa.struct([("first_word", pa.int64()), ("last_word", pa.int64())])), pa.list_(pa.string())]
    pieces = stored(item_pieces(benchmark, window), "benchmark-pieces")
    n_blocks = (pieces.agg(F.sum(F.octet_length("words"))).first()[0] or 0) // block_bytes + 1

    def scanner(block: ItemBlock):
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits, items = (batch.column(c).to_pylist() for c in ("hits", "items"))
                n_words, waiting, held = [], [], 0
                for text in batch.column(text_at):
                    waiting.append(coded_words(text.as_py(), block.vocabulary))
                    n_words.append(len(waiting[-1]))
                    held += n_words[-1]
                    if held >= SEARCH_WORDS or len(n_words) == batch.num_rows:
                        block.scan(waiting, hits, items, len(n_words) - len(waiting))
                        waiting, held = [], 0
                columns = [pa.array(values, kind) for values, kind in zip((n_words, hits, items), types)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-3], *columns], names=schema.names)

        return scan

    for number in range(n_blocks):
        if number:
            found = stored(found, "benchmark-hits")
        own = pieces.where(F.pmod(F.xxhash64("item_id", "words"), F.lit(n_blocks)) == number).collect()
        found = found.mapInArrow(scanner(ItemBlock([(item, bytes(words)) for item, words in own], window)), schema)
    return found


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in ten-word windows of ``benchmark``, and the items these come from."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_benchmark_text(docs, read_table(spark, folder, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, span: n + span["last_word"] - span["first_word"] + 1)
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
