"""Language identification by the nearest centroid of TF-IDF n-gram vectors.

A text's lower-cased UTF-8 bytes are cut into n-grams of three, hashed into a
fixed number of columns, weighted by TF-IDF and scaled to length one. Each
language keeps several centroids, found by spherical k-means over a bounded
sample of labelled rows, so that its different kinds of text each have one near.
A text takes the language of the centroid with the largest cosine, and is
rejected when that is about as far away as rows of other languages lie. Very
short texts say too little for that and are rejected only without a letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.storage import read_table, stored

COLUMNS = 4096
UNKNOWN = "und"
# N-grams from which on a text can be rejected for its distance.
ENOUGH_NGRAMS = 200

# Everything in ASCII that is no letter separates words; other bytes belong to letters.
_LOWER = bytes(b if 97 <= b <= 122 or b >= 128 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def ngram_counts(text: str) -> np.ndarray:
    """Hashed byte trigram counts of the whole text; digits and punctuation count as blanks."""
    letters = np.frombuffer(b" " + text.lower().encode().translate(_LOWER) + b" ", np.uint8).astype(np.uint32)
    codes = letters[:-2] * np.uint32(961) ^ letters[1:-1] * np.uint32(31) ^ letters[2:]
    blank = (letters[1:-1] == 32) & ((letters[2:] == 32) | (letters[:-2] == 32))
    return np.bincount(codes[~blank] % COLUMNS, minlength=COLUMNS)


@dataclass
class LanguageModel:
    """Centroids (rows of length one) with their languages and lowest accepted cosines."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        weighted = np.log1p(counts, dtype=np.float32) * self.idf
        return weighted / np.maximum(np.linalg.norm(weighted, axis=-1, keepdims=True), 1e-9)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, cosine to its nearest centroid and rejection of each text."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
        cosines = np.zeros((len(texts), len(self.languages)), np.float32)
        enough = np.zeros(len(texts), bool)
        for start in range(0, len(texts), 256):
            counts = np.stack([ngram_counts(text or "") for text in texts[start : start + 256]])
            cosines[start : start + 256] = self.vectors(counts) @ self.centroids.T
            enough[start : start + 256] = counts.sum(axis=1) >= ENOUGH_NGRAMS
        nearest = cosines.argmax(axis=1)
        score = cosines[np.arange(len(texts)), nearest]
        lettered = np.array([any(map(str.isalpha, text or "")) for text in texts], bool)
        names = [self.languages[i] if known else UNKNOWN for i, known in zip(nearest, lettered)]
        return names, np.where(lettered, np.clip(score, 0, 1), 0.0), ~lettered | enough & (score < self.least[nearest])


def _clusters(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Centroids of spherical k-means, started from rows far from each other."""
    chosen = [vectors.mean(axis=0)]
    for _ in range(min(k, len(vectors)) - 1):
        chosen.append(vectors[(vectors @ np.stack(chosen).T).max(axis=1).argmin()])
    centroids = np.stack(chosen)
    for _ in range(rounds):
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-9)
        own = (vectors @ centroids.T).argmax(axis=1)
        centroids = np.stack([vectors[own == i].mean(axis=0) if (own == i).any() else c for i, c in enumerate(centroids)])
    return centroids / np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-9)


def _counts(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.stack([np.frombuffer(row, "<u4") for row in column.to_pylist()])


def _sampled_counts(labelled: DataFrame, rows_per_language: int) -> DataFrame:
    """lang and n-gram counts (packed) of about ``rows_per_language`` rows of each language, chosen by a hash of their doc_id."""
    usable = labelled.where("text is not null and lang is not null")
    share = F.lit(0.0)
    for lang, n in usable.groupBy("lang").count().collect():  # one number per language
        share = F.when(F.col("lang") == lang, min(1.0, rows_per_language / n)).otherwise(share)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(17), "doc_id"), 11) / float(2**53)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [ngram_counts(text).astype("<u4").tobytes() for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(counts, pa.binary())], ["lang", "counts"])

    return usable.where(draw < share).select("lang", "text").mapInArrow(count_ngrams, "lang string, counts binary")


def _inverse_frequency(sample: DataFrame) -> np.ndarray:
    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                columns = (_counts(batch.column("counts")) > 0).sum(axis=0).astype("<i8").tobytes()
                yield pa.RecordBatch.from_pydict({"n": [batch.num_rows], "held": [columns]})

    rows, total = 0, np.zeros(COLUMNS, np.int64)
    for part in sample.mapInArrow(held, "n long, held binary").toLocalIterator():  # one part at a time
        rows, total = rows + part["n"], total + np.frombuffer(part["held"], "<i8")
    return np.log((1 + rows) / (1 + total)).astype(np.float32) + 1


def _least_cosines(sample: DataFrame, model: LanguageModel, slack: float) -> dict[str, float]:
    """The lowest accepted cosine of each language, from counts of its nearest cosines in steps of a thousandth."""
    names = sorted(set(model.languages))
    own_centroids = [np.flatnonzero(np.array(model.languages) == name) for name in names]

    def count_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            counts, langs = _counts(batch.column("counts")), np.array(batch.column("lang").to_pylist(), object)
            cosines, enough = model.vectors(counts) @ model.centroids.T, counts.sum(axis=1) >= ENOUGH_NGRAMS
            found: dict[str, list] = {"lang": [], "rows": [], "step": [], "n": []}
            for name, centroids in zip(names, own_centroids):
                step = (cosines[:, centroids].max(axis=1).clip(0, 1) * 1000).astype(np.int64)
                own = langs == name
                for rows, chosen in (("own", own & enough), ("short", own & ~enough), ("other", ~own & enough)):
                    steps, n = np.unique(step[chosen], return_counts=True)
                    found["lang"] += [name] * len(steps)
                    found["rows"] += [rows] * len(steps)
                    found["step"] += steps.tolist()
                    found["n"] += n.tolist()
            yield pa.RecordBatch.from_pydict(found, pa.schema(list(zip(found, (pa.string(), pa.string(), pa.int64(), pa.int64())))))

    steps: dict[tuple[str, str], np.ndarray] = {}
    counted = sample.mapInArrow(count_steps, "lang string, rows string, step long, n long")
    for lang, rows, step, n in counted.groupBy("lang", "rows", "step").agg(F.sum("n")).toLocalIterator():
        steps.setdefault((lang, rows), np.zeros(1001, np.int64))[step] = n

    def quantile(counts: np.ndarray, share: float) -> float:
        return int(np.searchsorted(np.cumsum(counts), share * counts.sum())) / 1000

    least = {}
    for name in names:
        low = quantile(steps[name, "own"] if (name, "own") in steps else steps[name, "short"], 0.01)
        high = quantile(steps[name, "other"], 0.9) if (name, "other") in steps else 0.0
        least[name] = min(low, high + slack * (low - high))
    return least


def fit_languages(labelled: DataFrame, rows_per_language: int = 1000, clusters: int = 4, slack: float = 0.5) -> LanguageModel:
    """Fit a model on ``labelled`` (doc_id, text, lang); rows without text or lang are ignored.

    About ``rows_per_language`` rows of each language are used. Each language's
    centroids are found in a task of its own; only they come to the driver.
    The lowest accepted cosine lies between those of other languages' rows
    (their 90th percentile, 0 without other languages) and those of the
    language's own (their first percentile); ``slack`` is its place from 0 to 1.
    Rows with few n-grams count only where a language has no others. Without any
    usable row the model knows no language and rejects every text.
    """
    sample = stored(_sampled_counts(labelled, rows_per_language), "language-sample")
    model = LanguageModel(_inverse_frequency(sample), np.zeros((0, COLUMNS), np.float32), [], np.zeros(0))

    def cluster(rows: pa.Table) -> pa.Table:
        counts = np.stack([np.frombuffer(row, "<u4") for row in sorted(rows["counts"].to_pylist())])
        centroids = _clusters(model.vectors(counts), clusters).astype("<f4")
        return pa.table({"lang": rows["lang"][:1], "centroids": pa.array([centroids.tobytes()], pa.binary())})

    found = sample.groupBy("lang").applyInArrow(cluster, "lang string, centroids binary").orderBy("lang").collect()
    if found:
        centroids = [np.frombuffer(row["centroids"], "<f4").reshape(-1, COLUMNS) for row in found]
        languages = [row["lang"] for row, own in zip(found, centroids) for _ in own]
        model = LanguageModel(model.idf, np.concatenate(centroids), languages, np.zeros(len(languages)))
        least = _least_cosines(sample, model, slack)
        model.least = np.array([least[name] for name in languages])
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score`` (cosine, 0 to 1) and ``lang_rejected``.

    Null texts and texts without a letter get ``und``, score 0 and are rejected.
    All other columns pass through; columns already so named are replaced.
    """
    added = {"lang_pred": F.lit(""), "lang_score": F.lit(0.0), "lang_rejected": F.lit(True)}
    kept = docs.select(*[c for c in docs.columns if c not in added])
    text_at = kept.columns.index("text")
    schema = kept.withColumns(added).schema

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores, rejected = model.predict(batch.column(text_at).to_pylist())
            found = [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], names=schema.names)

    return kept.mapInArrow(predict, schema)


def held_out() -> Column:
    """Rows kept back from learning: one in three, by the checksum of the doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from the rows not held out."""
    docs = read_table(spark, folder, "documents")
    model = fit_languages(docs.where(~held_out()))
    found = identify_languages(docs.select("doc_id", "text", held_out().alias("held_out")), model)
    return found.select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"), F.col("lang_rejected").alias("rejected")
    )
