"""Finding secrets by rules and by character Markov models.

Three rules find assigned secrets, access keys and long hexadecimal strings.
Beyond them, two first-order Markov models over characters, one of random
strings and one of ordinary identifiers, score every long token: a token whose
mean log-likelihood ratio favours randomness is reported as well. Both models
are counted from labelled strings.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.storage import read_table

KEYWORDS = ("password", "passwd", "secret", "token", "api_key", "apikey")
ASSIGNED = re.compile(
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
# Greedy runs: asking for the least length finds the same runs as filtering afterwards.
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
LEAST_ASSIGNED = 6

# Order of kinds among spans that start at the same place.
KINDS = ("assign", "access", "hex", "random")
SPANS = "array<struct<kind:string,start:bigint,stop:bigint,score:double>>"

SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
LETTERS_AND_DIGITS = 62
# Weight of single characters against character pairs, in observations.
FALLBACK = 50
_CODE = np.full(128, len(SYMBOLS))  # one code for every other character
_CODE[[ord(c) for c in SYMBOLS]] = range(len(SYMBOLS))


def rule_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, stop, kind) of the rules' matches, leftmost and not overlapping within a kind."""
    found = []
    lower = text.lower()
    if any(word in lower for word in KEYWORDS):
        found += [(*m.span(), "assign") for m in ASSIGNED.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    found += [(*m.span(), "hex") for m in HEX.finditer(text)]
    return found


def _codes(token: str) -> np.ndarray:
    return _CODE[np.frombuffer(token.encode("ascii", "replace"), np.uint8)]


def transition_counts(tokens: Iterable[str]) -> np.ndarray:
    """How often each character follows each other one within a token (tokens hold no line breaks)."""
    joined = "\n".join(tokens)
    codes, size = _codes(joined), len(SYMBOLS) + 1
    inside = np.frombuffer(joined.encode("ascii", "replace"), np.uint8) != ord("\n")
    pairs = (codes[:-1] * size + codes[1:])[inside[:-1] & inside[1:]]
    return np.bincount(pairs, minlength=size * size).reshape(size, size)


def transition_log_odds(random: np.ndarray, ordinary: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio of each character pair: random string over ordinary identifier.

    Both are :func:`transition_counts`. Pairs seen too rarely fall back to how
    often the second character occurs at all; pairs with a separator count for
    neither side.
    """
    tables = []
    for counts in (random, ordinary):
        single = (counts.sum(axis=0) + 1) / (counts.sum() + len(counts))
        tables.append(np.log((counts + FALLBACK * single) / (counts.sum(axis=1, keepdims=True) + FALLBACK)))
    odds = tables[0] - tables[1]
    odds[LETTERS_AND_DIGITS:] = odds[:, LETTERS_AND_DIGITS:] = 0
    return odds


def randomness(token: str, log_odds: np.ndarray) -> float:
    """Mean log-likelihood ratio of the token's character pairs."""
    codes = _codes(token)
    return float(log_odds[codes[:-1], codes[1:]].mean()) if len(codes) > 1 else 0.0


def labelled_strings(text: str) -> tuple[list[str], list[str]]:
    """Secrets that the rules find in a text; in a text without any, its words and numbers of eight characters or more."""
    secrets = [re.split(r"[=:\s\"']+", text[start:stop])[-1] for start, stop, _ in rule_spans(text)]
    return secrets, [] if secrets else re.findall(r"[A-Za-z0-9_-]{8,}", text)


def fit_randomness(docs: DataFrame) -> np.ndarray:
    """Character pair log odds learned from the labelled strings of all whole texts.

    Tasks send one count per model and character pair at most, so what reaches
    the driver has the same bounded size for every corpus.
    """
    size = len(SYMBOLS) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, size, size), np.int64)
        for batch in batches:
            for text in batch.column("text").to_pylist():
                for model, strings in enumerate(labelled_strings(text or "")):
                    if strings:
                        counts[model] += transition_counts(strings)
        pairs = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts.ravel()[pairs])], ["pair", "n"])

    counts = docs.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    table, total = counts.toArrow(), np.zeros(2 * size * size)
    total[table["pair"].to_numpy()] = table["n"].to_numpy()
    return transition_log_odds(*total.reshape(2, size, size))


def find_secrets(docs: DataFrame, log_odds: np.ndarray, least: float = 1.0) -> DataFrame:
    """``docs`` with ``secrets``: spans in code points (stop exclusive) by start and kind.

    A rule's span has score 1; a token found by the models has its mean log
    odds, at least ``least``, and overlaps no rule's span. Null and empty texts
    have none. Other columns pass through; a column so named is replaced.
    """
    kept = docs.select(*[c for c in docs.columns if c != "secrets"])
    text_at = kept.columns.index("text")
    schema = kept.withColumn("secrets", F.lit(None).cast(SPANS)).schema

    def spans(text: str) -> list[dict]:
        ruled = sorted(rule_spans(text))
        found = [(start, KINDS.index(kind), stop, 1.0) for start, stop, kind in ruled]
        begun = covered = 0  # rules' spans that start before the token ends, and how far they reach
        for token in TOKEN.finditer(text):
            while begun < len(ruled) and ruled[begun][0] < token.end():
                covered = max(covered, ruled[begun][1])
                begun += 1
            score = randomness(token[0], log_odds)
            if score >= least and covered <= token.start():
                found.append((token.start(), KINDS.index("random"), token.end(), score))
        return [{"kind": KINDS[kind], "start": a, "stop": b, "score": s} for a, kind, b, s in sorted(found)]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = [("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64()), ("score", pa.float64())]
        for batch in batches:
            found = [spans(text or "") for text in batch.column(text_at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.struct(fields)))], names=schema.names)

    return kept.mapInArrow(scan, schema)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers and places of the secrets in every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_secrets(docs, fit_randomness(docs))

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda span: span["kind"] != "random")
    return found.select(
        "doc_id",
        number("assign"),
        number("access"),
        number("hex"),
        F.sha2(_joined(base), 256).alias("base_sha256"),
        _joined(F.col("secrets")).alias("spans"),
    )
