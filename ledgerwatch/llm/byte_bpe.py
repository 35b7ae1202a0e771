"""Byte-level BPE encoding and decoding with a sentencepiece model built from a rank file.

A rank file lists token bytes and their merge ranks. Every byte is mapped to
one printable character, each token becomes a sentencepiece piece spelled in
those characters with score ``-rank``, and the model is serialised directly:
nothing is trained. Merging the best-scored pair first is then the same as
merging the lowest rank first. Texts are cut into pre-tokens by the split
pattern, each pre-token is encoded on its own, and decoding maps pieces back
to bytes.
"""

from __future__ import annotations

import base64
import functools
import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.storage import read_table

# The public split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Byte b is spelled as the letter U+0100 + b: no white space or control characters.
BYTE_LETTERS = {b: 0x100 + b for b in range(256)}

# Remembered words per Python worker; at the bound the memory starts anew.
MEMO_SIZE = 300_000


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    out.append(n)
    return bytes(out)


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def _block(field: int, value: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(value)) + value


def _spell(token: bytes) -> str:
    return token.decode("latin-1").translate(BYTE_LETTERS)


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised BPE model whose piece ids are the ranks (positions in ``tokens``),
    with identity normalisation. The unknown piece a model must have comes last."""
    piece_type_unknown, model_type_bpe = 2, 2
    pieces = [
        _block(1, _block(1, _spell(token).encode()) + _varint(2 << 3 | 5) + struct.pack("<f", -rank))
        for rank, token in enumerate(tokens)
    ]
    pieces.append(_block(1, _block(1, b"<unk>") + _number(3, piece_type_unknown)))
    trainer = _number(3, model_type_bpe) + _number(4, len(pieces)) + _number(40, len(tokens))
    normalizer = _block(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0)
    return b"".join(pieces) + _block(2, trainer) + _block(3, normalizer)


class ByteBpe:
    """Encoder and decoder for one rank file. Ids are packed little-endian
    unsigned 32-bit integers, which Spark keeps as a binary column."""

    def __init__(self, rank_path: str):
        with open(rank_path, "rb") as lines:
            ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
        if [rank for rank, _ in ranked] != list(range(len(ranked))):
            raise ValueError(f"ranks of {rank_path} are not 0, 1, 2, ...")
        tokens = [token for _, token in ranked]
        self.ranks = {token: rank for rank, token in ranked}
        self.processor = sentencepiece.SentencePieceProcessor()
        self.processor.LoadFromSerializedProto(sentencepiece_model(tokens))
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.memo: dict[str, bytes] = {}
        self.letters = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.array([len(token) for token in tokens])
        self.starts = np.cumsum(self.lengths) - self.lengths

    def _encode_pre_tokens(self, pre_tokens: list[str]) -> list[list[int]]:
        """Ids of each pre-token; one that is a token itself needs no merges."""
        raw = [pre_token.encode() for pre_token in pre_tokens]
        ids = [[self.ranks[r]] if r in self.ranks else None for r in raw]
        unmerged = [r for r, known in zip(raw, ids) if known is None]
        # Byte 255 occurs in no UTF-8 text and so can stand between the pre-tokens.
        spelled = _spell(b"\xff".join(unmerged)).split(_spell(b"\xff")) if unmerged else []
        merged = iter(self.processor.Encode(spelled, out_type=int, num_threads=1))
        return [known or next(merged) for known in ids]

    def _encode_plainly(self, texts: list[str]) -> list[bytes]:
        parts = [self.split(text) for text in texts]
        ids = iter(self._encode_pre_tokens([p for pre_tokens in parts for p in pre_tokens]))
        flat = ([i for _ in pre_tokens for i in next(ids)] for pre_tokens in parts)
        return [struct.pack(f"<{len(own)}I", *own) for own in flat]

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of words that follow a blank; each first pre-token starts with it."""
        pre_tokens = self.split("".join(f" {word}" for word in words))
        found: list[list[int]] = []
        for pre_token, ids in zip(pre_tokens, self._encode_pre_tokens(pre_tokens)):
            if pre_token[0] == " ":
                found.append([])
            found[-1].extend(ids)
        self.memo.update((word, struct.pack(f"<{len(ids)}I", *ids)) for word, ids in zip(words, found, strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text. A blank between two visible characters always starts
        a pre-token, so texts are cut there and each word's ids are remembered."""
        if len(self.memo) > MEMO_SIZE:
            self.memo.clear()
        cut = [text.split(" ") for text in texts]
        new = list(set().union(*(words[1:] for words in cut)).difference(self.memo))
        uneven = {w for w in new if not w or w[0].isspace() or w[-1].isspace()}  # other white space touches a blank
        self._learn([w for w in new if w not in uneven])
        # Texts that can't be cut safely are encoded whole, the others from their first word on.
        whole = [words[0][-1:].isspace() or not uneven.isdisjoint(words[1:]) for words in cut]
        heads = self._encode_plainly([t if w else words[0] for t, w, words in zip(texts, whole, cut)])
        return [
            head if w else b"".join([head, *map(self.memo.__getitem__, words[1:])])
            for head, w, words in zip(heads, whole, cut)
        ]

    def decode(self, ids: bytes) -> bytes:
        """The bytes of all tokens in a row, gathered from one array."""
        ranks = np.frombuffer(ids, dtype="<u4")
        lengths = self.lengths[ranks]
        shift = self.starts[ranks] - (np.cumsum(lengths) - lengths)
        return self.letters[np.arange(lengths.sum()) + np.repeat(shift, lengths)].tobytes()


@functools.lru_cache(maxsize=2)
def _codec(rank_path: str) -> ByteBpe:
    """One codec per Python worker and rank file."""
    return ByteBpe(rank_path)


def rank_file(folder: str | None = None) -> str:
    """Path of the multilingual rank file in ``folder``, by default ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def encode_documents(docs: DataFrame, rank_path: str, decoded: bool = False) -> DataFrame:
    """``docs`` with the column ``ids`` (packed token ids of the whole ``text``)
    and, on request, ``decoded`` (the bytes the ids stand for).

    A null text counts as empty and has no ids. All other columns pass through
    unchanged; columns of ``docs`` already named ``ids`` or ``decoded`` are
    replaced. Rows keep their order and number, so repeated rows stay repeated.
    """
    kept = [c for c in docs.columns if c not in ("ids", "decoded")]
    text_at = kept.index("text")
    schema = docs.select(*kept).withColumn("ids", F.lit(b""))
    schema = (schema.withColumn("decoded", F.lit(b"")) if decoded else schema).schema

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(rank_path)
        for batch in batches:
            texts = [text or "" for text in batch.column(text_at).to_pylist()]
            ids = [own for i in range(0, len(texts), 256) for own in codec.encode(texts[i : i + 256])]
            columns = [*batch.columns, pa.array(ids, pa.binary())]
            if decoded:
                columns.append(pa.array(map(codec.decode, ids), pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select(*kept).mapInArrow(encode, schema)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of ids and decoded bytes for every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    coded = encode_documents(docs, rank_file(), decoded=True)
    return coded.select(
        "doc_id",
        F.expr("cast(octet_length(ids) div 4 as bigint)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
