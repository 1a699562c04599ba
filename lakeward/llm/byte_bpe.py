"""Byte-level BPE: texts to packed token ids, and ids back to bytes.

Token ids are kept as one binary value per text, little-endian unsigned 32-bit
integers in order, which is what training loaders map into memory. The rank
file is read once by the driver and broadcast; its size does not depend on the
data. Null texts and null ids count as empty, and give empty results.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The pre-splitting pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CHUNK_CHARS = 50_000
LONG_SPACE = re.compile(r"\s{20000,}")
# No match of the split pattern reaches from a visible character into the white space after it.
SAFE_CUT = re.compile(r"(?<=\S)(?=[ \n])")


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encoding(rank_file: bytes) -> tiktoken.Encoding:
    """The encoder of a rank file's content (lines of base64 token and rank)."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def encode_text(enc: tiktoken.Encoding, text: str) -> list[int]:
    """Token ids of a whole text, the same as encoding it in one call.

    Long texts are encoded in chunks that end at safe cuts. A very long run of
    white space, on which the library's matcher runs out of stack, is one match
    of the pattern up to its last character and is merged as such.
    """
    if len(text) <= CHUNK_CHARS:
        return enc.encode_ordinary(text)
    ids: list[int] = []
    at = 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() if run.end() == len(text) else run.end() - 1
        ids += _encode_chunks(enc, text[at : run.start()])
        ids += enc._encode_single_piece(text[run.start() : end])
        at = end
    return ids + _encode_chunks(enc, text[at:])


def _encode_chunks(enc: tiktoken.Encoding, text: str) -> list[int]:
    ids: list[int] = []
    at = 0
    while at < len(text):
        cut = SAFE_CUT.search(text, at + CHUNK_CHARS)
        end = cut.start() if cut else len(text)
        ids += enc.encode_ordinary(text[at:end])
        at = end
    return ids


def encode(spark: SparkSession, text: Column, rank_file: str | None = None) -> Column:
    """The packed token ids (binary) of a text column; special tokens are never recognised."""
    with open(rank_file or default_rank_file(), "rb") as f:
        ranks = spark.sparkContext.broadcast(f.read())

    @F.arrow_udf("binary")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        enc = encoding(ranks.value)
        for texts in batches:
            packed = [np.array(encode_text(enc, t.as_py() or ""), dtype="<u4").tobytes() for t in texts]
            yield pa.array(packed, pa.binary())

    return token_ids(text)


def encode_checked(spark: SparkSession, text: Column, rank_file: str | None = None) -> Column:
    """A struct of a text's packed token ``ids`` and whether they are ``exact``, that is decode to its bytes.

    One pass does both, so a task needs one Python worker and one encoder.
    """
    with open(rank_file or default_rank_file(), "rb") as f:
        ranks = spark.sparkContext.broadcast(f.read())
    kind = pa.struct([("ids", pa.binary()), ("exact", pa.bool_())])

    @F.arrow_udf("struct<ids:binary,exact:boolean>")
    def checked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        enc = encoding(ranks.value)
        for texts in batches:
            rows = []
            for text in texts:
                ids = encode_text(enc, text.as_py() or "")
                rows.append({"ids": np.array(ids, dtype="<u4").tobytes(), "exact": enc.decode_bytes(ids) == (text.as_py() or "").encode()})
            yield pa.array(rows, kind)

    return checked(text)


def decode(spark: SparkSession, ids: Column, rank_file: str | None = None) -> Column:
    """The raw bytes (binary) of packed token ids; they need not be valid UTF-8."""
    with open(rank_file or default_rank_file(), "rb") as f:
        ranks = spark.sparkContext.broadcast(f.read())

    @F.arrow_udf("binary")
    def token_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        enc = encoding(ranks.value)
        for packed in batches:
            decoded = [enc.decode_bytes(np.frombuffer(p.as_py() or b"", dtype="<u4").tolist()) for p in packed]
            yield pa.array(decoded, pa.binary())

    return token_bytes(ids)
