"""Byte-level BPE encoding and decoding with a local rank file.

The driver reads the rank file and sends the ranks (under 1 MB) to the
executors, so only the driver needs the path. Long texts are cut before they
are encoded, at places where a split of the pattern always falls: before a
space that follows a character other than white space. Each part then
encodes as it does inside the whole text, and memory stays bounded. Long runs of
white space, which would exhaust the splitter's stack, are cut out first: the
pattern takes such a run as one piece, but for its last character if text follows.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm.tables import read_table
from slotwise.session import ship_package

RANK_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PART = 100_000  # characters after which a text is cut at the next safe place
BOUNDARY = re.compile(r"(?<=\S)(?= )")
# The white space that the pattern's \s matches, from a thousand characters on.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")

_encodings: dict[str, object] = {}


def read_ranks(path: str | None) -> bytes:
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    with open(path, "rb") as f:
        return f.read()


def encoding(ranks: bytes):
    """The encoding of a rank file's content, built once per Python process."""
    import tiktoken

    key = hashlib.sha256(ranks).hexdigest()
    if key not in _encodings:
        pairs = (line.split() for line in ranks.splitlines() if line)
        table = {base64.b64decode(token): int(rank) for token, rank in pairs}
        _encodings[key] = tiktoken.Encoding(key, pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
    return _encodings[key]


def parts(text: str, size: int = PART) -> Iterator[str]:
    """Cut a text at safe boundaries into parts of about ``size`` characters."""
    start = 0
    while len(text) - start > size:
        cut = BOUNDARY.search(text, start + size)
        if not cut:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode(enc, text: str | None) -> list[int]:
    text = text or ""
    if len(text) < 1000:
        return enc.encode_ordinary(text)
    ids, start = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() if run.end() == len(text) else run.end() - 1
        for part in parts(text[start : run.start()]):
            ids += enc.encode_ordinary(part)
        ids += enc._encode_single_piece(text[run.start() : end])
        start = end
    for part in parts(text[start:]):
        ids += enc.encode_ordinary(part)
    return ids


def listed(rows: list[np.ndarray]) -> pa.ListArray:
    """A list column of 32-bit numbers."""
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([*rows, np.zeros(0, np.int32)]))


def encode_texts(docs: DataFrame, text_col: str = "text", ids_col: str = "token_ids", ranks_path: str | None = None) -> DataFrame:
    """``docs`` with the text column replaced by its token ids; a null text has none.

    Every text's ids are decoded again at once, and the job ends if they do not give
    back the text. An existing column named ``ids_col`` is replaced.
    """
    ship_package(docs.sparkSession)
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def checked(enc, text: str | None) -> np.ndarray:
        ids = encode(enc, text)
        if enc.decode_bytes(ids) != (text or "").encode():
            raise ValueError("token ids do not decode to their text")
        return np.array(ids, dtype=np.int32)

    @F.arrow_udf("array<int>")
    def to_ids(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        enc = encoding(ranks.value)
        for batch in texts:
            yield listed([checked(enc, text.as_py()) for text in batch])

    return docs.withColumn(ids_col, to_ids(F.col(text_col))).drop(*({text_col} - {ids_col}))


def decode_texts(docs: DataFrame, ids_col: str = "token_ids", bytes_col: str = "bytes", ranks_path: str | None = None) -> DataFrame:
    """``docs`` with the bytes that its token ids stand for; null ids give null.

    They are raw bytes because ids cut at any place may end inside a character.
    An existing column named ``bytes_col`` is replaced.
    """
    ship_package(docs.sparkSession)
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    @F.arrow_udf("binary")
    def to_bytes(ids: Iterator[pa.Array]) -> Iterator[pa.Array]:
        enc = encoding(ranks.value)
        for batch in ids:
            yield pa.array([enc.decode_bytes(row.as_py()) if row.is_valid else None for row in batch], pa.binary())

    return docs.withColumn(bytes_col, to_bytes(F.col(ids_col)))


def token_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ranks_path: str | None = None) -> DataFrame:
    """Encode every text and decode it again, and return digests of both.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256``. A null text
    counts as empty. Rows are independent, so repeated rows repeat, and an
    empty table gives an empty result. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoding(ranks.value)
        numbers = [b"%d" % i for i in range(enc.n_vocab)]
        for batch in batches:
            ids, digests, decoded = batch.column(0), [], []
            counts = []
            for text in batch.column(1):
                tokens = encode(enc, text.as_py())
                counts.append(len(tokens))
                digests.append(hashlib.sha256(b" ".join([numbers[i] for i in tokens])).hexdigest())
                decoded.append(hashlib.sha256(enc.decode_bytes(tokens)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(counts, pa.int64()), pa.array(digests, pa.string()), pa.array(decoded, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("_text"))
    return rows.mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Token counts and digests of all documents."""
    return token_digests(read_table(spark, path, "documents"))
