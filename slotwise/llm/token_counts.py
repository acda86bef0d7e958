"""Token counts of whole texts, kept in a cache by digest.

Counting tokens is slow and corpora repeat themselves, so a count is stored
once under two digests: that of the text with its white space runs as single
spaces, which the tokenizer treats alike, and that of the tokenizer file. A run
looks its texts up, encodes one text of each digest that the cache lacks, and
appends those counts. A changed tokenizer file never meets old counts.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm.exact_dedup import text_digest
from slotwise.llm.tables import join_counted, read_table, saved
from slotwise.plans.publish import exists
from slotwise.session import ship_package, work_dir

TOKENIZER_FILE = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
CACHE_SCHEMA = "text_digest string, tokenizer_digest string, n_tokens long"
SLICE = 1 << 20  # bytes of a text that are split into words at once
KNOWN_WORDS = 500_000  # words whose counts a Python process remembers
SPACE = re.compile(rb"[\x20\x09-\x0D]")

_tokenizers: dict[str, object] = {}


def read_tokenizer(path: str | None) -> bytes:
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(path, "rb") as f:
        return f.read()


def tokenizer(content: bytes):
    """The tokenizer of a file's content without truncation or padding, built once per Python process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one process per core
    from tokenizers import Tokenizer

    key = hashlib.sha256(content).hexdigest()
    if key not in _tokenizers:
        built = Tokenizer.from_str(content.decode("utf-8"))
        built.no_truncation()
        built.no_padding()
        _tokenizers[key] = built
    return _tokenizers[key]


def slices(text: bytes, size: int = SLICE) -> Iterator[bytes]:
    """Cut a text at white space into slices of about ``size`` bytes."""
    start = 0
    while len(text) - start > size:
        cut = SPACE.search(text, start + size)
        if not cut:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


class WordCounter:
    """Counts the tokens of texts word by word.

    The tokenizer drops white space and joins nothing across it, so a text has
    the tokens of its words. Words recur far more than texts do, so their counts
    are remembered, up to a bounded number of words.
    """

    def __init__(self, built, known_words: int = KNOWN_WORDS):
        self.built = built
        self.known_words = known_words
        self.known: dict[bytes, int] = {}

    def count(self, text: bytes) -> int:
        total = 0
        for part in slices(text):
            words = part.split()
            new = list({w for w in words if w not in self.known})
            if len(self.known) + len(new) > self.known_words:
                self.known.clear()
                new = list(set(words))
            encoded = self.built.encode_batch_fast([w.decode("utf-8", "replace") for w in new], add_special_tokens=False)
            self.known.update(zip(new, map(len, encoded)))
            total += sum(map(self.known.__getitem__, words))
        return total


def encode_missing(texts: DataFrame, tokenizer_file: bytes) -> DataFrame:
    """``text_digest, n_tokens`` of ``texts(text_digest, text)``."""
    ship_package(texts.sparkSession)
    content = texts.sparkSession.sparkContext.broadcast(tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = WordCounter(tokenizer(content.value))
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            counts = [counter.count(text.as_py() or b"") for text in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], names=["text_digest", "n_tokens"])

    return texts.select("text_digest", "text").mapInArrow(run, "text_digest string, n_tokens long")


def count_tokens(
    docs: DataFrame,
    cache: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizer_path: str | None = None,
    limit: int = TOKEN_LIMIT,
) -> DataFrame:
    """Token counts of all rows, from the ``cache`` folder where it has them.

    Returns ``doc_id, n_bytes, n_tokens, over_limit``. A null text counts as
    empty and has no tokens. Every input row gives one row, so repeated rows and
    null ids stay, and an empty table gives an empty result. Other columns are
    ignored. The cache folder is made if it is missing and only ever appended
    to. Two runs at a time may both add a count, which does no harm.
    """
    spark = docs.sparkSession
    content = read_tokenizer(tokenizer_path)
    version = hashlib.sha256(content).hexdigest()
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), text_digest(text).alias("text_digest"))
    rows = saved(texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "text_digest"), "text-digests")

    def stored() -> DataFrame:
        found = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer_digest") == version)
        return found.groupBy("text_digest").agg(F.max("n_tokens").alias("n_tokens"))

    missing = texts
    if exists(spark, cache):
        missing = texts.join(stored(), "text_digest", "left_anti")
    counted = encode_missing(missing.dropDuplicates(["text_digest"]), content)
    counted.select("text_digest", F.lit(version).alias("tokenizer_digest"), "n_tokens").write.mode("append").parquet(cache)
    return join_counted(rows, stored(), ["text_digest"]).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def document_token_counts(spark: SparkSession, path: str) -> DataFrame:
    """Token counts of all documents, with a cache of this run's own."""
    return count_tokens(read_table(spark, path, "documents"), work_dir(spark, "token-counts"))
