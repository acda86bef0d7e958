"""Exact deduplication of documents with a two-pass Bloom filter.

Pass one counts how many texts fall on each bit position of a filter and
keeps the positions that two or more texts reach. Pass two tests every text
against them: a text with a position of its own has no copy and goes
straight to the result. Only possibly repeated texts are shuffled, as 32-byte
digests, and grouped exactly, so a false positive costs time but never
changes the result.

The filter has a fixed size, so what is sent to every executor does not grow
with the data. A larger corpus may want a larger ``log2_bits``; a full filter
lets more texts through to the exact step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm.tables import read_table

BLOCK_BITS = 32768  # bits in one block of Spark's bitmap functions
LOG2_BITS = 26  # 8 MB of bits


def single_spaced(text: Column) -> Column:
    """Every run of ASCII white space becomes one space; single spaces are not touched."""
    return F.regexp_replace(
        F.coalesce(text, F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "
    )


def text_digest(text: Column) -> Column:
    return F.sha2(single_spaced(text).cast("binary"), 256)


def _positions(digest: Column, log2_bits: int) -> list[Column]:
    """Two independent bit positions (from 0) of a hexadecimal digest."""
    return [
        F.conv(F.substring(digest, start, 12), 16, 10).cast("long") % F.lit(1 << log2_bits) for start in (1, 13)
    ]


def repeated_positions(digests: DataFrame, log2_bits: int) -> DataFrame:
    """Blocks of the filter: the bit positions that at least two digests reach."""
    return (
        digests.select(F.explode(F.array_distinct(F.array(*_positions(F.col("_digest"), log2_bits)))).alias("_at"))
        .groupBy("_at")
        .agg(F.count("*").alias("_n"))
        .where("_n > 1")
        .groupBy(F.floor(F.col("_at") / BLOCK_BITS).alias("_block"))
        .agg(F.bitmap_construct_agg(F.col("_at") % BLOCK_BITS).alias("_bits"))
    )


def _is_set(bits: Column, at: Column) -> Column:
    """Whether a block has the bit; a missing block has none."""
    at = at % BLOCK_BITS
    byte = F.conv(F.hex(F.substr(bits, (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.shiftright(byte, 0).bitwiseAND(F.pow(F.lit(2), at % 8).cast("int")) != 0, F.lit(False))


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", log2_bits: int = LOG2_BITS) -> DataFrame:
    """For every row: which row of its text stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. Texts are
    equal when they match after white space runs become one space; a null text
    counts as empty. The smallest id stays. Rows that repeat both the smallest
    id and its text are all marked as kept. Null ids rank last: they stay only
    where no row of the text has an id. Other columns are ignored; an empty
    table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("_id"), text_digest(F.col(text_col)).alias("_digest"))
    blocks = repeated_positions(rows, log2_bits)
    first, second = _positions(F.col("_digest"), log2_bits)
    tested = rows
    for name, at in (("_a", first), ("_b", second)):
        # At most 2^log2_bits / 8 bytes, whatever the table holds.
        side = F.broadcast(blocks.select(F.col("_block").alias(f"{name}_block"), F.col("_bits").alias(f"{name}_bits")))
        tested = (
            tested.join(side, F.floor(at / BLOCK_BITS) == F.col(f"{name}_block"), "left")
            .withColumn(name, _is_set(F.col(f"{name}_bits"), at))
            .drop(f"{name}_block", f"{name}_bits")
        )
    maybe = F.col("_a") & F.col("_b")
    alone = tested.where(~maybe).select("_id", "_digest", F.col("_id").alias("_keep"), F.lit(1).cast("long").alias("_size"))
    suspects = tested.where(maybe).select("_id", "_digest")
    groups = suspects.groupBy("_digest").agg(F.min("_id").alias("_keep"), F.count("*").alias("_size"))
    grouped = suspects.join(groups, "_digest").select("_id", "_digest", "_keep", "_size")
    return alone.unionByName(grouped).select(
        F.col("_id").alias("doc_id"),
        F.col("_keep").alias("keep_id"),
        F.col("_size").alias("group_size"),
        F.col("_id").eqNullSafe(F.col("_keep")).alias("kept"),
        F.col("_digest").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    gone = (
        find_copies(docs, id_col, text_col)
        .where(~F.col("kept"))
        .select(F.col("doc_id").alias("_gone"), F.col("text_sha256").alias("_digest"))
        .distinct()
    )
    same = docs[id_col].eqNullSafe(gone["_gone"]) & (text_digest(docs[text_col]) == gone["_digest"])
    return docs.join(gone, same, "left_anti")


def document_copies(spark: SparkSession, path: str) -> DataFrame:
    """Exact copies among all documents."""
    return find_copies(read_table(spark, path, "documents"))


DOCUMENT_COPIES_SQL = r"""
WITH t AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256 FROM documents
)
SELECT doc_id,
       min(doc_id) OVER w AS keep_id,
       count(*) OVER w AS group_size,
       doc_id = min(doc_id) OVER w AS kept,
       text_sha256
FROM t WINDOW w AS (PARTITION BY text_sha256)
"""
