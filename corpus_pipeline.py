"""Prepare a document corpus for training: filter, deduplicate, mix and encode.

Each stage takes the documents that the stage before it kept. All stages but
the last return the columns of ``documents``. ``run`` writes every stage as
Parquet to a new shared folder and reads it back, so a lost executor costs at
most one stage.

A null text counts as empty: it is judged, deduplicated and mixed as such and has
no token ids. Repeated rows are copies like any others, so one stays. Columns
besides ``doc_id``, ``text`` and ``source`` pass through. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotwise.llm.bpe import encode_texts
from slotwise.llm.exact_dedup import drop_copies
from slotwise.llm.mixing import repeat_documents
from slotwise.llm.near_dedup import drop_near_duplicates
from slotwise.llm.quality import fit_quality, keep_good
from slotwise.llm.tables import read_table, saved


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model accepts; it learns from the labels beside the documents."""
    return keep_good(docs, fit_quality(docs, read_table(spark, sf_dir, "labels")))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_copies(docs)


def keep_one_variant(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    return repeat_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in place of the text; ids that do not decode to their text end the job."""
    return encode_texts(docs)


STAGES = [
    ("quality", keep_quality),
    ("exact copies", keep_one_copy),
    ("near-duplicates", keep_one_variant),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
