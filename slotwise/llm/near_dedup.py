"""Near-duplicate documents by bottom-k sketches of their word shingles.

A document's sketch is the ``K`` smallest hash values of its shingle set under
one hash function. Two documents whose sets are similar share most of their
sketches: at a Jaccard similarity of 0.75, at least half of 64 values, but
for a chance of about 1 in 200,000.

1. Documents with equal sets are one node from here on.
2. Inverted lists of sketch values give candidates. Because a pair shares at
   least half its values, it also shares one of the rarer half of each
   sketch, and only those are listed. Short sets must share more, so they are
   listed under fewer values. Values that many documents have, such as
   those of a common passage, are hardly ever among them.
3. Every document is first compared with the smallest document of each of its
   lists, its pivot. After that, most lists lie in one component. Only pairs
   from different components are compared further, and of those only the ones
   that share one of the rarest shingles of their full sets. So a group of
   thousands of copies costs about one comparison each, and no link is lost.
4. The sketch of a pair's union estimates its similarity and drops clear
   misses; the full shingle sets confirm the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm.components import connected_components
from slotwise.llm.tables import read_table, saved
from slotwise.llm.word_hashes import shingle_sets
from slotwise.session import ship_package

K = 64
SHINGLE = 5
PERCENT = 75
ROWS = 256  # texts hashed at a time; keeps the arrays in the processor's cache


def _lists(sets: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(sets) if sets else np.zeros(0, np.int64)))


def _sets(texts: pa.Array) -> Iterator[tuple[int, list[np.ndarray]]]:
    for at in range(0, len(texts), ROWS):
        yield at, [np.sort(s.view(np.int64)) for s in shingle_sets(texts.slice(at, ROWS), SHINGLE)]


def sketch_documents(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, n, set_key, sketch``: set size, a 128-bit key of the whole set, and its smallest values."""
    import hashlib

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, sets in _sets(batch.column(1)):
                keys = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, ROWS),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(keys, pa.binary()),
                        _lists([s[:K] for s in sets]),
                    ],
                    names=["id", "n", "set_key", "sketch"],
                )

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id long, n long, set_key binary, sketch array<long>")


def full_sets(docs: DataFrame, nodes: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``node, members``: the shingle sets of the documents in ``nodes``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, sets in _sets(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, ROWS), _lists(sets)], names=["node", "members"])

    rows = docs.select(F.col(id_col).cast("long").alias("node"), F.col(text_col).alias("text"))
    return rows.join(nodes, "node", "left_semi").mapInArrow(run, "node long, members array<long>")


def needed(n: Column) -> Column:
    """How many sketch values a set of size ``n`` shares with any set that is similar enough.

    Up to 96 shingles this is certain: a sketch of ``K`` values misses little or
    nothing of the union. Above, it is half the sketch.
    """
    return F.greatest(
        F.least(F.ceil(n * PERCENT / 100), K - F.floor(n / 3)), F.when(n > K, K // 2).otherwise(0)
    ).cast("int")


def rare_keys(nodes: DataFrame) -> DataFrame:
    """``value, node, n``: the rarer part of each sketch, without values that only one document has."""
    values = nodes.select("node", "n", F.size("sketch").alias("k"), F.explode("sketch").alias("value"))
    common = values.groupBy("value").agg(F.count("*").alias("df")).where("df > 1")
    shared = (
        values.join(common, "value")
        .groupBy("node", "n", "k")
        .agg(F.sort_array(F.collect_list(F.struct("df", "value"))).alias("by_rarity"))
    )
    # With s shared values in a pair, its rarest one is among the first k - s + 1 of each.
    # Values of one document alone are the rarest of all and take up the first places.
    first = F.size("by_rarity") - needed(F.col("n")) + 1
    return (
        shared.withColumn("first", first.cast("int"))
        .where("first > 0")
        .select("node", "n", F.explode(F.slice("by_rarity", 1, F.col("first"))).alias("s"))
        .select("s.value", "node", "n")
    )


def _sizes_allow(a: Column, b: Column) -> Column:
    return F.least(a, b) * 100 >= F.greatest(a, b) * PERCENT


def compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``a, b, both, total``: the sizes of the intersection and the union of the full sets of each pair."""
    both = F.size(F.array_intersect("members_a", "members_b"))
    return (
        pairs.join(sets.select(F.col("node").alias("b"), F.col("members").alias("members_b")), "b")
        .join(sets.select(F.col("node").alias("a"), F.col("members").alias("members_a")), "a")
        .select("a", "b", both.alias("both"), (F.size("members_a") + F.size("members_b") - both).alias("total"))
    )


SIMILAR = f"both * 100L >= total * {PERCENT}L"


def likely(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs whose union's sketch has at least half its values in both."""
    sketch = nodes.select("node", "sketch")
    union = F.slice(F.sort_array(F.array_union("sketch_a", "sketch_b")), 1, K)
    return (
        pairs.join(sketch.select(F.col("node").alias("b"), F.col("sketch").alias("sketch_b")), "b")
        .join(sketch.select(F.col("node").alias("a"), F.col("sketch").alias("sketch_a")), "a")
        .where(F.size(F.array_intersect(union, F.array_intersect("sketch_a", "sketch_b"))) * 2 >= F.size(union))
        .select("a", "b")
    )


def undecided(stars: DataFrame, labels: DataFrame) -> DataFrame:
    """``node, component, outside`` for the documents of every star that is not one component yet.

    Documents that share a value share the value's pivot. In each star, a pair
    from two components has a document outside the largest one.
    """
    members = stars.select("pivot", "node").unionByName(stars.select("pivot", F.col("pivot").alias("node")).distinct())
    members = members.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = (
        members.groupBy("pivot", "component")
        .agg(F.count("*").alias("c"))
        .groupBy("pivot")
        .agg(F.count("*").alias("parts"), F.sum("c").alias("size"), F.max_by("component", "c").alias("main"))
        .where("parts > 1 and size > 2")  # the pair in a star of two has been compared
    )
    return (
        members.join(mixed.select("pivot", "main"), "pivot")
        .groupBy("node", "component")
        .agg(F.max(F.col("component") != F.col("main")).alias("outside"))
    )


def across(open_nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """``a, b``: pairs from different components that may still be similar, by the rarest shingles of their full sets.

    Two similar sets share one of the rarest quarter of each. A document far
    from the rest of its family has that many shingles of its own, and so meets
    nobody here, however large the family is.
    """
    values = sets.join(open_nodes, "node").select(
        "node", "component", "outside", F.size("members").alias("n"), F.explode("members").alias("value")
    )
    common = values.groupBy("value").agg(F.count("*").alias("df")).where("df > 1")
    ordered = (
        values.join(common, "value")
        .groupBy("node", "component", "outside", "n")
        .agg(F.sort_array(F.collect_list(F.struct("df", "value"))).alias("shared"))
        .withColumn("own", F.col("n") - F.size("shared"))  # the rarest of all
    )
    length = F.col("n") - F.ceil(F.col("n") * PERCENT / 100) + 1 - F.col("own")
    listed = ordered.withColumn("length", length.cast("int")).where("length > 0")
    listed = listed.select(
        "node", "component", "outside", "n", "own", F.posexplode(F.slice("shared", 1, F.col("length"))).alias("at", "s")
    ).select("node", "component", "outside", "n", "s.value", (F.col("n") - F.col("own") - F.col("at")).alias("left"))
    listed = saved(listed, "rarest-shingles")
    other = listed.select("value", *[F.col(c).alias(f"{c}_b") for c in ("node", "component", "outside", "n", "left")])
    return (
        listed.where("outside")
        .join(other, "value")
        .where(F.col("component") != F.col("component_b"))
        .where(~F.col("outside_b") | (F.col("node") < F.col("node_b")))
        .where(_sizes_allow(F.col("n"), F.col("n_b")))
        # What is left of both sets from the shared shingle on must hold all that similar sets share.
        .where(F.least("left", "left_b") * (100 + PERCENT) >= (F.col("n") + F.col("n_b")) * PERCENT)
        .select(F.least("node", "node_b").alias("a"), F.greatest("node", "node_b").alias("b"))
        .distinct()
    )


def find_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents that similar texts connect.

    Words are split at ASCII white space after A-Z is folded. Two documents are
    linked when their sets of distinct five-word shingles have a Jaccard
    similarity of at least 0.75. Returns, for every row, ``doc_id, n_shingles,
    component_id, kept``: the smallest id that links reach, and whether it is
    the row's own.

    A text of one to four words is one shingle; a null or empty text has none and
    stays alone. A row without an id stays alone and is kept. Rows that repeat an
    id count as one document. Other columns are ignored; an empty table gives an
    empty result.
    """
    ship_package(docs.sparkSession)
    rows = saved(sketch_documents(docs, id_col, text_col), "sketches")
    nodes = (
        rows.where("n > 0 and id is not null")
        .groupBy("set_key")
        .agg(F.min("id").alias("node"), F.first("n").alias("n"), F.first("sketch").alias("sketch"))
    )
    nodes = saved(nodes, "distinct-sets")
    keys = saved(rare_keys(nodes), "sketch-lists")
    sets = saved(full_sets(docs, keys.select("node").distinct(), id_col, text_col), "shingle-sets")

    smallest = keys.groupBy("value").agg(F.min("node").alias("pivot"), F.min_by("n", "node").alias("m"))
    stars = saved(keys.join(smallest, "value").where("node <> pivot").select("pivot", "m", "node", "n").distinct(), "stars")
    first = stars.where(_sizes_allow(F.col("n"), F.col("m"))).select(F.col("pivot").alias("a"), F.col("node").alias("b"))
    compared = saved(compare(first, sets), "compared")
    links = compared.where(SIMILAR).select("a", "b")
    labels = connected_components(links)
    rest = likely(across(saved(undecided(stars, labels), "open-documents"), sets), nodes)
    more = saved(compare(rest, sets).where(SIMILAR).select("a", "b"), "confirmed")
    if not more.isEmpty():
        # The groups found so far stand for their links: each is a star around its smallest document.
        found = labels.select(F.col("node").alias("a"), F.col("component").alias("b"))
        labels = connected_components(found.unionByName(more))

    groups = nodes.join(labels, "node", "left").select("set_key", F.coalesce("component", "node").alias("component_id"))
    # A set that stands for no node, such as the empty one, leaves its documents alone.
    return rows.join(groups, "set_key", "left").select(
        F.col("id").alias("doc_id"),
        F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
        (F.col("id").isNull() | (F.col("id") == F.coalesce("component_id", "id"))).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest id."""
    gone = find_near_duplicates(docs, id_col, text_col).where(~F.col("kept")).select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, docs[id_col] == gone["_gone"], "left_anti")


def document_near_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """Near-duplicate groups among all documents."""
    return find_near_duplicates(read_table(spark, path, "documents"))
