"""The prefix trie of many conversations, with totals for every subtree.

Conversations that start with the same turns share nodes, which shows how much
text a model server can reuse. A node is known by a hash of its turns that is
built up turn by turn, so equal prefixes meet by grouping, however long they are.

Totals of subtrees come from a centroid decomposition. Each component of the
trie is cut at its centroid, the lowest node with at least half of the
component's weight below it. The centroid's own total is then a plain sum, and it
is added to the nodes on the path from the centroid to the component's top. What
is left has at most half the weight, so the number of rounds grows with the
logarithm of the trie, also where it is one very long path. Components are cut
with joins until they are small, and then settled whole within a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotwise.llm.tables import join_counted, read_table, saved
from slotwise.plans.prefix import count_before
from slotwise.session import ship_package

FAMILY = 100  # conversations that are rebuilt on the start of one of them
MOST_SHARED = 5  # turns taken from it, at most
BLOCK = 1024  # turns of a conversation that one task puts in order
SMALL = 20_000  # turns in a component that one task settles whole

NODE = ["node_a", "node_b"]
PARENT = ["parent_a", "parent_b"]
TOP = ["top_a", "top_b"]


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, position, turn_digest, chars``; rows without ``conv_id`` belong to no conversation."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.sha2(content.cast("binary"), 256).alias("turn_digest"),
        F.length(text).cast("long").alias("chars"),
    )
    placed = count_before(turns, ["conv_id"], ["turn", "turn_digest"], F.floor(F.col("turn") / BLOCK), "earlier")
    return placed.select("conv_id", (F.col("earlier") + 1).alias("position"), "turn_digest", "chars")


def rebuilt_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Put the start of another conversation of its family before each conversation's own turns.

    Returns the conversations as ``conv_id, n_turns`` and their turns with ``depth``.
    """
    sizes = turns.groupBy("conv_id").agg(F.count("*").alias("n_own"))
    shared = F.crc32(F.col("conv_id").cast("string").cast("binary")) % (MOST_SHARED + 1)
    lenders = sizes.select(F.col("conv_id").alias("lender"), F.col("n_own").alias("n_lender"))
    convs = saved(
        sizes.withColumn("shared", shared)
        .withColumn("lender", F.col("conv_id") - F.col("conv_id") % FAMILY)
        .join(lenders, "lender", "left")
        .withColumn("taken", F.least("shared", F.coalesce("n_lender", F.lit(0))))
        .withColumn("n_turns", F.col("taken") + F.greatest(F.col("n_own") - F.col("shared"), F.lit(0))),
        "conversations",
    )
    columns = ["conv_id", "n_turns", "depth", "turn_digest", "chars"]
    own = (
        join_counted(turns, convs.select("conv_id", "shared", "taken", "n_turns"), ["conv_id"])
        .where("position > shared")
        .withColumn("depth", F.col("position") - F.col("shared") + F.col("taken"))
    )
    starts = turns.where(F.col("position") <= MOST_SHARED).withColumnsRenamed({"conv_id": "lender", "position": "depth"})
    taken = convs.where("taken > 0").join(starts, "lender").where("depth <= taken")
    return convs.select("conv_id", "n_turns"), own.select(columns).unionByName(taken.select(columns))


def prefix_paths(convs: DataFrame, turns: DataFrame) -> DataFrame:
    """For every conversation and depth: the node there and its parent, each as two 64-bit hashes.

    A prefix has the exclusive or of its turns' hashes, each taken with the turn's
    depth. That can be put together from blocks of turns, so a long conversation
    is spread over tasks.
    """
    a, b = F.xxhash64("turn_digest", "depth"), F.xxhash64("depth", "turn_digest")
    rows = turns.withColumns({"a": a, "b": b, "block": F.floor(F.col("depth") / BLOCK)})
    sofar = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        rows.groupBy("conv_id", "block")
        .agg(F.bit_xor("a").alias("block_a"), F.bit_xor("b").alias("block_b"))
        .select("conv_id", "block", *[F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(c) for c in ("block_a", "block_b")])
    )
    paths = rows.withColumns({"sofar_a": F.bit_xor("a").over(sofar), "sofar_b": F.bit_xor("b").over(sofar)}).join(
        blocks, ["conv_id", "block"]
    )
    node_a, node_b = F.col("sofar_a").bitwiseXOR(F.col("block_a")), F.col("sofar_b").bitwiseXOR(F.col("block_b"))
    below = paths.select(
        "conv_id",
        "depth",
        "n_turns",
        "chars",
        node_a.alias("node_a"),
        node_b.alias("node_b"),
        node_a.bitwiseXOR(F.col("a")).alias("parent_a"),
        node_b.bitwiseXOR(F.col("b")).alias("parent_b"),
    )
    zero = F.lit(0).cast("long")
    names = ["depth", "chars", *NODE, *PARENT]
    return below.unionByName(convs.select("conv_id", "n_turns", *[zero.alias(c) for c in names]))


def trie_nodes(paths: DataFrame) -> DataFrame:
    """One row per node; ``weight`` counts the turns of its members from this node on."""
    nodes = paths.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"),
        *[F.min(c).alias(c) for c in ("depth", "chars", *PARENT)],
        F.count("*").alias("n_convs"),
        F.sum(F.col("n_turns") - F.col("depth") + 1).alias("weight"),
    )
    nodes = saved(nodes, "trie-nodes")
    children = nodes.where("depth > 0").groupBy(*PARENT).agg(F.count("*").alias("n_children"))
    children = children.withColumnsRenamed(dict(zip(PARENT, NODE)))
    parents = nodes.select(*[F.col(n).alias(p) for n, p in zip(NODE, PARENT)], F.col("conv_id").alias("parent_conv_id"))
    return (
        join_counted(nodes, parents, PARENT)  # the root is its own parent here
        .withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.col("parent_conv_id")))
        .join(children, NODE, "left")
        .fillna(0, ["n_children"])
    )


def end_digests(paths: DataFrame) -> DataFrame:
    """For nodes where conversations end: SHA-256 of those conversations' ids in order.

    The digest of one list has to be computed in sequence. The ids stream
    through it in sorted order, so no list is held in memory.
    """
    ends = paths.where("depth = n_turns").select(*NODE, "conv_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            a, b, ids = (c.to_numpy() for c in batch.columns)
            cuts = np.flatnonzero((a[1:] != a[:-1]) | (b[1:] != b[:-1])) + 1
            done = []
            for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(a)]):
                if start == end:
                    continue
                text = ",".join(map(str, ids[start:end].tolist())).encode()
                if node == (a[start], b[start]):
                    digest.update(b"," + text)
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (a[start], b[start]), hashlib.sha256(text)
            if done:
                yield rows(done)
        if node:
            yield rows([(*node, digest.hexdigest())])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=[*NODE, "ends_sha256"])

    return (
        ends.repartition(*NODE).sortWithinPartitions(*NODE, "conv_id").mapInArrow(run, "node_a long, node_b long, ends_sha256 string")
    )


def cut_components(nodes: DataFrame, paths: DataFrame, small: int) -> DataFrame | None:
    """Cut every component with more than ``small`` turns at its centroid, or None if there is none.

    ``nodes`` holds the component of a node by its top, its weight within the
    component, its values there, and what it has received from below so far.
    """
    large = nodes.groupBy(*TOP).agg(F.max("weight").alias("total")).where(F.col("total") > small)
    large = saved(large, "large-components")
    if large.isEmpty():
        return None
    centres = (
        nodes.join(large, TOP)
        .where("2 * weight >= total")
        .groupBy(*TOP)
        .agg(F.max(F.struct("depth", *NODE, "conv_id", "weight")).alias("centre"))
    )
    centres = saved(centres, "centroids")
    # A node lies below the centroid if its conversation passes through it; the next node there is its new top.
    steps = paths.select(
        F.col("conv_id"),
        (F.col("depth") - 1).alias("centre_depth"),
        *[F.col(c).alias(f"next_{c}") for c in (*NODE, *PARENT)],
    )
    marked = (
        nodes.join(centres, TOP)
        .withColumn("centre_depth", F.col("centre.depth"))
        .join(steps, ["conv_id", "centre_depth"], "left")
        .withColumn("is_centre", (F.col("node_a") == F.col("centre.node_a")) & (F.col("node_b") == F.col("centre.node_b")))
        .withColumn(
            "is_below",
            (F.col("depth") > F.col("centre_depth"))
            & (F.col("next_parent_a") == F.col("centre.node_a"))
            & (F.col("next_parent_b") == F.col("centre.node_b")),
        )
    )
    marked = saved(marked.drop("next_parent_a", "next_parent_b", "centre_depth"), "marked-nodes")
    totals = (
        marked.where("is_centre or is_below")
        .groupBy(*TOP)
        .agg(F.sum("leaves").alias("centre_leaves"), F.sum("spared").alias("centre_spared"))
    )
    above = (
        centres.join(totals, TOP)
        .withColumn("conv_id", F.col("centre.conv_id"))
        .join(paths.select("conv_id", "depth", *NODE), "conv_id")
        .where(F.col("depth") <= F.col("centre.depth"))
        .select(*TOP, *NODE, F.col("centre.weight").alias("centre_weight"), "centre_leaves", "centre_spared")
    )
    joined = marked.join(above, [*TOP, *NODE], "left")
    on_path = F.col("centre_weight").isNotNull() & ~F.col("is_centre")
    own_top = F.col("is_centre")
    changed = joined.withColumns(
        {
            "top_a": F.when(own_top, F.col("node_a")).when(F.col("is_below"), F.col("next_node_a")).otherwise(F.col("top_a")),
            "top_b": F.when(own_top, F.col("node_b")).when(F.col("is_below"), F.col("next_node_b")).otherwise(F.col("top_b")),
            "weight": F.when(own_top, F.lit(1)).when(on_path, F.col("weight") - F.col("centre_weight")).otherwise(F.col("weight")),
            "leaves": F.when(own_top, F.col("centre_leaves")).otherwise(F.col("leaves")),
            "spared": F.when(own_top, F.col("centre_spared")).otherwise(F.col("spared")),
            "more_leaves": F.col("more_leaves") + F.when(on_path, F.col("centre_leaves")).otherwise(0),
            "more_spared": F.col("more_spared") + F.when(on_path, F.col("centre_spared")).otherwise(0),
        }
    )
    untouched = nodes.join(large, TOP, "left_anti")
    return saved(untouched.unionByName(changed.select(nodes.columns)), "trie-components")


def add_up_components(parent: list[int], weight: list[int], values: np.ndarray) -> np.ndarray:
    """Totals of all subtrees of a small forest by centroid decomposition.

    ``parent`` is -1 for the top of a component, ``weight`` the weight of each
    subtree and ``values`` the rows to add up.
    """
    children: list[list[int]] = [[] for _ in parent]
    for node, above in enumerate(parent):
        if above >= 0:
            children[above].append(node)
    weight, gone, cuts = list(weight), [False] * len(parent), []
    open_components = [(node, -1) for node, above in enumerate(parent) if above < 0]
    while open_components:
        top, cut_from = open_components.pop()
        centre, heavy = top, top
        while heavy is not None:
            centre = heavy
            heavy = next((c for c in children[centre] if not gone[c] and 2 * weight[c] >= weight[top]), None)
        cuts.append((centre, top, cut_from))
        gone[centre] = True
        open_components += [(c, centre) for c in children[centre] if not gone[c]]
        if centre != top:
            for node in path_up(parent, centre, top):
                weight[node] -= weight[centre]
            open_components.append((top, -1))
    totals = values.copy()
    for centre, top, cut_from in reversed(cuts):  # parts before the whole
        if centre != top:
            totals[list(path_up(parent, centre, top))] += totals[centre]
        if cut_from >= 0:
            totals[cut_from] += totals[top]
    return totals


def path_up(parent: list[int], node: int, top: int) -> Iterator[int]:
    """The nodes above ``node`` up to ``top``."""
    while node != top:
        node = parent[node]
        yield node


def settle_components(nodes: DataFrame) -> DataFrame:
    """Totals of the nodes of small components: ``leaves`` and ``spared`` become those of the subtree."""

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        place = {key: i for i, key in enumerate(zip(rows["node_a"], rows["node_b"]))}
        is_top = (rows["node_a"] == rows["top_a"]) & (rows["node_b"] == rows["top_b"])
        above = zip(is_top, rows["parent_a"], rows["parent_b"])
        parent = [-1 if top else place[a, b] for top, a, b in above]
        totals = add_up_components(parent, rows["weight"].tolist(), rows[["leaves", "spared"]].to_numpy())
        return rows.assign(leaves=totals[:, 0] + rows["more_leaves"], spared=totals[:, 1] + rows["more_spared"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            if len(rest):
                last = (rest["top_a"] == rest["top_a"].iloc[-1]) & (rest["top_b"] == rest["top_b"].iloc[-1])
                if not last.all():
                    yield settle(rest[~last].reset_index(drop=True))[columns]
                rest = rest[last].reset_index(drop=True)
        if rest is not None and len(rest):
            yield settle(rest)[columns]

    columns = [*NODE, "leaves", "spared"]
    return (
        nodes.repartition(*TOP)
        .sortWithinPartitions(*TOP)
        .mapInPandas(run, "node_a long, node_b long, leaves long, spared long")
    )


def prefix_trie(conversations: DataFrame, small: int = SMALL) -> DataFrame:
    """The trie of all rebuilt conversations, one row per node.

    Returns ``conv_id`` (the node's smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens`` and ``ends_sha256``.
    A null role or text counts as empty. Turns without a number come first, and
    turns with the same number are ordered by a digest of their content; repeated
    rows are turns of their own. Rows without ``conv_id`` and other columns are
    ignored. An empty table gives no nodes, not even a root. Components with more
    than ``small`` turns are cut by joins.
    """
    ship_package(conversations.sparkSession)
    turns = saved(ordered_turns(conversations.select("conv_id", "turn", "role", "text")), "turns")
    convs, rebuilt = rebuilt_conversations(turns)
    paths = saved(prefix_paths(convs, rebuilt), "prefix-paths")
    described = saved(trie_nodes(paths), "described-nodes")
    zero = F.lit(0).cast("long")
    nodes = described.select(
        *NODE,
        *PARENT,
        "conv_id",
        "depth",
        "weight",
        zero.alias("top_a"),
        zero.alias("top_b"),
        (F.col("n_children") == 0).cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("spared"),
        zero.alias("more_leaves"),
        zero.alias("more_spared"),
    )
    while (cut := cut_components(nodes, paths, small)) is not None:
        nodes = cut
    return (
        described.join(settle_components(nodes), NODE)
        .join(end_digests(paths), NODE, "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            F.col("leaves").alias("n_leaves"),
            F.col("spared").alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )


def conversation_prefixes(spark: SparkSession, path: str) -> DataFrame:
    """The prefix trie of all conversations."""
    return prefix_trie(read_table(spark, path, "conversations"))
