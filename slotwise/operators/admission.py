"""Admit proposed slots in submission order without overlaps.

A candidate is accepted unless its interval is bad, its master unknown, it
overlaps a stored slot of the master, or it overlaps a candidate of the same
master accepted earlier. Rejected candidates block nothing, so the last rule
depends on order: with B overlapping A and C, arriving A, B, C, both A and C
are accepted. The first three rules are joins. For the last, candidates that
survive them are split per master into connected overlap chains: in time
order, a new chain starts where a start reaches the largest end of the
master's earlier candidates. Candidates in different chains cannot overlap,
so each chain is decided on its own, and a chain is labelled by the ``seq``
of its first candidate.

The running maximum and the chain label are computed per master and day with
a small per-day summary (``slotwise.plans.prefix``), so a master with a huge
share of the proposals is still spread over many tasks. A chain of one is
accepted; in a chain of two the earlier ``seq`` wins, because the two
overlap. Longer chains are folded in ``seq`` order by ``mapInPandas`` over
rows partitioned and sorted by chain, streaming batch by batch. Chains too long
for one task are cut into pieces (``slotwise.operators.long_chains``).
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.operators.intervals import DAY_MICROS, overlap_flags
from slotwise.operators.long_chains import PIECE_ROWS, accepted_in_long_chains
from slotwise.operators.schedule import unique_candidates
from slotwise.plans.prefix import last_before, max_before
from slotwise.plans.publish import publish_tables
from slotwise.session import ensure_checkpoint_dir, ship_package, use_utc, work_dir
from slotwise.sources.tables import Tables, load_tables, read_feed

FOLD_SCHEMA = "seq long, accepted boolean"


def fold_sorted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Greedy admission within each chain; rows come sorted by (_group, seq).

    Accepted slots of a chain never overlap, so in order of start their ends
    are in order too, and only the last one that starts before a proposal's
    end can reach into it. Between batches only the accepted slots are kept.
    """
    group, starts, ends = None, [], []
    for pdf in batches:
        keep = []
        for g, s, e in zip(pdf["_group"].tolist(), pdf["s"].tolist(), pdf["e"].tolist()):
            if g != group:
                group, starts, ends = g, [], []
            at = bisect_left(starts, e)
            free = at == 0 or ends[at - 1] <= s
            if free:
                starts.insert(at, s)
                ends.insert(at, e)
            keep.append(free)
        yield pd.DataFrame({"seq": pdf["seq"], "accepted": np.array(keep, dtype=bool)})


def overlap_groups(contenders: DataFrame) -> DataFrame:
    """Label each candidate with the seq of the first candidate of its overlap chain."""
    order = ["start_ts", "seq"]
    day = F.floor(F.unix_micros("start_ts") / DAY_MICROS)
    c = max_before(contenders, ["master_id"], order, day, "end_ts", "_reach")
    head = F.when(F.col("_reach").isNull() | (F.col("start_ts") >= F.col("_reach")), F.col("seq"))
    c = last_before(c.withColumn("_head", head), ["master_id"], order, day, "_head", "_prev_head")
    return c.withColumn("_group", F.coalesce("_head", "_prev_head")).drop("_reach", "_head", "_prev_head")


def first_come(contenders: DataFrame, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """``seq, accepted`` of intervals taken in ``seq`` order unless they overlap one that their master already has.

    Refused rows of chains longer than ``piece_rows`` are left out.
    """
    spark = contenders.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    labelled = overlap_groups(contenders).select("seq", "start_ts", "end_ts", "_group").checkpoint()
    sizes = labelled.groupBy("_group").agg(F.count("*").alias("_size"), F.min("seq").alias("_first"))
    grouped = labelled.join(sizes, "_group")
    short = grouped.where(F.col("_size") <= 2).select("seq", (F.col("seq") == F.col("_first")).alias("accepted"))
    chains = grouped.where(F.col("_size") > 2).select(
        "seq", "_group", "_size", F.unix_micros("start_ts").alias("s"), F.unix_micros("end_ts").alias("e")
    )
    whole = chains.where(F.col("_size") <= piece_rows).repartition("_group").sortWithinPartitions("_group", "seq")
    decided = whole.mapInPandas(fold_sorted, schema=FOLD_SCHEMA).unionByName(short)
    if sizes.where(F.col("_size") > piece_rows).isEmpty():
        return decided
    long = accepted_in_long_chains(chains.where(F.col("_size") > piece_rows).drop("_size"), piece_rows)
    return decided.unionByName(long.withColumn("accepted", F.lit(True)))


def decide_admissions(
    t: Tables, candidates: DataFrame, earlier: DataFrame | None = None, base: int | None = None
) -> DataFrame:
    """(seq, master_id, start_ts, end_ts, outcome, slot_id) for every distinct candidate.

    ``earlier`` holds slots admitted before these candidates arrived (id,
    master_id, start_ts, end_ts); a candidate that overlaps one of them, and
    no stored slot, is ``overlaps_accepted``. Accepted candidates get slot id
    ``base + seq``, where ``base`` defaults to the largest stored slot id.
    """
    c = unique_candidates(candidates).select("seq", "master_id", "start_ts", "end_ts")
    masters = t.masters.select(F.col("id").alias("master_id")).distinct().withColumn("_known", F.lit(True))
    hits = overlap_flags(c, t.slots).withColumn("_hit", F.lit(True))
    r = c.join(masters, "master_id", "left").join(hits, "seq", "left")
    if earlier is not None:
        taken = overlap_flags(c, earlier).withColumn("_taken", F.lit(True))
        r = r.join(taken, "seq", "left")
    else:
        r = r.withColumn("_taken", F.lit(None).cast("boolean"))
    own = (
        F.when(F.col("master_id").isNull() | (F.col("end_ts") <= F.col("start_ts")), F.lit("invalid_interval"))
        .when(F.col("_known").isNull(), F.lit("unknown_master"))
        .when(F.col("_hit").isNotNull(), F.lit("overlaps_existing"))
        .when(F.col("_taken").isNotNull(), F.lit("overlaps_accepted"))
        .otherwise(F.lit("contender"))
    )
    # The chain labelling and the final rows both read these checked candidates: compute them once.
    ensure_checkpoint_dir(t.slots.sparkSession)
    r = r.withColumn("_own", own).checkpoint()
    folded = first_come(r.where(F.col("_own") == "contender"))
    if base is None:
        base = t.slots.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    outcome = (
        F.when(F.col("_own") != "contender", F.col("_own"))
        .when(F.col("accepted"), F.lit("accepted"))
        .otherwise(F.lit("overlaps_accepted"))
    )
    return (
        r.join(folded, "seq", "left")
        .withColumn("outcome", outcome)
        .withColumn("slot_id", F.when(F.col("outcome") == "accepted", base + F.col("seq")))
        .select("seq", "master_id", "start_ts", "end_ts", "outcome", "slot_id")
    )


def admit_slot_candidates(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Decide every proposed slot and publish the schedule with the accepted ones appended."""
    use_utc(spark)
    t = load_tables(spark, path)
    out = out or work_dir(spark, "admit_slot_candidates")
    decide_admissions(t, read_feed(spark, path, "slot_candidates")).write.parquet(f"{out}/decisions")
    decisions = spark.read.parquet(f"{out}/decisions")
    added = decisions.where(F.col("outcome") == "accepted").select(
        F.col("slot_id").alias("id"), "master_id", "start_ts", "end_ts", F.lit(False).alias("is_booked")
    )
    publish_tables(spark, {"schedule_slots": t.slots.unionByName(added)}, f"{out}/tables")
    return decisions.select("seq", "outcome", "slot_id")
