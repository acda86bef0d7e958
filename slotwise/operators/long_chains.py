"""Settle first-come chains of overlapping intervals that are too long for one task.

Whether a proposal is accepted can depend on every earlier one of its chain. A
long chain is cut by time into pieces of limited size, and a proposal that
crosses a cut is listed in every piece that it touches. Each piece goes through
its proposals in ``seq`` order and votes: refused, free, or open as long as it
waits for one that crosses a cut. A proposal is refused if any piece refuses it
and accepted if all find it free. What stays open goes into the next round,
with the newly accepted ones that cross a cut. The earliest open proposal waits
for nobody, so every round settles some. A chain submitted in order of time is
the slowest: it settles one piece a round.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.operators.intervals import DAY_MICROS
from slotwise.plans.prefix import count_before

PIECE_ROWS = 20_000
FREE, OPEN, REFUSED = 0, 1, 2


class Spans:
    """Covered time as disjoint half-open spans in order."""

    def __init__(self):
        self.starts, self.ends = [], []

    def meet(self, start: int, end: int) -> bool:
        at = bisect_left(self.starts, end)
        return at > 0 and self.ends[at - 1] > start

    def add(self, start: int, end: int) -> None:
        first, stop = bisect_right(self.ends, start), bisect_left(self.starts, end)
        if first < stop:
            start, end = min(start, self.starts[first]), max(end, self.ends[stop - 1])
        self.starts[first:stop], self.ends[first:stop] = [start], [end]


def vote_in_order(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The votes of each piece; rows come sorted by (_group, _piece, seq)."""
    piece, taken, waiting = None, Spans(), Spans()
    for pdf in batches:
        votes = []
        for *at, s, e, crosses, accepted in pdf[["_group", "_piece", "s", "e", "_crosses", "_accepted"]].itertuples(index=False):
            if at != piece:
                piece, taken, waiting = at, Spans(), Spans()
            vote = FREE
            if not accepted:
                vote = REFUSED if taken.meet(s, e) else OPEN if waiting.meet(s, e) else FREE
            if accepted or (vote == FREE and not crosses):
                taken.add(s, e)
            elif vote != REFUSED:
                waiting.add(s, e)
            votes.append(vote)
        yield pd.DataFrame({"seq": pdf["seq"], "vote": votes})[~pdf["_accepted"]]


def cut_into_pieces(chains: DataFrame, piece_rows: int) -> DataFrame:
    """List each proposal under the pieces of its chain that it touches."""
    same_start = Window.partitionBy("_group", "s")
    placed = count_before(chains, ["_group"], ["s", "seq"], F.floor(F.col("s") / DAY_MICROS), "_place")
    placed = placed.withColumn("_piece", F.floor(F.min("_place").over(same_start) / piece_rows)).drop("_place").checkpoint()
    cuts = placed.groupBy("_group", "_piece").agg(F.min("s").alias("_from"))
    following = F.lead("_from").over(Window.partitionBy("_group").orderBy("_piece"))
    own = placed.join(cuts.withColumn("_to", following).drop("_from"), ["_group", "_piece"])
    own = own.withColumn("_crosses", F.coalesce(F.col("e") > F.col("_to"), F.lit(False))).drop("_to")
    further = own.where("_crosses").drop("_piece").join(cuts, "_group").where("_from > s and _from < e").drop("_from")
    return own.unionByName(further)


def accepted_in_long_chains(chains: DataFrame, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """``seq`` of the accepted among ``seq, _group, s, e``, where only rows of one group can overlap."""
    # Whatever rules out a proposal also rules out later ones with the same start that last at least as long.
    earlier = Window.partitionBy("_group", "s").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    chains = chains.groupBy("_group", "s", "e").agg(F.min("seq").alias("seq"))
    chains = chains.withColumn("_least", F.min("e").over(earlier)).where("_least is null or e < _least").drop("_least")
    rows = cut_into_pieces(chains, piece_rows).withColumn("_accepted", F.lit(False)).checkpoint()
    accepted = rows.select("seq").limit(0)
    while not rows.where("not _accepted").isEmpty():
        pieces = rows.repartition("_group", "_piece").sortWithinPartitions("_group", "_piece", "seq")
        votes = pieces.mapInPandas(vote_in_order, "seq long, vote int").groupBy("seq").agg(F.max("vote").alias("vote"))
        votes = votes.checkpoint()
        accepted = accepted.unionByName(votes.where(F.col("vote") == FREE).select("seq"))
        rows = rows.where("not _accepted").join(votes.where(F.col("vote") != REFUSED), "seq")
        rows = rows.withColumn("_accepted", F.col("vote") == FREE).where("_crosses or not _accepted").drop("vote").checkpoint()
    return accepted
