"""Half-open interval overlaps per master: pairs, flags and counts.

Two intervals overlap when ``a.start < b.end and b.start < a.end``; touching
intervals do not. Then the later of the two starts lies inside the other
interval, so pairs are found by looking up starts in intervals. Joining on
``master_id`` alone would compare every pair of one master's slots in one task.
Instead an interval is listed under one or two time blocks, twice as wide at
most as itself, and a start looks in its block of each width that its master
uses. An interval of any length, even one that never seems to end, costs two
rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.plans.prefix import count_before, max_before

UNIT_SECONDS = 1800  # the narrowest blocks are two units wide
DAY_MICROS = 86_400_000_000


def _unit(ts: Column) -> Column:
    return F.floor(F.unix_seconds(ts) / UNIT_SECONDS)


def usable(df: DataFrame, key: str = "master_id", start: str = "start_ts", end: str = "end_ts") -> DataFrame:
    """Rows with a key and a non-empty interval; no other row overlaps anything."""
    return df.where(F.col(key).isNotNull() & (F.col(start) < F.col(end)))


def starts_within(
    spans: DataFrame, others: DataFrame, key: str, span_cols: tuple[str, str], other_cols: tuple[str, str]
) -> DataFrame:
    """Pairs of a span and another interval of the same ``key`` that starts inside it, or with it."""
    start, end = span_cols
    listed = (
        usable(spans, key, start, end)
        .withColumn("_from", _unit(F.col(start)))
        .withColumn("_to", _unit(F.timestamp_micros(F.unix_micros(end) - 1)))
        .withColumn("_level", F.length(F.bin(F.col("_to") - F.col("_from"))))
        .withColumn("_block", F.expr("explode(sequence(shiftright(_from, _level), shiftright(_to, _level)))"))
        .drop("_from", "_to")
    )
    levels = listed.select(key, "_level").distinct()
    points = (
        usable(others, key, *other_cols)
        .join(levels, key)
        .withColumn("_at", _unit(F.col(other_cols[0])))
        .withColumn("_block", F.expr("shiftright(_at, _level)"))
        .drop("_at")
    )
    inside = (F.col(start) <= F.col(other_cols[0])) & (F.col(other_cols[0]) < F.col(end))
    return listed.join(points, [key, "_level", "_block"]).where(inside).drop("_level", "_block")


def overlapping_pairs(
    left: DataFrame,
    right: DataFrame,
    key: str = "master_id",
    left_cols: tuple[str, str] = ("start_ts", "end_ts"),
    right_cols: tuple[str, str] = ("slot_start", "slot_end"),
) -> DataFrame:
    """Pairs of left and right rows with equal ``key`` whose half-open intervals overlap.

    Column names of the two sides must be distinct apart from ``key``. Rows with
    a null key or an empty interval take no part.
    """
    left_first = starts_within(left, right, key, left_cols, right_cols)
    right_first = starts_within(right, left, key, right_cols, left_cols)
    return left_first.unionByName(right_first.where(F.col(right_cols[0]) < F.col(left_cols[0])))


def count_overlaps(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row, ``pairs``: how many pairs of rows with equal ``keys`` overlap, without forming them.

    Starts and ends are put in one order of time, an end before a start at the
    same instant. Of the rows that started before a start, those that also ended
    do not overlap it, so the places of a key's ``n`` starts, counted from 0, add
    up to ``n * (n - 1)`` less the overlapping pairs.
    """
    events = usable(intervals, keys[0]).select(
        *keys,
        F.inline(
            F.array(
                F.struct(F.col("start_ts").alias("_t"), F.lit(1).alias("_kind")),
                F.struct(F.col("end_ts").alias("_t"), F.lit(0).alias("_kind")),
            )
        ),
    )
    day = F.floor(F.unix_micros("_t") / DAY_MICROS)
    starts = count_before(events, keys, ["_t", "_kind"], day, "_place").where("_kind = 1")
    per_key = starts.groupBy(*keys).agg(F.count("*").alias("n"), F.sum("_place").alias("places"))
    return per_key.agg(F.coalesce(F.sum(F.expr("n * (n - 1) - places")), F.lit(0)).alias("pairs"))


def overlap_flags(
    probes: DataFrame, intervals: DataFrame, key: str = "master_id", probe_id: str = "seq"
) -> DataFrame:
    """``probe_id`` of each probe whose interval overlaps at least one interval of the same key.

    Only existence is needed, so no pairs are formed. Probes and intervals go
    into one stream per key ordered by time: an interval at its start, a probe
    at its end, and a probe before an interval at the same instant. A probe
    [s, e) overlaps something exactly when the largest end among the intervals
    that start before e is greater than s. That running maximum is computed
    per key and day (``slotwise.plans.prefix``), so a key with a huge schedule
    is spread over many tasks. Null keys and intervals with end <= start take
    no part, as in ``overlapping_pairs``.
    """
    p = usable(probes, key).select(
        key,
        F.col(probe_id).alias("_probe"),
        F.unix_micros("end_ts").alias("_t"),
        F.lit(0).alias("_kind"),
        F.unix_micros("start_ts").alias("_s"),
        F.lit(None).cast("long").alias("_end"),
    )
    i = usable(intervals, key).select(
        key,
        F.lit(None).cast(probes.schema[probe_id].dataType).alias("_probe"),
        F.unix_micros("start_ts").alias("_t"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast("long").alias("_s"),
        F.unix_micros("end_ts").alias("_end"),
    )
    day = F.floor(F.col("_t") / DAY_MICROS)
    reach = max_before(p.unionByName(i), [key], ["_t", "_kind"], day, "_end", "_reach")
    return reach.where((F.col("_kind") == 0) & (F.col("_reach") > F.col("_s"))).select(
        F.col("_probe").alias(probe_id)
    )
