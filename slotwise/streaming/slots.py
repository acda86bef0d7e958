"""Admit proposed slots as a stream: each micro-batch is decided as a batch, in seq order.

A micro-batch of distinct candidates runs the batch admission job against the
stored schedule plus the slots that earlier batches admitted. Overlapping a
stored slot gives ``overlaps_existing``, overlapping a slot admitted earlier
gives ``overlaps_accepted``, and candidates within the batch are settled as in
the batch job. No per-master state lives in the stream: the next batch reads the
admitted slots of earlier ones (``slotwise.streaming.decisions``) with the same
interval join that it uses for stored slots, so a busy master is spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.operators.admission import decide_admissions
from slotwise.plans.publish import new_snapshot, publish_tables
from slotwise.session import use_utc, work_dir
from slotwise.sources.tables import load_tables
from slotwise.streaming.decisions import run_decisions
from slotwise.streaming.sources import feed_glob, read_feed_stream

DECISION_SCHEMA = "seq long, master_id long, start_ts timestamp, end_ts timestamp, outcome string, slot_id long"


def admitted_slots(decisions: DataFrame) -> DataFrame:
    """The schedule rows that accepted decisions add."""
    return decisions.where(F.col("outcome") == "accepted").select(
        F.col("slot_id").alias("id"), "master_id", "start_ts", "end_ts", F.lit(False).alias("is_booked")
    )


def slot_admission_stream(
    spark: SparkSession,
    path: str,
    source: str | None = None,
    out: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Admit proposed slots as they arrive and return all decisions.

    Running again with the same ``out`` decides only what arrived since. Every run
    publishes the schedule with all admitted slots appended as a new snapshot under
    ``<out>/tables``.
    """
    use_utc(spark)
    t = load_tables(spark, path)
    out = (out or work_dir(spark, "slot_admission_stream")).rstrip("/")
    source = source or feed_glob(path, "slot_candidates")
    base_id = int(t.slots.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0])

    def decide(candidates: DataFrame, earlier: DataFrame | None) -> DataFrame:
        return decide_admissions(t, candidates, None if earlier is None else admitted_slots(earlier), base_id)

    stream = read_feed_stream(spark, source, "slot_candidates", max_files_per_trigger)
    distinct = stream.dropDuplicates(["seq"])  # no watermark, which would drop new rows that arrive late
    decisions = run_decisions(distinct, decide, out, DECISION_SCHEMA)
    slots = t.slots.unionByName(admitted_slots(decisions))
    publish_tables(spark, {"schedule_slots": slots}, new_snapshot(f"{out}/tables"))
    return decisions.select("seq", "outcome", "slot_id")
