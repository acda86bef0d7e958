"""Move finished appointments out of the working tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.functions.timeparams import instant
from slotwise.plans.publish import exists, publish_tables
from slotwise.schema import SCHEMAS, STATUS_CANCELLED, STATUS_COMPLETED
from slotwise.session import use_utc, work_dir
from slotwise.sources.tables import load_tables, table_path


def archive_old_appointments(
    spark: SparkSession, path: str, cutoff="2024-07-01 00:00:00", out: str | None = None
) -> DataFrame:
    """Move finished appointments and their slots to archive tables; their reviews stay, without the link.

    A slot that a remaining appointment uses stays too. The archive tables are
    published with the working ones. If ``path`` has archive tables already, the
    new ones continue them.
    """
    use_utc(spark)
    t = load_tables(spark, path)
    out = out or work_dir(spark, "archive_old_appointments")
    over = t.slots.where(F.col("end_ts") <= instant(cutoff)).select(F.col("id").alias("slot_id")).distinct()
    finished = t.appointments.where(F.col("status").isin(STATUS_CANCELLED, STATUS_COMPLETED)).join(over, "slot_id", "left_semi")
    staying = t.appointments.join(finished.select("id").distinct(), "id", "left_anti")
    in_use = staying.select("slot_id").distinct().withColumn("in_use", F.lit(True))
    links = t.reviews.groupBy(F.col("appointment_id").alias("id")).agg(F.count("*").alias("reviews"))
    gone = finished.select("id", "slot_id").join(in_use, "slot_id", "left").join(links, "id", "left")
    gone = gone.select(
        F.col("id").alias("appointment_id"),
        "slot_id",
        F.col("in_use").isNull().alias("slot_archived"),
        F.coalesce("reviews", F.lit(0)).alias("reviews"),
    )
    gone.write.parquet(f"{out}/decisions")
    gone = spark.read.parquet(f"{out}/decisions")

    ids = gone.select(F.col("appointment_id").alias("id")).distinct()
    slot_ids = gone.where("slot_archived").select(F.col("slot_id").alias("id")).distinct()
    unlinked = ids.select(F.col("id").alias("appointment_id"), F.lit(True).alias("unlinked"))
    reviews = t.reviews.join(unlinked, "appointment_id", "left").withColumn(
        "appointment_id", F.when(F.col("unlinked").isNull(), F.col("appointment_id"))
    )
    tables = {"reviews": reviews.select(t.reviews.columns)}
    for name, moved in (("appointments", ids), ("schedule_slots", slot_ids)):
        tables[name] = t[name].join(moved, "id", "left_anti").select(t[name].columns)
        archived, stored = t[name].join(moved, "id", "left_semi").select(t[name].columns), table_path(path, f"archived_{name}")
        if exists(spark, stored):
            archived = spark.read.schema(SCHEMAS[name]).parquet(stored).unionByName(archived)
        tables[f"archived_{name}"] = archived
    publish_tables(spark, tables, f"{out}/tables")
    return gone


ARCHIVE_OLD_APPOINTMENTS_SQL = """
WITH gone AS (
  SELECT id, slot_id FROM appointments WHERE status IN ('отменена', 'завершена')
    AND slot_id IN (SELECT id FROM schedule_slots WHERE end_ts <= TIMESTAMPTZ '2024-07-01 00:00:00+00')
)
SELECT id AS appointment_id, slot_id,
       slot_id NOT IN (SELECT slot_id FROM appointments WHERE id NOT IN (SELECT id FROM gone)) AS slot_archived,
       (SELECT count(*) FROM reviews r WHERE r.appointment_id = g.id) AS reviews
FROM gone g
"""
