"""Deletes with the schema's cascade and restrict rules.

Every request is judged against the same starting tables. Appointments are
never deleted: any appointment that still references a row (directly, or
through a master or slot that would cascade) blocks its deletion. Blocker sets
are distinct key lists computed with joins, then matched to requests with
left joins, so no per-request loop or driver collection is involved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.plans.publish import publish_tables
from slotwise.session import use_utc, work_dir
from slotwise.sources.tables import Tables, load_tables


def _count_by(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.groupBy(key).agg(F.count("*").alias(name))


def salon_blockers(t: Tables) -> DataFrame:
    """Salons referenced by an appointment directly, through a master, or through a master's slot."""
    masters = t.masters.select(F.col("id").alias("master_id"), "salon_id")
    slot_salon = t.slots.select(F.col("id").alias("slot_id"), "master_id").join(masters, "master_id").select(
        "slot_id", "salon_id"
    )
    a = t.appointments
    direct = a.select("salon_id")
    via_master = a.select("master_id").join(masters, "master_id").select("salon_id")
    via_slot = a.select("slot_id").join(slot_salon, "slot_id").select("salon_id")
    return direct.unionByName(via_master).unionByName(via_slot).distinct()


def decide_salon_deletes(t: Tables) -> DataFrame:
    masters = t.masters.select(F.col("id").alias("master_id"), "salon_id")
    slots_per_salon = _count_by(t.slots.join(masters, "master_id"), "salon_id", "_slots")
    blocked = salon_blockers(t).withColumn("_blocked", F.lit(True))
    r = (
        t.salons.select(F.col("id").alias("salon_id"))
        .join(blocked, "salon_id", "left")
        .join(_count_by(t.masters, "salon_id", "_masters"), "salon_id", "left")
        .join(slots_per_salon, "salon_id", "left")
        .join(_count_by(t.offerings, "salon_id", "_offerings"), "salon_id", "left")
        .join(_count_by(t.reviews, "salon_id", "_reviews"), "salon_id", "left")
    )
    deleted = F.col("_blocked").isNull()

    def removed(c):
        return F.when(deleted, F.coalesce(F.col(c), F.lit(0))).otherwise(F.lit(0)).cast("bigint")

    return r.select(
        "salon_id",
        F.when(deleted, F.lit("deleted")).otherwise(F.lit("blocked_by_appointment")).alias("outcome"),
        removed("_masters").alias("masters"),
        removed("_slots").alias("slots"),
        removed("_offerings").alias("offerings"),
        removed("_reviews").alias("reviews"),
    )


def delete_salons_cascade(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Delete every salon that no appointment holds, with its masters, slots, offerings and reviews."""
    use_utc(spark)
    t = load_tables(spark, path)
    out = out or work_dir(spark, "delete_salons_cascade")
    decide_salon_deletes(t).write.parquet(f"{out}/decisions")
    decisions = spark.read.parquet(f"{out}/decisions")
    gone = decisions.where(F.col("outcome") == "deleted").select("salon_id")
    gone_masters = t.masters.join(gone, "salon_id", "left_semi").select(F.col("id").alias("master_id"))
    publish_tables(
        spark,
        {
            "salons": t.salons.join(gone.withColumnRenamed("salon_id", "id"), "id", "left_anti"),
            "masters": t.masters.join(gone, "salon_id", "left_anti"),
            "schedule_slots": t.slots.join(gone_masters, "master_id", "left_anti"),
            "salon_services": t.offerings.join(gone, "salon_id", "left_anti"),
            "reviews": t.reviews.join(gone, "salon_id", "left_anti"),
        },
        f"{out}/tables",
    )
    return decisions


DELETE_SALONS_CASCADE_SQL = """
WITH blocked AS (
  SELECT salon_id FROM appointments
  UNION SELECT m.salon_id FROM appointments a JOIN masters m ON m.id = a.master_id
  UNION SELECT m.salon_id FROM appointments a JOIN schedule_slots s ON s.id = a.slot_id JOIN masters m ON m.id = s.master_id),
r AS (SELECT s.id AS salon_id, s.id IN (SELECT salon_id FROM blocked WHERE salon_id IS NOT NULL) AS b FROM salons s)
SELECT salon_id, CASE WHEN b THEN 'blocked_by_appointment' ELSE 'deleted' END AS outcome,
  CASE WHEN b THEN 0 ELSE (SELECT count(*) FROM masters m WHERE m.salon_id = r.salon_id) END AS masters,
  CASE WHEN b THEN 0 ELSE (SELECT count(*) FROM schedule_slots s JOIN masters m ON m.id = s.master_id
                          WHERE m.salon_id = r.salon_id) END AS slots,
  CASE WHEN b THEN 0 ELSE (SELECT count(*) FROM salon_services o WHERE o.salon_id = r.salon_id) END AS offerings,
  CASE WHEN b THEN 0 ELSE (SELECT count(*) FROM reviews v WHERE v.salon_id = r.salon_id) END AS reviews
FROM r
"""


def decide_master_deletes(t: Tables) -> DataFrame:
    slot_master = t.slots.select(F.col("id").alias("slot_id"), "master_id")
    a = t.appointments
    blocked = (
        a.select("master_id")
        .unionByName(a.select("slot_id").join(slot_master, "slot_id").select("master_id"))
        .distinct()
        .withColumn("_blocked", F.lit(True))
    )
    r = (
        t.masters.where(~F.col("active"))
        .select(F.col("id").alias("master_id"))
        .join(blocked, "master_id", "left")
        .join(_count_by(t.slots, "master_id", "_slots"), "master_id", "left")
    )
    deleted = F.col("_blocked").isNull()
    return r.select(
        "master_id",
        F.when(deleted, F.lit("deleted")).otherwise(F.lit("blocked_by_appointment")).alias("outcome"),
        F.when(deleted, F.coalesce("_slots", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("slots"),
    )


def delete_masters_cascade(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Delete every inactive master that no appointment holds, with the master's slots."""
    use_utc(spark)
    t = load_tables(spark, path)
    out = out or work_dir(spark, "delete_masters_cascade")
    decide_master_deletes(t).write.parquet(f"{out}/decisions")
    decisions = spark.read.parquet(f"{out}/decisions")
    gone = decisions.where(F.col("outcome") == "deleted").select("master_id")
    publish_tables(
        spark,
        {
            "masters": t.masters.join(gone.withColumnRenamed("master_id", "id"), "id", "left_anti"),
            "schedule_slots": t.slots.join(gone, "master_id", "left_anti"),
        },
        f"{out}/tables",
    )
    return decisions


DELETE_MASTERS_CASCADE_SQL = """
WITH blocked AS (
  SELECT master_id FROM appointments
  UNION SELECT s.master_id FROM appointments a JOIN schedule_slots s ON s.id = a.slot_id)
SELECT m.id AS master_id,
  CASE WHEN m.id IN (SELECT master_id FROM blocked WHERE master_id IS NOT NULL) THEN 'blocked_by_appointment'
       ELSE 'deleted' END AS outcome,
  CASE WHEN m.id IN (SELECT master_id FROM blocked WHERE master_id IS NOT NULL) THEN 0
       ELSE (SELECT count(*) FROM schedule_slots s WHERE s.master_id = m.id) END AS slots
FROM masters m WHERE NOT m.active
"""


def decide_service_deletes(t: Tables) -> DataFrame:
    blocked = t.appointments.select("service_id").distinct().withColumn("_blocked", F.lit(True))
    r = (
        t.services.select(F.col("id").alias("service_id"))
        .join(blocked, "service_id", "left")
        .join(_count_by(t.offerings, "service_id", "_offerings"), "service_id", "left")
    )
    deleted = F.col("_blocked").isNull()
    return r.select(
        "service_id",
        F.when(deleted, F.lit("deleted")).otherwise(F.lit("blocked_by_appointment")).alias("outcome"),
        F.when(deleted, F.coalesce("_offerings", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("offerings"),
    )


def delete_services_cascade(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Delete every service that no appointment references, with its offerings."""
    use_utc(spark)
    t = load_tables(spark, path)
    out = out or work_dir(spark, "delete_services_cascade")
    decide_service_deletes(t).write.parquet(f"{out}/decisions")
    decisions = spark.read.parquet(f"{out}/decisions")
    gone = decisions.where(F.col("outcome") == "deleted").select("service_id")
    publish_tables(
        spark,
        {
            "services": t.services.join(gone.withColumnRenamed("service_id", "id"), "id", "left_anti"),
            "salon_services": t.offerings.join(gone, "service_id", "left_anti"),
        },
        f"{out}/tables",
    )
    return decisions


DELETE_SERVICES_CASCADE_SQL = """
SELECT v.id AS service_id,
  CASE WHEN EXISTS (SELECT 1 FROM appointments a WHERE a.service_id = v.id) THEN 'blocked_by_appointment'
       ELSE 'deleted' END AS outcome,
  CASE WHEN EXISTS (SELECT 1 FROM appointments a WHERE a.service_id = v.id) THEN 0
       ELSE (SELECT count(*) FROM salon_services o WHERE o.service_id = v.id) END AS offerings
FROM services v
"""
