"""Reviews: eligibility, admission, newest reviews and rating summaries.

A review is eligible when it names a completed appointment of the same client
at the same salon. Each appointment takes at most one review.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotwise.plans.publish import publish_tables
from slotwise.schema import STATUS_COMPLETED
from slotwise.session import use_utc, work_dir
from slotwise.sources.tables import Tables, load_tables


def valid_rating():
    """Ratings count only from 1 to 5 stars."""
    return F.col("rating").between(1, 5)


def eligibility(t: Tables) -> DataFrame:
    """Each review with ``eligible`` and the first reason it fails, in rule order."""
    a = t.appointments.select(
        F.col("id").alias("appointment_id"),
        F.col("client_id").alias("_a_client"),
        F.col("salon_id").alias("_a_salon"),
        F.col("status").alias("_a_status"),
        F.lit(True).alias("_a_found"),
    )
    r = t.reviews.join(a, "appointment_id", "left")
    reason = (
        F.when(F.col("appointment_id").isNull() | F.col("client_id").isNull(), F.lit("null_key"))
        .when(F.col("_a_found").isNull(), F.lit("no_appointment"))
        .when(F.col("_a_client").isNull() | (F.col("_a_client") != F.col("client_id")), F.lit("wrong_client"))
        .when(F.col("_a_salon").isNull() | (F.col("_a_salon") != F.col("salon_id")), F.lit("wrong_salon"))
        .when(F.col("_a_status").isNull() | (F.col("_a_status") != STATUS_COMPLETED), F.lit("not_completed"))
    )
    return r.withColumn("reason", reason).withColumn("eligible", F.col("reason").isNull())


def review_eligibility(spark: SparkSession, path: str) -> DataFrame:
    """Whether each review follows a completed visit of the same client at the same salon, and why not."""
    use_utc(spark)
    return eligibility(load_tables(spark, path)).select(F.col("id").alias("review_id"), "eligible", "reason")


REVIEW_ELIGIBILITY_SQL = """
SELECT r.id AS review_id, reason IS NULL AS eligible, reason FROM (
  SELECT r.id, CASE WHEN r.appointment_id IS NULL OR r.client_id IS NULL THEN 'null_key'
    WHEN a.id IS NULL THEN 'no_appointment'
    WHEN a.client_id IS DISTINCT FROM r.client_id THEN 'wrong_client'
    WHEN a.salon_id IS DISTINCT FROM r.salon_id THEN 'wrong_salon'
    WHEN a.status IS DISTINCT FROM 'завершена' THEN 'not_completed' END AS reason
  FROM reviews r LEFT JOIN appointments a ON a.id = r.appointment_id) r
"""


def admit(t: Tables) -> DataFrame:
    """Review submissions decided in id order: a valid rating, a completed visit, one review per appointment."""
    a = t.appointments.where(F.col("status") == STATUS_COMPLETED).select(
        F.col("id").alias("appointment_id"),
        F.col("client_id").alias("_a_client"),
        F.col("salon_id").alias("_a_salon"),
    )
    visit = F.col("_a_client").isNotNull()
    r = t.reviews.join(
        a,
        (t.reviews.appointment_id == a.appointment_id)
        & (t.reviews.client_id == a._a_client)
        & (t.reviews.salon_id == a._a_salon),
        "left",
    ).drop(a.appointment_id)
    r = r.withColumn(
        "_own",
        F.when(~valid_rating(), F.lit("bad_rating")).when(~visit, F.lit("no_completed_visit")).otherwise(F.lit("ok")),
    )
    first = r.where(F.col("_own") == "ok").groupBy("appointment_id").agg(F.min("id").alias("_first"))
    outcome = (
        F.when(F.col("_own") != "ok", F.col("_own"))
        .when(F.col("id") == F.col("_first"), F.lit("accepted"))
        .otherwise(F.lit("duplicate_review"))
    )
    return r.join(first, "appointment_id", "left").withColumn("outcome", outcome)


def admit_reviews(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Decide every review submission and publish the accepted reviews."""
    use_utc(spark)
    t = load_tables(spark, path)
    out = out or work_dir(spark, "admit_reviews")
    decided = admit(t).select(*t.reviews.columns, "outcome")
    decisions_path = f"{out}/decisions"
    decided.write.parquet(decisions_path)
    decisions = spark.read.parquet(decisions_path)
    accepted = decisions.where(F.col("outcome") == "accepted").select(*t.reviews.columns)
    publish_tables(spark, {"reviews": accepted}, f"{out}/tables")
    return decisions.select(F.col("id").alias("review_id"), "outcome")


ADMIT_REVIEWS_SQL = """
WITH r AS (
  SELECT r.id, r.appointment_id,
    CASE WHEN r.rating NOT BETWEEN 1 AND 5 THEN 'bad_rating'
         WHEN NOT EXISTS (SELECT 1 FROM appointments a WHERE a.id = r.appointment_id AND a.client_id = r.client_id
                          AND a.salon_id = r.salon_id AND a.status = 'завершена') THEN 'no_completed_visit'
         ELSE 'ok' END AS own
  FROM reviews r)
SELECT id AS review_id,
  CASE WHEN own <> 'ok' THEN own
       WHEN id = min(CASE WHEN own = 'ok' THEN id END) OVER (PARTITION BY appointment_id) THEN 'accepted'
       ELSE 'duplicate_review' END AS outcome
FROM r
"""


def latest_reviews_per_salon(spark: SparkSession, path: str, k: int = 5) -> DataFrame:
    """The k newest reviews of every salon (ties by higher id)."""
    use_utc(spark)
    r = load_tables(spark, path).reviews
    w = Window.partitionBy("salon_id").orderBy(F.desc("created_at"), F.desc("id"))
    return (
        r.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("salon_id", "rank", F.col("id").alias("review_id"), "rating", "comment", "created_at")
    )


LATEST_REVIEWS_PER_SALON_SQL = """
SELECT salon_id, rank::INTEGER AS rank, id AS review_id, rating, comment, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY salon_id ORDER BY created_at DESC, id DESC) AS rank FROM reviews)
WHERE rank <= 5
"""


def salon_rating_summary(spark: SparkSession, path: str) -> DataFrame:
    """Per salon: valid ratings, their mean, a count per star and the latest review time."""
    use_utc(spark)
    r = load_tables(spark, path).reviews.where(valid_rating())
    stars = [F.count_if(F.col("rating") == i).alias(f"stars_{i}") for i in range(1, 6)]
    return r.groupBy("salon_id").agg(
        F.count("*").alias("reviews"),
        F.avg("rating").alias("avg_rating"),
        *stars,
        F.max("created_at").alias("last_review_at"),
    )


SALON_RATING_SUMMARY_SQL = """
SELECT salon_id, count(*) AS reviews, avg(rating) AS avg_rating,
  count(*) FILTER (WHERE rating = 1) AS stars_1, count(*) FILTER (WHERE rating = 2) AS stars_2,
  count(*) FILTER (WHERE rating = 3) AS stars_3, count(*) FILTER (WHERE rating = 4) AS stars_4,
  count(*) FILTER (WHERE rating = 5) AS stars_5, max(created_at) AS last_review_at
FROM reviews WHERE rating BETWEEN 1 AND 5 GROUP BY salon_id
"""


def master_rating_summary(spark: SparkSession, path: str) -> DataFrame:
    """Per master: valid ratings on reviews of the master's appointments, their mean and low ratings."""
    use_utc(spark)
    t = load_tables(spark, path)
    a = t.appointments.select(F.col("id").alias("appointment_id"), "master_id")
    r = t.reviews.where(valid_rating()).join(a, "appointment_id")
    return r.groupBy("master_id").agg(
        F.count("*").alias("reviews"),
        F.avg("rating").alias("avg_rating"),
        F.count_if(F.col("rating") <= 2).alias("low_ratings"),
    )


MASTER_RATING_SUMMARY_SQL = """
SELECT a.master_id, count(*) AS reviews, avg(r.rating) AS avg_rating,
       count(*) FILTER (WHERE r.rating <= 2) AS low_ratings
FROM reviews r JOIN appointments a ON a.id = r.appointment_id
WHERE r.rating BETWEEN 1 AND 5 GROUP BY a.master_id
"""


def unreviewed_completed_appointments(spark: SparkSession, path: str) -> DataFrame:
    """Completed appointments that no review refers to yet."""
    use_utc(spark)
    t = load_tables(spark, path)
    reviewed = t.reviews.where(F.col("appointment_id").isNotNull()).select(F.col("appointment_id").alias("id"))
    return (
        t.appointments.where(F.col("status") == STATUS_COMPLETED)
        .join(reviewed, "id", "left_anti")
        .select(F.col("id").alias("appointment_id"), "client_id", "salon_id")
    )


UNREVIEWED_COMPLETED_APPOINTMENTS_SQL = """
SELECT a.id AS appointment_id, a.client_id, a.salon_id FROM appointments a
WHERE a.status = 'завершена' AND NOT EXISTS (SELECT 1 FROM reviews r WHERE r.appointment_id = a.id)
"""
