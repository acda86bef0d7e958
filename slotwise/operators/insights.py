"""Business reports over bookings: revenue, demand, lateness, staff and salon scorecards.

All reports are aggregations that Spark combines map-side before shuffling,
so a salon or client that owns a large share of the rows costs one partial
aggregate per task, not one oversized group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotwise.functions.timeparams import DEFAULT_AS_OF, DEFAULT_TZ, instant
from slotwise.operators.bookings import requests_of
from slotwise.schema import OPEN_STATUSES, STATUS_CANCELLED, STATUS_COMPLETED
from slotwise.session import use_utc
from slotwise.sources.tables import Tables, load_tables, read_feed

# Sketch size for approximate distinct counts: 2^14 buckets, about 0.8% standard error.
HLL_LG_K = 14


def approx_distinct_clients_per_salon(spark: SparkSession, path: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per salon: exact appointment rows and an HLL estimate of distinct clients, in one pass.

    The sketch stores exact coupons while a salon has few clients, so small
    counts come out exact; large ones are within a few standard errors.
    """
    use_utc(spark)
    a = load_tables(spark, path).appointments
    return a.groupBy("salon_id").agg(
        F.count("*").alias("appointments"),
        F.hll_sketch_estimate(F.hll_sketch_agg("client_id", lg_k)).cast("double").alias("distinct_clients"),
    )


def pair_prices(t: Tables) -> DataFrame:
    """The effective price of each offered (salon, service) pair; a pair stored twice takes its lowest."""
    services = t.services.select(F.col("id").alias("service_id"), "base_price")
    return (
        t.offerings.join(services, "service_id")
        .groupBy("salon_id", "service_id")
        .agg(F.min(F.coalesce("price", "base_price")).alias("pair_price"))
    )


def monthly_revenue_by_salon(spark: SparkSession, path: str) -> DataFrame:
    """Per salon and UTC month of the visit: completed visits and revenue at current prices."""
    use_utc(spark)
    t = load_tables(spark, path)
    slots = t.slots.select(F.col("id").alias("slot_id"), "start_ts")
    services = t.services.select(F.col("id").alias("service_id"), "base_price")
    visits = (
        t.appointments.where(F.col("status") == STATUS_COMPLETED)
        .join(slots, "slot_id")
        .join(pair_prices(t), ["salon_id", "service_id"], "left")
        .join(services, "service_id", "left")
    )
    price = F.coalesce("pair_price", "base_price", F.lit(0).cast("decimal(10,2)"))
    return visits.groupBy("salon_id", F.trunc(F.to_date("start_ts"), "month").alias("month")).agg(
        F.count("*").alias("visits"), F.sum(price).cast("decimal(20,2)").alias("revenue")
    )


MONTHLY_REVENUE_BY_SALON_SQL = """
WITH pp AS (SELECT o.salon_id, o.service_id, min(COALESCE(o.price, v.base_price)) AS pp
            FROM salon_services o JOIN services v ON v.id = o.service_id GROUP BY 1, 2)
SELECT a.salon_id, CAST(date_trunc('month', s.start_ts) AS DATE) AS month, count(*) AS visits,
       CAST(sum(COALESCE(pp.pp, v.base_price, 0)) AS DECIMAL(20,2)) AS revenue
FROM appointments a JOIN schedule_slots s ON s.id = a.slot_id
LEFT JOIN pp ON pp.salon_id = a.salon_id AND pp.service_id = a.service_id
LEFT JOIN services v ON v.id = a.service_id
WHERE a.status = 'завершена' GROUP BY 1, 2
"""


def top_services_by_city(spark: SparkSession, path: str, k: int = 5) -> DataFrame:
    """The k services with the most completed visits in each city (ties by lower service id)."""
    use_utc(spark)
    t = load_tables(spark, path)
    salons = t.salons.select(F.col("id").alias("salon_id"), "city")
    services = t.services.select(F.col("id").alias("service_id"), F.col("name").alias("service_name"))
    counts = (
        t.appointments.where(F.col("status") == STATUS_COMPLETED)
        .join(salons, "salon_id")
        .join(services, "service_id")
        .groupBy("city", "service_id")
        .agg(F.count("*").alias("visits"), F.first("service_name").alias("service_name"))
    )
    w = Window.partitionBy("city").orderBy(F.desc("visits"), "service_id")
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("city", "rank", "service_id", "service_name", "visits")
    )


TOP_SERVICES_BY_CITY_SQL = """
SELECT city, rank::INTEGER AS rank, service_id, service_name, visits FROM (
  SELECT s.city, a.service_id, any_value(v.name) AS service_name, count(*) AS visits,
         row_number() OVER (PARTITION BY s.city ORDER BY count(*) DESC, a.service_id) AS rank
  FROM appointments a JOIN salons s ON s.id = a.salon_id JOIN services v ON v.id = a.service_id
  WHERE a.status = 'завершена' GROUP BY s.city, a.service_id)
WHERE rank <= 5
"""


def hourly_demand_profile(spark: SparkSession, path: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Book requests by local weekday (1 = Monday) and hour of the requested slot's start."""
    use_utc(spark)
    t = load_tables(spark, path)
    books = requests_of(read_feed(spark, path, "booking_commands"), "book")
    slots = t.slots.select(F.col("id").alias("slot_id"), "start_ts")
    local = F.from_utc_timestamp(F.col("start_ts"), tz)
    return (
        books.join(slots, "slot_id")
        .groupBy((F.weekday(local) + 1).alias("weekday"), F.hour(local).alias("hour"))
        .agg(
            F.count("*").alias("requests"),
            F.countDistinct("slot_id").alias("slots"),
            F.countDistinct("client_id").alias("clients"),
        )
    )


HOURLY_DEMAND_PROFILE_SQL = """
SELECT isodow(timezone('Europe/Moscow', s.start_ts))::INTEGER AS weekday,
       hour(timezone('Europe/Moscow', s.start_ts))::INTEGER AS hour,
       count(*) AS requests, count(DISTINCT c.slot_id) AS slots, count(DISTINCT c.client_id) AS clients
FROM (SELECT DISTINCT * FROM booking_commands WHERE lower(trim(action)) = 'book') c
JOIN schedule_slots s ON s.id = c.slot_id GROUP BY 1, 2
"""


def salon_scorecard(spark: SparkSession, path: str) -> DataFrame:
    """One line per salon: catalog size, active staff, schedule size, bookings, cancellations and rating."""
    use_utc(spark)
    t = load_tables(spark, path)
    masters = t.masters.select(F.col("id").alias("master_id"), "salon_id")
    offerings = t.offerings.groupBy("salon_id").agg(F.countDistinct("service_id").alias("offerings"))
    staff = t.masters.groupBy("salon_id").agg(F.count_if(F.col("active")).alias("active_masters"))
    slots = (
        t.slots.where(F.col("start_ts") < F.col("end_ts"))
        .join(masters, "master_id")
        .groupBy("salon_id")
        .agg(F.count("*").alias("slots"))
    )
    bookings = t.appointments.groupBy("salon_id").agg(
        F.count("*").alias("appointments"), F.count_if(F.col("status") == STATUS_CANCELLED).alias("cancelled")
    )
    ratings = (
        t.reviews.where(F.col("rating").between(1, 5)).groupBy("salon_id").agg(F.avg("rating").alias("avg_rating"))
    )
    r = t.salons.select(F.col("id").alias("salon_id"))
    for part in (offerings, staff, slots, bookings, ratings):
        r = r.join(part, "salon_id", "left")
    counts = ["offerings", "active_masters", "slots", "appointments", "cancelled"]
    return r.select(
        "salon_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts], "avg_rating"
    )


SALON_SCORECARD_SQL = """
SELECT s.id AS salon_id,
  (SELECT count(DISTINCT service_id) FROM salon_services o WHERE o.salon_id = s.id) AS offerings,
  (SELECT count(*) FROM masters m WHERE m.salon_id = s.id AND m.active) AS active_masters,
  (SELECT count(*) FROM schedule_slots sl JOIN masters m ON m.id = sl.master_id
     WHERE m.salon_id = s.id AND sl.start_ts < sl.end_ts) AS slots,
  (SELECT count(*) FROM appointments a WHERE a.salon_id = s.id) AS appointments,
  (SELECT count(*) FROM appointments a WHERE a.salon_id = s.id AND a.status = 'отменена') AS cancelled,
  (SELECT avg(rating) FROM reviews r WHERE r.salon_id = s.id AND r.rating BETWEEN 1 AND 5) AS avg_rating
FROM salons s
"""


def late_command_report(spark: SparkSession, path: str, threshold_s: int = 3600) -> DataFrame:
    """Per salon and UTC day of arrival: commands, late commands and the worst lateness in seconds."""
    use_utc(spark)
    c = read_feed(spark, path, "booking_commands").dropDuplicates(["seq"]).where(F.col("salon_id").isNotNull())
    lateness = F.floor((F.unix_micros("received_at") - F.unix_micros("event_ts")) / F.lit(1_000_000)).cast("bigint")
    return (
        c.withColumn("_late", lateness)
        .groupBy("salon_id", F.to_date("received_at").alias("day"))
        .agg(
            F.count("*").alias("commands"),
            F.count_if(F.col("_late") > threshold_s).alias("late"),
            F.max("_late").alias("max_lateness_s"),
        )
    )


LATE_COMMAND_REPORT_SQL = """
SELECT salon_id, CAST(received_at AS DATE) AS day, count(*) AS commands,
       count(*) FILTER (WHERE l > 3600) AS late, max(l) AS max_lateness_s
FROM (SELECT DISTINCT *, (epoch_us(received_at) - epoch_us(event_ts)) // 1000000 AS l FROM booking_commands)
WHERE salon_id IS NOT NULL GROUP BY 1, 2
"""


def inactive_masters_with_future_bookings(spark: SparkSession, path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Inactive masters still holding open bookings on slots that have not started."""
    use_utc(spark)
    t = load_tables(spark, path)
    slots = t.slots.select(F.col("id").alias("slot_id"), "start_ts").where(F.col("start_ts") >= instant(as_of))
    bookings = t.appointments.where(F.col("status").isin(*OPEN_STATUSES)).join(slots, "slot_id")
    per_master = bookings.groupBy("master_id").agg(
        F.count("*").alias("bookings"), F.min("start_ts").alias("first_start")
    )
    masters = t.masters.where(~F.col("active")).select(F.col("id").alias("master_id"), "salon_id")
    return masters.join(per_master, "master_id").select("master_id", "salon_id", "bookings", "first_start")


INACTIVE_MASTERS_WITH_FUTURE_BOOKINGS_SQL = """
SELECT m.id AS master_id, m.salon_id, count(*) AS bookings, min(s.start_ts) AS first_start
FROM masters m JOIN appointments a ON a.master_id = m.id JOIN schedule_slots s ON s.id = a.slot_id
WHERE NOT m.active AND a.status IN ('ожидает подтверждения', 'подтверждена')
  AND s.start_ts >= TIMESTAMPTZ '2024-09-01 00:00:00+00'
GROUP BY m.id, m.salon_id
"""
