"""Visit patterns for planning: lead times, rebooking, review timing and schedule gaps.

These reports answer staffing and marketing questions from the booking
tables. Each is a distributed aggregation or a running value per key. Where a
value depends on a key's earlier or later rows (the next booking of a client
with a master, the latest end among a master's earlier slots of a day), it is
computed with ``slotwise.plans.prefix``, so one busy client or master is
spread over many tasks instead of being sorted in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotwise.functions.timeparams import DEFAULT_TZ
from slotwise.plans.prefix import last_before, max_before
from slotwise.schema import LIVE_STATUSES, STATUS_COMPLETED
from slotwise.session import use_utc
from slotwise.sources.tables import Tables, load_tables

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS
# Relative rank error of the lead-time quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def _hours(later: str, earlier: str):
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(HOUR_MICROS)


def _booked_slots(t: Tables) -> DataFrame:
    """Appointments with the start and end of their slot; an appointment without a stored slot has no time."""
    slots = t.slots.select(F.col("id").alias("slot_id"), "start_ts", "end_ts")
    return t.appointments.join(slots, "slot_id")


def booking_lead_time_profile(spark: SparkSession, path: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per salon and local weekday of the visit (1 = Monday): how many hours ahead clients book.

    Every booking with a slot and a creation time counts, whatever became of
    it. Quantiles are approximate (``percentile_approx``), which keeps a
    bounded sketch per group and merges sketches map-side. Bookings made after
    the visit started (negative lead) are counted separately.
    """
    use_utc(spark)
    a = _booked_slots(load_tables(spark, path)).where(F.col("created_at").isNotNull())
    lead = _hours("start_ts", "created_at")
    weekday = (F.weekday(F.from_utc_timestamp("start_ts", tz)) + 1).alias("weekday")
    q = F.percentile_approx(lead, [0.25, 0.5, 0.75, 0.9], QUANTILE_ACCURACY)
    return (
        a.groupBy("salon_id", weekday)
        .agg(
            F.count("*").alias("bookings"),
            F.count_if(lead < 0).alias("late_entries"),
            F.avg(lead).alias("mean_lead_h"),
            q.alias("_q"),
        )
        .select(
            "salon_id",
            "weekday",
            "bookings",
            "late_entries",
            "mean_lead_h",
            F.col("_q")[0].alias("p25_lead_h"),
            F.col("_q")[1].alias("median_lead_h"),
            F.col("_q")[2].alias("p75_lead_h"),
            F.col("_q")[3].alias("p90_lead_h"),
        )
    )


def next_live_start(visits: DataFrame, bookings: DataFrame) -> DataFrame:
    """For each visit, the start of the client's nearest later live booking with the same master.

    An as-of lookup: visits and bookings are put in one stream per (client,
    master) ordered by start, latest first. At an equal start a visit comes
    before the bookings, so it sees only strictly later starts. The nearest
    later start is then the last booking start seen before the visit.
    """
    keys = ["client_id", "master_id"]
    probes = visits.select(*keys, "visit_id", F.unix_micros("start_ts").alias("_t"), F.lit(0).alias("_kind"))
    events = bookings.select(*keys, F.lit(None).cast("long").alias("visit_id"), F.unix_micros("start_ts").alias("_t"), F.lit(1).alias("_kind"))
    both = (
        probes.unionByName(events)
        .withColumn("_neg_t", -F.col("_t"))
        .withColumn("_later", F.when(F.col("_kind") == 1, F.col("_t")))
    )
    bucket = F.floor(F.col("_neg_t") / F.lit(7 * DAY_MICROS))
    seen = last_before(both, keys, ["_neg_t", "_kind"], bucket, "_later", "_next_t")
    return seen.where(F.col("_kind") == 0).select("visit_id", F.timestamp_micros("_next_t").alias("next_start_ts"))


def master_rebooking_rate(spark: SparkSession, path: str, days: int = 60) -> DataFrame:
    """Per master: completed visits, and how many were followed by another live booking of the
    same client with the same master starting within ``days`` days after the visit started."""
    use_utc(spark)
    a = _booked_slots(load_tables(spark, path))
    keyed = F.col("client_id").isNotNull() & F.col("master_id").isNotNull()
    visits = a.where(F.col("status") == STATUS_COMPLETED).select(
        "master_id", "client_id", F.col("id").alias("visit_id"), "start_ts"
    )
    live = a.where(F.col("status").isin(*LIVE_STATUSES) & keyed).select("client_id", "master_id", "start_ts")
    nxt = next_live_start(visits.where(keyed), live)
    within = F.col("next_start_ts") <= F.col("start_ts") + F.make_dt_interval(F.lit(days))
    return (
        visits.join(nxt, "visit_id", "left")
        .groupBy("master_id")
        .agg(
            F.count("*").alias("completed_visits"),
            F.count_if(F.coalesce(within, F.lit(False))).alias("rebooked_visits"),
        )
        .withColumn("rebooking_rate", F.col("rebooked_visits") / F.col("completed_visits"))
    )


MASTER_REBOOKING_RATE_SQL = """
WITH a AS (SELECT a.*, s.start_ts FROM appointments a JOIN schedule_slots s ON s.id = a.slot_id),
v AS (
  SELECT v.master_id,
         EXISTS (SELECT 1 FROM a b
                 WHERE b.client_id = v.client_id AND b.master_id = v.master_id
                   AND b.status IN ('ожидает подтверждения', 'подтверждена', 'завершена')
                   AND b.start_ts > v.start_ts AND b.start_ts <= v.start_ts + INTERVAL 60 DAY) AS rebooked
  FROM a v WHERE v.status = 'завершена')
SELECT master_id, count(*) AS completed_visits, count(*) FILTER (WHERE rebooked) AS rebooked_visits,
       (count(*) FILTER (WHERE rebooked))::DOUBLE / count(*) AS rebooking_rate
FROM v GROUP BY master_id
"""


def review_response_latency(spark: SparkSession, path: str) -> DataFrame:
    """Per salon: reviews of completed visits and how long after the visit ended they came, in hours.

    A review is matched to its appointment by id; only completed visits with a
    stored slot count. Early reviews (before the slot ended) are counted apart
    and left out of the day and week shares.
    """
    use_utc(spark)
    t = load_tables(spark, path)
    visits = _booked_slots(t).where(F.col("status") == STATUS_COMPLETED).select(
        F.col("id").alias("appointment_id"), "end_ts"
    )
    r = t.reviews.select("salon_id", "appointment_id", "created_at").join(visits, "appointment_id")
    lag = _hours("created_at", "end_ts")
    return r.groupBy("salon_id").agg(
        F.count("*").alias("reviews"),
        F.count_if(lag < 0).alias("early_reviews"),
        F.count_if((lag >= 0) & (lag <= 24)).alias("within_1d"),
        F.count_if((lag >= 0) & (lag <= 24 * 7)).alias("within_7d"),
        F.avg(lag).alias("mean_latency_h"),
        F.min(lag).alias("min_latency_h"),
        F.max(lag).alias("max_latency_h"),
    )


REVIEW_RESPONSE_LATENCY_SQL = """
WITH r AS (
  SELECT r.salon_id, (epoch_us(r.created_at) - epoch_us(s.end_ts)) / 3600000000.0 AS lag
  FROM reviews r JOIN appointments a ON a.id = r.appointment_id JOIN schedule_slots s ON s.id = a.slot_id
  WHERE a.status = 'завершена')
SELECT salon_id, count(*) AS reviews, count(*) FILTER (WHERE lag < 0) AS early_reviews,
       count(*) FILTER (WHERE lag >= 0 AND lag <= 24) AS within_1d,
       count(*) FILTER (WHERE lag >= 0 AND lag <= 168) AS within_7d,
       avg(lag) AS mean_latency_h, min(lag) AS min_latency_h, max(lag) AS max_latency_h
FROM r GROUP BY salon_id
"""


def slot_gap_finder(spark: SparkSession, path: str, min_gap_min: int = 30, tz: str = DEFAULT_TZ) -> DataFrame:
    """Free gaps of at least ``min_gap_min`` minutes between an active master's slots on one local day.

    A gap runs from the latest end among the master's earlier slots of that
    day (by start, then id) to the next slot's start, so overlapping slots
    never open a gap. Time before the first slot and after the last is not a
    gap. Slots whose end is not after their start are ignored.
    """
    use_utc(spark)
    t = load_tables(spark, path)
    active = t.masters.where(F.col("active")).select(F.col("id").alias("master_id"))
    slots = (
        t.slots.where(F.col("start_ts") < F.col("end_ts"))
        .join(active, "master_id", "left_semi")
        .select("master_id", F.col("id").alias("slot_id"), "start_ts", "end_ts")
        .withColumn("day", F.to_date(F.from_utc_timestamp("start_ts", tz)))
    )
    hour = F.floor(F.unix_micros("start_ts") / F.lit(HOUR_MICROS))
    reach = max_before(slots, ["master_id", "day"], ["start_ts", "slot_id"], hour, "end_ts", "gap_start")
    gap = (F.unix_micros("start_ts") - F.unix_micros("gap_start")) / F.lit(60_000_000)
    return reach.where(gap >= min_gap_min).select(
        "master_id",
        "day",
        "gap_start",
        F.col("start_ts").alias("gap_end"),
        gap.alias("gap_min"),
        F.col("slot_id").alias("next_slot_id"),
    )


SLOT_GAP_FINDER_SQL = """
WITH s AS (
  SELECT s.master_id, s.id AS slot_id, s.start_ts, CAST(timezone('Europe/Moscow', s.start_ts) AS DATE) AS day
       , max(s.end_ts) OVER (PARTITION BY s.master_id, CAST(timezone('Europe/Moscow', s.start_ts) AS DATE)
                             ORDER BY s.start_ts, s.id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap_start
  FROM schedule_slots s
  WHERE s.start_ts < s.end_ts AND EXISTS (SELECT 1 FROM masters m WHERE m.id = s.master_id AND m.active))
SELECT master_id, day, gap_start, start_ts AS gap_end,
       (epoch_us(start_ts) - epoch_us(gap_start)) / 60000000.0 AS gap_min, slot_id AS next_slot_id
FROM s WHERE (epoch_us(start_ts) - epoch_us(gap_start)) / 60000000.0 >= 30
"""


def retention_cohorts(visits: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Monthly cohorts of ``visits`` rows (``client_id``, ``start_ts``).

    A client's cohort is the local month of their first visit. For each cohort
    and each later month offset, counts the clients with a visit in that month.
    Visits are first reduced to distinct (client, month) pairs, which Spark
    combines map-side, so even a client with very many visits keeps at most one
    row per month. The client's first month is then a window over those few
    rows, and a cohort's size a window over its one count row per offset, so
    the tables are scanned once and no window holds more rows than months.
    """
    month = F.trunc(F.from_utc_timestamp("start_ts", tz), "month")
    v = visits.where(F.col("client_id").isNotNull() & F.col("start_ts").isNotNull()).select(
        "client_id", month.alias("month")
    ).distinct()
    v = v.withColumn("cohort_month", F.min("month").over(Window.partitionBy("client_id")))
    offset = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    counts = v.groupBy("cohort_month", offset.alias("months_after")).agg(F.count("*").alias("clients"))
    size = F.max(F.when(F.col("months_after") == 0, F.col("clients"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_clients", size).withColumn(
        "retention", F.col("clients") / F.col("cohort_clients")
    )


def client_retention_cohorts(spark: SparkSession, path: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per cohort month (the local month of a client's first completed visit) and month offset:
    how many of the cohort's clients had a completed visit that month, and their share."""
    use_utc(spark)
    visits = _booked_slots(load_tables(spark, path)).where(F.col("status") == STATUS_COMPLETED)
    return retention_cohorts(visits.select("client_id", "start_ts"), tz)


CLIENT_RETENTION_COHORTS_SQL = """
WITH v AS (
  SELECT DISTINCT a.client_id, date_trunc('month', timezone('Europe/Moscow', s.start_ts))::DATE AS month
  FROM appointments a JOIN schedule_slots s ON s.id = a.slot_id
  WHERE a.status = 'завершена' AND a.client_id IS NOT NULL AND s.start_ts IS NOT NULL),
f AS (SELECT client_id, min(month) AS cohort_month FROM v GROUP BY client_id),
c AS (
  SELECT f.cohort_month,
         (year(v.month) - year(f.cohort_month)) * 12 + month(v.month) - month(f.cohort_month) AS months_after,
         count(*) AS clients
  FROM v JOIN f USING (client_id) GROUP BY 1, 2)
SELECT c.cohort_month, c.months_after, c.clients, z.clients AS cohort_clients,
       c.clients::DOUBLE / z.clients AS retention
FROM c JOIN c z ON z.cohort_month = c.cohort_month AND z.months_after = 0
"""


def master_weekly_utilization(spark: SparkSession, path: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per master and local week (starting Monday): slot minutes offered, minutes with a live booking, and their share."""
    use_utc(spark)
    return weekly_utilization(load_tables(spark, path), tz)


def weekly_utilization(t: Tables, tz: str = DEFAULT_TZ) -> DataFrame:
    """Offered and booked slot minutes per master and local week of ``t``.

    A slot counts as booked when at least one appointment that is not
    cancelled points at it; several such appointments still count the slot
    once. The live slot ids are reduced per slot first (combined map-side), and
    that result is already partitioned by slot id, so the join with the slots
    adds only the slots' shuffle. The totals are a plain aggregation per
    (master, week), combined map-side, so a master with very many slots is
    summed in every task that holds its rows. Slots whose start is not before
    their end are left out.
    """
    live = (
        t.appointments.where(F.col("status").isin(*LIVE_STATUSES) & F.col("slot_id").isNotNull())
        .groupBy("slot_id")
        .agg(F.lit(True).alias("booked"))
    )
    slots = t.slots.where(F.col("start_ts") < F.col("end_ts")).select(
        "master_id", F.col("id").alias("slot_id"), "start_ts", "end_ts"
    )
    minutes = (F.unix_micros("end_ts") - F.unix_micros("start_ts")) / F.lit(60_000_000)
    week = F.to_date(F.date_trunc("week", F.from_utc_timestamp("start_ts", tz))).alias("week")
    booked = F.coalesce(F.col("booked"), F.lit(False))
    return (
        slots.join(live, "slot_id", "left")
        .groupBy("master_id", week)
        .agg(
            F.count("*").alias("slots"),
            F.sum(minutes).alias("offered_min"),
            F.count_if(booked).alias("booked_slots"),
            F.coalesce(F.sum(F.when(booked, minutes)), F.lit(0.0)).alias("booked_min"),
        )
        .withColumn("utilization", F.col("booked_min") / F.col("offered_min"))
    )


MASTER_WEEKLY_UTILIZATION_SQL = """
WITH live AS (
  SELECT DISTINCT slot_id FROM appointments
  WHERE status IN ('ожидает подтверждения', 'подтверждена', 'завершена') AND slot_id IS NOT NULL),
s AS (
  SELECT s.master_id, date_trunc('week', timezone('Europe/Moscow', s.start_ts))::DATE AS week,
         (epoch_us(s.end_ts) - epoch_us(s.start_ts)) / 60000000.0 AS minutes,
         l.slot_id IS NOT NULL AS booked
  FROM schedule_slots s LEFT JOIN live l ON l.slot_id = s.id
  WHERE s.start_ts < s.end_ts)
SELECT master_id, week, count(*) AS slots, sum(minutes) AS offered_min,
       count(*) FILTER (WHERE booked) AS booked_slots,
       coalesce(sum(minutes) FILTER (WHERE booked), 0) AS booked_min,
       coalesce(sum(minutes) FILTER (WHERE booked), 0) / sum(minutes) AS utilization
FROM s GROUP BY master_id, week
"""
