"""Schedules: free slots, next slots per salon, overlaps, slot grids, occupancy and booked flags.

A slot is a half-open interval ``[start_ts, end_ts)`` of one master's time. A
slot is bookable when its master is active, its booked flag is false, no
appointment in any status has ever used it (a cancelled booking still blocks
the slot, because an appointment's slot is unique), and it has not started.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from slotwise.functions.render import local_text, nonempty
from slotwise.functions.timeparams import DEFAULT_AS_OF, DEFAULT_TZ, instant
from slotwise.operators.intervals import count_overlaps, overlap_flags, overlapping_pairs, starts_within
from slotwise.plans.publish import publish_tables, read_published
from slotwise.schema import LIVE_STATUSES
from slotwise.session import use_utc, work_dir
from slotwise.sources.tables import Tables, load_tables, read_feed


def free_slots(t: Tables, as_of=DEFAULT_AS_OF, salon_ids: Sequence[int] | None = None) -> DataFrame:
    """Bookable slots with their master and the master's salon, of all salons or only the given ones."""
    wanted = F.col("active") if salon_ids is None else F.col("active") & F.col("salon_id").isin(list(salon_ids))
    masters = t.masters.where(wanted).select(
        F.col("id").alias("m_id"),
        "salon_id",
        F.col("full_name").alias("master_name"),
        "specialization",
    )
    slots = t.slots.where(~F.col("is_booked") & (F.col("start_ts") >= instant(as_of)))
    used = t.appointments.select(F.col("slot_id").alias("id"))
    return (
        slots.join(masters, F.col("master_id") == F.col("m_id"))
        .join(used, "id", "left_anti")
        .select(
            "salon_id",
            F.col("id").alias("slot_id"),
            "start_ts",
            "end_ts",
            "master_id",
            "master_name",
            "specialization",
        )
    )


def available_slots(
    spark: SparkSession, path: str, as_of=DEFAULT_AS_OF, salon_ids: Sequence[int] | None = None
) -> DataFrame:
    """Every bookable slot of every salon, or of the given salons."""
    use_utc(spark)
    return free_slots(load_tables(spark, path), as_of, salon_ids)


AVAILABLE_SLOTS_SQL = """
SELECT m.salon_id, s.id AS slot_id, s.start_ts, s.end_ts, s.master_id, m.full_name AS master_name, m.specialization
FROM schedule_slots s JOIN masters m ON m.id = s.master_id AND m.active
WHERE NOT s.is_booked AND s.start_ts >= TIMESTAMPTZ '2024-09-01 00:00:00+00'
  AND NOT EXISTS (SELECT 1 FROM appointments a WHERE a.slot_id = s.id)
"""


def earliest_free(
    t: Tables, as_of=DEFAULT_AS_OF, k: int = 20, salon_ids: Sequence[int] | None = None
) -> DataFrame:
    """The k earliest bookable slots per salon, ranked by start then slot id.

    ``row_number() <= k`` lets Spark apply a per-partition group limit before
    the shuffle, so a salon with a huge schedule sends at most k rows per task.
    """
    w = Window.partitionBy("salon_id").orderBy("start_ts", "slot_id")
    ranked = free_slots(t, as_of, salon_ids).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k)


def next_free_slots_per_salon(
    spark: SparkSession, path: str, as_of=DEFAULT_AS_OF, k: int = 20, salon_ids: Sequence[int] | None = None
) -> DataFrame:
    """The k earliest bookable slots of every salon or the given ones, as offered to a client choosing a time."""
    use_utc(spark)
    return earliest_free(load_tables(spark, path), as_of, k, salon_ids).select(
        "salon_id", "rank", "slot_id", "start_ts", "end_ts", "master_id", "master_name", "specialization"
    )


NEXT_FREE_SLOTS_PER_SALON_SQL = f"""
SELECT salon_id, rank::INTEGER AS rank, slot_id, start_ts, end_ts, master_id, master_name, specialization FROM (
  SELECT *, row_number() OVER (PARTITION BY salon_id ORDER BY start_ts, slot_id) AS rank
  FROM ({AVAILABLE_SLOTS_SQL})) WHERE rank <= 20
"""


def slot_option_lines(
    spark: SparkSession, path: str, as_of=DEFAULT_AS_OF, k: int = 20, tz: str = DEFAULT_TZ
) -> DataFrame:
    """Numbered pick-list lines: ``n. start – end • master — specialization``."""
    use_utc(spark)
    top = earliest_free(load_tables(spark, path), as_of, k)
    start, end = local_text(F.col("start_ts"), tz), local_text(F.col("end_ts"), tz)
    time_text = F.when(end.isNull() | (end == start), start).otherwise(F.concat(start, F.lit(" – "), end))
    master_text = F.concat_ws(" — ", nonempty(F.col("master_name")), nonempty(F.col("specialization")))
    line = F.concat(
        F.col("rank").cast("string"),
        F.lit(". "),
        time_text,
        F.when(master_text != "", F.concat(F.lit(" • "), master_text)).otherwise(F.lit("")),
    )
    return top.select("salon_id", F.col("rank").alias("n"), "slot_id", line.alias("line"))


SLOT_OPTION_LINES_SQL = f"""
WITH top AS ({NEXT_FREE_SLOTS_PER_SALON_SQL}),
t AS (SELECT *, strftime(timezone('Europe/Moscow', start_ts), '%d.%m.%Y %H:%M') AS st,
             strftime(timezone('Europe/Moscow', end_ts), '%d.%m.%Y %H:%M') AS en,
             concat_ws(' — ', NULLIF(master_name, ''), NULLIF(specialization, '')) AS mt FROM top)
SELECT salon_id, rank AS n, slot_id,
       rank::VARCHAR || '. ' || CASE WHEN en = st THEN st ELSE st || ' – ' || en END
       || CASE WHEN mt <> '' THEN ' • ' || mt ELSE '' END AS line
FROM t
"""


def unique_candidates(candidates: DataFrame) -> DataFrame:
    """Rows repeated with the same seq are one candidate."""
    return candidates.dropDuplicates(["seq"])


def stored_overlaps(candidates: DataFrame, slots: DataFrame) -> DataFrame:
    """Each candidate paired with the stored slots of its master whose time overlaps it."""
    stored = slots.select(
        F.col("id").alias("slot_id"),
        "master_id",
        F.col("start_ts").alias("slot_start"),
        F.col("end_ts").alias("slot_end"),
    )
    return overlapping_pairs(candidates, stored)


def slot_conflicts(spark: SparkSession, path: str) -> DataFrame:
    """Pair each proposed slot with every overlapping stored slot of the same master (never itself)."""
    use_utc(spark)
    t = load_tables(spark, path)
    cands = unique_candidates(read_feed(spark, path, "slot_candidates")).select(
        "seq", F.col("id").alias("cand_id"), "master_id", "start_ts", "end_ts"
    )
    pairs = stored_overlaps(cands, t.slots)
    return pairs.where(F.col("cand_id").isNull() | (F.col("cand_id") != F.col("slot_id"))).select(
        "seq", "master_id", "start_ts", "end_ts", "slot_id", "slot_start", "slot_end"
    )


SLOT_CONFLICTS_SQL = """
SELECT c.seq, c.master_id, c.start_ts, c.end_ts, s.id AS slot_id, s.start_ts AS slot_start, s.end_ts AS slot_end
FROM (SELECT DISTINCT * FROM slot_candidates) c JOIN schedule_slots s
  ON s.master_id = c.master_id AND c.start_ts < s.end_ts AND s.start_ts < c.end_ts
WHERE c.start_ts < c.end_ts AND s.start_ts < s.end_ts AND (c.id IS NULL OR c.id <> s.id)
"""


def overlap_audit(slots: DataFrame) -> DataFrame:
    """Unordered pairs of distinct stored slots of one master that overlap."""
    a = slots.select(F.col("id").alias("a_id"), "master_id", "start_ts", "end_ts")
    b = slots.select(
        F.col("id").alias("b_id"), "master_id", F.col("start_ts").alias("b_start"), F.col("end_ts").alias("b_end")
    )
    pairs = starts_within(a, b, "master_id", ("start_ts", "end_ts"), ("b_start", "b_end"))
    # Of two slots with one start, each starts within the other: keep one of the two pairs.
    once = (F.col("a_id") != F.col("b_id")) & ((F.col("start_ts") < F.col("b_start")) | (F.col("a_id") < F.col("b_id")))
    return pairs.where(once).select(
        "master_id",
        F.least("a_id", "b_id").alias("slot_a"),
        F.greatest("a_id", "b_id").alias("slot_b"),
        F.col("b_start").alias("overlap_start"),
        F.least("end_ts", "b_end").alias("overlap_end"),
    )


def overlap_count(slots: DataFrame) -> DataFrame:
    """One row, ``pairs``: the number of pairs that ``overlap_audit`` lists."""
    keys = ["master_id", "id"]
    repeated = slots.groupBy(*keys).count().where("count > 1").select(*keys)
    same_id = count_overlaps(slots.where("id is not null").join(repeated, keys, "left_semi"), keys)
    every = count_overlaps(slots.where("id is not null"), ["master_id"])
    return every.unionByName(same_id.select((-F.col("pairs")).alias("pairs"))).agg(F.sum("pairs").alias("pairs"))


def slot_overlap_audit(spark: SparkSession, path: str) -> DataFrame:
    """Every pair of stored slots of the same master whose times overlap."""
    use_utc(spark)
    return overlap_audit(load_tables(spark, path).slots)


SLOT_OVERLAP_AUDIT_SQL = """
SELECT a.master_id, a.id AS slot_a, b.id AS slot_b, greatest(a.start_ts, b.start_ts) AS overlap_start,
       least(a.end_ts, b.end_ts) AS overlap_end
FROM schedule_slots a JOIN schedule_slots b
  ON a.master_id = b.master_id AND a.id < b.id AND a.start_ts < b.end_ts AND b.start_ts < a.end_ts
WHERE a.start_ts < a.end_ts AND b.start_ts < b.end_ts
"""


def slot_grid(
    masters: DataFrame,
    start_day="2025-01-06",
    days: int = 5,
    first: int = 600,
    last: int = 1020,
    step_min: int = 60,
    tz: str = DEFAULT_TZ,
) -> DataFrame:
    """Each master's grid: ``days`` local days times starts ``first..last`` minutes, each ``step_min`` long.

    Local wall-clock times are converted from ``tz`` to UTC. Empty parameter
    ranges give no rows; a slot that would reach local midnight is an error.
    """
    spark = masters.sparkSession
    if days <= 0 or last < first or step_min <= 0:
        return spark.createDataFrame([], "master_id bigint, start_ts timestamp, end_ts timestamp")
    last_start = first + (last - first) // step_min * step_min
    if last_start + step_min >= 24 * 60 or first < 0:
        raise ValueError("grid slots must start and end within one local day")
    day0 = F.to_date(F.lit(str(start_day)))
    local_start = F.col("_day").cast("timestamp") + F.make_dt_interval(mins=F.col("_minute"))
    local_end = local_start + F.make_dt_interval(mins=F.lit(step_min))
    return (
        masters.select(F.col("id").alias("master_id"))
        .withColumn("_day", F.explode(F.sequence(day0, F.date_add(day0, days - 1))))
        .withColumn("_minute", F.explode(F.sequence(F.lit(first), F.lit(last), F.lit(step_min))))
        .select(
            "master_id",
            F.to_utc_timestamp(local_start, tz).alias("start_ts"),
            F.to_utc_timestamp(local_end, tz).alias("end_ts"),
        )
    )


def generate_slot_grid(
    spark: SparkSession,
    path: str,
    start_day="2025-01-06",
    days: int = 5,
    first: int = 600,
    last: int = 1020,
    step_min: int = 60,
    tz: str = DEFAULT_TZ,
) -> DataFrame:
    """Every master's slot grid, inactive masters included."""
    use_utc(spark)
    return slot_grid(load_tables(spark, path).masters, start_day, days, first, last, step_min, tz)


GENERATE_SLOT_GRID_SQL = """
SELECT m.id AS master_id,
       timezone('Europe/Moscow', (DATE '2025-01-06' + d::INTEGER)::TIMESTAMP + to_minutes(mi)) AS start_ts,
       timezone('Europe/Moscow', (DATE '2025-01-06' + d::INTEGER)::TIMESTAMP + to_minutes(mi + 60)) AS end_ts
FROM masters m, range(0, 5) r(d), range(600, 1021, 60) q(mi)
"""


def new_ids(df: DataFrame, base_col: str = "_base") -> DataFrame:
    """Attach ids above ``base_col`` that are unique across the frame (not dense).

    The id embeds the partition index, so no global ordering or single-task
    numbering is needed.
    """
    return df.withColumn("slot_id", F.col(base_col) + F.lit(1) + F.monotonically_increasing_id())


def publish_weekly_schedule(
    spark: SparkSession,
    path: str,
    start_day="2025-01-06",
    tz: str = DEFAULT_TZ,
    out: str | None = None,
) -> DataFrame:
    """Generate next week's grid for active masters, drop overlaps with stored slots and publish the schedule.

    Decisions are computed once and written; the extended ``schedule_slots``
    table is then derived from the written decisions, so ids agree.
    """
    use_utc(spark)
    t = load_tables(spark, path)
    out = out or work_dir(spark, "publish_weekly_schedule")
    grid = slot_grid(t.masters.where(F.col("active")), start_day, 5, 600, 1020, 60, tz)
    places = grid.distinct().withColumn("place", F.struct("master_id", "start_ts"))
    flagged = overlap_flags(places, t.slots, probe_id="place").select("place.*", F.lit(True).alias("_clash"))
    base = t.slots.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    decided = (
        grid.join(flagged, ["master_id", "start_ts"], "left")
        .withColumn("_base", base)
        .withColumn("outcome", F.when(F.col("_clash"), F.lit("overlaps_existing")).otherwise(F.lit("accepted")))
    )
    decided = new_ids(decided).withColumn("slot_id", F.when(F.col("outcome") == "accepted", F.col("slot_id")))
    decisions_path = f"{out}/decisions"
    decided.select("master_id", "start_ts", "end_ts", "outcome", "slot_id").write.parquet(decisions_path)
    decisions = spark.read.parquet(decisions_path)
    added = decisions.where(F.col("outcome") == "accepted").select(
        F.col("slot_id").alias("id"), "master_id", "start_ts", "end_ts", F.lit(False).alias("is_booked")
    )
    publish_tables(spark, {"schedule_slots": t.slots.unionByName(added)}, f"{out}/tables")
    return decisions


def slot_holds(appointments: DataFrame) -> DataFrame:
    """Per used slot id: appointments on it in any status, and whether a live one holds it."""
    live = F.col("status").isin(*LIVE_STATUSES)
    return appointments.groupBy("slot_id").agg(
        F.count("*").alias("appointments"), F.max(live).alias("held")
    )


def salon_daily_occupancy(spark: SparkSession, path: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per salon and local day: stored slots, flagged slots, slots held by live bookings, and their share."""
    use_utc(spark)
    t = load_tables(spark, path)
    slots = t.slots.where(F.col("start_ts") < F.col("end_ts")).join(
        t.masters.select(F.col("id").alias("master_id"), "salon_id"), "master_id"
    )
    holds = slot_holds(t.appointments).select(F.col("slot_id").alias("id"), "held")
    day = F.to_date(F.from_utc_timestamp(F.col("start_ts"), tz))
    return (
        slots.join(holds, "id", "left")
        .groupBy("salon_id", day.alias("day"))
        .agg(
            F.count("*").alias("slots"),
            F.count_if(F.col("is_booked")).alias("flagged"),
            F.count_if(F.coalesce(F.col("held"), F.lit(False))).alias("held"),
        )
        .withColumn("occupancy", F.col("held") / F.col("slots"))
    )


SALON_DAILY_OCCUPANCY_SQL = """
SELECT m.salon_id, CAST(timezone('Europe/Moscow', s.start_ts) AS DATE) AS day, count(*) AS slots,
       count(*) FILTER (WHERE s.is_booked) AS flagged, count(*) FILTER (WHERE h.slot_id IS NOT NULL) AS held,
       (count(*) FILTER (WHERE h.slot_id IS NOT NULL))::DOUBLE / count(*) AS occupancy
FROM schedule_slots s JOIN masters m ON m.id = s.master_id
LEFT JOIN (SELECT DISTINCT slot_id FROM appointments
           WHERE status IN ('ожидает подтверждения', 'подтверждена', 'завершена')) h ON h.slot_id = s.id
WHERE s.start_ts < s.end_ts
GROUP BY 1, 2
"""


def master_utilisation(spark: SparkSession, path: str) -> DataFrame:
    """Per master and UTC month: slots, scheduled minutes and minutes held by live bookings."""
    use_utc(spark)
    t = load_tables(spark, path)
    holds = slot_holds(t.appointments).select(F.col("slot_id").alias("id"), "held")
    minutes = F.floor((F.unix_micros("end_ts") - F.unix_micros("start_ts")) / F.lit(60_000_000)).cast("bigint")
    return (
        t.slots.where(F.col("start_ts") < F.col("end_ts"))
        .join(holds, "id", "left")
        .groupBy("master_id", F.trunc(F.to_date("start_ts"), "month").alias("month"))
        .agg(
            F.count("*").alias("slots"),
            F.sum(minutes).alias("scheduled_min"),
            F.sum(F.when(F.col("held"), minutes).otherwise(F.lit(0))).alias("held_min"),
        )
        .withColumn("utilisation", F.col("held_min") / F.col("scheduled_min"))
    )


MASTER_UTILISATION_SQL = """
WITH s AS (
  SELECT s.master_id, CAST(date_trunc('month', s.start_ts) AS DATE) AS month,
         (epoch_us(s.end_ts) - epoch_us(s.start_ts)) // 60000000 AS minutes, h.slot_id IS NOT NULL AS held
  FROM schedule_slots s
  LEFT JOIN (SELECT DISTINCT slot_id FROM appointments
             WHERE status IN ('ожидает подтверждения', 'подтверждена', 'завершена')) h ON h.slot_id = s.id
  WHERE s.start_ts < s.end_ts)
SELECT master_id, month, count(*) AS slots, sum(minutes)::BIGINT AS scheduled_min,
       sum(CASE WHEN held THEN minutes ELSE 0 END)::BIGINT AS held_min,
       sum(CASE WHEN held THEN minutes ELSE 0 END)::DOUBLE / sum(minutes) AS utilisation
FROM s GROUP BY 1, 2
"""


def expected_flags(t: Tables) -> DataFrame:
    """Every slot with the booked flag its live appointments imply and its appointment count."""
    holds = slot_holds(t.appointments).withColumnRenamed("slot_id", "id")
    return t.slots.join(holds, "id", "left").select(
        *[F.col(c) for c in t.slots.columns],
        F.coalesce(F.col("held"), F.lit(False)).alias("expected"),
        F.coalesce(F.col("appointments"), F.lit(0)).cast("bigint").alias("appointments"),
    )


def booked_flag_mismatches(spark: SparkSession, path: str) -> DataFrame:
    """Slots whose booked flag disagrees with the live appointments that use them."""
    use_utc(spark)
    flags = expected_flags(load_tables(spark, path))
    return flags.where(F.col("is_booked") != F.col("expected")).select(
        F.col("id").alias("slot_id"), "master_id", "start_ts", "is_booked", "expected", "appointments"
    )


BOOKED_FLAG_MISMATCHES_SQL = """
SELECT s.id AS slot_id, s.master_id, s.start_ts, s.is_booked,
       COALESCE(a.live, false) AS expected, COALESCE(a.n, 0) AS appointments
FROM schedule_slots s LEFT JOIN (
  SELECT slot_id, count(*) AS n,
         bool_or(status IN ('ожидает подтверждения', 'подтверждена', 'завершена')) AS live
  FROM appointments GROUP BY slot_id) a ON a.slot_id = s.id
WHERE s.is_booked <> COALESCE(a.live, false)
"""


def repair_flags(t: Tables) -> DataFrame:
    """The slot table with every booked flag set from the live appointments on the slot."""
    flags = expected_flags(t)
    return flags.select(*[F.col(c) for c in t.slots.columns if c != "is_booked"], "expected", "is_booked")


def repair_booked_flags(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Write the corrected slot table to a new folder and count the flags that changed."""
    use_utc(spark)
    t = load_tables(spark, path)
    out = out or work_dir(spark, "repair_booked_flags")
    # Counted while the table is written, so slots and appointments are joined once.
    changes = Observation()
    fixed = repair_flags(t).observe(
        changes,
        F.count("*").alias("slots"),
        F.count_if(~F.col("is_booked") & F.col("expected")).alias("set_true"),
        F.count_if(F.col("is_booked") & ~F.col("expected")).alias("set_false"),
        F.count_if(F.col("is_booked") == F.col("expected")).alias("unchanged"),
    )
    repaired = fixed.select(*[F.col("expected").alias(c) if c == "is_booked" else F.col(c) for c in t.slots.columns])
    publish_tables(spark, {"schedule_slots": repaired}, out)
    columns = ("slots", "set_true", "set_false", "unchanged")
    return spark.createDataFrame([tuple(changes.get[c] for c in columns)], ", ".join(f"{c} long" for c in columns))


REPAIR_BOOKED_FLAGS_SQL = """
SELECT count(*) AS slots,
       count(*) FILTER (WHERE NOT s.is_booked AND COALESCE(a.live, false)) AS set_true,
       count(*) FILTER (WHERE s.is_booked AND NOT COALESCE(a.live, false)) AS set_false,
       count(*) FILTER (WHERE s.is_booked = COALESCE(a.live, false)) AS unchanged
FROM schedule_slots s LEFT JOIN (
  SELECT slot_id, bool_or(status IN ('ожидает подтверждения', 'подтверждена', 'завершена')) AS live
  FROM appointments GROUP BY slot_id) a ON a.slot_id = s.id
"""
