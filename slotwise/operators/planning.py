"""Planning ahead: expected requests per salon and day, and services that clients take together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotwise.functions.timeparams import instant
from slotwise.operators.bookings import requests_of
from slotwise.schema import STATUS_COMPLETED
from slotwise.session import use_utc, work_dir
from slotwise.sources.tables import load_tables, read_feed

FORECAST_FROM = "2024-11-25 00:00:00"
LEVEL_DAYS = (7, 14, 28, 56)  # history that a salon's level may be averaged over
TRIALS = 3  # past periods that the ways to forecast are compared on
BLOCK = 128  # services of a client that one task pairs with as many others


def day_levels(daily: DataFrame, origins: DataFrame) -> DataFrame:
    """Every way to forecast, for each salon and each day from which on it shall forecast.

    The level is a salon's mean number of requests a day over some days before the
    origin. ``shares`` holds what part of a week's requests each weekday has in all
    salons together over eight weeks, or a seventh for the plain level.
    """
    before = daily.join(F.broadcast(origins), F.col("day") < F.col("origin"))
    age = F.date_diff("origin", "day")
    ways = before.withColumn("span", F.explode(F.array(*map(F.lit, LEVEL_DAYS))))
    levels = ways.groupBy("origin", "salon_id", "span").agg(
        (F.sum(F.when(age <= F.col("span"), F.col("requests")).otherwise(0)) / F.col("span")).alias("level")
    )
    weekdays = before.where(age <= 56).groupBy("origin", F.weekday("day").alias("weekday")).agg(F.sum("requests").alias("n"))
    total = Window.partitionBy("origin")
    shares = weekdays.select("origin", F.struct("weekday", (F.col("n") / F.sum("n").over(total)).alias("share")).alias("s"))
    shares = shares.groupBy("origin").agg(F.map_from_entries(F.collect_list("s")).alias("shares"))
    # One row for each origin.
    return levels.join(F.broadcast(shares), "origin", "left").withColumn("by_weekday", F.explode(F.array(F.lit(False), F.lit(True))))


def forecast_of(day: str) -> Column:
    share = F.coalesce(F.try_element_at("shares", F.weekday(day)), F.lit(0.0))
    return F.when(F.col("by_weekday") & F.col("shares").isNotNull(), F.col("level") * 7 * share).otherwise(F.col("level"))


def forecast_requests(requests: DataFrame, as_of, horizon: int) -> DataFrame:
    """``salon_id, day, forecast`` for the ``horizon`` days from ``as_of`` on.

    ``requests`` has ``salon_id`` and ``day``. The ways to forecast are tried on
    periods that lie in the past already, and the one that erred least over all
    salons is used. A period counts only as far as there are requests before it.
    """
    spark = requests.sparkSession
    folder = f"{work_dir(spark, 'daily-requests')}/rows"
    requests.groupBy("salon_id", "day").agg(F.count("*").alias("requests")).write.parquet(folder)
    daily = spark.read.parquet(folder)
    start = F.to_date(instant(as_of))
    periods = spark.range(TRIALS + 1).select(F.date_sub(start, (F.col("id") * horizon).cast("int")).alias("origin"))
    days = F.explode(F.sequence("origin", F.date_add("origin", horizon - 1)))
    planned = day_levels(daily, periods).withColumn("day", days).withColumn("forecast", forecast_of("day"))
    tried = planned.where(F.col("origin") < start).join(daily, ["salon_id", "day"], "left")
    errors = tried.groupBy("span", "by_weekday").agg(F.sum(F.abs(F.col("forecast") - F.coalesce("requests", F.lit(0)))).alias("error"))
    best = errors.orderBy("error", F.abs(F.col("span") - 28), "by_weekday").first()
    span, by_weekday = (best.span, best.by_weekday) if best else (28, False)
    chosen = planned.where((F.col("origin") == start) & (F.col("span") == span) & (F.col("by_weekday") == by_weekday))
    return chosen.select("salon_id", "day", "forecast")


def booking_demand_forecast(spark: SparkSession, path: str, as_of=FORECAST_FROM, horizon: int = 14) -> DataFrame:
    """Expected book requests of every salon on each coming day, from what had come in before ``as_of``."""
    use_utc(spark)
    known = read_feed(spark, path, "booking_commands").where(F.col("received_at") < instant(as_of))
    requests = requests_of(known, "book").where("salon_id is not null").select("salon_id", F.to_date("event_ts").alias("day"))
    return forecast_requests(requests, as_of, horizon)


def shared_clients(had: DataFrame) -> DataFrame:
    """``service_id, other_service_id, clients`` for each ordered pair that a client had; ``had`` has distinct rows.

    A client's services are dealt into blocks, and every two blocks meet on their
    own. So a client who had every service is spread over many tasks, while most
    clients have one block. Pairs are counted before they are shuffled.
    """
    sizes = had.groupBy("client_id").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    dealt = had.join(sizes, "client_id").withColumn("block", F.pmod(F.xxhash64("service_id"), F.col("blocks")))
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    placed = dealt.groupBy("client_id", "block", "blocks").agg(F.collect_list("service_id").alias("services"))
    placed = placed.withColumn("other", others)
    left = placed.where("block <= other").select("client_id", "block", "other", "services")
    right = placed.where("other <= block").select(
        "client_id", F.col("other").alias("block"), F.col("block").alias("other"), F.col("services").alias("other_services")
    )
    pairs = (
        left.join(right, ["client_id", "block", "other"])
        .select("block", "other", F.explode("services").alias("a"), "other_services")
        .select("block", "other", "a", F.explode("other_services").alias("b"))
        .where("block < other or a < b")
        .groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .agg(F.count("*").alias("clients"))
    )
    both = F.array(F.struct(F.col("a").alias("x"), F.col("b").alias("y")), F.struct(F.col("b").alias("x"), F.col("a").alias("y")))
    return pairs.select(F.explode(both).alias("p"), "clients").select(
        F.col("p.x").alias("service_id"), F.col("p.y").alias("other_service_id"), "clients"
    )


def services_taken_together(spark: SparkSession, path: str, k: int = 5) -> DataFrame:
    """For every service, the ``k`` others that most of its clients have had too."""
    use_utc(spark)
    visits = load_tables(spark, path).appointments.where(F.col("status") == STATUS_COMPLETED)
    had = visits.where("client_id is not null and service_id is not null").select("client_id", "service_id").distinct()
    clients = had.groupBy("service_id").agg(F.count("*").alias("all_clients"))
    most = Window.partitionBy("service_id").orderBy(F.desc("clients"), "other_service_id")
    top = shared_clients(had).withColumn("rank", F.row_number().over(most)).where(F.col("rank") <= k)
    return top.join(clients, "service_id").select(
        "service_id", "rank", "other_service_id", "clients", (F.col("clients") / F.col("all_clients")).alias("share")
    )


SERVICES_TAKEN_TOGETHER_SQL = """
WITH had AS (
  SELECT DISTINCT client_id, service_id FROM appointments
  WHERE status = 'завершена' AND client_id IS NOT NULL AND service_id IS NOT NULL
), pairs AS (
  SELECT a.service_id, b.service_id AS other_service_id, count(*) AS clients
  FROM had a JOIN had b ON a.client_id = b.client_id AND a.service_id <> b.service_id GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY service_id ORDER BY clients DESC, other_service_id) AS rank FROM pairs
)
SELECT service_id, rank, other_service_id, clients,
       clients / (SELECT count(*) FROM had h WHERE h.service_id = r.service_id)::DOUBLE AS share
FROM ranked r WHERE rank <= 5
"""
