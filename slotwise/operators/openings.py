"""New capacity and where there is some: the first opening for each service, and salons that start out."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotwise.functions.timeparams import DEFAULT_AS_OF, DEFAULT_TZ, instant
from slotwise.operators.intervals import DAY_MICROS
from slotwise.operators.schedule import slot_grid
from slotwise.plans.prefix import max_before
from slotwise.plans.publish import publish_tables
from slotwise.session import use_utc, work_dir
from slotwise.sources.tables import Tables, load_tables


def free_times(t: Tables, as_of) -> DataFrame:
    """``master_id, starts, ends``: a master's unbroken free time from ``as_of`` on, in microseconds.

    Free slots count as free time unless a booked slot covers it. Starts and ends of
    slots are added up in order of time, so slots that touch or overlap join into one.
    """
    now = F.unix_micros(instant(as_of))
    used = t.appointments.select(F.col("slot_id").alias("id"), F.lit(True).alias("used")).distinct()
    slots = t.slots.where((F.col("end_ts") > F.col("start_ts")) & (F.col("end_ts") > instant(as_of))).join(used, "id", "left")
    slots = slots.where("is_booked or used is null").select(
        "master_id", "is_booked", F.greatest(F.unix_micros("start_ts"), now).alias("starts"), F.unix_micros("end_ts").alias("ends")
    )

    def edge(at: str, change: int) -> Column:
        free, booked = F.when(~F.col("is_booked"), change).otherwise(0), F.when(F.col("is_booked"), change).otherwise(0)
        return F.struct(F.col(at).alias("at"), free.alias("free"), booked.alias("booked"))

    edges = slots.select("master_id", F.inline(F.array(edge("starts", 1), edge("ends", -1))))
    edges = edges.groupBy("master_id", "at").agg(F.sum("free").alias("free"), F.sum("booked").alias("booked"))
    order = Window.partitionBy("master_id").orderBy("at")
    is_open = (F.sum("free").over(order) > 0) & (F.sum("booked").over(order) == 0)
    changes = edges.withColumn("is_open", is_open).withColumn("was_open", F.coalesce(F.lag("is_open").over(order), F.lit(False)))
    changes = changes.where("is_open <> was_open").withColumn("ends", F.lead("at").over(order))
    return changes.where("is_open").select("master_id", F.col("at").alias("starts"), "ends")


def first_opening_per_service(spark: SparkSession, path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """For every offered service, the earliest free time of a master of the salon that is long enough.

    An opening matters only if it is longer than all earlier ones of its salon, so
    services are compared with those few and not with the whole schedule.
    """
    use_utc(spark)
    t = load_tables(spark, path)
    masters = t.masters.where("active").select(F.col("id").alias("master_id"), "salon_id")
    free = free_times(t, as_of).join(masters, "master_id").withColumn("length", F.col("ends") - F.col("starts"))
    day = F.floor(F.col("starts") / DAY_MICROS)
    records = max_before(free, ["salon_id"], ["starts", "master_id"], day, "length", "longest").where(
        "longest is null or length > longest"
    )
    services = t.services.select(F.col("id").alias("service_id"), (F.col("duration_min").cast("long") * 60_000_000).alias("needed"))
    offers = t.offerings.select("salon_id", "service_id").distinct().join(services, "service_id")
    found = (
        offers.join(records, "salon_id")
        .where("length >= needed")
        .groupBy("salon_id", "service_id")
        .agg(F.min(F.struct("starts", "master_id")).alias("first"))
    )
    return offers.join(found, ["salon_id", "service_id"], "left").select(
        "salon_id", "service_id", F.col("first.master_id").alias("master_id"), F.timestamp_micros("first.starts").alias("start_ts")
    )


@dataclass
class SalonForms:
    """Application forms of new salons, one row per form, listed master and listed service.

    ``salons``: form_id, name, city, address, phone. ``masters``: form_id, full_name,
    specialization. ``offerings``: form_id, service_id, price.
    """

    salons: DataFrame
    masters: DataFrame
    offerings: DataFrame


def open_salons(t: Tables, forms: SalonForms, as_of, tz: str = DEFAULT_TZ, out: str | None = None) -> DataFrame:
    """Set up a salon for each form and return its new id and what was added for it.

    Salons are created at ``as_of`` and masters start active. Each master gets a
    free slot for every hour from 10:00 to 18:00 on the next five days. A listed
    service costs the lowest price of 0 or more that the form names, or else its base price.
    Publishes salons, masters, offerings and schedule with the new rows appended.
    """
    spark = t.spark
    out = out or work_dir(spark, "open_salons")

    def kept(name: str, rows: DataFrame) -> DataFrame:
        """New ids hold only once they are written."""
        rows.write.parquet(f"{out}/added/{name}")
        return spark.read.parquet(f"{out}/added/{name}")

    def next_id(table: DataFrame) -> Column:
        return table.select(F.coalesce(F.max("id"), F.lit(0))).scalar() + 1 + F.monotonically_increasing_id()

    salons = kept("salons", forms.salons.withColumns({"id": next_id(t.salons), "created_at": instant(as_of)}))
    ids = salons.select("form_id", F.col("id").alias("salon_id"))
    masters = forms.masters.join(ids, "form_id").withColumns({"id": next_id(t.masters), "active": F.lit(True)})
    masters = kept("masters", masters)
    services = t.services.select(F.col("id").alias("service_id"), "base_price")
    price = F.coalesce(F.min(F.when(F.col("price") >= 0, F.col("price"))), F.first("base_price"))
    listed = forms.offerings.join(services, "service_id").groupBy("form_id", "service_id").agg(price.alias("price"))
    offerings = listed.where("price >= 0").join(ids, "form_id")
    moment = dt.datetime.fromisoformat(str(as_of)).replace(tzinfo=dt.timezone.utc)
    tomorrow = moment.astimezone(ZoneInfo(tz)).date() + dt.timedelta(days=1)
    grid = slot_grid(masters, tomorrow.isoformat(), 5, 600, 1020, 60, tz)
    slots = kept("schedule_slots", grid.withColumns({"id": next_id(t.slots), "is_booked": F.lit(False)}))

    added = {"salons": salons, "masters": masters, "salon_services": offerings, "schedule_slots": slots}
    tables = {name: t[name].unionByName(rows.select(t[name].columns)) for name, rows in added.items()}
    publish_tables(spark, tables, f"{out}/tables")
    places = masters.select(F.col("id").alias("master_id"), "salon_id")
    report = ids
    for name, rows in (("masters", places), ("slots", slots.join(places, "master_id")), ("offerings", offerings)):
        report = report.join(rows.groupBy("salon_id").agg(F.count("*").alias(name)), "salon_id", "left")
    return report.fillna(0).select("form_id", "salon_id", "masters", "slots", "offerings")
