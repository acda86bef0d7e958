"""Sort out which rows a database with the booking schema's constraints would accept.

Tables load parents first and rows in a fixed order. A row is refused for its
values, for a reference to a row that was not loaded, or for a key or a time that
an earlier loaded row has. So one refused salon takes its masters, their slots
and the appointments on them along. Refused rows block nothing: two slots that
overlap only a refused one both load.

Only the keys of refused rows are written between the steps. They are few, so each
later step reads a table's columns afresh and leaves those rows out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotwise.operators.admission import first_come
from slotwise.operators.quality import broken_rules, row_key
from slotwise.operators.users import first_holders
from slotwise.plans.publish import publish_tables
from slotwise.schema import REFERENCES, SCHEMAS, STATUS_COMPLETED, TABLE_NAMES
from slotwise.session import use_utc, work_dir
from slotwise.sources.tables import Tables, load_tables

# Keys that one loaded row may have; users, with two such keys, are settled in order.
SINGLE_KEYS = {
    "user_roles": ("code",),
    "salon_services": ("salon_id", "service_id"),
    "appointments": ("slot_id",),
    "reviews": ("appointment_id",),
}


def row_columns(table: str) -> list[str]:
    """Columns that tell a table's rows apart; a pair can be offered at several prices, or in equal rows."""
    return ["salon_id", "service_id", "price", "copy"] if table == "salon_services" else ["id"]


def load_order(table: str) -> Column:
    """Rows load by id; offerings by price, those without one last."""
    if table == "salon_services":
        return F.struct(F.col("price").isNull().alias("unpriced"), "price", "copy")
    return F.struct("id")


def names_no_row(rows: DataFrame, table: str, loaded: Tables) -> DataFrame:
    """``rows`` with ``_lost``: whether any non-null reference names no loaded row."""
    lost = []
    for child, column, parent in REFERENCES:
        if child == table:
            parents = loaded[parent].select(F.col("id").alias(column), F.lit(True).alias(f"_{column}"))
            rows = rows.join(parents, column, "left")
            lost.append(F.col(column).isNotNull() & F.col(f"_{column}").isNull())
    return rows.withColumn("_lost", reduce(Column.__or__, lost, F.lit(False)))


def has_no_visit(reviews: DataFrame, appointments: DataFrame) -> DataFrame:
    """``reviews`` with ``_unseen``: whether no completed appointment has their client and salon."""
    visit = ["appointment_id", "client_id", "salon_id"]
    seen = appointments.where(F.col("status") == STATUS_COMPLETED).select(F.col("id").alias("appointment_id"), *visit[1:])
    return reviews.join(seen.withColumn("_seen", F.lit(True)), visit, "left").withColumn("_unseen", F.col("_seen").isNull())


def taken(table: str, rows: DataFrame) -> DataFrame:
    """Those of ``rows`` that an earlier loaded one of them keeps out, with a ``reason``."""
    if table == "users":
        late = first_holders(rows.withColumn("seq", F.col("id"))).where("reason is not null")
        return late.select(F.col("seq").alias("id"), F.lit("duplicate").alias("reason"))
    if table == "schedule_slots":
        kept = first_come(rows.withColumn("seq", F.col("id"))).where("accepted").select(F.col("seq").alias("id"))
        return rows.join(kept, "id", "left_anti").select("id", F.lit("overlap").alias("reason"))
    key = list(SINGLE_KEYS.get(table, ()))
    if not key:
        return rows.limit(0).select(*row_columns(table), F.lit("duplicate").alias("reason"))
    first = rows.groupBy(*key).agg(F.min(load_order(table)).alias("_first"), F.count("*").alias("_rows")).where("_rows > 1")
    later = rows.join(first, key).where(load_order(table) != F.col("_first"))
    return later.select(*row_columns(table), F.lit("duplicate").alias("reason"))


def without(rows: DataFrame, table: str, refused: DataFrame) -> DataFrame:
    same = [rows[c].eqNullSafe(refused[c]) for c in row_columns(table)]
    return rows.join(refused, reduce(Column.__and__, same), "left_anti")


def refuse(loaded: Tables, table: str, folder: str) -> DataFrame:
    """Row columns and ``reason`` of each row of a table that does not load, given the loaded parents."""
    spark = loaded.spark
    rows = loaded[table]
    rows = names_no_row(rows.withColumn("_broken", F.size(broken_rules(rows, table)) > 0), table, loaded)
    reason = F.when(F.col("_broken"), F.lit("value")).when(F.col("_lost"), F.lit("reference"))
    if table == "reviews":
        rows = has_no_visit(rows, loaded.appointments)
        reason = reason.when(F.col("_unseen"), F.lit("no_visit"))
    own = rows.withColumn("reason", reason).where("reason is not null").select(*row_columns(table), "reason")
    own.write.parquet(f"{folder}/{table}/own")
    own = spark.read.parquet(f"{folder}/{table}/own")
    taken(table, without(loaded[table], table, own)).write.parquet(f"{folder}/{table}/taken")
    return own.unionByName(spark.read.parquet(f"{folder}/{table}/taken"))


def build_loadable_database(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Publish the rows that a database would accept; return ``table_name, row_key, reason`` of the others.

    The first reason that applies counts: ``value`` (a rule on one row), ``reference``
    (a non-null reference names no loaded row), ``no_visit`` (a review without a
    completed visit of its client), ``duplicate`` (an earlier loaded row has the key)
    or ``overlap`` (an earlier loaded slot of the master has some of the time). The
    refused rows are published too, as table ``refused``.
    """
    use_utc(spark)
    loaded = load_tables(spark, path)
    copies = Window.partitionBy("salon_id", "service_id", "price").orderBy("price")
    loaded = loaded.replace(salon_services=loaded.offerings.withColumn("copy", F.row_number().over(copies)))
    out = out or work_dir(spark, "build_loadable_database")
    reports = []
    for table in TABLE_NAMES:
        refused = refuse(loaded, table, f"{out}/refused_keys")
        reports.append(refused.select(F.lit(table).alias("table_name"), row_key(table).alias("row_key"), "reason"))
        loaded = loaded.replace(**{table: without(loaded[table], table, refused)})
    report = reduce(DataFrame.unionByName, reports)
    accepted = {name: loaded[name].select(SCHEMAS[name].fieldNames()) for name in TABLE_NAMES}
    publish_tables(spark, accepted | {"refused": report}, f"{out}/tables")
    return report
