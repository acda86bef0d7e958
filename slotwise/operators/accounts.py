"""Changes to whole accounts: signing up, merging the accounts of one person, and export without names."""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.functions.text import strip_ws
from slotwise.functions.timeparams import instant
from slotwise.operators.users import connected_accounts, register_in_order
from slotwise.plans.publish import publish_tables, read_published
from slotwise.session import use_utc, work_dir
from slotwise.sources.tables import Tables, load_tables, read_feed


def sign_up(t: Tables, stored: DataFrame, sign_ups: DataFrame) -> DataFrame:
    """``seq, outcome, account_id`` of sign-ups that are applied in order of ``seq`` to stored accounts.

    A refused sign-up gets the account that holds its phone or email: the stored
    one with the smallest id, or the one that this batch added.
    """
    return with_accounts(register_in_order(t, sign_ups, stored=stored), stored, sign_ups)


def with_accounts(decided: DataFrame, stored: DataFrame, sign_ups: DataFrame) -> DataFrame:
    """``seq, outcome, account_id``: a new id for what was inserted, else that of the account holding the phone or email."""
    spark = stored.sparkSession
    folder = f"{work_dir(spark, 'sign-ups')}/decided"
    decided.select("seq", F.coalesce("reason", F.lit("added")).alias("outcome")).write.parquet(folder)
    decided = spark.read.parquet(folder).join(sign_ups.select("seq", "phone", "email"), "seq")
    # Above every stored id, and as distinct as the sign-ups' own numbers.
    last = stored.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    first = sign_ups.select(F.min("seq")).scalar()
    decided = decided.withColumn("new_id", F.when(F.col("outcome") == "added", last + 1 + F.col("seq") - first))
    accounts = stored.select("id", "phone", "email").unionByName(
        decided.where("new_id is not null").select(F.col("new_id").alias("id"), "phone", "email")
    )
    for key in ("phone", "email"):
        holders = accounts.where(F.col(key).isNotNull()).groupBy(key).agg(F.min("id").alias(f"{key}_holder"))
        taken = decided.where(F.col("outcome") == f"{key}_taken").select("seq", key).join(holders, key).drop(key)
        decided = decided.join(taken, "seq", "left")
    return decided.select("seq", "outcome", F.coalesce("new_id", "phone_holder", "email_holder").alias("account_id"))


def sign_up_users(t: Tables, stored: DataFrame, sign_ups: DataFrame, as_of, out: str | None = None) -> DataFrame:
    """Add sign-ups to the ``stored`` accounts in order of ``seq`` and return ``seq, outcome, account_id``.

    Publishes the user table: stored accounts as they were, and one created at
    ``as_of`` for each sign-up whose role exists and whose phone and email nobody holds.
    """
    spark = stored.sparkSession
    out = out or work_dir(spark, "sign_up_users")
    sign_up(t, stored, sign_ups).write.parquet(f"{out}/decisions")
    decisions = spark.read.parquet(f"{out}/decisions")
    added = sign_ups.join(decisions.where("outcome = 'added'"), "seq").withColumns(
        {"id": F.col("account_id"), "created_at": instant(as_of)}
    )
    publish_tables(spark, {"users": stored.unionByName(added.select(stored.columns))}, f"{out}/tables")
    return decisions


def merge_duplicate_users(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Keep one account of each person and hand it the appointments and reviews of the others.

    Accounts with the same phone digits or the same email belong to one person, and
    so do accounts that are connected through others. The smallest id stays. Users,
    appointments and reviews are published together.
    """
    use_utc(spark)
    t = load_tables(spark, path)
    out = out or work_dir(spark, "merge_duplicate_users")
    email = strip_ws(F.col("email"))
    people = connected_accounts(t.users.withColumn("email", F.when(email != "", email)))
    shared = people.groupBy("label").count().where("count > 1").select("label")
    members = people.join(shared, "label").select("user_id", F.col("label").alias("kept_id"))
    for name in ("appointments", "reviews"):
        rows = t[name].groupBy(F.col("client_id").alias("user_id")).agg(F.count("*").alias(name))
        members = members.join(rows, "user_id", "left").fillna(0, [name])
    members.write.parquet(f"{out}/decisions")
    members = spark.read.parquet(f"{out}/decisions")
    removed = members.where("user_id <> kept_id")

    def handed_over(table: DataFrame) -> DataFrame:
        now = removed.select(F.col("user_id").alias("client_id"), "kept_id")
        return table.join(now, "client_id", "left").withColumn("client_id", F.coalesce("kept_id", "client_id")).select(table.columns)

    users = t.users.join(removed.select(F.col("user_id").alias("id")), "id", "left_anti").select(t.users.columns)
    tables = {"users": users, "appointments": handed_over(t.appointments), "reviews": handed_over(t.reviews)}
    publish_tables(spark, tables, f"{out}/tables")
    return members


def keyed_tokens(spark: SparkSession, secret: str) -> tuple[DataFrame, Column]:
    """One row with the two padded keys of HMAC-SHA256, and the token of a column ``person`` beside them.

    The keys are data and not literals, so they appear in no plan or event log.
    """
    key = hashlib.sha256(secret.encode()).digest().ljust(64, b"\0")
    pads = [(bytearray(b ^ 0x36 for b in key), bytearray(b ^ 0x5C for b in key))]
    inner = F.sha2(F.concat("inner_key", F.col("person").cast("string").cast("binary")), 256)
    token = F.sha2(F.concat("outer_key", F.unhex(inner)), 256)
    return spark.createDataFrame(pads, "inner_key binary, outer_key binary"), F.when(F.col("person").isNotNull(), token)


def pseudonymised_export(spark: SparkSession, path: str, secret: str | None = None, out: str | None = None) -> DataFrame:
    """Publish users, appointments, reviews and commands with tokens in place of people.

    Exports under the same secret have the same tokens. Without a secret this export
    gets one of its own that is kept nowhere. Names, phones, emails, password hashes
    and comments are left out. Returns rows and people per table, and how many of
    those people the user table lacks.
    """
    use_utc(spark)
    t = load_tables(spark, path)
    out = out or work_dir(spark, "pseudonymised_export")
    keys, token = keyed_tokens(spark, secrets.token_hex(32) if secret is None else secret)

    def tokenised(table: DataFrame, column: str) -> DataFrame:
        # One row of keys.
        named = table.withColumnRenamed(column, "person").crossJoin(F.broadcast(keys))
        return named.withColumn(column, token).select(table.columns)

    tables = {
        "users": tokenised(t.users.select("id", "role_id", "created_at"), "id"),
        "appointments": tokenised(t.appointments, "client_id"),
        "reviews": tokenised(t.reviews.drop("comment"), "client_id"),
        "booking_commands": tokenised(read_feed(spark, path, "booking_commands"), "client_id"),
    }
    folder = publish_tables(spark, tables, f"{out}/tables")
    known = read_published(spark, folder, "users").select(F.col("id").alias("token")).distinct().withColumn("known", F.lit(True))
    report = None
    for name in tables:
        column = "id" if name == "users" else "client_id"
        people = read_published(spark, folder, name).groupBy(F.col(column).alias("token")).agg(F.count("*").alias("n"))
        line = people.join(known, "token", "left").agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
            F.count("token").alias("people"),
            F.count_if(F.col("token").isNotNull() & F.col("known").isNull()).alias("strangers"),
        )
        report = line if report is None else report.unionByName(line)
    return report


PSEUDONYMISED_EXPORT_SQL = """
SELECT 'users' AS table_name, count(*) AS rows, count(DISTINCT id) AS people, 0 AS strangers FROM users
UNION ALL SELECT 'appointments', count(*), count(DISTINCT client_id),
  count(DISTINCT client_id) FILTER (WHERE client_id NOT IN (SELECT id FROM users)) FROM appointments
UNION ALL SELECT 'reviews', count(*), count(DISTINCT client_id),
  count(DISTINCT client_id) FILTER (WHERE client_id NOT IN (SELECT id FROM users)) FROM reviews
UNION ALL SELECT 'booking_commands', count(*), count(DISTINCT client_id),
  count(DISTINCT client_id) FILTER (WHERE client_id NOT IN (SELECT id FROM users)) FROM booking_commands
"""
