"""Users and roles: login lookup, directory, entitlements, duplicate accounts, registration and deletion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.functions.text import strip_ws
from slotwise.plans.publish import publish_tables
from slotwise.session import ensure_checkpoint_dir, use_utc, work_dir
from slotwise.sources.tables import Tables, load_tables

ADMIN_ROLE_ID = 3

# Accepted spellings of each canonical role: English code and Russian words.
ROLE_ALIASES = {
    "client": "client",
    "клиент": "client",
    "salon": "salon",
    "салон": "salon",
    "admin": "admin",
    "админ": "admin",
    "администратор": "admin",
}


def _roles(t: Tables) -> DataFrame:
    """The role table. It is tiny, and Spark broadcasts it only while its measured size stays under
    ``spark.sql.autoBroadcastJoinThreshold``; beyond that the join falls back to a shuffle."""
    return t.roles


def login_candidates(t: Tables, identifiers: DataFrame) -> DataFrame:
    """For each identifier text, the lowest-id user matching by phone, email or case-insensitive name.

    Users are first reduced to the lowest id per phone, per email and per lower
    name, so a name shared by many users still joins as one row.
    """
    users = t.users.join(_roles(t).select(F.col("id").alias("role_id")), "role_id", "left_semi")
    by_phone = users.groupBy(F.col("phone").alias("_k")).agg(F.min("id").alias("_id"))
    by_email = users.where(F.col("email").isNotNull()).groupBy(F.col("email").alias("_k")).agg(F.min("id").alias("_id"))
    by_name = users.groupBy(F.lower("full_name").alias("_k")).agg(F.min("id").alias("_id"))
    ids = identifiers.select("identifier", strip_ws(F.col("identifier")).alias("_t")).where(F.col("_t") != "")
    exact = ids.withColumn("_k", F.col("_t"))
    lowered = ids.withColumn("_k", F.lower("_t"))
    matches = (
        exact.join(by_phone, "_k")
        .unionByName(exact.join(by_email, "_k"))
        .unionByName(lowered.join(by_name, "_k"))
        .groupBy("identifier")
        .agg(F.min("_id").alias("user_id"))
    )
    return matches


def resolve_identifiers(t: Tables, identifiers: DataFrame) -> DataFrame:
    """One row per identifier with the winning user and role, or nulls."""
    winners = login_candidates(t, identifiers)
    users = t.users.select(F.col("id").alias("user_id"), "full_name", "role_id")
    roles = _roles(t).select(
        F.col("id").alias("role_id"), F.col("code").alias("role_code"), F.col("name").alias("role_name")
    )
    return (
        identifiers.select("identifier")
        .join(winners, "identifier", "left")
        .join(users, "user_id", "left")
        .join(roles, "role_id", "left")
        .select("identifier", "user_id", "full_name", "role_code", "role_name")
    )


def resolve_login_identifiers(spark: SparkSession, path: str) -> DataFrame:
    """Resolve every stored phone, email and name (and their upper-case forms) as login text."""
    use_utc(spark)
    t = load_tables(spark, path)
    u = t.users
    values = (
        u.select(F.col("phone").alias("v"))
        .unionByName(u.select(F.col("email").alias("v")))
        .unionByName(u.select(F.col("full_name").alias("v")))
        .where(F.col("v").isNotNull())
    )
    identifiers = values.select(F.explode(F.array("v", F.upper("v"))).alias("identifier")).distinct()
    return resolve_identifiers(t, identifiers)


RESOLVE_LOGIN_IDENTIFIERS_SQL = r"""
WITH v AS (SELECT phone AS v FROM users UNION ALL SELECT email FROM users UNION ALL SELECT full_name FROM users),
ids AS (SELECT DISTINCT x AS identifier FROM (SELECT v AS x FROM v UNION ALL SELECT upper(v) FROM v) WHERE x IS NOT NULL),
t AS (SELECT identifier, regexp_replace(identifier, '^\s+|\s+$', '', 'g') AS t FROM ids),
u AS (SELECT u.* FROM users u WHERE u.role_id IN (SELECT id FROM user_roles)),
w AS (SELECT t.identifier, min(u.id) AS user_id FROM t JOIN u
        ON t.t <> '' AND (u.phone = t.t OR u.email = t.t OR lower(u.full_name) = lower(t.t))
      GROUP BY t.identifier)
SELECT t.identifier, w.user_id, u.full_name, r.code AS role_code, r.name AS role_name
FROM t LEFT JOIN w ON w.identifier = t.identifier LEFT JOIN users u ON u.id = w.user_id
LEFT JOIN user_roles r ON r.id = u.role_id
"""


def user_directory(spark: SparkSession, path: str) -> DataFrame:
    """Users with a known role, newest first."""
    use_utc(spark)
    t = load_tables(spark, path)
    roles = _roles(t).select(F.col("id").alias("role_id"), F.col("name").alias("role_name"))
    return (
        t.users.join(roles, "role_id")
        .orderBy(F.desc("created_at"), "id")
        .select("id", "full_name", "phone", "email", "role_name")
    )


USER_DIRECTORY_SQL = """
SELECT u.id, u.full_name, u.phone, u.email, r.name AS role_name
FROM users u JOIN user_roles r ON r.id = u.role_id ORDER BY u.created_at DESC, u.id
"""


def canonical_role(text) -> F.Column:
    """Stripped, lower-cased role text mapped to client, salon or admin; anything else is null."""
    pairs = []
    for alias, role in ROLE_ALIASES.items():
        pairs += [F.lit(alias), F.lit(role)]
    return F.try_element_at(F.create_map(*pairs), F.lower(strip_ws(text)))


def user_entitlements(spark: SparkSession, path: str) -> DataFrame:
    """Each user's canonical role and what it may do."""
    use_utc(spark)
    t = load_tables(spark, path)
    roles = _roles(t).select(F.col("id").alias("role_id"), F.col("code"))
    role = canonical_role(F.col("code"))
    u = t.users.join(roles, "role_id", "left").select(F.col("id").alias("user_id"), role.alias("role"))

    def is_role(*names):
        return F.coalesce(F.col("role").isin(*names), F.lit(False))

    return u.select(
        "user_id",
        "role",
        is_role("client").alias("can_book"),
        is_role("client").alias("can_cancel"),
        is_role("salon", "admin").alias("can_manage_offerings"),
        is_role("admin").alias("can_delete_users"),
        F.lit(False).alias("can_approve_reviews"),
    )


USER_ENTITLEMENTS_SQL = """
WITH u AS (
  SELECT u.id AS user_id,
    CASE lower(trim(r.code)) WHEN 'client' THEN 'client' WHEN 'клиент' THEN 'client'
      WHEN 'salon' THEN 'salon' WHEN 'салон' THEN 'salon'
      WHEN 'admin' THEN 'admin' WHEN 'админ' THEN 'admin' WHEN 'администратор' THEN 'admin' END AS role
  FROM users u LEFT JOIN user_roles r ON r.id = u.role_id)
SELECT user_id, role, COALESCE(role = 'client', false) AS can_book, COALESCE(role = 'client', false) AS can_cancel,
  COALESCE(role IN ('salon', 'admin'), false) AS can_manage_offerings, COALESCE(role = 'admin', false) AS can_delete_users,
  false AS can_approve_reviews
FROM u
"""


def user_links(users: DataFrame) -> DataFrame:
    """(user_id, key) for each phone (digits only) and email (trimmed, lower-case) that can link users."""
    digits = F.regexp_replace(F.col("phone"), "[^0-9]", "")
    phones = users.select(F.col("id").alias("user_id"), F.concat(F.lit("p:"), digits).alias("key")).where(digits != "")
    email = F.lower(strip_ws(F.col("email")))
    emails = users.where(F.col("email").isNotNull()).select(
        F.col("id").alias("user_id"), F.concat(F.lit("e:"), email).alias("key")
    )
    return phones.unionByName(emails).distinct()


def connected_accounts(users: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Connected groups of users that share a key, labelled by their smallest user id.

    Minimum-label propagation over the user–key graph: every round each key
    takes the smallest label of its users, and each user the smallest label of
    its keys. Both steps are aggregations, so a key shared by a third of all
    users is combined map-side. A user's label is always a user of the same
    group, so each round also lets a user take its label's label (pointer
    jumping), which halves long chains instead of moving one hop per round.
    Lineage is cut every round with a reliable checkpoint, and the loop runs
    until no label changes; a ``max_rounds`` that is reached raises instead of
    returning unsettled labels.
    """
    ensure_checkpoint_dir(users.sparkSession)
    links = user_links(users).persist()
    labels = links.select("user_id").distinct().withColumn("label", F.col("user_id"))
    rounds = 0
    while True:
        if max_rounds is not None and rounds >= max_rounds:
            links.unpersist()
            raise RuntimeError(f"user groups did not settle in {max_rounds} rounds")
        rounds += 1
        key_label = links.join(labels, "user_id").groupBy("key").agg(F.min("label").alias("key_label"))
        hop = links.join(key_label, "key").groupBy("user_id").agg(F.min("key_label").alias("label"))
        parent = hop.select(F.col("user_id").alias("label"), F.col("label").alias("parent_label"))
        new = (
            hop.join(parent, "label", "left")
            .select("user_id", F.least("label", F.coalesce("parent_label", "label")).alias("label"))
            .checkpoint()
        )
        changed = (
            new.join(labels.withColumnRenamed("label", "old"), "user_id")
            .where(F.col("label") != F.col("old"))
            .limit(1)
            .count()
        )
        labels = new
        if changed == 0:
            break
    links.unpersist()
    return labels


def duplicate_user_clusters(spark: SparkSession, path: str) -> DataFrame:
    """Users that share a phone or email, transitively, in clusters of two or more."""
    use_utc(spark)
    labels = connected_accounts(load_tables(spark, path).users)
    sizes = labels.groupBy("label").agg(F.count("*").alias("cluster_size"))
    return (
        labels.join(sizes, "label")
        .where(F.col("cluster_size") >= 2)
        .select("user_id", F.col("label").alias("cluster_id"), "cluster_size")
    )


def resolve_salon_names(spark: SparkSession, path: str) -> DataFrame:
    """Each distinct salon name with its match count and id when exactly one salon has it."""
    use_utc(spark)
    salons = load_tables(spark, path).salons.where(F.col("name").isNotNull())
    g = salons.groupBy("name").agg(F.count("*").alias("matches"), F.min("id").alias("_id"))
    return g.select(
        "name",
        "matches",
        F.when(F.col("matches") == 1, F.col("_id")).alias("salon_id"),
        F.when(F.col("matches") == 1, F.lit("resolved")).otherwise(F.lit("ambiguous")).alias("status"),
    )


RESOLVE_SALON_NAMES_SQL = """
SELECT name, count(*) AS matches, CASE WHEN count(*) = 1 THEN min(id) END AS salon_id,
       CASE WHEN count(*) = 1 THEN 'resolved' ELSE 'ambiguous' END AS status
FROM salons WHERE name IS NOT NULL GROUP BY name
"""


def delete_user_outcomes(t: Tables) -> DataFrame:
    """Every user judged for deletion by the lowest-id administrator."""
    actor = t.users.where(F.col("role_id") == ADMIN_ROLE_ID).select(F.min("id")).scalar()
    booked = t.appointments.select(F.col("client_id").alias("id")).distinct().withColumn("_appt", F.lit(True))
    reviewed = (
        t.reviews.where(F.col("client_id").isNotNull())
        .select(F.col("client_id").alias("id"))
        .distinct()
        .withColumn("_rev", F.lit(True))
    )
    outcome = (
        F.when(F.col("id") == actor, F.lit("self"))
        .when(F.col("_appt").isNotNull(), F.lit("blocked_by_appointment"))
        .when(F.col("_rev").isNotNull(), F.lit("blocked_by_review"))
        .otherwise(F.lit("deleted"))
    )
    return t.users.join(booked, "id", "left").join(reviewed, "id", "left").withColumn("outcome", outcome)


def delete_users(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Delete users on the administrator's request unless they are the actor or still referenced."""
    use_utc(spark)
    t = load_tables(spark, path)
    out = out or work_dir(spark, "delete_users")
    decided = delete_user_outcomes(t).select(*t.users.columns, "outcome")
    decided.write.parquet(f"{out}/decisions")
    decisions = spark.read.parquet(f"{out}/decisions")
    publish_tables(spark, {"users": decisions.where(F.col("outcome") != "deleted").select(*t.users.columns)}, f"{out}/tables")
    return decisions.select(F.col("id").alias("user_id"), "outcome")


DELETE_USERS_SQL = """
SELECT u.id AS user_id,
  CASE WHEN u.id = (SELECT min(id) FROM users WHERE role_id = 3) THEN 'self'
       WHEN EXISTS (SELECT 1 FROM appointments a WHERE a.client_id = u.id) THEN 'blocked_by_appointment'
       WHEN EXISTS (SELECT 1 FROM reviews r WHERE r.client_id = u.id) THEN 'blocked_by_review'
       ELSE 'deleted' END AS outcome
FROM users u
"""


def _held_keys(registrations: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Flag registrations whose phone or email a stored user already has."""
    if stored is None:
        none = F.lit(None).cast("boolean")
        return registrations.withColumns({"_phone_held": none, "_email_held": none})
    for key in ("phone", "email"):
        held = stored.select(key).distinct().withColumn(f"_{key}_held", F.lit(True))
        registrations = registrations.join(held, key, "left")
    return registrations


def register_in_order(
    t: Tables, registrations: DataFrame, max_rounds: int | None = None, stored: DataFrame | None = None
) -> DataFrame:
    """Decide registrations applied in ``seq`` order to the users in ``stored``, or to an empty table.

    A request without a known role is skipped; ``first_holders`` decides the others.
    """
    roles = _roles(t).select(F.col("id").alias("role_id"))
    unknown = registrations.join(roles, "role_id", "left_anti").select(
        "seq", F.lit("skipped").alias("outcome"), F.lit("unknown_role").alias("reason")
    )
    return first_holders(registrations.join(roles, "role_id", "left_semi"), max_rounds, stored).unionByName(unknown)


def first_holders(registrations: DataFrame, max_rounds: int | None = None, stored: DataFrame | None = None) -> DataFrame:
    """``seq, outcome, reason`` of registrations that need a phone and an email that nobody holds.

    A request is skipped when a stored or earlier inserted user holds its phone
    or its email; a null is held by nobody. Skipped requests block nothing, so conflicts chain. The
    rounds below settle the chains without a sequential scan: a pending
    request that comes first on its phone and on its email among the pending
    ones must be inserted; pending requests that share a key with a newly
    inserted one are skipped. Every round inserts at least the lowest pending
    seq, and rounds are as many as the longest chain. Lineage is cut every
    round with a reliable checkpoint. The loop runs until nothing is pending;
    a ``max_rounds`` that is reached raises instead of deciding the rest.
    """
    known = _held_keys(registrations, stored)
    ensure_checkpoint_dir(registrations.sparkSession)
    pending = known.where("_phone_held is null and _email_held is null").select("seq", "phone", "email").checkpoint()
    inserted_parts = []
    rounds = 0
    while pending.limit(1).count() > 0:
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError(f"registrations did not settle in {max_rounds} rounds")
        rounds += 1
        first_phone = pending.groupBy("phone").agg(F.min("seq").alias("_fp"))
        first_email = pending.where(F.col("email").isNotNull()).groupBy("email").agg(F.min("seq").alias("_fe"))
        winners = (
            pending.join(first_phone, "phone", "left")
            .join(first_email, "email", "left")
            .where((F.col("phone").isNull() | (F.col("seq") == F.col("_fp"))) & (F.col("email").isNull() | (F.col("seq") == F.col("_fe"))))
            .select("seq", "phone", "email")
            .checkpoint()
        )
        inserted_parts.append(winners)
        pending = (
            pending.join(winners.select("seq"), "seq", "left_anti")
            .join(winners.select("phone"), "phone", "left_anti")
            .join(winners.where(F.col("email").isNotNull()).select("email"), "email", "left_anti")
            .checkpoint()
        )
    inserted = known.select("seq", "phone", "email").limit(0)
    for part in inserted_parts:
        inserted = inserted.unionByName(part)
    first_phone_ins = inserted.groupBy("phone").agg(F.min("seq").alias("_ip"))
    decided = known.join(inserted.select("seq", F.lit(True).alias("_ins")), "seq", "left").join(
        first_phone_ins, "phone", "left"
    )
    reason = (
        F.when(F.col("_ins"), F.lit(None).cast("string"))
        .when(F.col("_phone_held") | (F.col("_ip") < F.col("seq")), F.lit("phone_taken"))
        .otherwise(F.lit("email_taken"))
    )
    outcome = F.when(F.col("_ins"), F.lit("inserted")).otherwise(F.lit("skipped"))
    return decided.select("seq", outcome.alias("outcome"), reason.alias("reason"))


def register_users_if_absent(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Register every stored user in id order into an empty table and publish the inserted users."""
    use_utc(spark)
    t = load_tables(spark, path)
    out = out or work_dir(spark, "register_users_if_absent")
    registrations = t.users.withColumn("seq", F.col("id"))
    decided = register_in_order(t, registrations)
    decided.write.parquet(f"{out}/decisions")
    decisions = spark.read.parquet(f"{out}/decisions")
    inserted = t.users.join(
        decisions.where(F.col("outcome") == "inserted").select(F.col("seq").alias("id")), "id", "left_semi"
    )
    publish_tables(spark, {"users": inserted}, f"{out}/tables")
    return decisions
