"""Offering changes from staff: price feed cleaning, adds, reprices, removes and the full change feed.

Requests come from the ``offering_changes`` feed, in ``seq`` order; a row
redelivered with the same seq is one request. Prices are typed text such as
``2 500,50 ₽`` and are read as ``decimal(10,2)``; staff may set 0 to
1,000,000 roubles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotwise.functions.prices import in_price_range, parse_price
from slotwise.functions.text import normalized_action
from slotwise.operators.intervals import DAY_MICROS
from slotwise.plans.prefix import last_before
from slotwise.plans.publish import publish_tables, read_published
from slotwise.schema import MONEY
from slotwise.session import use_utc, work_dir
from slotwise.sources.tables import Tables, load_tables, read_feed

ACTIONS = ("add", "reprice", "remove")
# Requests are split into blocks of this many seq numbers for running state per pair.
SEQ_BLOCK = 1 << 16


def offering_requests(changes: DataFrame, action: str | None = None) -> DataFrame:
    """Distinct requests with the normalised verb; only ``action`` when given."""
    r = changes.dropDuplicates(["seq"]).withColumn("act", normalized_action(F.col("action")))
    return r.where(F.col("act") == action) if action else r


def clean_price_feed(spark: SparkSession, path: str, fallback: str = "0.00") -> DataFrame:
    """Each distinct request's price text as a two-decimal price, with a fallback for unreadable text."""
    use_utc(spark)
    r = read_feed(spark, path, "offering_changes").dropDuplicates(["seq"])
    parsed = parse_price(F.col("price_text"))
    return r.select(
        "seq",
        "price_text",
        F.coalesce(parsed, F.lit(fallback).cast(MONEY)).alias("price"),
        parsed.isNotNull().alias("valid"),
    )


CLEAN_PRICE_FEED_SQL = r"""
WITH r AS (SELECT DISTINCT seq, price_text FROM offering_changes),
c AS (SELECT seq, price_text,
        replace(replace(replace(regexp_replace(price_text, '^\s+|\s+$', '', 'g'), '₽', ''), ' ', ''), ',', '.') AS t
      FROM r),
p AS (SELECT seq, price_text,
        CASE WHEN regexp_full_match(t, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(t AS DECIMAL(10,2)) END AS v FROM c)
SELECT seq, price_text, COALESCE(v, 0.00::DECIMAL(10,2)) AS price, v IS NOT NULL AS valid FROM p
"""


def _known(df: DataFrame, name: str) -> DataFrame:
    return df.select(F.col("id").alias(name)).distinct().withColumn(f"{name}_known", F.lit(True))


def _stored_pairs(t: Tables) -> DataFrame:
    return t.offerings.select("salon_id", "service_id").distinct().withColumn("_stored", F.lit(True))


def decide_adds(t: Tables, adds: DataFrame) -> DataFrame:
    """Add requests: the first valid request for a pair not yet offered adds it."""
    services = t.services.select(F.col("id").alias("service_id"), "base_price")
    r = (
        adds.join(_known(t.salons, "salon_id"), "salon_id", "left")
        .join(services.withColumn("service_id_known", F.lit(True)), "service_id", "left")
        .join(_stored_pairs(t), ["salon_id", "service_id"], "left")
    )
    price = F.when(F.col("price_text").isNull(), F.col("base_price")).otherwise(parse_price(F.col("price_text")))
    r = r.withColumn("_price", price)
    own = (
        F.when(F.col("salon_id_known").isNull(), F.lit("unknown_salon"))
        .when(F.col("service_id_known").isNull(), F.lit("unknown_service"))
        .when(F.col("_price").isNull() | ~in_price_range(F.col("_price")), F.lit("invalid_price"))
        .when(F.col("_stored").isNotNull(), F.lit("already_offered"))
        .otherwise(F.lit("ok"))
    )
    r = r.withColumn("_own", own)
    first = r.where(F.col("_own") == "ok").groupBy("salon_id", "service_id").agg(F.min("seq").alias("_first"))
    outcome = (
        F.when(F.col("_own") != "ok", F.col("_own"))
        .when(F.col("seq") == F.col("_first"), F.lit("added"))
        .otherwise(F.lit("already_offered"))
    )
    r = r.join(first, ["salon_id", "service_id"], "left").withColumn("outcome", outcome)
    return r.withColumn("price", F.when(F.col("outcome") == "added", F.col("_price")).cast(MONEY))


def add_offerings(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Decide every add request and publish the offerings with the added pairs."""
    use_utc(spark)
    t = load_tables(spark, path)
    out = out or work_dir(spark, "add_offerings")
    adds = offering_requests(read_feed(spark, path, "offering_changes"), "add")
    decided = decide_adds(t, adds).select("seq", "outcome", "price", "salon_id", "service_id")
    decided.write.parquet(f"{out}/decisions")
    decisions = spark.read.parquet(f"{out}/decisions")
    added = decisions.where(F.col("outcome") == "added").select("salon_id", "service_id", "price")
    publish_tables(spark, {"salon_services": t.offerings.unionByName(added)}, f"{out}/tables")
    return decisions.select("seq", "outcome", "price")


def decide_reprices(t: Tables, reprices: DataFrame) -> DataFrame:
    """Reprice requests: per offered pair the last valid request wins, earlier ones are superseded."""
    r = reprices.join(_stored_pairs(t), ["salon_id", "service_id"], "left")
    parsed = parse_price(F.col("price_text"))
    r = r.withColumn("price", parsed).withColumn(
        "_own",
        F.when(parsed.isNull() | ~in_price_range(parsed), F.lit("invalid_price"))
        .when(F.col("_stored").isNull(), F.lit("not_offered"))
        .otherwise(F.lit("ok")),
    )
    last = r.where(F.col("_own") == "ok").groupBy("salon_id", "service_id").agg(F.max("seq").alias("_last"))
    outcome = (
        F.when(F.col("_own") != "ok", F.col("_own"))
        .when(F.col("seq") == F.col("_last"), F.lit("repriced"))
        .otherwise(F.lit("superseded"))
    )
    r = r.join(last, ["salon_id", "service_id"], "left").withColumn("outcome", outcome)
    return r.withColumn("price", F.when(F.col("outcome") != "invalid_price", F.col("price")))


def reprice_offerings(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Decide every reprice request and publish the offerings with the winning prices."""
    use_utc(spark)
    t = load_tables(spark, path)
    out = out or work_dir(spark, "reprice_offerings")
    reprices = offering_requests(read_feed(spark, path, "offering_changes"), "reprice")
    decided = decide_reprices(t, reprices).select("seq", "outcome", "price", "salon_id", "service_id")
    decided.write.parquet(f"{out}/decisions")
    decisions = spark.read.parquet(f"{out}/decisions")
    wins = decisions.where(F.col("outcome") == "repriced").select(
        "salon_id", "service_id", F.col("price").alias("_new")
    )
    updated = t.offerings.join(wins, ["salon_id", "service_id"], "left").select(
        "salon_id", "service_id", F.coalesce("_new", "price").alias("price")
    )
    publish_tables(spark, {"salon_services": updated}, f"{out}/tables")
    return decisions.select("seq", "outcome", "price")


def decide_removes(t: Tables, removes: DataFrame) -> DataFrame:
    """Remove requests: the first request for a stored pair removes it; others find it not offered."""
    r = removes.join(_stored_pairs(t), ["salon_id", "service_id"], "left")
    first = r.where(F.col("_stored").isNotNull()).groupBy("salon_id", "service_id").agg(F.min("seq").alias("_first"))
    outcome = F.when(F.col("seq") == F.col("_first"), F.lit("removed")).otherwise(F.lit("not_offered"))
    return r.join(first, ["salon_id", "service_id"], "left").withColumn("outcome", outcome)


def remove_offerings(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Decide every remove request and publish the offerings without the removed pairs."""
    use_utc(spark)
    t = load_tables(spark, path)
    out = out or work_dir(spark, "remove_offerings")
    removes = offering_requests(read_feed(spark, path, "offering_changes"), "remove")
    decided = decide_removes(t, removes).select("seq", "outcome", "salon_id", "service_id")
    decided.write.parquet(f"{out}/decisions")
    decisions = spark.read.parquet(f"{out}/decisions")
    gone = decisions.where(F.col("outcome") == "removed").select("salon_id", "service_id")
    publish_tables(
        spark, {"salon_services": t.offerings.join(gone, ["salon_id", "service_id"], "left_anti")}, f"{out}/tables"
    )
    return decisions.select("seq", "outcome")


def decide_changes(t: Tables, changes: DataFrame) -> DataFrame:
    """The whole change feed applied one request at a time per pair.

    A pair's state (offered or not) changes only on a successful add or a
    remove, whatever the remove's outcome. The state a request sees is the
    last such change before it in ``seq`` order, else whether the pair was
    stored: a running ``last(ignorenulls)`` within the pair.
    """
    services = t.services.select(F.col("id").alias("service_id"), "base_price")
    r = (
        offering_requests(changes)
        .join(_known(t.salons, "salon_id"), "salon_id", "left")
        .join(services.withColumn("service_id_known", F.lit(True)), "service_id", "left")
        .join(_stored_pairs(t), ["salon_id", "service_id"], "left")
    )
    parsed = parse_price(F.col("price_text"))
    bad_price = F.col("price_text").isNotNull() & (parsed.isNull() | ~in_price_range(parsed))
    act = F.col("act")
    own = (
        F.when(~act.isin(*ACTIONS) | act.isNull(), F.lit("invalid_action"))
        .when((act == "add") & F.col("salon_id_known").isNull(), F.lit("unknown_salon"))
        .when((act == "add") & F.col("service_id_known").isNull(), F.lit("unknown_service"))
        .when((act == "add") & bad_price, F.lit("invalid_price"))
        .when((act == "reprice") & (F.col("price_text").isNull() | bad_price), F.lit("invalid_price"))
        .otherwise(F.lit("ok"))
    )
    r = r.withColumn("_own", own).withColumn("_parsed", parsed)
    sets = F.when((F.col("_own") == "ok") & (act == "add"), F.lit(True)).when(
        (F.col("_own") == "ok") & (act == "remove"), F.lit(False)
    )
    r = r.withColumn("_sets", sets)
    # The pair's last change before each request, per pair and block of seq numbers: a hot pair spans many tasks.
    block = F.floor(F.col("seq") / F.lit(SEQ_BLOCK))
    r = last_before(r, ["salon_id", "service_id"], ["seq"], block, "_sets", "_last_set")
    r = r.withColumn("_current", F.coalesce("_last_set", F.col("_stored").isNotNull()))
    outcome = (
        F.when(F.col("_own") != "ok", F.col("_own"))
        .when(act == "add", F.when(F.col("_current"), F.lit("already_offered")).otherwise(F.lit("added")))
        .when(act == "reprice", F.when(F.col("_current"), F.lit("repriced")).otherwise(F.lit("not_offered")))
        .otherwise(F.when(F.col("_current"), F.lit("removed")).otherwise(F.lit("not_offered")))
    )
    new_price = F.when(F.col("price_text").isNull(), F.col("base_price")).otherwise(F.col("_parsed"))
    return (
        r.withColumn("outcome", outcome)
        .withColumn("action", F.when(act.isin(*ACTIONS), act))
        .withColumn("price", F.when(F.col("outcome").isin("added", "repriced"), new_price).cast(MONEY))
    )


def offerings_after(t: Tables, decisions: DataFrame) -> DataFrame:
    """The offerings table after the decided feed: final state, latest add and latest reprice per pair."""

    def seq_of(name):
        return F.when(F.col("outcome") == name, F.col("seq"))

    summary = decisions.groupBy("salon_id", "service_id").agg(
        F.max_by("_sets", F.when(F.col("_sets").isNotNull(), F.col("seq"))).alias("_final"),
        F.max(seq_of("added")).alias("_added_seq"),
        F.max_by("price", seq_of("added")).alias("_added_price"),
        F.max(seq_of("repriced")).alias("_repriced_seq"),
        F.max_by("price", seq_of("repriced")).alias("_repriced_price"),
    )
    late_reprice = F.col("_repriced_seq").isNotNull() & (
        F.col("_added_seq").isNull() | (F.col("_repriced_seq") > F.col("_added_seq"))
    )
    kept = (
        t.offerings.join(summary, ["salon_id", "service_id"], "left")
        .where((F.col("_final").isNull() | F.col("_final")) & F.col("_added_seq").isNull())
        .select(
            "salon_id",
            "service_id",
            F.when(late_reprice, F.col("_repriced_price")).otherwise(F.col("price")).alias("price"),
        )
    )
    readded = summary.where(F.col("_final") & F.col("_added_seq").isNotNull()).select(
        "salon_id",
        "service_id",
        F.when(late_reprice, F.col("_repriced_price")).otherwise(F.col("_added_price")).alias("price"),
    )
    return kept.unionByName(readded)


def apply_offering_changes(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Apply the whole change feed in order; publish the new offerings and a quarantine of rejected requests."""
    use_utc(spark)
    t = load_tables(spark, path)
    out = out or work_dir(spark, "apply_offering_changes")
    decided = decide_changes(t, read_feed(spark, path, "offering_changes"))
    decided.select(
        "seq", "action", "outcome", "salon_id", "service_id", "price", "_sets", "price_text", "requested_at", "actor_id"
    ).write.parquet(f"{out}/decisions")
    decisions = spark.read.parquet(f"{out}/decisions")
    rejected = decisions.where(~F.col("outcome").isin("added", "repriced", "removed")).select(
        "seq", "requested_at", "actor_id", "action", "salon_id", "service_id", "price_text", "outcome"
    )
    publish_tables(
        spark,
        {"salon_services": offerings_after(t, decisions), "offering_quarantine": rejected},
        f"{out}/tables",
    )
    return decisions.select("seq", "action", "outcome")


def price_history(t: Tables, changes: DataFrame) -> DataFrame:
    """``salon_id, service_id, price, valid_from, valid_to`` of every offered pair; the stored price has no start.

    Changes apply by time and then ``seq``. A pair can only be added while it is not
    offered, and only be repriced while it is, so each change first looks up the last
    add or remove before it. ``valid_to`` is null for the price that still holds.
    """
    pair, order = ["salon_id", "service_id"], ["requested_at", "seq"]
    day = F.floor(F.unix_micros("requested_at") / DAY_MICROS)
    services = t.services.select(F.col("id").alias("service_id"), "base_price")
    stored = t.offerings.join(services, "service_id").groupBy(*pair).agg(F.min(F.coalesce("price", "base_price")).alias("price"))
    requests = offering_requests(changes).join(services, "service_id").join(
        stored.select(*pair, F.lit(True).alias("stored")), pair, "left"
    )
    typed = parse_price(F.col("price_text"))
    price = F.when((F.col("act") == "add") & F.col("price_text").isNull(), F.col("base_price")).otherwise(typed).cast(MONEY)
    requests = requests.withColumn("price", price).where((F.col("act") == "remove") | in_price_range(F.col("price")))
    offers = F.when(F.col("act") == "add", F.lit(True)).when(F.col("act") == "remove", F.lit(False))
    requests = last_before(requests.withColumn("offers", offers), pair, order, day, "offers", "offered")
    offered = F.coalesce("offered", "stored", F.lit(False))
    effective = requests.where(F.when(F.col("act") == "add", ~offered).otherwise(offered) & F.col("act").isin(*ACTIONS))
    steps = effective.select(
        *pair, F.when(F.col("act") != "remove", F.col("price")).alias("price"), F.col("requested_at").alias("valid_from"), "seq"
    ).unionByName(stored.withColumns({"valid_from": F.lit(None).cast("timestamp"), "seq": F.lit(None).cast("long")}))
    following = F.lead("valid_from").over(Window.partitionBy(*pair).orderBy("valid_from", "seq"))
    return steps.withColumn("valid_to", following).where(
        "price is not null and (valid_to is null or valid_from is null or valid_from < valid_to)"
    ).drop("seq")


def quoted_booking_prices(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """The price that each client saw when asking for an appointment, from the price history that this job publishes."""
    use_utc(spark)
    t = load_tables(spark, path)
    out = out or work_dir(spark, "quoted_booking_prices")
    publish_tables(spark, {"price_history": price_history(t, read_feed(spark, path, "offering_changes"))}, f"{out}/tables")
    history = read_published(spark, f"{out}/tables", "price_history")
    commands = read_feed(spark, path, "booking_commands")
    asked = commands.where(normalized_action(F.col("action")) == "book").dropDuplicates(["seq"])
    asked = asked.select("seq", "salon_id", "service_id", "event_ts")
    history = history.join(t.salons.select(F.col("id").alias("salon_id")), "salon_id", "left_semi")
    # The last price that started by then, if it had not ended: prices and requests in one order of time.
    pair, day = ["salon_id", "service_id"], F.floor(F.unix_micros("at") / DAY_MICROS)
    prices = history.select(*pair, F.col("valid_from").alias("at"), F.struct("price", "valid_to").alias("quote"), F.lit(0).alias("kind"))
    moments = asked.select(*pair, F.col("event_ts").alias("at"), F.lit(1).alias("kind"), "seq")
    rows = prices.unionByName(moments, allowMissingColumns=True)
    quotes = last_before(rows, pair, ["at", "kind"], day, "quote", "seen").where("kind = 1")
    still_valid = F.col("seen.valid_to").isNull() | (F.col("seen.valid_to") > F.col("at"))
    return quotes.select("seq", F.when(still_valid, F.col("seen.price")).alias("price"))

