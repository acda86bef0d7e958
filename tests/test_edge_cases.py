"""Small hand-built cases for rules that the generated tables exercise only rarely.

All names, phones and emails below are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from slotwise.functions.render import rouble_text
from slotwise.functions.text import strip_ws
from slotwise.operators import catalog, quality, schedule, users
from slotwise.schema import FEED_SCHEMAS, SCHEMAS
from slotwise.sources.tables import Tables

CONFIRMED, PENDING, CANCELLED, COMPLETED = "подтверждена", "ожидает подтверждения", "отменена", "завершена"


def frame(spark, name, rows):
    schema = SCHEMAS.get(name) or FEED_SCHEMAS[name]
    return spark.createDataFrame(rows, schema)


def at(day, hour, minute=0):
    return dt.datetime(2024, 9, day, hour, minute)


def test_effective_price_falls_back_only_on_null(spark):
    t = Tables(
        spark,
        frames={
            "salons": frame(spark, "salons", [(1, "Оазис", "Тверь", "ул. 1", None, at(1, 0))]),
            "services": frame(spark, "services", [(s, f"s{s}", None, Decimal("2500.00"), 60) for s in (1, 2, 3)]),
            "salon_services": frame(
                spark, "salon_services", [(1, 1, None), (1, 2, Decimal("0.00")), (1, 3, Decimal("3000.00"))]
            ),
        },
    )
    prices = {r.service_id: r.price for r in catalog.priced_offerings(t).collect()}
    assert prices == {1: Decimal("2500.00"), 2: Decimal("0.00"), 3: Decimal("3000.00")}


def test_search_wildcards_and_case(spark):
    rows = spark.createDataFrame([("массаж", "Салон")], "service_name string, salon_name string")
    for text in ("МАСС", "м_сс", "%", "   ", None, "\tмасс\n"):
        assert catalog.search_catalog(rows, text).count() == 1, text
    assert catalog.search_catalog(rows, "пилинг").count() == 0


def test_city_filter_is_exact(spark):
    rows = spark.createDataFrame([("Тверь",), ("Тверь ",), ("тверь",)], "city string")
    assert catalog.filter_by_city(rows, "Тверь").count() == 1
    assert catalog.filter_by_city(rows, "").count() == 3


def test_free_slots_rules(spark):
    masters = frame(spark, "masters", [(1, 10, "Анна", None, True), (2, 10, "Ира", "Массаж", False)])
    slots = frame(
        spark,
        "schedule_slots",
        [
            (1, 1, at(1, 0), at(1, 1), False),
            (2, 2, at(2, 10), at(2, 11), False),
            (3, 1, at(3, 10), at(3, 11), True),
            (4, 1, at(4, 10), at(4, 11), False),
            (5, 1, at(5, 10), at(5, 9), False),
        ],
    )
    appts = frame(spark, "appointments", [(1, 1, 10, 1, 1, 4, CANCELLED, at(1, 0))])
    t = Tables(spark, frames={"masters": masters, "schedule_slots": slots, "appointments": appts})
    ids = {r.slot_id for r in schedule.free_slots(t, "2024-09-01 00:00:00").collect()}
    assert ids == {1, 5}


def test_next_slots_tie_break_by_id(spark):
    masters = frame(spark, "masters", [(1, 10, "Анна", None, True)])
    slots = frame(spark, "schedule_slots", [(i, 1, at(2, 10), at(2, 11), False) for i in range(30, 0, -1)])
    appts = frame(spark, "appointments", [])
    t = Tables(spark, frames={"masters": masters, "schedule_slots": slots, "appointments": appts})
    got = [r.slot_id for r in schedule.earliest_free(t, "2024-09-01 00:00:00", 20).orderBy("rank").collect()]
    assert got == list(range(1, 21))


def test_not_offered_for_null_and_unknown_salon(spark):
    services = frame(spark, "services", [(1, "a", None, Decimal("1.00"), 30), (2, "b", None, Decimal("1.00"), 30)])
    offers = frame(spark, "salon_services", [(5, 1, None)])
    t = Tables(spark, frames={"services": services, "salon_services": offers})
    assert catalog.missing_services(t, [None]).count() == 0
    got = {(r.salon_id, r.service_id) for r in catalog.missing_services(t, [5, 99, None]).collect()}
    assert got == {(5, 2), (99, 1), (99, 2)}


def test_overlap_is_half_open(spark):
    a = spark.createDataFrame(
        [(1, 7, at(2, 10), at(2, 11)), (2, 7, at(2, 10), at(2, 11))],
        "seq long, master_id long, start_ts timestamp, end_ts timestamp",
    )
    touching = frame(spark, "schedule_slots", [(9, 7, at(2, 11), at(2, 12), False)])
    overlapping = frame(spark, "schedule_slots", [(9, 7, at(2, 10, 59), at(2, 12), False)])
    assert schedule.stored_overlaps(a.limit(1), touching).count() == 0
    assert schedule.stored_overlaps(a.limit(1), overlapping).count() == 1


def test_overlap_audit_across_bucket_edges(spark):
    slots = frame(
        spark,
        "schedule_slots",
        [
            (1, 7, at(2, 9, 30), at(2, 12, 30), False),
            (2, 7, at(2, 11, 45), at(2, 13), False),
            (3, 7, at(2, 12, 30), at(2, 14), False),
            (4, 8, at(2, 9), at(2, 18), False),
            (5, 8, at(2, 17, 59), at(2, 18), False),
        ],
    )
    got = {(r.slot_a, r.slot_b) for r in schedule.overlap_audit(slots).collect()}
    assert got == {(1, 2), (2, 3), (4, 5)}


def booking_world(spark):
    return Tables(
        spark,
        frames={
            "users": frame(spark, "users", [(u, "Клиент", f"+7{u:010d}", None, "x", 1, at(1, 0)) for u in (1, 2)]),
            "salons": frame(spark, "salons", [(1, "Оазис", "Тверь", "ул. 1", None, at(1, 0))]),
            "services": frame(spark, "services", [(1, "Массаж", None, Decimal("2500.00"), 60)]),
            "masters": frame(spark, "masters", [(1, 1, "Анна", None, True)]),
            "schedule_slots": frame(
                spark, "schedule_slots", [(1, 1, at(5, 10), at(5, 11), False), (2, 1, at(5, 11), at(5, 12), False)]
            ),
            "appointments": frame(
                spark,
                "appointments",
                [
                    (10, 1, 1, 1, 1, 2, PENDING, at(1, 0)),
                    (11, 1, 1, 1, 1, 100, CONFIRMED, at(1, 0)),
                    (12, 1, 1, 1, 1, 101, CANCELLED, at(1, 0)),
                    (13, 1, 1, 1, 1, 102, COMPLETED, at(1, 0)),
                ],
            ),
        },
    )


def test_registration_reasons_and_null_email(spark):
    roles = frame(spark, "user_roles", [(1, "client", "Клиент")])
    regs = frame(
        spark,
        "users",
        [
            (1, "A", "1", None, "x", 1, at(1, 0)),
            (2, "B", "2", None, "x", 1, at(1, 0)),
            (3, "C", "3", "a@x", "x", 1, at(1, 0)),
            (4, "D", "4", "A@x", "x", 1, at(1, 0)),
            (5, "E", "3", "b@x", "x", 1, at(1, 0)),
            (6, "F", "6", "a@x", "x", 1, at(1, 0)),
        ],
    ).withColumn("seq", F.col("id"))
    t = Tables(spark, frames={"user_roles": roles, "users": regs})
    got = {r.seq: r.reason for r in users.register_in_order(t, regs).collect()}
    assert got == {1: None, 2: None, 3: None, 4: None, 5: "phone_taken", 6: "email_taken"}


def test_grid_rows_and_empty_parameters(spark):
    masters = frame(spark, "masters", [(1, 1, "Анна", None, True), (2, 1, "Ира", None, False)])
    grid = schedule.slot_grid(masters, "2025-01-06", 5, 600, 1020, 60, "Europe/Moscow")
    assert grid.count() == 80
    first = grid.where("master_id = 1").orderBy("start_ts").first()
    assert first.start_ts == dt.datetime(2025, 1, 6, 7, 0) and first.end_ts == dt.datetime(2025, 1, 6, 8, 0)
    assert schedule.slot_grid(masters, "2025-01-06", 0).count() == 0
    assert schedule.slot_grid(masters, "2025-01-06", 5, 600, 500).count() == 0


def test_value_rules_at_their_bounds(spark):
    services = frame(spark, "services", [(d, "s", None, Decimal("1.00"), d) for d in (14, 15, 480, 481)])
    reviews = frame(spark, "reviews", [(r, 1, None, None, r, None, at(1, 0)) for r in (0, 1, 5, 6)])
    empty = {name: frame(spark, name, []) for name in SCHEMAS}
    empty.update({"services": services, "reviews": reviews})
    got = {(r.table_name, r.row_key, r.rule) for r in quality.column_violations(Tables(spark, frames=empty)).collect()}
    assert got == {
        ("services", "14", "check:duration_min"),
        ("services", "481", "check:duration_min"),
        ("reviews", "0", "check:rating"),
        ("reviews", "6", "check:rating"),
    }


def test_null_emails_do_not_collide(spark):
    tables = {name: frame(spark, name, []) for name in SCHEMAS}
    tables["users"] = frame(
        spark, "users", [(1, "A", "1", None, "x", 1, at(1, 0)), (2, "B", "2", None, "x", 1, at(1, 0))]
    )
    assert quality.unique_violations(Tables(spark, frames=tables)).count() == 0


def test_rendering_and_role_aliases(spark):
    df = spark.createDataFrame(
        [(None, "  АДМИН \n"), (Decimal("2500"), "manager"), (Decimal("-5"), "Клиент")],
        "amount decimal(10,2), role string",
    )
    got = df.select(rouble_text(F.col("amount")).alias("m"), users.canonical_role(F.col("role")).alias("r")).collect()
    assert [(r.m, r.r) for r in got] == [("0.00 ₽", "admin"), ("2500.00 ₽", None), ("-5.00 ₽", "client")]
    assert spark.createDataFrame([("\u00a0 x \t",)], "s string").select(strip_ws(F.col("s"))).first()[0] == "x"
