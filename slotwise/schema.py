"""The booking schema, declared once.

Every table has a fixed Spark schema, a primary or unique key, text length
limits, value rules and references to parent tables. Loading, validation,
integrity checks and deletes all read these declarations instead of
repeating them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(10, 2)

# Appointment status values as the booking database stores them (Russian text):
# pending confirmation, confirmed, cancelled, completed.
STATUS_PENDING = "ожидает подтверждения"
STATUS_CONFIRMED = "подтверждена"
STATUS_CANCELLED = "отменена"
STATUS_COMPLETED = "завершена"
STATUSES = (STATUS_PENDING, STATUS_CONFIRMED, STATUS_CANCELLED, STATUS_COMPLETED)
# A booking that can still be cancelled.
OPEN_STATUSES = (STATUS_PENDING, STATUS_CONFIRMED)
# A booking that holds its slot.
LIVE_STATUSES = (STATUS_PENDING, STATUS_CONFIRMED, STATUS_COMPLETED)

# Offering prices accepted from staff input, inclusive.
MIN_PRICE = "0"
MAX_PRICE = "1000000"


def _f(name, dtype, nullable=True):
    return StructField(name, dtype, nullable)


SCHEMAS: dict[str, StructType] = {
    "user_roles": StructType([_f("id", IntegerType()), _f("code", StringType()), _f("name", StringType())]),
    "users": StructType(
        [
            _f("id", LongType()),
            _f("full_name", StringType()),
            _f("phone", StringType()),
            _f("email", StringType()),
            _f("password_hash", StringType()),
            _f("role_id", IntegerType()),
            _f("created_at", TimestampType()),
        ]
    ),
    "salons": StructType(
        [
            _f("id", LongType()),
            _f("name", StringType()),
            _f("city", StringType()),
            _f("address", StringType()),
            _f("phone", StringType()),
            _f("created_at", TimestampType()),
        ]
    ),
    "masters": StructType(
        [
            _f("id", LongType()),
            _f("salon_id", LongType()),
            _f("full_name", StringType()),
            _f("specialization", StringType()),
            _f("active", BooleanType()),
        ]
    ),
    "services": StructType(
        [
            _f("id", LongType()),
            _f("name", StringType()),
            _f("description", StringType()),
            _f("base_price", MONEY),
            _f("duration_min", IntegerType()),
        ]
    ),
    "salon_services": StructType([_f("salon_id", LongType()), _f("service_id", LongType()), _f("price", MONEY)]),
    "schedule_slots": StructType(
        [
            _f("id", LongType()),
            _f("master_id", LongType()),
            _f("start_ts", TimestampType()),
            _f("end_ts", TimestampType()),
            _f("is_booked", BooleanType()),
        ]
    ),
    "appointments": StructType(
        [
            _f("id", LongType()),
            _f("client_id", LongType()),
            _f("salon_id", LongType()),
            _f("master_id", LongType()),
            _f("service_id", LongType()),
            _f("slot_id", LongType()),
            _f("status", StringType()),
            _f("created_at", TimestampType()),
        ]
    ),
    "reviews": StructType(
        [
            _f("id", LongType()),
            _f("salon_id", LongType()),
            _f("client_id", LongType()),
            _f("appointment_id", LongType()),
            _f("rating", ShortType()),
            _f("comment", StringType()),
            _f("created_at", TimestampType()),
        ]
    ),
}

# Raw request feeds that arrive next to the tables.
FEED_SCHEMAS: dict[str, StructType] = {
    "booking_commands": StructType(
        [
            _f("seq", LongType()),
            _f("action", StringType()),
            _f("event_ts", TimestampType()),
            _f("received_at", TimestampType()),
            _f("client_id", LongType()),
            _f("salon_id", LongType()),
            _f("master_id", LongType()),
            _f("service_id", LongType()),
            _f("slot_id", LongType()),
            _f("appointment_id", LongType()),
        ]
    ),
    "slot_candidates": StructType(
        [
            _f("seq", LongType()),
            _f("submitted_at", TimestampType()),
            _f("id", LongType()),
            _f("master_id", LongType()),
            _f("start_ts", TimestampType()),
            _f("end_ts", TimestampType()),
        ]
    ),
    "offering_changes": StructType(
        [
            _f("seq", LongType()),
            _f("requested_at", TimestampType()),
            _f("actor_id", LongType()),
            _f("action", StringType()),
            _f("salon_id", LongType()),
            _f("service_id", LongType()),
            _f("price_text", StringType()),
        ]
    ),
}

TABLE_NAMES = tuple(SCHEMAS)


@dataclass(frozen=True)
class TableRules:
    """Declared rules of one table."""

    key: tuple[str, ...]
    optional: tuple[str, ...] = ()
    lengths: dict[str, int] = field(default_factory=dict)
    unique: tuple[tuple[str, ...], ...] = ()


RULES: dict[str, TableRules] = {
    "user_roles": TableRules(("id",), lengths={"code": 32, "name": 128}, unique=(("id",), ("code",))),
    "users": TableRules(
        ("id",),
        optional=("email",),
        lengths={"full_name": 200, "phone": 32, "email": 200},
        unique=(("id",), ("phone",), ("email",)),
    ),
    "salons": TableRules(
        ("id",), optional=("phone",), lengths={"name": 200, "city": 120, "address": 300, "phone": 32}, unique=(("id",),)
    ),
    "masters": TableRules(
        ("id",), optional=("specialization",), lengths={"full_name": 200, "specialization": 200}, unique=(("id",),)
    ),
    "services": TableRules(("id",), optional=("description",), lengths={"name": 200}, unique=(("id",),)),
    "salon_services": TableRules(("salon_id", "service_id"), optional=("price",), unique=(("salon_id", "service_id"),)),
    "schedule_slots": TableRules(("id",), unique=(("id",),)),
    "appointments": TableRules(("id",), lengths={"status": 30}, unique=(("id",), ("slot_id",))),
    "reviews": TableRules(
        ("id",), optional=("client_id", "appointment_id", "comment"), unique=(("id",), ("appointment_id",))
    ),
}

# (child table, column, parent table); the parent column is always ``id``.
REFERENCES: tuple[tuple[str, str, str], ...] = (
    ("users", "role_id", "user_roles"),
    ("masters", "salon_id", "salons"),
    ("salon_services", "salon_id", "salons"),
    ("salon_services", "service_id", "services"),
    ("schedule_slots", "master_id", "masters"),
    ("appointments", "client_id", "users"),
    ("appointments", "salon_id", "salons"),
    ("appointments", "master_id", "masters"),
    ("appointments", "service_id", "services"),
    ("appointments", "slot_id", "schedule_slots"),
    ("reviews", "salon_id", "salons"),
    ("reviews", "client_id", "users"),
    ("reviews", "appointment_id", "appointments"),
)
