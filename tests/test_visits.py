import uuid

import pytest

from slotwise.operators import archive
from slotwise.plans.publish import read_published
from tests.oracle import assert_same


def fresh(spark, name):
    return spark.conf.get("spark.checkpoint.dir") + f"/{name}-{uuid.uuid4().hex}"


def sequential_visits(con):
    users = {r[0] for r in con.sql("SELECT id FROM users").fetchall()}
    offers = set(
        con.sql("""SELECT DISTINCT salon_id, service_id FROM salon_services
        WHERE salon_id IN (SELECT id FROM salons) AND service_id IN (SELECT id FROM services)""").fetchall()
    )
    slots = {
        r[0]: r[1:]
        for r in con.sql("""SELECT s.id, s.master_id, m.salon_id, s.start_ts FROM schedule_slots s JOIN masters m ON m.id = s.master_id
        WHERE m.active AND NOT s.is_booked AND s.end_ts > s.start_ts AND s.id NOT IN (SELECT slot_id FROM appointments)""").fetchall()
    }
    rows = con.sql("""SELECT DISTINCT seq, client_id, salon_id, master_id, service_id, slot_id, received_at,
        min(seq) OVER (PARTITION BY client_id, received_at::DATE) FROM booking_commands
        WHERE lower(trim(action)) = 'book' AND client_id IS NOT NULL ORDER BY 8, 1""").fetchall()
    grouped, taken, out = {}, set(), {}
    for r in rows:
        grouped.setdefault(r[7], []).append(r)
    for visit, requests in sorted(grouped.items()):
        named, fates = set(), {}
        for seq, client, salon, master, service, slot, received, _ in requests:
            known = slots.get(slot)
            if client not in users:
                fates[seq] = "unknown_client"
            elif (salon, service) not in offers:
                fates[seq] = "service_not_listed"
            elif known is None or known[:2] != (master, salon) or known[2] < received:
                fates[seq] = "slot_not_listed"
            elif slot in taken or slot in named:
                fates[seq] = "slot_taken"
            else:
                fates[seq] = "fine"
            named.add(slot)
        booked = set(fates.values()) == {"fine"}
        taken |= named if booked else set()
        for seq, fate in fates.items():
            out[seq] = (visit, ("accepted" if booked else "visit_refused") if fate == "fine" else fate)
    return out


def test_archive_and_working_tables_hold_every_row_once(spark, sf01):
    out, again = fresh(spark, "archive"), fresh(spark, "archive-again")
    gone = archive.archive_old_appointments(spark, sf01, out=out)
    assert_same(gone, sf01, archive.ARCHIVE_OLD_APPOINTMENTS_SQL)
    for name in ("appointments", "schedule_slots"):
        before = spark.read.parquet(f"{sf01}/{name}.parquet")
        work, archived = (read_published(spark, f"{out}/tables", n) for n in (name, f"archived_{name}"))
        assert archived.count() > 0
        both = work.unionByName(archived)
        assert both.exceptAll(before).count() == before.exceptAll(both).count() == 0
    reviews = read_published(spark, f"{out}/tables", "reviews")
    before = spark.read.parquet(f"{sf01}/reviews.parquet")
    assert reviews.drop("appointment_id").exceptAll(before.drop("appointment_id")).count() == 0
    lost = sum(r.reviews for r in gone.collect())
    assert before.where("appointment_id is not null").count() - reviews.where("appointment_id is not null").count() == lost > 0
    assert archive.archive_old_appointments(spark, f"{out}/tables", out=again).count() == 0
    for name in ("archived_appointments", "archived_schedule_slots"):
        first, second = (read_published(spark, f"{o}/tables", name) for o in (out, again))
        assert first.exceptAll(second).count() == second.exceptAll(first).count() == 0
