import os
import shutil
import tempfile
import uuid
from tests.oracle import duck
from tests.streams_support import split_feed

OPEN = ("ожидает подтверждения", "подтверждена")


def fresh(spark, name):
    return spark.conf.get("spark.checkpoint.dir") + f"/{name}-{uuid.uuid4().hex}"


def sequential_commands(path):
    con = duck(path)
    slots = {r[0]: [r[1], r[2]] for r in con.sql("SELECT id, master_id, is_booked FROM schedule_slots").fetchall()}
    appts = {r[0]: [r[1], r[2]] for r in con.sql("SELECT id, status, slot_id FROM appointments").fetchall()}
    used = {r[0] for r in con.sql("SELECT slot_id FROM appointments").fetchall()}
    users = {r[0] for r in con.sql("SELECT id FROM users").fetchall()}
    salons = {r[0] for r in con.sql("SELECT id FROM salons").fetchall()}
    services = {r[0] for r in con.sql("SELECT id FROM services").fetchall()}
    rows = con.sql(
        "SELECT DISTINCT seq, action, client_id, salon_id, master_id, service_id, slot_id, appointment_id "
        "FROM booking_commands ORDER BY seq"
    ).fetchall()
    out = {}
    for seq, action, client, salon, master, service, slot, appt in rows:
        act = action.strip().lower() if action is not None else None
        if act == "book":
            st = slots.get(slot)
            if st is None or master is None or st[0] != master:
                o = "slot_not_found"
            elif st[1]:
                o = "slot_taken"
            elif client is None or salon is None or service is None:
                o = "null_argument"
            elif slot in used:
                o = "slot_has_history"
            elif client not in users or salon not in salons or service not in services:
                o = "unknown_reference"
            else:
                o = "accepted"
                st[1] = True
                used.add(slot)
                appts[-seq] = ["подтверждена", slot]
            out[seq] = (act, o, -seq if o == "accepted" else None)
        elif act == "cancel":
            a = appts.get(appt)
            if a is None:
                o = "not_found"
            elif a[0] in OPEN:
                o = "cancelled"
                a[0] = "отменена"
                if a[1] in slots:
                    slots[a[1]][1] = False
            else:
                o = "not_cancellable"
            out[seq] = (act, o, appt)
        else:
            out[seq] = (None, "invalid_action", None)
    return out


def decided(rows, path):
    """Decisions by seq, after a check that no new id is stored or named by a command."""
    rows = [tuple(r) for r in rows]
    assert len(rows) == len({r[0] for r in rows})
    con = duck(path)
    taken = {r[0] for r in con.sql("SELECT id FROM appointments UNION SELECT appointment_id FROM booking_commands").fetchall()}
    made = [i for _, _, outcome, i in rows if outcome == "accepted"]
    assert len(made) == len(set(made)) and not taken & set(made)
    return {seq: (act, outcome, i) for seq, act, outcome, i in rows}


def test_slot_admission_stream_matches_sequential_model(spark, sf01):
    from slotwise.streaming import slots as ss
    from tests.test_admission import sequential_admission

    want = sequential_admission(sf01)
    folder = split_feed(sf01, "slot_candidates", 4)
    out = fresh(spark, "admission")
    ss.slot_admission_stream(spark, sf01, source=folder, out=out, max_files_per_trigger=3)
    again = ss.slot_admission_stream(spark, sf01, source=folder, out=out, max_files_per_trigger=1)
    rows = again.collect()
    assert {r.seq: r.outcome for r in rows} == want
    ids = [r.slot_id for r in rows if r.outcome == "accepted"]
    assert len(ids) == len(set(ids)) and None not in ids
