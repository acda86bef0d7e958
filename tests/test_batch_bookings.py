import uuid
from slotwise.operators import schedule as s
from tests.oracle import duck

OPEN = ("ожидает подтверждения", "подтверждена")


def commands(con, verb):
    return con.sql(
        "SELECT DISTINCT seq, client_id, salon_id, master_id, service_id, slot_id, appointment_id "
        f"FROM booking_commands WHERE lower(trim(action)) = '{verb}' ORDER BY seq"
    ).fetchall()


def test_weekly_schedule_drops_overlaps(spark, sf01):
    out_dir = spark.conf.get("spark.checkpoint.dir") + f"/week-check-{uuid.uuid4().hex}"
    rows = s.publish_weekly_schedule(spark, sf01, start_day="2024-06-03", out=out_dir).collect()
    con = duck(sf01)
    active = con.sql("SELECT count(*) FROM masters WHERE active").fetchall()[0][0]
    assert len(rows) == active * 40
    stored = {}
    for m, a, e in con.sql("SELECT master_id, start_ts, end_ts FROM schedule_slots WHERE start_ts < end_ts").fetchall():
        stored.setdefault(m, []).append((a.replace(tzinfo=None), e.replace(tzinfo=None)))
    for r in rows:
        clash = any(a < r.end_ts and r.start_ts < e for a, e in stored.get(r.master_id, []))
        assert r.outcome == ("overlaps_existing" if clash else "accepted")
    assert any(r.outcome == "overlaps_existing" for r in rows)
    ids = [r.slot_id for r in rows if r.outcome == "accepted"]
    assert len(ids) == len(set(ids))
    table = spark.read.parquet(out_dir + "/tables/schedule_slots.parquet")
    assert table.count() == con.sql("SELECT count(*) FROM schedule_slots").fetchall()[0][0] + len(ids)
