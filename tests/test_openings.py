import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from slotwise.operators import openings
from slotwise.plans.publish import read_published
from slotwise.sources.tables import load_tables
from tests.oracle import duck


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_first_openings_equal_a_minute_by_minute_search(spark, folder, request):
    path = request.getfixturevalue(folder)
    con, now = duck(path), dt.datetime(2024, 9, 1, tzinfo=dt.timezone.utc)
    slots = con.sql("""SELECT m.salon_id, s.master_id, s.start_ts, s.end_ts, s.is_booked FROM (SELECT DISTINCT * FROM schedule_slots) s
        JOIN (SELECT DISTINCT * FROM masters) m ON m.id = s.master_id AND m.active WHERE s.end_ts > s.start_ts AND s.end_ts > TIMESTAMPTZ '2024-09-01 00:00:00+00'
        AND (s.is_booked OR s.id NOT IN (SELECT slot_id FROM appointments))""").fetchall()
    quarter = lambda t: int((max(t, now) - now).total_seconds()) // 900
    free, booked = {}, {}
    for salon, master, start, end, is_booked in slots:
        side = booked if is_booked else free
        side.setdefault((salon, master), set()).update(range(quarter(start), quarter(end)))
    runs = {}
    for (salon, master), quarters in free.items():
        left = quarters - booked.get((salon, master), set())
        for q in left:
            if q - 1 not in left:
                end = q
                while end in left:
                    end += 1
                runs.setdefault(salon, []).append((q, master, end - q))
    want = {}
    offers = "SELECT DISTINCT o.salon_id, o.service_id, v.duration_min FROM salon_services o JOIN services v ON v.id = o.service_id"
    for salon, service, minutes in con.sql(offers).fetchall():
        fits = [(q, m) for q, m, n in runs.get(salon, []) if n * 15 >= minutes]
        q, master = min(fits, default=(None, None))
        want[salon, service] = (master, None if q is None else now.replace(tzinfo=None) + dt.timedelta(minutes=15 * q))
    rows = openings.first_opening_per_service(spark, path).collect()
    assert {(r.salon_id, r.service_id): (r.master_id, r.start_ts) for r in rows} == want
    assert any(m is not None for m, _ in want.values())


def test_new_salons_get_everything_on_their_forms(spark, sf001):
    """The forms are made up for this test."""
    t, out = load_tables(spark, sf001), spark.conf.get("spark.checkpoint.dir") + f"/salons-{uuid.uuid4().hex}"
    known = [r.id for r in t.services.where("base_price >= 0").orderBy("id").limit(3).collect()]
    base = t.services.where(F.col("id") == known[1]).first().base_price
    forms = openings.SalonForms(
        spark.createDataFrame([(7, "Ель", "Яр", "1", None), (9, "Ель", "Яр", "1", None)], "form_id long, name string, city string, address string, phone string"),
        spark.createDataFrame([(7, "A", None), (7, "A", "hair"), (8, "B", None)], "form_id long, full_name string, specialization string"),
        spark.createDataFrame(
            [(7, known[0], 5.0), (7, known[0], 3.0), (7, known[0], -1.0), (7, known[1], None), (7, -4, 1.0), (9, known[2], 0.0)],
            "form_id long, service_id long, price double",
        ).withColumn("price", F.col("price").cast("decimal(10,2)")),
    )
    got = {r.form_id: r for r in openings.open_salons(t, forms, "2025-01-10 22:30:00", out=out).collect()}
    assert {f: tuple(r)[2:] for f, r in got.items()} == {7: (2, 80, 2), 9: (0, 0, 1)}
    after = lambda name: read_published(spark, f"{out}/tables", name).exceptAll(t[name])
    assert {(r.id, r.name) for r in after("salons").collect()} == {(r.salon_id, "Ель") for r in got.values()}
    prices = {(r.salon_id, r.service_id): r.price for r in after("salon_services").collect()}
    assert prices == {(got[7].salon_id, known[0]): 3, (got[7].salon_id, known[1]): base, (got[9].salon_id, known[2]): 0}
    slots = after("schedule_slots").collect()
    assert len({r.id for r in slots}) == 80 and not any(r.is_booked for r in slots)
    # It is the 11th in Moscow by then, so the first day is the 12th, from 7:00 UTC on.
    assert min(r.start_ts for r in slots) == dt.datetime(2025, 1, 12, 7) and max(r.end_ts for r in slots) == dt.datetime(2025, 1, 16, 15)
    for name in ("salons", "masters", "schedule_slots", "salon_services"):
        assert t[name].exceptAll(read_published(spark, f"{out}/tables", name)).count() == 0
