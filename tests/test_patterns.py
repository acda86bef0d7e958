import datetime as dt
import math

import pytest

from slotwise.operators import patterns as p
from slotwise.sources.tables import Tables
from tests.oracle import assert_same, duck

ORACLES = [
    (p.master_rebooking_rate, p.MASTER_REBOOKING_RATE_SQL),
    (p.review_response_latency, p.REVIEW_RESPONSE_LATENCY_SQL),
    (p.slot_gap_finder, p.SLOT_GAP_FINDER_SQL),
    (p.client_retention_cohorts, p.CLIENT_RETENTION_COHORTS_SQL),
    (p.master_weekly_utilization, p.MASTER_WEEKLY_UTILIZATION_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_matches_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sf01, sql)


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_lead_time_quantiles_within_rank_bounds(spark, sf01):
    leads = {}
    for salon, day, lead in duck(sf01).sql(
        "SELECT a.salon_id, isodow(timezone('Europe/Moscow', s.start_ts)), "
        "(epoch_us(s.start_ts) - epoch_us(a.created_at)) / 3600000000.0 "
        "FROM appointments a JOIN schedule_slots s ON s.id = a.slot_id WHERE a.created_at IS NOT NULL"
    ).fetchall():
        leads.setdefault((salon, day), []).append(lead)
    rows = p.booking_lead_time_profile(spark, sf01).collect()
    assert len(rows) == len(leads)
    for r in rows:
        values = sorted(leads[(r.salon_id, r.weekday)])
        n = len(values)
        assert r.bookings == n
        assert r.late_entries == sum(v < 0 for v in values)
        assert math.isclose(r.mean_lead_h, sum(values) / n, rel_tol=1e-9, abs_tol=1e-9)
        slack = max(1, math.ceil(n / p.QUANTILE_ACCURACY))
        for q, got in ((0.25, r.p25_lead_h), (0.5, r.median_lead_h), (0.75, r.p75_lead_h), (0.9, r.p90_lead_h)):
            target = math.ceil(q * n)
            lo, hi = max(1, target - slack), min(n, target + slack)
            assert values[lo - 1] - 1e-9 <= got <= values[hi - 1] + 1e-9


def test_rebooking_sees_only_strictly_later_live_bookings(spark):
    def at(day, hour=10):
        return dt.datetime(2025, 2, 1, hour) + dt.timedelta(days=day)

    done, cancelled, confirmed = "завершена", "отменена", "подтверждена"
    # (appointment id, client, master, slot, status); slot i starts at the time given below.
    appts = [
        (1, 5, 9, 1, done),  # later booking with master 9 on day 30: rebooked
        (2, 5, 9, 2, done),  # the day-30 visit: next is day 95, too late
        (3, 5, 9, 3, confirmed),  # day 95
        (4, 6, 9, 4, done),  # same start as 5: not strictly later, and 6 is cancelled
        (5, 6, 9, 5, cancelled),
        (6, 6, 8, 6, done),  # other master, day 1: not master 9
        (7, 7, 9, 7, done),  # a second visit at the same instant does not count
        (8, 7, 9, 8, done),
    ]
    starts = {1: at(0), 2: at(30), 3: at(95), 4: at(0), 5: at(0), 6: at(1), 7: at(3), 8: at(3)}
    slots = spark.createDataFrame(
        [(i, 9, s, s + dt.timedelta(hours=1), True) for i, s in starts.items()],
        "id long, master_id long, start_ts timestamp, end_ts timestamp, is_booked boolean",
    )
    a = spark.createDataFrame(
        [(i, c, 1, m, 1, s, st, at(-1)) for i, c, m, s, st in appts],
        "id long, client_id long, salon_id long, master_id long, service_id long, slot_id long, "
        "status string, created_at timestamp",
    )
    t = Tables(spark, frames={"schedule_slots": slots, "appointments": a})
    visits = t.appointments.where("status = 'завершена'").join(
        slots.selectExpr("id AS slot_id", "start_ts"), "slot_id"
    ).selectExpr("master_id", "client_id", "id AS visit_id", "start_ts")
    live = t.appointments.where("status <> 'отменена'").join(
        slots.selectExpr("id AS slot_id", "start_ts"), "slot_id"
    ).select("client_id", "master_id", "start_ts")
    got = {r.visit_id: r.next_start_ts for r in p.next_live_start(visits, live).collect()}
    assert got == {1: at(30), 2: at(95), 4: None, 6: None, 7: None, 8: None}


def test_retention_cohorts_use_local_months_and_count_each_client_once(spark):
    utc = dt.datetime
    visits = spark.createDataFrame(
        [
            (1, utc(2025, 1, 10, 9)),
            (1, utc(2025, 1, 20, 9)),  # a second January visit counts once
            (1, utc(2025, 3, 5, 9)),
            (2, utc(2025, 1, 31, 22)),  # 01:00 on 1 February in Moscow: a February client
            (2, utc(2025, 2, 14, 9)),
            (3, utc(2025, 1, 2, 9)),
            (3, utc(2026, 1, 2, 9)),  # twelve months later
            (None, utc(2025, 1, 2, 9)),  # no client: not counted
            (4, None),  # no start time: not counted
        ],
        "client_id long, start_ts timestamp",
    )
    got = {(r.cohort_month, r.months_after): (r.clients, r.cohort_clients) for r in p.retention_cohorts(visits).collect()}
    jan, feb = dt.date(2025, 1, 1), dt.date(2025, 2, 1)
    assert got == {(jan, 0): (2, 2), (jan, 2): (1, 2), (jan, 12): (1, 2), (feb, 0): (1, 1)}


def test_weekly_utilization_counts_each_booked_slot_once_in_its_local_week(spark):
    utc = dt.datetime
    done, cancelled, pending = "завершена", "отменена", "ожидает подтверждения"
    # (slot id, master, start in UTC, minutes)
    slots = [
        (1, 9, utc(2025, 3, 3, 9), 60),  # Monday: booked twice, counted once
        (2, 9, utc(2025, 3, 4, 9), 30),  # only a cancelled booking: free
        (3, 9, utc(2025, 3, 9, 22), 90),  # Sunday 22:00 UTC is Monday 01:00 in Moscow: next week
        (4, 9, utc(2025, 3, 5, 9), 0),  # empty slot: left out
        (5, 8, utc(2025, 3, 6, 9), 45),  # another master, no bookings
    ]
    slot_df = spark.createDataFrame(
        [(i, m, s, s + dt.timedelta(minutes=n), False) for i, m, s, n in slots],
        "id long, master_id long, start_ts timestamp, end_ts timestamp, is_booked boolean",
    )
    # (appointment id, slot, status)
    appts = [(1, 1, done), (2, 1, pending), (3, 2, cancelled), (4, 3, pending), (5, None, pending)]
    a = spark.createDataFrame(
        [(i, 5, 1, 9, 1, s, st, utc(2025, 3, 1)) for i, s, st in appts],
        "id long, client_id long, salon_id long, master_id long, service_id long, slot_id long, "
        "status string, created_at timestamp",
    )
    t = Tables(spark, frames={"schedule_slots": slot_df, "appointments": a})
    got = {
        (r.master_id, r.week): (r.slots, r.offered_min, r.booked_slots, r.booked_min, r.utilization)
        for r in p.weekly_utilization(t).collect()
    }
    wk1, wk2 = dt.date(2025, 3, 3), dt.date(2025, 3, 10)
    assert got == {
        (9, wk1): (2, 90.0, 1, 60.0, 60.0 / 90.0),
        (9, wk2): (1, 90.0, 1, 90.0, 1.0),
        (8, wk1): (1, 45.0, 0, 0.0, 0.0),
    }
