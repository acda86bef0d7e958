import pytest

from slotwise.operators import catalog as c
from slotwise.operators import insights as i
from tests.oracle import assert_same, duck

ORACLES = [
    (i.monthly_revenue_by_salon, i.MONTHLY_REVENUE_BY_SALON_SQL),
    (i.top_services_by_city, i.TOP_SERVICES_BY_CITY_SQL),
    (i.hourly_demand_profile, i.HOURLY_DEMAND_PROFILE_SQL),
    (i.salon_scorecard, i.SALON_SCORECARD_SQL),
    (i.late_command_report, i.LATE_COMMAND_REPORT_SQL),
    (i.inactive_masters_with_future_bookings, i.INACTIVE_MASTERS_WITH_FUTURE_BOOKINGS_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_matches_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sf01, sql)


def test_distinct_client_estimates_within_bounds(spark, sf01):
    exact = dict(
        duck(sf01).sql("SELECT salon_id, count(DISTINCT client_id) FROM appointments GROUP BY 1").fetchall()
    )
    rows = i.approx_distinct_clients_per_salon(spark, sf01).collect()
    assert len(rows) == len(exact)
    for r in rows:
        n = exact[r.salon_id]
        if n < 100:
            assert r.distinct_clients == n
        else:
            assert abs(r.distinct_clients - n) <= 0.05 * n


def test_price_quartiles_within_rank_bounds(spark, sf01):
    con = duck(sf01)
    prices = {}
    for city, p in con.sql(
        "SELECT s.city, COALESCE(o.price, v.base_price) FROM salon_services o JOIN salons s ON s.id = o.salon_id "
        "JOIN services v ON v.id = o.service_id"
    ).fetchall():
        prices.setdefault(city, []).append(p)
    rows = c.approx_price_quantiles_by_city(spark, sf01).collect()
    assert len(rows) == len(prices)
    for r in rows:
        values = sorted(prices[r.city])
        n = len(values)
        assert r.offerings == n
        slack = max(1, int(0.01 * n))
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            import math

            target = math.ceil(q * n)
            lo, hi = max(1, target - slack), min(n, target + slack)
            assert values[lo - 1] <= got <= values[hi - 1]
