import pytest

from slotwise.operators import reviews as r
from tests.oracle import assert_same

ORACLES = [
    (r.review_eligibility, r.REVIEW_ELIGIBILITY_SQL, False),
    (r.admit_reviews, r.ADMIT_REVIEWS_SQL, False),
    (r.latest_reviews_per_salon, r.LATEST_REVIEWS_PER_SALON_SQL, False),
    (r.salon_rating_summary, r.SALON_RATING_SUMMARY_SQL, False),
    (r.master_rating_summary, r.MASTER_RATING_SUMMARY_SQL, False),
    (r.unreviewed_completed_appointments, r.UNREVIEWED_COMPLETED_APPOINTMENTS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", ORACLES, ids=[j.__name__ for j, _, _ in ORACLES])
def test_matches_sql(spark, sf01, job, sql, ordered):
    assert_same(job(spark, sf01), sf01, sql, ordered)
