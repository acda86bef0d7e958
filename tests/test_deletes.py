import pytest

from slotwise.operators import deletes as d
from tests.oracle import assert_same

ORACLES = [
    (d.delete_salons_cascade, d.DELETE_SALONS_CASCADE_SQL),
    (d.delete_masters_cascade, d.DELETE_MASTERS_CASCADE_SQL),
    (d.delete_services_cascade, d.DELETE_SERVICES_CASCADE_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_matches_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sf01, sql)
