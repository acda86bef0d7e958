import os

import pytest

from slotwise.operators import quality as q
from tests.oracle import assert_same, duck

ORACLES = [
    (q.check_column_values, q.CHECK_COLUMN_VALUES_SQL),
    (q.check_unique_keys, q.CHECK_UNIQUE_KEYS_SQL),
    (q.check_foreign_keys, q.CHECK_FOREIGN_KEYS_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_matches_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sf01, sql)


def test_checks_find_planted_faults_in_odd_rows(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(q.check_column_values(spark, odd), odd, q.CHECK_COLUMN_VALUES_SQL)
    assert_same(q.check_unique_keys(spark, odd), odd, q.CHECK_UNIQUE_KEYS_SQL)
    assert q.check_column_values(spark, odd).count() > 0


def test_integrity_summary_counts_each_check(spark, sf01):
    got = {(r.check_name, r.table_name): r.violations for r in q.integrity_summary(spark, sf01).collect()}
    con = duck(sf01)
    values = dict(con.sql(f"SELECT table_name, count(*) FROM ({q.CHECK_COLUMN_VALUES_SQL}) GROUP BY 1").fetchall())
    refs = dict(con.sql(f"SELECT table_name, count(*) FROM ({q.CHECK_FOREIGN_KEYS_SQL}) GROUP BY 1").fetchall())
    for table, n in values.items():
        assert got[("values", table)] == n
    for table, n in refs.items():
        assert got[("references", table)] == n
    assert all(v > 0 for v in got.values())


def test_load_counts_match_rule_rows(spark, sf01):
    got = {(r.table_name, r.rule): r.rows for r in q.load_booking_tables(spark, sf01).collect()}
    con = duck(sf01)
    per_rule = con.sql(f"SELECT table_name, rule, count(*) FROM ({q.CHECK_COLUMN_VALUES_SQL}) GROUP BY 1, 2").fetchall()
    for table, rule, n in per_rule:
        assert got[(table, rule)] == n
    bad = dict(con.sql(f"SELECT table_name, count(DISTINCT row_key) FROM ({q.CHECK_COLUMN_VALUES_SQL}) GROUP BY 1").fetchall())
    for table in ("users", "schedule_slots", "reviews"):
        total = con.sql(f"SELECT count(*) FROM {table}").fetchall()[0][0]
        assert got[(table, "accepted")] == total - bad.get(table, 0)
