import pytest

from slotwise.operators import schedule as s
from tests.oracle import assert_same

ORACLES = [
    (s.available_slots, s.AVAILABLE_SLOTS_SQL, False),
    (s.next_free_slots_per_salon, s.NEXT_FREE_SLOTS_PER_SALON_SQL, False),
    (s.slot_option_lines, s.SLOT_OPTION_LINES_SQL, False),
    (s.slot_conflicts, s.SLOT_CONFLICTS_SQL, False),
    (s.slot_overlap_audit, s.SLOT_OVERLAP_AUDIT_SQL, False),
    (s.generate_slot_grid, s.GENERATE_SLOT_GRID_SQL, False),
    (s.salon_daily_occupancy, s.SALON_DAILY_OCCUPANCY_SQL, False),
    (s.master_utilisation, s.MASTER_UTILISATION_SQL, False),
    (s.booked_flag_mismatches, s.BOOKED_FLAG_MISMATCHES_SQL, False),
    (s.repair_booked_flags, s.REPAIR_BOOKED_FLAGS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", ORACLES, ids=[j.__name__ for j, _, _ in ORACLES])
def test_matches_sql(spark, sf01, job, sql, ordered):
    assert_same(job(spark, sf01), sf01, sql, ordered)


def test_salon_filter_keeps_the_same_rows(spark, sf01):
    for job in (s.available_slots, s.next_free_slots_per_salon):
        every = {tuple(r) for r in job(spark, sf01).where("salon_id in (1, 3)").collect()}
        assert {tuple(r) for r in job(spark, sf01, salon_ids=[1, 3]).collect()} == every != set()
