"""Interval overlap helpers agree with a brute-force check on hand-built rows."""

import datetime as dt
import random

from slotwise.operators.intervals import overlap_flags, overlapping_pairs
from slotwise.operators.schedule import overlap_audit, overlap_count

SCHEMA = "seq long, master_id long, start_ts timestamp, end_ts timestamp"


def _overlaps(a, b):
    return a[0] < b[1] and b[0] < a[1]


def test_overlap_flags_match_brute_force(spark):
    rnd = random.Random(3)
    base = dt.datetime(2025, 5, 1)

    def at(minutes):
        return base + dt.timedelta(minutes=minutes)

    stored, probes = [], []
    for i in range(400):
        # Master 1 is hot; lengths include empty and negative intervals and multi-day ones.
        m = 1 if i % 3 else rnd.choice([2, 3, None])
        s = rnd.randint(0, 5 * 24 * 60)
        stored.append((i, m, at(s), at(s + rnd.choice([0, -30, 30, 60, 3000]))))
    for i in range(600):
        m = 1 if i % 2 else rnd.choice([2, 3, 4, None])
        s = rnd.randint(0, 5 * 24 * 60)
        probes.append((1000 + i, m, at(s), at(s + rnd.choice([0, -10, 15, 60, 240, 2000]))))
    # Touching intervals do not overlap; a null start takes no part.
    stored += [(900, 5, at(60), at(120)), (901, 5, None, at(30))]
    probes += [(2000, 5, at(120), at(180)), (2001, 5, at(0), at(60)), (2002, 5, at(119), at(121)), (2003, 5, at(0), at(40))]

    def usable(r):
        return r[1] is not None and r[2] is not None and r[3] is not None and r[2] < r[3]

    want = {
        p[0]
        for p in probes
        if usable(p) and any(usable(s) and s[1] == p[1] and _overlaps((p[2], p[3]), (s[2], s[3])) for s in stored)
    }
    got = overlap_flags(spark.createDataFrame(probes, SCHEMA), spark.createDataFrame(stored, SCHEMA))
    rows = [r.seq for r in got.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == want
    assert 2002 in want and 2000 not in want and 2001 not in want and 2003 not in want


SLOTS = "id long, master_id long, start_ts timestamp, end_ts timestamp"


def _slots(seed, n):
    """Made-up slots: a hot master, repeated ids, equal starts, empty slots, and one that ends in the year 9999."""
    rnd = random.Random(seed)
    base = dt.datetime(2025, 5, 1)
    rows = [(1, 1, base + dt.timedelta(hours=5), dt.datetime(9999, 12, 30)), (2, None, base, base + dt.timedelta(days=9))]
    for i in range(3, n):
        start = base + dt.timedelta(minutes=15 * rnd.randint(0, 800))
        end = start + dt.timedelta(minutes=rnd.choice([0, -30, 15, 30, 60, 60, 90, 3000]))
        rows.append((i if i % 9 else i - 1, 1 if i % 3 else rnd.choice([2, 3]), start, end))
    return rows + rows[5:9]


def _pairs(left, right):
    ok = lambda r: r[1] is not None and r[2] < r[3]
    return [(a, b) for a in left for b in right if ok(a) and ok(b) and a[1] == b[1] and _overlaps(a[2:], b[2:])]


def test_pairs_match_brute_force(spark):
    left, right = _slots(1, 150), _slots(2, 150)
    r = spark.createDataFrame(right, SLOTS).toDF("slot_id", "master_id", "slot_start", "slot_end")
    got = overlapping_pairs(spark.createDataFrame(left, SLOTS), r).select("id", "slot_id").collect()
    assert sorted(map(tuple, got)) == sorted((a[0], b[0]) for a, b in _pairs(left, right))


def test_audit_and_count_match_brute_force(spark):
    rows = _slots(3, 200)
    slots = spark.createDataFrame(rows, SLOTS)
    want = sorted(
        (a[0], b[0], max(a[2], b[2]), min(a[3], b[3])) for a, b in _pairs(rows, rows) if a[0] < b[0]
    )
    got = overlap_audit(slots).select("slot_a", "slot_b", "overlap_start", "overlap_end").collect()
    assert sorted(map(tuple, got)) == want
    assert overlap_count(slots).first().pairs == len(want)
    assert overlap_count(slots.limit(0)).first().pairs == 0
