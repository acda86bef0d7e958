import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from slotwise.operators import admission as adm
from slotwise.sources.tables import Tables
from tests.oracle import duck


def sequential_admission(path):
    con = duck(path)
    masters = {r[0] for r in con.sql("SELECT id FROM masters").fetchall()}
    stored = {}
    for m, s, e in con.sql("SELECT master_id, start_ts, end_ts FROM schedule_slots WHERE start_ts < end_ts").fetchall():
        stored.setdefault(m, []).append((s, e))
    accepted = {}
    out = {}
    for seq, m, s, e in con.sql(
        "SELECT DISTINCT seq, master_id, start_ts, end_ts FROM slot_candidates ORDER BY seq"
    ).fetchall():
        if m is None or e <= s:
            out[seq] = "invalid_interval"
        elif m not in masters:
            out[seq] = "unknown_master"
        elif any(a < e and s < b for a, b in stored.get(m, [])):
            out[seq] = "overlaps_existing"
        elif any(a < e and s < b for a, b in accepted.get(m, [])):
            out[seq] = "overlaps_accepted"
        else:
            out[seq] = "accepted"
            accepted.setdefault(m, []).append((s, e))
    return out


def test_matches_sequential_model(spark, sf01):
    want = sequential_admission(sf01)
    rows = adm.admit_slot_candidates(spark, sf01).collect()
    got = {r.seq: r.outcome for r in rows}
    assert got == want
    assert {"accepted", "overlaps_accepted", "overlaps_existing"} <= set(got.values())
    ids = [r.slot_id for r in rows if r.outcome == "accepted"]
    max_stored = duck(sf01).sql("SELECT max(id) FROM schedule_slots").fetchall()[0][0]
    assert len(ids) == len(set(ids)) and min(ids) > max_stored
    assert all(r.slot_id is None for r in rows if r.outcome != "accepted")


def test_rejected_candidate_blocks_nothing(spark):
    def h(hh, mm=0):
        return dt.datetime(2025, 1, 6, hh, mm)

    cands = spark.createDataFrame(
        [(1, 7, h(10), h(11)), (2, 7, h(10, 30), h(11, 30)), (3, 7, h(11), h(12)), (4, 7, h(12), h(12))],
        "seq long, master_id long, start_ts timestamp, end_ts timestamp",
    )
    masters = spark.createDataFrame([(7, 1, "m", None, True)], "id long, salon_id long, full_name string, specialization string, active boolean")
    slots = spark.createDataFrame([], "id long, master_id long, start_ts timestamp, end_ts timestamp, is_booked boolean")
    t = Tables(spark, frames={"masters": masters, "schedule_slots": slots})
    got = {r.seq: r.outcome for r in adm.decide_admissions(t, cands).collect()}
    assert got == {1: "accepted", 2: "overlaps_accepted", 3: "accepted", 4: "invalid_interval"}


def test_hot_master_and_chains_across_days(spark):
    """A master holding most proposals, chains over midnight and over many days, small Arrow batches."""
    import random

    rnd = random.Random(11)
    base = dt.datetime(2025, 3, 1)
    rows = []
    seqs = rnd.sample(range(1, 100_000), 2500)
    for i, seq in enumerate(seqs):
        master = 1 if i % 5 else rnd.randint(2, 6)
        start = base + dt.timedelta(minutes=rnd.randint(0, 6 * 24 * 60))
        length = dt.timedelta(minutes=rnd.choice([30, 60, 90, 600, 2000, -15]))
        rows.append((seq, master, start, start + length))
    cands = spark.createDataFrame(rows, "seq long, master_id long, start_ts timestamp, end_ts timestamp")
    masters = spark.createDataFrame(
        [(m, 1, "m", None, True) for m in range(1, 7)],
        "id long, salon_id long, full_name string, specialization string, active boolean",
    )
    stored = [(1, 1, base + dt.timedelta(days=2, hours=9), base + dt.timedelta(days=2, hours=10), False)]
    slots = spark.createDataFrame(stored, "id long, master_id long, start_ts timestamp, end_ts timestamp, is_booked boolean")
    t = Tables(spark, frames={"masters": masters, "schedule_slots": slots})

    want, accepted = {}, {}
    for seq, m, s, e in sorted(rows):
        if e <= s:
            want[seq] = "invalid_interval"
        elif any(a < e and s < b for _, mm, a, b, _ in stored if mm == m):
            want[seq] = "overlaps_existing"
        elif any(a < e and s < b for a, b in accepted.get(m, [])):
            want[seq] = "overlaps_accepted"
        else:
            want[seq] = "accepted"
            accepted.setdefault(m, []).append((s, e))

    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    old = spark.conf.get(key)
    spark.conf.set(key, "7")
    try:
        got = {r.seq: r.outcome for r in adm.decide_admissions(t, cands).collect()}
    finally:
        spark.conf.set(key, old)
    assert got == want


def test_long_chain_folds_in_order():
    """One chain of 100,000 proposals, cut into batches, against a plain set of taken minutes."""
    rnd = np.random.default_rng(5)
    n = 100_000
    s = rnd.integers(0, 400_000, n)
    chain = pd.DataFrame({"seq": np.arange(n), "_group": 1, "s": s, "e": s + rnd.integers(1, 30, n)})
    taken, want = np.zeros(400_100, dtype=bool), []
    for a, b in zip(chain["s"], chain["e"]):
        free = not taken[a:b].any()
        want.append(free)
        if free:
            taken[a:b] = True
    got = pd.concat(adm.fold_sorted(chain[i : i + 9_999] for i in range(0, n, 9_999)))
    assert got["seq"].tolist() == list(range(n))
    assert got["accepted"].tolist() == want


@pytest.mark.parametrize("order", ["random", "by time", "latest first"])
def test_long_chains_settle_in_pieces(spark, order):
    """Chains cut into pieces against a plain set of taken minutes; some proposals cross several cuts."""
    rnd = np.random.default_rng(8)
    n = 6_000
    s = rnd.integers(0, 20_000, n)
    s = s if order == "random" else np.sort(s) if order == "by time" else np.sort(s)[::-1]
    e = s + np.where(rnd.random(n) < 0.02, rnd.integers(500, 9_000, n), rnd.integers(1, 40, n))
    master = rnd.integers(1, 3, n)
    taken, want = np.zeros((3, 30_000), dtype=bool), set()
    for i in range(n):
        if not taken[master[i], s[i] : e[i]].any():
            taken[master[i], s[i] : e[i]] = True
            want.add(i)
    minutes = pd.DataFrame({"seq": np.arange(n), "master_id": master, "s": s, "e": e})
    rows = spark.createDataFrame(minutes).select(
        "seq", "master_id", F.timestamp_seconds(F.col("s") * 60).alias("start_ts"), F.timestamp_seconds(F.col("e") * 60).alias("end_ts")
    )
    got = adm.first_come(rows, piece_rows=700).where("accepted").collect()
    assert len(got) == len(want) and {r.seq for r in got} == want
