"""Rows that a database would accept, against loading them one by one."""

import uuid

import pytest

from slotwise.operators.loadable import build_loadable_database
from slotwise.plans.publish import read_published
from slotwise.schema import REFERENCES, SCHEMAS, STATUS_COMPLETED, STATUSES, TABLE_NAMES
from tests.oracle import duck

LENGTHS = {"code": 32, "phone": 32, "city": 120, "address": 300, "full_name": 200, "email": 200, "specialization": 200}
UNIQUE = {
    "user_roles": [["code"]],
    "users": [["phone"], ["email"]],
    "salon_services": [["salon_id", "service_id"]],
    "appointments": [["slot_id"]],
    "reviews": [["appointment_id"]],
}


def breaks_a_rule(table, r):
    lengths = LENGTHS | {"name": 128 if table == "user_roles" else 200}
    return (
        any(r.get(c) is not None and len(r[c]) > n for c, n in lengths.items())
        or any(r.get(c) is not None and r[c] < 0 for c in ("base_price", "price"))
        or ("duration_min" in r and not 15 <= r["duration_min"] <= 480)
        or ("end_ts" in r and r["end_ts"] <= r["start_ts"])
        or ("rating" in r and not 1 <= r["rating"] <= 5)
        or ("status" in r and r["status"] not in STATUSES)
    )


def load_one_by_one(path):
    con, loaded, refused = duck(path), {}, []
    for table in TABLE_NAMES:
        order = "price NULLS LAST" if table == "salon_services" else "id"
        names = SCHEMAS[table].fieldNames()
        parents = [(c, {p["id"] for p in loaded[parent]}) for child, c, parent in REFERENCES if child == table]
        visits = {(a["id"], a["client_id"], a["salon_id"]) for a in loaded.get("appointments", []) if a["status"] == STATUS_COMPLETED}
        kept, held, times = [], set(), {}
        for row in con.sql(f"SELECT {', '.join(names)} FROM {table} ORDER BY {order}").fetchall():
            r = dict(zip(names, row))
            keys = [(n, *[r[c] for c in key]) for n, key in enumerate(UNIQUE.get(table, [])) if r[key[0]] is not None]
            own = times.setdefault(r["master_id"], []) if table == "schedule_slots" else []
            if breaks_a_rule(table, r):
                reason = "value"
            elif any(r[c] is not None and r[c] not in ids for c, ids in parents):
                reason = "reference"
            elif table == "reviews" and (r["appointment_id"], r["client_id"], r["salon_id"]) not in visits:
                reason = "no_visit"
            elif held & set(keys):
                reason = "duplicate"
            elif any(r["start_ts"] < end and start < r["end_ts"] for start, end in own):
                reason = "overlap"
            else:
                kept.append(r)
                held |= set(keys)
                if table == "schedule_slots":
                    own.append((r["start_ts"], r["end_ts"]))
                continue
            key = f"{r['salon_id']}/{r['service_id']}" if table == "salon_services" else str(r["id"])
            refused.append((table, key, reason))
        loaded[table] = kept
    return loaded, refused


@pytest.mark.parametrize("folder", ["sf001", "sf01", "odd"])
def test_refused_rows_equal_loading_one_by_one(spark, folder, request):
    path = request.getfixturevalue(folder)
    out = spark.conf.get("spark.checkpoint.dir") + f"/loadable-{uuid.uuid4().hex}"
    got = build_loadable_database(spark, path, out)
    loaded, refused = load_one_by_one(path)
    assert sorted(map(tuple, got.collect())) == sorted(refused)
    assert {reason for _, _, reason in refused} >= {"value", "reference", "no_visit", "overlap"}
    for table, rows in loaded.items():
        written = read_published(spark, f"{out}/tables", table)
        assert written.exceptAll(spark.read.schema(SCHEMAS[table]).parquet(f"{path}/{table}.parquet")).count() == 0
        key = (lambda r: (r["salon_id"], r["service_id"])) if table == "salon_services" else (lambda r: r["id"])
        assert sorted(map(key, written.collect())) == sorted(map(key, rows)), table
