import hashlib
import hmac
import os
import re
import uuid

import pytest
from pyspark.sql import functions as F

from slotwise.operators import accounts
from slotwise.plans.publish import read_published
from slotwise.sources.tables import load_tables
from tests.oracle import assert_same, duck


def fresh(spark, name):
    return spark.conf.get("spark.checkpoint.dir") + f"/{name}-{uuid.uuid4().hex}"


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_sign_ups_equal_a_sequential_run(spark, folder, request):
    path, out = request.getfixturevalue(folder), fresh(spark, "sign-up")
    con, t = duck(path), load_tables(spark, path)
    before, after = t.users.where("created_at < '2023-06-01'"), t.users.where("created_at >= '2023-06-01'")
    rows = accounts.sign_up_users(t, before, after.withColumn("seq", F.col("id")), "2024-05-05 00:00:00", out).collect()
    roles = {r[0] for r in con.sql("SELECT id FROM user_roles").fetchall()}
    early = "created_at < TIMESTAMPTZ '2023-06-01 00:00:00+00'"
    stored = con.sql(f"SELECT id, phone, email FROM users WHERE {early} ORDER BY id").fetchall()
    phones, emails = {}, {}
    for i, phone, email in stored:
        phones.setdefault(phone, i)
        emails.setdefault(email, i)
    got, new = {r.seq: r for r in rows}, set()
    sign_ups = con.sql(f"SELECT id, phone, email, role_id FROM users WHERE NOT {early} ORDER BY id").fetchall()
    assert len(rows) == len(got) == len(sign_ups) > 0
    for i, phone, email, role in sign_ups:
        if role not in roles:
            want = ("unknown_role", None)
        elif phone is not None and phone in phones:
            want = ("phone_taken", phones[phone])
        elif email is not None and email in emails:
            want = ("email_taken", emails[email])
        else:
            want = ("added", got[i].account_id)
            assert want[1] not in new
            new.add(want[1])
            phones[phone] = emails[email] = want[1]
        assert (got[i].outcome, got[i].account_id) == want, i
    assert None not in new and not new & {r[0] for r in stored}
    users = read_published(spark, f"{out}/tables", "users")
    assert users.count() == len(stored) + len(new)
    assert users.where("created_at < '2023-06-01'").exceptAll(before).count() == 0
    assert users.where("created_at = '2024-05-05'").count() >= len(new)


def test_merged_accounts_leave_nothing_to_merge(spark, sf01):
    out, con = fresh(spark, "merge"), duck(sf01)
    rows = accounts.merge_duplicate_users(spark, sf01, out=out).collect()
    # Accounts of one person by repeatedly taking the smallest id that shares a key.
    keys = {}
    for i, phone, email in con.sql("SELECT id, phone, email FROM users").fetchall():
        own = [re.sub("[^0-9]", "", phone or ""), (email or "").strip().lower()]
        keys[i] = [(n, k) for n, k in enumerate(own) if k]
    label, changed = {i: i for i in keys}, True
    while changed:
        lowest = {}
        for i, own in keys.items():
            for key in own:
                lowest[key] = min(lowest.get(key, i), label[i])
        new = {i: min([label[i], *[lowest[k] for k in own]]) for i, own in keys.items()}
        label, changed = new, new != label
    removed = {i for i in label if label[i] != i}
    people = removed | {label[i] for i in removed}
    assert {r.user_id: r.kept_id for r in rows} == {i: label[i] for i in people} and len(rows) == len(people) > 0
    for table in ("appointments", "reviews"):
        counts = dict(con.sql(f"SELECT client_id, count(*) FROM {table} GROUP BY 1").fetchall())
        assert all(r[table] == counts.get(r.user_id, 0) for r in rows)
        clients = con.sql(f"SELECT id, client_id FROM {table}").fetchall()
        merged = read_published(spark, f"{out}/tables", table).select("id", "client_id").collect()
        assert sorted(map(tuple, merged), key=str) == sorted(((i, label.get(c, c)) for i, c in clients), key=str)
    again = accounts.merge_duplicate_users(spark, with_tables(spark, sf01, f"{out}/tables"))
    assert again.count() == 0


def with_tables(spark, path, folder):
    """A folder with the published tables in place of the stored ones."""
    target = fresh(spark, "merged-tables").removeprefix("file:")
    os.makedirs(target)
    for name in os.listdir(path):
        changed = os.path.join(folder.removeprefix("file:"), name)
        os.symlink(changed if os.path.exists(changed) else os.path.join(path, name), os.path.join(target, name))
    return target


def test_export_names_nobody(spark, sf001):
    """The secret is made up for this test."""
    secret, out = "an invented secret", fresh(spark, "export")
    assert_same(accounts.pseudonymised_export(spark, sf001, secret, out), sf001, accounts.PSEUDONYMISED_EXPORT_SQL)
    key = hashlib.sha256(secret.encode()).digest()
    token = lambda i: None if i is None else hmac.new(key, str(i).encode(), "sha256").hexdigest()
    con = duck(sf001)
    for table, column in (("users", "id"), ("appointments", "client_id"), ("reviews", "client_id"), ("booking_commands", "client_id")):
        got = read_published(spark, f"{out}/tables", table)
        want = con.sql(f"SELECT {column} FROM {table}").fetchall()
        assert sorted(str(r[0]) for r in got.select(column).collect()) == sorted(str(token(r[0])) for r in want)
        assert not {"full_name", "phone", "email", "password_hash", "comment"} & set(got.columns)
    other = accounts.pseudonymised_export(spark, sf001)
    assert_same(other, sf001, accounts.PSEUDONYMISED_EXPORT_SQL)
