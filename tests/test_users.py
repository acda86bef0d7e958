import pytest
from pyspark.sql import functions as F

from slotwise.operators import users as u
from slotwise.sources.tables import Tables
from tests.oracle import assert_same, duck

ORACLES = [
    (u.resolve_login_identifiers, u.RESOLVE_LOGIN_IDENTIFIERS_SQL, False),
    (u.user_directory, u.USER_DIRECTORY_SQL, True),
    (u.user_entitlements, u.USER_ENTITLEMENTS_SQL, False),
    (u.resolve_salon_names, u.RESOLVE_SALON_NAMES_SQL, False),
    (u.delete_users, u.DELETE_USERS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", ORACLES, ids=[j.__name__ for j, _, _ in ORACLES])
def test_matches_sql(spark, sf01, job, sql, ordered):
    assert_same(job(spark, sf01), sf01, sql, ordered)


def _clusters_by_union_find(path):
    rows = duck(path).sql("SELECT id, phone, email FROM users").fetchall()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for uid, phone, email in rows:
        find(uid)
        keys = []
        digits = "".join(ch for ch in (phone or "") if ch.isdigit() and ch.isascii())
        if digits:
            keys.append("p:" + digits)
        if email is not None:
            keys.append("e:" + email.strip().lower())
        for k in keys:
            if k in owner:
                a, b = find(uid), find(owner[k])
                parent[max(a, b)] = min(a, b)
            else:
                owner[k] = uid
    groups = {}
    for uid, _, _ in rows:
        groups.setdefault(find(uid), []).append(uid)
    out = set()
    for members in groups.values():
        if len(members) >= 2:
            for m in members:
                out.add((m, min(members), len(members)))
    return out


def test_duplicate_clusters_match_union_find(spark, sf01):
    got = {tuple(r) for r in u.duplicate_user_clusters(spark, sf01).collect()}
    want = _clusters_by_union_find(sf01)
    assert want and got == want


def _register_sequentially(path):
    roles = {r[0] for r in duck(path).sql("SELECT id FROM user_roles").fetchall()}
    rows = duck(path).sql("SELECT id, phone, email, role_id FROM users ORDER BY id").fetchall()
    phones, emails, out = set(), set(), set()
    for seq, phone, email, role in rows:
        if role not in roles:
            out.add((seq, "skipped", "unknown_role"))
        elif phone in phones:
            out.add((seq, "skipped", "phone_taken"))
        elif email is not None and email in emails:
            out.add((seq, "skipped", "email_taken"))
        else:
            phones.add(phone)
            if email is not None:
                emails.add(email)
            out.add((seq, "inserted", None))
    return out


def test_registration_matches_sequential_model(spark, sf01):
    got = {tuple(r) for r in u.register_users_if_absent(spark, sf01).collect()}
    assert got == _register_sequentially(sf01)


def test_registration_chain(spark):
    # made-up registrations forming the chain (1, a), (1, b), (2, b)
    users = spark.createDataFrame(
        [(1, "1", "a", 1), (2, "1", "b", 1), (3, "2", "b", 1), (4, "3", None, 9)],
        "id long, phone string, email string, role_id int",
    ).withColumn("seq", F.col("id"))
    roles = spark.createDataFrame([(1, "client", "Клиент")], "id int, code string, name string")
    t = Tables(spark, frames={"user_roles": roles, "users": users})
    got = {tuple(r) for r in u.register_in_order(t, users).collect()}
    assert got == {
        (1, "inserted", None),
        (2, "skipped", "phone_taken"),
        (3, "inserted", None),
        (4, "skipped", "unknown_role"),
    }


def test_registration_into_a_filled_table(spark):
    # made-up registrations; a stored user holds phone 1 and email a
    schema = "seq long, phone string, email string, role_id int"
    users = spark.createDataFrame(
        [(1, "1", "b", 1), (2, "2", "a", 1), (3, "2", "b", 1), (4, "2", "a", 1), (5, None, None, 1), (6, None, None, 1)], schema
    )
    stored = spark.createDataFrame([(0, "1", "a", 1), (0, None, None, 1)], schema)
    roles = spark.createDataFrame([(1, "client", "Клиент")], "id int, code string, name string")
    t = Tables(spark, frames={"user_roles": roles})
    got = {r.seq: r.reason or r.outcome for r in u.register_in_order(t, users, stored=stored).collect()}
    assert got == {1: "phone_taken", 2: "email_taken", 3: "inserted", 4: "phone_taken", 5: "inserted", 6: "inserted"}


def test_long_chain_of_shared_keys_is_one_group(spark):
    # Made-up accounts: user i shares a phone with i + 1 when i is even and an email when i is odd,
    # so the 300 users form one chain far longer than any fixed number of propagation rounds.
    n = 300
    rows = []
    for i in range(1, n + 1):
        phone = f"+7 900 {(i + 1) // 2 * 2:07d}"
        email = f"user{i // 2 * 2 + 1}@example.test"
        rows.append((i, phone, email))
    rows.append((n + 1, "+7 000 0000000", "alone@example.test"))
    users = spark.createDataFrame(rows, "id long, phone string, email string")
    labels = {r.user_id: r.label for r in u.connected_accounts(users).collect()}
    assert {labels[i] for i in range(1, n + 1)} == {1}
    assert labels[n + 1] == n + 1
    with pytest.raises(RuntimeError):
        u.connected_accounts(users, max_rounds=2)


def test_no_registrations(spark):
    roles = spark.createDataFrame([(1, "client", "Клиент")], "id int, code string, name string")
    users = spark.createDataFrame([], "id long, phone string, email string, role_id int, seq long")
    t = Tables(spark, frames={"user_roles": roles, "users": users})
    assert u.register_in_order(t, users).collect() == []
