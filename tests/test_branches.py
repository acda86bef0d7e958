"""A branch database merged into the main one, against a sequential run. The branch is made up from the stored tables."""

import uuid

import pytest
from pyspark.sql import functions as F

from slotwise.operators.branches import merge_branch_database
from slotwise.plans.publish import read_published
from slotwise.schema import REFERENCES, TABLE_NAMES
from slotwise.sources.tables import load_tables


def rows_by_id(df):
    return {r.id: r.asDict() for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_merged_rows_keep_their_references(spark, folder, request):
    path = request.getfixturevalue(folder)
    out = spark.conf.get("spark.checkpoint.dir") + f"/branch-{uuid.uuid4().hex}"
    main = load_tables(spark, path)
    altered = lambda c, share: F.when(F.col("id") % share == 0, F.concat(F.lit("x"), c)).otherwise(F.col(c))
    branch = load_tables(spark, path).replace(
        users=main.users.withColumns({"phone": altered("phone", 2), "email": altered("email", 4)}),
        user_roles=main.roles.withColumn("code", altered("code", 2)),
        salons=main.salons.where("id % 3 <> 0"),
    )
    got = merge_branch_database(main, branch, out).collect()
    ids = {(r.table_name, r.branch_id): (r.outcome, r.merged_id) for r in got}
    assert len(ids) == len(got) == sum(branch[x].count() for x in TABLE_NAMES if x != "salon_services")

    phones, emails = {}, {}
    for i, r in sorted(rows_by_id(main.users).items()):
        phones.setdefault(r["phone"], i)
        emails.setdefault(r["email"], i)
    outcomes = set()
    for i, r in sorted(rows_by_id(branch.users).items()):
        outcome, merged = ids["users", i]
        known = phones.get(r["phone"]) or (r["email"] is not None and emails.get(r["email"])) or None
        assert (outcome, merged) == (("matched", known) if known else ("added", merged)), i
        phones.setdefault(r["phone"], merged)
        emails.setdefault(r["email"], merged)
        outcomes.add(outcome)
    assert outcomes == {"matched", "added"}
    for i, r in rows_by_id(branch.roles).items():
        assert ids["user_roles", i][0] == ("added" if i % 2 == 0 else "matched")

    for table in TABLE_NAMES:
        merged = read_published(spark, f"{out}/tables", table)
        assert merged.schema.simpleString() == main[table].schema.simpleString()
        assert main[table].exceptAll(merged).count() == 0
        refs = {column: parent for child, column, parent in REFERENCES if child == table}
        want = []
        for row in branch[table].collect():
            r = row.asDict()
            if "id" in r:
                outcome, r["id"] = ids[table, r["id"]]
                if outcome == "matched":
                    continue
            r |= {column: ids.get((parent, r[column]), (None, None))[1] for column, parent in refs.items()}
            want.append(tuple(r.values()))
        added = merged.exceptAll(main[table]).collect()
        assert sorted(map(tuple, added), key=str) == sorted(want, key=str), table
        if table != "salon_services":
            assert merged.count() == merged.select("id").distinct().count()
