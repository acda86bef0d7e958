"""Merge the database of a separate installation into the main one.

The two number their rows independently. Every row that the main database lacks
gets an id above all ids of its main table, at the distance that it has from the
smallest id of its branch table. So new ids follow from the old ones, and a
reference is rewritten by the same sum once the row that it names is known to exist.
Only roles and people can be the same in both; their ids are looked up.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.operators.accounts import with_accounts
from slotwise.operators.users import first_holders
from slotwise.plans.publish import publish_tables
from slotwise.schema import REFERENCES, SCHEMAS, TABLE_NAMES
from slotwise.session import use_utc, work_dir
from slotwise.sources.tables import Tables


def new_ids(main: DataFrame, branch: DataFrame) -> DataFrame:
    """``branch_id, outcome, merged_id`` of branch rows that are all added."""
    last = main.select(F.coalesce(F.max("id"), F.lit(0)).cast("long")).scalar()
    first = branch.select(F.min("id").cast("long")).scalar()
    merged = last + 1 + (F.col("id") - first)
    return branch.select(F.col("id").cast("long").alias("branch_id"), F.lit("added").alias("outcome"), merged.alias("merged_id"))


def match_roles(main: DataFrame, branch: DataFrame) -> DataFrame:
    """Roles with the code of a main role are that role."""
    known = main.groupBy("code").agg(F.min("id").cast("long").alias("_known"))
    codes = branch.select(F.col("id").cast("long").alias("branch_id"), "code").join(known, "code", "left")
    return new_ids(main, branch).join(codes, "branch_id").select(
        "branch_id",
        F.when(F.col("_known").isNull(), "added").otherwise("matched").alias("outcome"),
        F.coalesce("_known", "merged_id").alias("merged_id"),
    )


def match_people(main: DataFrame, branch: DataFrame) -> DataFrame:
    """Users with the phone, or else the email, of a main or earlier added account are that account."""
    people = branch.withColumn("seq", F.col("id"))
    found = with_accounts(first_holders(people, stored=main), main, people)
    outcome = F.when(F.col("outcome") == "added", "added").otherwise("matched")
    return found.select(F.col("seq").alias("branch_id"), outcome.alias("outcome"), F.col("account_id").alias("merged_id"))


def rewritten(branch: Tables, table: str, ids: dict[str, DataFrame]) -> DataFrame:
    """The added rows of a branch table under their new ids, with references to merged rows.

    A reference that names no branch row becomes null, as it could otherwise hit a main row.
    """
    rows = branch[table]
    if table in ids:
        added = ids[table].where("outcome = 'added'").select(F.col("branch_id").alias("id"), "merged_id")
        rows = rows.join(added, "id").withColumn("id", F.col("merged_id")).drop("merged_id")
    for child, column, parent in REFERENCES:
        if child == table:
            now = ids[parent].select(F.col("branch_id").alias(column), "merged_id")
            rows = rows.join(now, column, "left").withColumn(column, F.col("merged_id")).drop("merged_id")
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[table]])


def merge_branch_database(main: Tables, branch: Tables, out: str | None = None) -> DataFrame:
    """Publish the nine merged tables together; return ``table_name, branch_id, outcome, merged_id``.

    There is a row for each branch row but those of offerings, which have no id.
    Main rows stay as they are. Branch users are taken in order of id.
    """
    spark = main.spark
    use_utc(spark)
    out = out or work_dir(spark, "merge_branch_database")
    match_people(main.users, branch.users).write.parquet(f"{out}/people")
    ids = {"user_roles": match_roles(main.roles, branch.roles), "users": spark.read.parquet(f"{out}/people")}
    for table in TABLE_NAMES:
        if table not in ids and table != "salon_services":
            ids[table] = new_ids(main[table], branch[table])
    merged = {table: main[table].unionByName(rewritten(branch, table, ids)) for table in TABLE_NAMES}
    publish_tables(spark, merged, f"{out}/tables")
    columns = ["branch_id", "outcome", "merged_id"]
    return reduce(DataFrame.unionByName, [rows.select(F.lit(table).alias("table_name"), *columns) for table, rows in ids.items()])
