import uuid

import duckdb
import pytest
from pyspark.errors import ParseException
from pyspark.sql import functions as F

from slotwise.plans import clustered
from slotwise.schema import TABLE_NAMES
from slotwise.sources import bound_query
from slotwise.sources.tables import load_tables
from tests.oracle import assert_same


def test_bound_query_matches_sql(spark, sf01):
    assert_same(bound_query.run_bound_query(spark, sf01), sf01, bound_query.RUN_BOUND_QUERY_SQL)


def test_bound_query_rejects_writes(spark, sf01):
    for sql in ("DROP VIEW salons", "INSERT INTO salons SELECT * FROM salons;"):
        with pytest.raises(ParseException):
            bound_query.run_bound(spark, sf01, sql)


def test_bound_query_may_end_in_a_semicolon(spark, sf01):
    count = lambda sql: bound_query.run_bound(spark, sf01, sql, [0]).first()[0]
    plain = "SELECT count(*) FROM salons WHERE id > ?"
    assert count(plain + " ;\n; ") == count(plain) > 0
    assert count("SELECT count(*) FROM salons WHERE id > ? AND name <> ';'") == count(plain)


def test_clustered_write_keeps_rows_and_orders_slots(spark, sf01):
    out = spark.conf.get("spark.checkpoint.dir") + f"/clustered-{uuid.uuid4().hex}"
    assert_same(clustered.write_clustered_tables(spark, sf01, out=out), sf01, clustered.WRITE_CLUSTERED_TABLES_SQL)
    t = load_tables(spark, sf01)
    for name in TABLE_NAMES:
        written = spark.read.parquet(f"{out}/{name}.parquet")
        assert written.exceptAll(t[name]).count() == 0 and t[name].exceptAll(written).count() == 0
    slots = spark.read.parquet(f"{out}/schedule_slots.parquet")
    per_file = slots.withColumn("f", F.input_file_name()).groupBy("f").agg(
        F.min(F.struct("master_id", "start_ts")).alias("lo"), F.max(F.struct("master_id", "start_ts")).alias("hi")
    ).orderBy("lo").collect()
    for a, b in zip(per_file, per_file[1:]):
        assert tuple(a.hi) <= tuple(b.lo)
