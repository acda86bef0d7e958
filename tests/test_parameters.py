"""Parameters and inputs at the edge of what the jobs accept. All values are made up for the test."""

import pytest
from pyspark.errors import ParseException
from pyspark.sql import functions as F

from slotwise.functions.prices import parse_price
from slotwise.operators.schedule import slot_grid
from slotwise.sources.bound_query import run_bound


def test_grid_may_end_before_midnight(spark):
    masters = spark.createDataFrame([(1,)], "id long")
    assert slot_grid(masters, days=1, first=630, last=1400, step_min=100).count() == 8
    with pytest.raises(ValueError):
        slot_grid(masters, days=1, first=640, last=1400, step_min=100).count()


def test_price_with_a_newline_before_the_sign_is_unreadable(spark):
    rows = spark.createDataFrame([("5\n₽",), ("5₽",)], "p string").select(parse_price(F.col("p")).alias("p")).collect()
    assert [r.p and float(r.p) for r in rows] == [None, 5.0]


def test_bound_query_only_reads(spark, sf001, tmp_path):
    out = tmp_path / "written"
    with pytest.raises(ParseException):
        run_bound(spark, sf001, f"WITH s AS (SELECT 1) INSERT OVERWRITE DIRECTORY '{out}' USING parquet SELECT * FROM s")
    assert not out.exists()
    assert run_bound(spark, sf001, "-- one role\nSELECT id FROM user_roles WHERE code = ?", ["admin"]).count() == 1
