"""Run a caller's read query with positional bind values over the booking tables.

The nine tables are registered as temporary views under their own names, and
the statement is handed to Spark SQL with ``?`` markers bound from ``args``,
so values are never pasted into the text. The statement runs as a subquery,
which lets only read queries through.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from slotwise.schema import TABLE_NAMES
from slotwise.session import use_utc
from slotwise.sources.tables import load_tables

# A sample read: the catalog of one city at or above a price, with positional binds.
CITY_PRICE_QUERY = """
SELECT v.name AS service_name, s.name AS salon_name, s.city,
       COALESCE(o.price, v.base_price) AS price, o.salon_id, o.service_id
FROM salon_services o JOIN salons s ON s.id = o.salon_id JOIN services v ON v.id = o.service_id
WHERE s.city = ? AND COALESCE(o.price, v.base_price) >= ?
"""
CITY_PRICE_ARGS = ("Северград", 1000)


def register_views(spark: SparkSession, path: str) -> None:
    t = load_tables(spark, path)
    for name in TABLE_NAMES:
        t[name].createOrReplaceTempView(name)


def run_bound(spark: SparkSession, path: str, sql: str, args: Sequence = ()) -> DataFrame:
    """Bind ``args`` to the ``?`` markers of a read query over the tables under ``path``."""
    register_views(spark, path)
    # Only a query can stand in a FROM clause, so a write statement does not parse there. Nor does a final semicolon.
    return spark.sql(f"SELECT * FROM (\n{sql.rstrip('; \t\r\n')}\n)", args=list(args))


def run_bound_query(spark: SparkSession, path: str, sql: str = CITY_PRICE_QUERY, args: Sequence = CITY_PRICE_ARGS) -> DataFrame:
    """A caller-supplied read query with positional bind values (by default, one city's catalog above a price)."""
    use_utc(spark)
    return run_bound(spark, path, sql, args)


RUN_BOUND_QUERY_SQL = """
SELECT v.name AS service_name, s.name AS salon_name, s.city,
       COALESCE(o.price, v.base_price) AS price, o.salon_id, o.service_id
FROM salon_services o JOIN salons s ON s.id = o.salon_id JOIN services v ON v.id = o.service_id
WHERE s.city = 'Северград' AND COALESCE(o.price, v.base_price) >= 1000
"""
