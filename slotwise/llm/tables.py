"""Reading corpus tables and keeping intermediate results.

An intermediate result that several later steps read is written once as
Parquet under the shared checkpoint folder. That cuts its lineage, survives
the loss of an executor, and keeps only the columns that later steps need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.session import work_dir


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{path.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str, **options) -> DataFrame:
    """Write ``df`` to a new shared folder, with these Parquet options, and return it as read from there."""
    spark = df.sparkSession
    folder = work_dir(spark, name)
    df.write.parquet(folder, **options)
    return spark.read.schema(df.schema).parquet(folder)


def join_counted(rows: DataFrame, lookup: DataFrame, keys: list[str], share: int = 1000) -> DataFrame:
    """``rows`` with the columns of ``lookup``, which has one row for each of their keys.

    A key that holds more than one ``share``-th of the rows would load one task.
    There are fewer than ``share`` such keys, so their lookup rows are sent to every
    task and only the others are joined by a shuffle. Rows are read several times;
    pass saved ones. Rows with a null key or a key that ``lookup`` lacks are left out.
    """
    limit = rows.count() // share
    heavy = rows.groupBy(*keys).count().where(F.col("count") > limit).select(*keys)
    heavy = F.broadcast(saved(lookup.join(heavy, keys, "left_semi"), "frequent-keys"))
    return rows.join(heavy, keys).unionByName(rows.join(heavy, keys, "left_anti").join(lookup, keys))
