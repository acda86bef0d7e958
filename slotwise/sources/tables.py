"""Scan the nine booking tables and the request feeds under their declared schemas.

Each table is one Parquet dataset ``<path>/<name>.parquet``. Reading with a
declared schema skips inference and keeps column pruning and filter pushdown
intact: a job that touches two columns of ``schedule_slots`` reads only those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotwise.schema import FEED_SCHEMAS, SCHEMAS


def table_path(path: str, name: str) -> str:
    return f"{path.rstrip('/')}/{name}.parquet"


class Tables:
    """The booking tables of one folder, read lazily and at most once per bundle.

    Tables can be replaced with ``replace`` to describe the state after a change
    without touching the source folder.
    """

    def __init__(self, spark: SparkSession, path: str | None = None, frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.path = path
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name not in SCHEMAS and name not in FEED_SCHEMAS:
                raise KeyError(name)
            if self.path is None:
                raise KeyError(f"table {name} is not loaded")
            schema = SCHEMAS.get(name) or FEED_SCHEMAS[name]
            self._frames[name] = self.spark.read.schema(schema).parquet(table_path(self.path, name))
        return self._frames[name]

    def replace(self, **frames: DataFrame) -> "Tables":
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.path, merged)

    # Short names used throughout the operators.
    @property
    def roles(self) -> DataFrame:
        return self["user_roles"]

    @property
    def users(self) -> DataFrame:
        return self["users"]

    @property
    def salons(self) -> DataFrame:
        return self["salons"]

    @property
    def masters(self) -> DataFrame:
        return self["masters"]

    @property
    def services(self) -> DataFrame:
        return self["services"]

    @property
    def offerings(self) -> DataFrame:
        return self["salon_services"]

    @property
    def slots(self) -> DataFrame:
        return self["schedule_slots"]

    @property
    def appointments(self) -> DataFrame:
        return self["appointments"]

    @property
    def reviews(self) -> DataFrame:
        return self["reviews"]


def load_tables(spark: SparkSession, path: str) -> Tables:
    """The tables under ``path``; nothing is read until a job needs it."""
    return Tables(spark, path)


def read_feed(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One raw request feed (booking_commands, slot_candidates, offering_changes)."""
    return spark.read.schema(FEED_SCHEMAS[name]).parquet(table_path(path, name))
