"""Write a set of tables to a new folder and publish them together.

Parquet folders cannot be updated in place, so a change to several tables is
written as a new snapshot folder: each table under ``<out>/<name>.parquet``,
then a ``_PUBLISHED`` marker listing the tables. A run that stops part way
leaves no marker, and readers only trust folders that have one. Callers
switch to the new folder after publication.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession

MARKER = "_PUBLISHED"


def filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = filesystem(spark, path)
    stream = fs.create(p, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = filesystem(spark, path)
    return bool(fs.exists(p))


def is_published(spark: SparkSession, out: str) -> bool:
    return exists(spark, f"{out.rstrip('/')}/{MARKER}")


def publish_tables(spark: SparkSession, frames: dict[str, DataFrame], out: str) -> str:
    """Write every frame as ``<out>/<name>.parquet``, then mark the folder complete.

    The folder must not exist yet; nothing is ever overwritten.
    """
    base = out.rstrip("/")
    if exists(spark, base):
        raise FileExistsError(base)
    for name, df in frames.items():
        df.write.mode("errorifexists").parquet(f"{base}/{name}.parquet")
    write_text(spark, f"{base}/{MARKER}", json.dumps(sorted(frames)))
    return base


def read_published(spark: SparkSession, out: str, name: str) -> DataFrame:
    """A table of a published folder; an unpublished folder is an error."""
    base = out.rstrip("/")
    if not is_published(spark, base):
        raise FileNotFoundError(f"{base} has not been published")
    return spark.read.parquet(f"{base}/{name}.parquet")


def new_snapshot(out: str) -> str:
    """A new folder name under ``out`` for one published state; later ones sort last."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"{out.rstrip('/')}/snapshot-{stamp}-{uuid.uuid4().hex[:8]}"


def latest_snapshot(spark: SparkSession, out: str) -> str | None:
    """The newest complete snapshot folder under ``out``, or None."""
    base = out.rstrip("/")
    if not exists(spark, base):
        return None
    fs, folder = filesystem(spark, base)
    names = [s.getPath().getName() for s in fs.listStatus(folder) if s.isDirectory()]
    for name in sorted((n for n in names if n.startswith("snapshot-")), reverse=True):
        if is_published(spark, f"{base}/{name}"):
            return f"{base}/{name}"
    return None
