"""Running values over a key's rows in order, without one task per key.

A window partitioned by a key alone sorts every row of that key in one task,
so a key that holds a large share of the rows (one busy master, one client,
one offering) stalls its stage and may not fit in memory. These helpers also
partition by a coarse bucket of the order (a day of start times, a block of
sequence numbers). The part of a running value that comes from the same
bucket is a window over (key, bucket). The part that comes from earlier
buckets is read from a per-(key, bucket) summary. That summary has one row per
non-empty bucket and is combined over buckets with a small window. It is then
joined back on (key, bucket), and that join spreads a hot key over its buckets.

The bucket must never decrease along the order. A null bucket is treated as the
first bucket, matching the null-first ascending order of the windows. Keys are
expected to be non-null: the summary is joined back with plain equality, so
the join keeps the window's partitioning, and a row with a null key sees only
the earlier rows of its own bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FIRST_BUCKET = -(2**62)


def _bucketed(df: DataFrame, bucket: Column) -> DataFrame:
    return df.withColumn("_bucket", F.coalesce(bucket.cast("long"), F.lit(FIRST_BUCKET)))


def _join_summary(df: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join a per-(key, bucket) summary back onto its rows."""
    return df.join(summary, [*keys, "_bucket"], "left")


def count_before(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, name: str) -> DataFrame:
    """Add ``name``: how many rows of the same key come earlier in ``order``."""
    df = _bucketed(df, bucket)
    inner = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    df = df.withColumn("_in_bucket", F.row_number().over(inner) - 1)
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (
        df.groupBy(*keys, "_bucket")
        .agg(F.count("*").alias("_n"))
        .withColumn("_earlier", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
        .drop("_n")
    )
    return (
        _join_summary(df, sizes, keys)
        .withColumn(name, F.col("_in_bucket") + F.coalesce("_earlier", F.lit(0)))
        .drop("_in_bucket", "_earlier", "_bucket")
    )


def max_before(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, value: str, name: str
) -> DataFrame:
    """Add ``name``: the largest ``value`` among earlier rows of the key (null if none)."""
    df = _bucketed(df, bucket)
    inner = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_in_bucket", F.max(value).over(inner))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    tops = (
        df.groupBy(*keys, "_bucket")
        .agg(F.max(value).alias("_top"))
        .withColumn("_earlier", F.max("_top").over(earlier))
        .drop("_top")
    )
    return (
        _join_summary(df, tops, keys)
        .withColumn(name, F.greatest("_in_bucket", "_earlier"))
        .drop("_in_bucket", "_earlier", "_bucket")
    )


def last_before(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, value: str, name: str
) -> DataFrame:
    """Add ``name``: the non-null ``value`` of the nearest earlier row of the key that has one."""
    df = _bucketed(df, bucket)
    inner = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_in_bucket", F.last(value, ignorenulls=True).over(inner))
    # The last non-null value of a bucket: the largest (order..., value) struct among rows that have one.
    ranked = F.struct(*[F.col(c) for c in order], F.col(value).alias("_v"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    lasts = (
        df.groupBy(*keys, "_bucket")
        .agg(F.max(F.when(F.col(value).isNotNull(), ranked))["_v"].alias("_bucket_last"))
        .withColumn("_earlier", F.last("_bucket_last", ignorenulls=True).over(earlier))
        .drop("_bucket_last")
    )
    return (
        _join_summary(df, lasts, keys)
        .withColumn(name, F.coalesce("_in_bucket", "_earlier"))
        .drop("_in_bucket", "_earlier", "_bucket")
    )
