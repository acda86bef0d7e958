"""Bucketed running values equal the plain per-key windows they replace."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from slotwise.plans.prefix import count_before, last_before, max_before


def _rows():
    rnd = random.Random(7)
    rows = []
    for i in range(1, 601):
        # Key 1 is hot: it holds half of the rows.
        key = 1 if i % 2 else rnd.randint(2, 40)
        when = None if i % 97 == 0 else rnd.randint(0, 50)
        value = None if rnd.random() < 0.4 else rnd.randint(-20, 200)
        rows.append((i, key, when, value))
    # Whole buckets of one key without any value.
    rows += [(1000 + j, 41, 30 + j % 3, None) for j in range(12)]
    return rows


def test_bucketed_values_match_windows(spark):
    df = spark.createDataFrame(_rows(), "id long, k long, t long, v long")
    order = ["t", "id"]
    bucket = F.floor(F.col("t") / 7)
    got = count_before(df, ["k"], order, bucket, "n")
    got = max_before(got, ["k"], order, bucket, "v", "top")
    got = last_before(got, ["k"], order, bucket, "v", "last")
    w = Window.partitionBy("k").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    want = df.select(
        "id",
        F.count("*").over(w).alias("n"),
        F.max("v").over(w).alias("top"),
        F.last("v", ignorenulls=True).over(w).alias("last"),
    )
    a = sorted(tuple(r) for r in got.select("id", "n", "top", "last").collect())
    b = sorted(tuple(r) for r in want.collect())
    assert len(a) == df.count()
    assert a == b
