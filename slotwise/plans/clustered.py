"""Write the tables to a new folder with the layouts the read paths need.

Slots are range-partitioned and sorted by (master_id, start_ts, id), and
reviews by (salon_id, created_at descending, id). Parquet keeps per-row-group
min/max statistics, so a reader filtering on a master and a time range, or
asking for a salon's newest reviews, skips most files and row groups. The
range partitioner samples the data, so a master or salon that owns a large
share of rows is spread over several files instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.plans.publish import publish_tables
from slotwise.schema import TABLE_NAMES
from slotwise.session import use_utc, work_dir
from slotwise.sources.tables import Tables, load_tables


def clustered_frames(t: Tables) -> dict[str, DataFrame]:
    slot_order = [F.col("master_id"), F.col("start_ts"), F.col("id")]
    review_order = [F.col("salon_id"), F.col("created_at").desc(), F.col("id")]
    frames = {name: t[name] for name in TABLE_NAMES}
    frames["schedule_slots"] = t.slots.repartitionByRange(*slot_order).sortWithinPartitions(*slot_order)
    frames["reviews"] = t.reviews.repartitionByRange(*review_order).sortWithinPartitions(*review_order)
    return frames


def write_clustered_tables(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Write all nine tables to a new folder and count the rows written per table."""
    use_utc(spark)
    t = load_tables(spark, path)
    out = (out or work_dir(spark, "write_clustered_tables")).rstrip("/")
    publish_tables(spark, clustered_frames(t), out)
    counts = [
        spark.read.parquet(f"{out}/{name}.parquet").agg(F.count("*").alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        )
        for name in TABLE_NAMES
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


WRITE_CLUSTERED_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows FROM {name}" for name in TABLE_NAMES
)
