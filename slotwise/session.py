"""Session settings and shared storage locations.

Jobs that write tables or cut lineage need a folder that every executor can
reach. The cluster names it in ``spark.checkpoint.dir``; only when that is
unset in local mode (a laptop or a test) do we fall back to a fresh local
folder. On a cluster an unset folder is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8) -> SparkSession:
    """A session configured the way the jobs expect: UTC clock, AQE on, UI off, RocksDB stream state."""
    builder = (
        SparkSession.builder.master(master)
        .appName("slotwise")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Stream state (window counts kept for late rows, dedup keys) lives in RocksDB and spills to disk.
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Jobs compute UTC dates and months; pin the session clock to UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a local one only when none is named."""
    current = spark.conf.get(CHECKPOINT_CONF, None)
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="slotwise-ckpt-"))
        current = spark.sparkContext.getCheckpointDir()
    return current


def work_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared checkpoint folder for one run of one job."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/slotwise/{job}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers (once per context).

    Jobs with pandas functions pickle references to ``slotwise`` modules; on a
    cluster the workers need the package. It is zipped in memory, written to
    the shared folder and added with ``addPyFile``.
    """
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_slotwise_shipped", False):
        return
    root = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    target = f"{work_dir(spark, 'pyfiles')}/slotwise.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    stream = fs.create(path, False)
    try:
        stream.write(bytearray(buf.getvalue()))
    finally:
        stream.close()
    sc.addPyFile(target)
    sc._slotwise_shipped = True
