"""Session helpers and the storage folder used by jobs that write tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

STORE_SUBDIR = "recflow-store"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "recflow") -> SparkSession:
    """A session configured the way the jobs expect: UTC, AQE on, no UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that lineage cuts are written under.

    It is ``spark.checkpoint.dir`` when the session names one.  Otherwise a
    folder inside the session's warehouse (``spark.sql.warehouse.dir``, the
    shared table location) is registered as the checkpoint folder, so nothing
    lands in a machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(_warehouse(spark) + "/_recflow_checkpoints")
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def _warehouse(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def store_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared store, which outlives the session.

    The store is ``spark.recflow.store.dir`` when set, else a folder in
    ``spark.checkpoint.dir``, else one in the warehouse.  Spark's own
    checkpoint folder gets a new name in each session, so it is not used.
    """
    root = (spark.conf.get("spark.recflow.store.dir", None)
            or spark.conf.get("spark.checkpoint.dir", None) or _warehouse(spark))
    return "/".join([root.rstrip("/"), STORE_SUBDIR, *parts])


def run_path(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder for one run of ``name`` under the store."""
    return store_path(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df):
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    The data lands in the shared checkpoint folder, so later stages and
    retried tasks read it back instead of recomputing the whole plan, and
    the loss of an executor does not lose it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def kept_by_key(df: DataFrame, *keys: str) -> Iterator[DataFrame]:
    """Write ``df`` once as a table bucketed by ``keys``, lend it, and drop it at the end.

    Joins on exactly these keys leave the table where it is and shuffle only
    the other side.  The table lies, compressed, in the session's warehouse,
    under a name of its own.  Results that need it must be computed inside.
    """
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"recflow_kept_{uuid.uuid4().hex}"
    df.write.format("parquet").bucketBy(buckets, *keys).saveAsTable(name)
    try:
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")
