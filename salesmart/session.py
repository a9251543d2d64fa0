"""Session helpers: the shared checkpoint folder and the table storage root.

Both come from the session's configuration, so on a cluster they name shared storage. A
folder is only chosen here when the session leaves it unset, as in a local test session.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _warehouse(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``); set beneath the warehouse when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    path = configured or f"{_warehouse(spark)}/_checkpoints"
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def storage_root(spark: SparkSession) -> str:
    """Root folder for stored bronze, silver and gold tables: ``salesmart.root`` or the warehouse."""
    return spark.conf.get("salesmart.root", None) or f"{_warehouse(spark)}/salesmart"


def dealt(df, *keys: str, share: int = 16 << 20):
    """Deal rows out by ``keys`` into partitions that stay as small as they are when the table grows.

    A task then sorts or groups a bounded number of rows in memory, and none before the shuffle, where one part of a file
    can hold millions. ``share`` is the most of a partition as stored in Parquet, by Spark's own estimate; without one, the
    session's number of shuffle partitions holds, and small tables get no more than that either.
    """
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(size // share, min(usual, size >> 20)) + 1 if size < 1 << 50 else usual, *keys)


def release_shuffles(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of results that nothing refers to any more.

    Spark does so when the JVM collects garbage, which a roomy heap puts off for as long as a whole job.
    """
    spark.sparkContext._jvm.System.gc()


def cut_lineage(df):
    """Materialize ``df`` in the shared checkpoint folder and return a DataFrame reading it back."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    stored = df.checkpoint(eager=True)
    del df  # with the caller's last reference, its shuffles can go
    release_shuffles(spark)
    return stored


def stored(df):
    """Write ``df`` as Parquet to the shared checkpoint folder and return a DataFrame reading it back.

    This takes less room than :func:`cut_lineage`, later readers load only the columns they need, and Spark knows the
    size, so it sends a small table to the tasks instead of dealing out the rows of a large one that it is joined with.
    """
    spark, schema = df.sparkSession, df.schema
    path = f"{checkpoint_dir(spark)}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    del df  # with the caller's last reference, its shuffles can go
    release_shuffles(spark)
    return spark.read.schema(schema).parquet(path)
