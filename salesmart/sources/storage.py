"""Small files and folders in whatever store holds the tables, through Spark's own file systems."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names of what lies in ``folder``; none if it doesn't exist."""
    store, where = _open(spark, folder)
    return sorted(x.getPath().getName() for x in store.listStatus(where)) if store.exists(where) else []


def read_text(spark: SparkSession, path: str) -> str:
    store, where = _open(spark, path)
    stream = store.open(where)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Write a new file; false if somebody else has made it already."""
    store, where = _open(spark, path)
    if store.exists(where):
        return False
    stream = store.create(where, False)
    stream.write(bytearray(text.encode()))
    stream.close()
    return True


def remove_folder(spark: SparkSession, path: str) -> None:
    store, where = _open(spark, path)
    store.delete(where, True)
