"""Listing folders on the cluster file system (through Hadoop, so any scheme works)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def numbered_folders(spark: SparkSession, path: str, prefix: str, marker: str | None = None) -> list[int]:
    """Numbers of the ``<path>/<prefix><n>`` folders, or only of those that hold the file ``marker``."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    folders = [st.getPath() for st in fs.listStatus(p) if st.isDirectory()]
    return sorted(int(f.getName()[len(prefix):]) for f in folders if f.getName().startswith(prefix)
                  and (marker is None or fs.exists(new_path(f, marker))))


def committed_versions(spark: SparkSession, path: str, prefix: str = "v=") -> list[int]:
    """Numbers of ``<path>/<prefix><n>`` folders whose write completed (they hold ``_SUCCESS``)."""
    return numbered_folders(spark, path, prefix, "_SUCCESS")
