"""Intermediate tables, written where every executor can read them."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


@cache
def _local_folder() -> str:
    """One scratch folder for this process, removed when it ends."""
    folder = tempfile.mkdtemp(prefix="eventlake-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session whose driver and executors are one process may leave it
    unset; a temporary folder then takes its place.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    return _local_folder()


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table of its own in the shared folder and read it back.

    This cuts the lineage: work that later steps need more than once is done
    once, and a lost executor costs no recomputation. Like a checkpoint, the
    table stays until the folder is cleaned, since later results may read it.
    """
    path = f"{shared_folder(df.sparkSession)}/{name}-{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
