"""Idempotent table writes for micro-batches (``foreachBatch``) and replays.

Parquet has no ``MERGE``, so a keyed table is cut into buckets of keys or days, one
partition folder each. A batch reads the buckets that its rows fall into, merges, and
replaces just those (Spark's dynamic partition overwrite). Every bucket holds the number of
the batch that wrote it, and a finished batch leaves a mark, so a replay after a restart
changes nothing. Small states are kept as whole snapshots instead, ``<path>/v=<batch_id>``.
Appends go to ``<path>/batch=<id>`` with overwrite, so a
replayed batch replaces its own earlier attempt instead of adding rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.sinks.storage import committed_versions, numbered_folders

_BUCKET, _BATCH, _DONE = "_bucket", "_batch", "_done"


def append_once(batch: DataFrame, batch_id: int, path: str) -> None:
    """Append a micro-batch to an unkeyed table; replaying the same batch id replaces it."""
    batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch={batch_id}")


def read_appended(spark: SparkSession, path: str) -> DataFrame:
    """All rows appended so far (the ``batch`` column names the batch that wrote them)."""
    return spark.read.parquet(path)


def key_bucket(*keys: str, buckets: int = 256) -> Column:
    """The bucket of a row by its key, for ``merge_batch``. Choose more buckets for larger tables."""
    return F.pmod(F.xxhash64(*keys), F.lit(buckets))


def day_bucket(time: Column) -> Column:
    """The day of a timestamp as a bucket for ``merge_batch``: days that no row reaches any more stay as they are."""
    return F.unix_date(F.to_date(time))


def latest_snapshot(spark: SparkSession, path: str, schema: str) -> tuple[int | None, DataFrame]:
    """``(last merged batch, rows)`` of a keyed table (empty when there is none)."""
    done = committed_versions(spark, f"{path.rstrip('/')}/{_DONE}")
    return (done[-1] if done else None), _stored(spark, path, schema).drop(_BUCKET, _BATCH)


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    full = f"{schema}, {_BATCH} bigint, {_BUCKET} bigint"
    if not numbered_folders(spark, path, f"{_BUCKET}="):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


def _replace_buckets(rows: DataFrame, batch_id: int, path: str, bucket: Column) -> None:
    out = rows.withColumn(_BATCH, F.lit(batch_id).cast("bigint")).withColumn(_BUCKET, bucket.cast("bigint"))
    (out.repartition(_BUCKET).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(_BUCKET).parquet(path))


def _buckets(rows: DataFrame) -> list[int]:
    return [r[0] for r in rows.select(_BUCKET).distinct().collect()]  # at most one row for each bucket


def rows_to_merge(batch: DataFrame, path: str, schema: str, bucket: Column) -> DataFrame:
    """The stored rows that share a bucket with a row of ``batch``, as ``merge_batch`` gives them to its ``merge``."""
    touched = _buckets(batch.select(bucket.cast("bigint").alias(_BUCKET)))
    return _stored(batch.sparkSession, path, schema).filter(F.col(_BUCKET).isin(touched)).drop(_BUCKET, _BATCH)


def merge_batch(batch: DataFrame, batch_id: int, path: str, schema: str,
                merge: Callable[[DataFrame, DataFrame], DataFrame], bucket: Column,
                initial: DataFrame | None = None) -> bool:
    """Merge one micro-batch into a keyed table, rewriting only the buckets it touches.

    ``merge(current, batch)`` returns the new content of those buckets (e.g. an upsert from
    ``operators.loads``) and keeps every key. ``bucket`` is computed from key columns, so that
    all rows of a key share one; see ``key_bucket``. An empty table starts from ``initial``.
    False if the batch was merged before; if an attempt stopped half-way, the buckets that it
    had already replaced are left alone.
    """
    spark, done_path = batch.sparkSession, f"{path.rstrip('/')}/{_DONE}"
    done = committed_versions(spark, done_path)
    if done and batch_id <= done[-1]:
        return False
    if not done and initial is not None:
        _replace_buckets(initial, -1, path, bucket)
    new = batch.withColumn(_BUCKET, bucket.cast("bigint")).persist()
    touched = _buckets(new)
    current = _stored(spark, path, schema).filter(F.col(_BUCKET).isin(touched))
    stamps = current.groupBy(_BUCKET).agg(F.max(_BATCH).alias(_BATCH)).filter(F.col(_BATCH) >= batch_id)
    left = sorted(set(touched) - {r[0] for r in stamps.collect()})
    if left:
        here = F.col(_BUCKET).isin(left)
        _replace_buckets(merge(current.filter(here).drop(_BUCKET, _BATCH), new.filter(here).drop(_BUCKET)), batch_id, path, bucket)
    new.unpersist()
    write_snapshot(spark.range(1), done_path, batch_id)
    return True


def snapshot_before(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    """The latest committed snapshot written by a batch before ``batch_id`` (empty when none).

    Reading state this way makes a replayed batch see exactly the state its
    first attempt saw, whatever that attempt managed to write.
    """
    versions = [v for v in committed_versions(spark, path) if v < batch_id]
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path.rstrip('/')}/v={versions[-1]}")


def write_snapshot(df: DataFrame, path: str, batch_id: int) -> None:
    """Write the state produced by ``batch_id`` (a replay overwrites its own version)."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/v={batch_id}")
