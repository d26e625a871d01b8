"""Reading a topic message log: by topic list or pattern, from a start position or a time cursor.

A message log has Kafka's record columns: ``topic``, ``partition``,
``offset``, ``msg_time``, ``key`` and ``value``. Stored as a table, reading it
is a filtered scan whose topic and time predicates reach Parquet as pushed
filters; ``read_kafka`` is the same reader against a live cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def select_topics(log: DataFrame, topics: Sequence[str] | None = None, pattern: str | None = None
                  ) -> DataFrame:
    """Messages of the listed topics, or of topics matching a regular expression."""
    if topics is not None:
        return log.filter(F.col("topic").isin(*topics))
    if pattern is not None:
        return log.filter(F.col("topic").rlike(f"^(?:{pattern})$"))
    return log


def from_offsets(log: DataFrame, start: str | DataFrame = "earliest") -> DataFrame:
    """Messages from a start position.

    ``earliest`` keeps everything; ``latest`` keeps nothing already in the log;
    a DataFrame of ``(topic, partition, offset)`` cursors keeps messages at or
    after each partition's cursor (a committed-offset table). The cursor table
    has one row per topic partition; Catalyst broadcasts it when its size
    estimate allows.
    """
    if isinstance(start, DataFrame):
        c = start.select("topic", "partition", F.col("offset").alias("_from"))
        return log.join(c, ["topic", "partition"]).filter(F.col("offset") >= F.col("_from")).drop("_from")
    if start == "earliest":
        return log
    if start == "latest":
        return log.limit(0)
    raise ValueError(f"unknown start {start!r}")


def from_time(log: DataFrame, cursor: Column) -> DataFrame:
    """Messages published at or after a time cursor (inclusive)."""
    return log.filter(F.col("msg_time") >= cursor)


def read_kafka(spark: SparkSession, servers: str, topics: Sequence[str] | None = None,
               pattern: str | None = None, starting: str = "earliest", stream: bool = False) -> DataFrame:
    """The same reader against a Kafka cluster (needs the Kafka connector on the classpath).

    A streaming read keeps its offsets in the query checkpoint, so a restart
    continues where it stopped.
    """
    r = (spark.readStream if stream else spark.read).format("kafka").option("kafka.bootstrap.servers", servers)
    r = r.option("subscribePattern", pattern) if pattern else r.option("subscribe", ",".join(topics or []))
    df = r.option("startingOffsets", starting).load()
    return df.select("topic", "partition", "offset", F.col("timestamp").alias("msg_time"),
                     F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
