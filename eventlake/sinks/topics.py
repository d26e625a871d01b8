"""Publishing rows as topic messages."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlake.sinks.storage import committed_versions
from eventlake.sinks.tables import write_snapshot

#: Delivers the rows of a numbered batch or part, for example to a topic or a folder.
Send = Callable[[DataFrame, int], None]


def as_messages(df: DataFrame, value: Column, topic: Column | str, key: Column | None = None) -> DataFrame:
    """Kafka record columns: a per-row ``topic`` (routing), optional ``key`` and the ``value``."""
    t = F.lit(topic) if isinstance(topic, str) else topic
    cols = [t.alias("topic"), value.cast("string").alias("value")]
    if key is not None:
        cols.append(key.cast("string").alias("key"))
    return df.select(*cols)


def publish(messages: DataFrame, servers: str, checkpoint: str | None = None) -> StreamingQuery | None:
    """Send messages to Kafka; each record goes to its own ``topic`` (at least once).

    A streaming input needs a checkpoint, which stores the source positions
    so a restarted publisher resumes after the last committed batch.
    """
    if messages.isStreaming:
        return (messages.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
                .option("checkpointLocation", checkpoint).start())
    messages.write.format("kafka").option("kafka.bootstrap.servers", servers).save()
    return None


def publish_in_order(rows: DataFrame, position: Sequence[str], within: Sequence[str], send: Send, state: str,
                     part_rows: int = 1_000_000) -> int:
    """Send rows in the order of their ``position``, going on after the last part sent; the number of parts sent.

    Rows are cut into ranges of positions and staged in parallel below ``state``. The ranges
    are then sent one after the other, each as one partition sorted by position and
    ``within``, as a total order needs. After each, its last position is stored. A run that
    follows a stop starts there, so nothing is lost and only the part under way is sent
    again, under the same number. Rows of one position always share a part.
    """
    spark, state = rows.sparkSession, state.rstrip("/")
    sent = committed_versions(spark, state)
    if sent:
        last = spark.read.parquet(f"{state}/v={sent[-1]}").first()
        reached = F.struct(*[F.lit(last[c]).cast(rows.schema[c].dataType).alias(c) for c in position])
        rows = rows.filter(F.struct(*position) > reached)
    parts = -(-rows.count() // part_rows)
    if not parts:
        return 0
    staged = f"{state}/staged/{uuid.uuid4().hex}"
    (rows.repartitionByRange(parts, *position).withColumn("_part", F.spark_partition_id())
     .write.partitionBy("_part").parquet(staged))
    number = sent[-1] + 1 if sent else 0
    for i in range(parts):
        part = spark.read.schema(f"{_fields(rows)}, _part int").parquet(staged).filter(F.col("_part") == i).drop("_part")
        if part.isEmpty():
            continue
        send(part.coalesce(1).sortWithinPartitions(*position, *within), number)
        write_snapshot(part.agg(F.max(F.struct(*position)).alias("p")).select("p.*"), state, number)
        number += 1
    return number - (sent[-1] + 1 if sent else 0)


def _fields(rows: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
