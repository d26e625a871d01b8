"""File sinks: rolling text archives, JSON tables inserted by position, CSV streams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def write_rolling_text(df: DataFrame, path: str, bucket: str = "file_bucket", line: str = "line",
                       max_rows_per_file: int = 5_000_000) -> None:
    """Write text lines into one folder per time bucket, capping rows per file.

    The bucket plays the role of the roll interval; the row cap bounds the file
    size (about 1 GiB at ~200 bytes per line for the default). Streams close
    their files every micro-batch, so an idle roll is never needed.
    """
    (df.select(bucket, line).write.mode("append").partitionBy(bucket)
     .option("maxRecordsPerFile", max_rows_per_file).text(path))


def insert_json_table(df: DataFrame, path: str, names: Sequence[str], mode: str = "append") -> None:
    """Insert a query into a JSON file table, matching columns by position and writing null fields."""
    df.toDF(*names).write.mode(mode).option("ignoreNullFields", "false").json(path)


def write_csv_stream(df: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Stream a table to CSV files; the checkpoint makes a restart continue without loss or repeats."""
    return (df.writeStream.format("csv").option("path", path)
            .option("checkpointLocation", checkpoint).outputMode("append").start())
