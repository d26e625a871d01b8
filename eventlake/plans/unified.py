"""One clean reading table from all sources: landing files, CSV messages and JSON messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions import json as J
from eventlake.operators.transforms import with_parsed_reading
from eventlake.plans.relational import PARSED_LINES_CTE
from eventlake.plans.topics import DECODE_JSON_MESSAGES_SQL
from eventlake.sources.tables import MESSAGES, READING_LINES, read_table

READING = ["id", "name", "value", "ts_ms"]
#: How the table names the number of deliveries of each source.
COUNTS = {"file": "file_lines", "sensor_csv": "csv_messages", "sensor_json": "json_messages"}


def delivered_lines(lines: DataFrame) -> DataFrame:
    """Landing-file lines as deliveries: ``source``, ``origin`` (file and line) and ``text``."""
    return lines.select(F.lit("file").alias("source"), F.concat_ws(":", "path", "line_no").alias("origin"), F.col("line").alias("text"))


def delivered_messages(log: DataFrame) -> DataFrame:
    """Messages of the two reading topics as deliveries; ``origin`` is partition and offset."""
    return log.filter(F.col("topic").isin("sensor_csv", "sensor_json")).select(
        F.col("topic").alias("source"), F.concat_ws(":", "partition", "offset").alias("origin"), F.col("value").alias("text"))


def counted_readings(deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every reading once with its number of deliveries by source, and the invalid deliveries with a reason.

    Readings are equal if all four fields are, null and null included, and zero equals
    minus zero. Repeats are summed up before the shuffle.
    """
    is_json = F.col("source") == "sensor_json"
    csv = with_parsed_reading(deliveries.filter(~is_json), "text", "r").select(
        "source", "origin", "text", *[F.col(f"r.{c}").alias(c) for c in READING], "r.reason")
    o = F.col("o")
    fields = deliveries.filter(is_json).withColumn("o", J.parse_object("text")).select(
        "source", "origin", "text", o.isNull().alias("unreadable"),
        J.numeric_field(o, "id", "bigint", integral=True).alias("id"), J.string_field(o, "name").alias("name"),
        J.numeric_field(o, "value", "double").alias("value"),
        J.numeric_field(o, "timestamp", "bigint", integral=True).alias("ts_ms"))
    reason = (F.when(F.col("unreadable"), "not one JSON object").when(F.col("id").isNull(), "id is not an integer")
              .when(F.col("ts_ms").isNull(), "time is not integer epoch milliseconds"))
    both = csv.unionByName(fields.withColumn("reason", reason).drop("unreadable"))
    counts = [F.count_if(F.col("source") == source).alias(name) for source, name in COUNTS.items()]
    return (both.filter(F.col("reason").isNull()).groupBy(*READING).agg(*counts),
            both.filter(F.col("reason").isNotNull()).select("source", "origin", "text", "reason"))


def add_counts(current: DataFrame, new: DataFrame) -> DataFrame:
    """The table with further counted readings added."""
    return current.unionByName(new).groupBy(*READING).agg(*[F.sum(c).alias(c) for c in COUNTS.values()])


def unified_reading_table(spark: SparkSession, base: str) -> DataFrame:
    """Every valid reading of the landing files and both reading topics once, with its deliveries counted."""
    lines = delivered_lines(read_table(spark, base, READING_LINES))
    return counted_readings(lines.unionByName(delivered_messages(read_table(spark, base, MESSAGES))))[0]


UNIFIED_READING_TABLE_SQL = "WITH lines AS (" + """
  SELECT line, 'f' AS source FROM reading_lines
  UNION ALL SELECT value, 'c' FROM messages WHERE topic = 'sensor_csv'
), """ + PARSED_LINES_CTE.format(src="lines") + """, d AS (
  SELECT f_id AS id, f_name AS name, f_value AS value, f_ts AS ts_ms, source FROM valid
  UNION ALL SELECT id, name, value, ts_ms, 'j' FROM (""" + DECODE_JSON_MESSAGES_SQL + """) WHERE id IS NOT NULL AND ts_ms IS NOT NULL
)
SELECT id, name, value + 0 AS value, ts_ms, count(*) FILTER (WHERE source = 'f') AS file_lines,
       count(*) FILTER (WHERE source = 'c') AS csv_messages, count(*) FILTER (WHERE source = 'j') AS json_messages
FROM d GROUP BY id, name, value + 0, ts_ms
"""
