"""Load jobs: what keyed tables, search indexes, hashes and archives hold after readings are loaded.

The result of each job is the content of its target; the sinks in
``eventlake.sinks`` deliver the same DataFrames batch by batch, idempotently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.text import double_text
from eventlake.operators import loads as L
from eventlake.operators import rolling as R
from eventlake.plans.chunks import arrival_ms, derived_width
from eventlake.sources.tables import READINGS, SENSOR_STATE, read_table

TABLE_COLS = ["id", "name", "value", "time"]


def _arrival() -> F.Column:
    return F.struct("ingest_time", "seq")


def _as_table_rows(r: DataFrame) -> DataFrame:
    return r.select("id", "name", F.col("value").cast("decimal(10,2)").alias("value"),
                    F.col("ts_ms").alias("time"), "ingest_time", "seq")


def keyed_upsert_latest(spark: SparkSession, base: str) -> DataFrame:
    """Upsert readings into the keyed sensor table so the last whole row per sensor wins."""
    state = read_table(spark, base, SENSOR_STATE).select(*TABLE_COLS)
    upd = _as_table_rows(read_table(spark, base, READINGS))
    return L.upsert_latest(state, upd, "id", TABLE_COLS, _arrival())


KEYED_UPSERT_LATEST_SQL = """
WITH u AS (
  SELECT id, arg_max({'name': name, 'value': CAST(value AS DECIMAL(10,2)), 'time': ts_ms}, (epoch_us(ingest_time), seq)) AS r
  FROM readings GROUP BY id
)
SELECT id, r.name AS name, r.value AS value, r.time AS time FROM u
UNION ALL
SELECT id, name, value, time FROM sensor_state s WHERE NOT EXISTS (SELECT 1 FROM u WHERE u.id = s.id)
"""


def upsert_keep_first_name(spark: SparkSession, base: str) -> DataFrame:
    """Upsert readings changing only value and time on conflict; a sensor keeps its first name."""
    state = read_table(spark, base, SENSOR_STATE).select(*TABLE_COLS)
    upd = _as_table_rows(read_table(spark, base, READINGS))
    return L.upsert_columns(state, upd, "id", TABLE_COLS, ["value", "time"], _arrival())


UPSERT_KEEP_FIRST_NAME_SQL = """
WITH u AS (
  SELECT id, arg_min_null(name, (epoch_us(ingest_time), seq)) AS first_name,
         arg_max({'value': CAST(value AS DECIMAL(10,2)), 'time': ts_ms}, (epoch_us(ingest_time), seq)) AS r
  FROM readings GROUP BY id
)
SELECT coalesce(u.id, s.id) AS id,
       CASE WHEN s.id IS NOT NULL THEN s.name ELSE u.first_name END AS name,
       CASE WHEN u.id IS NOT NULL THEN u.r.value ELSE s.value END AS value,
       CASE WHEN u.id IS NOT NULL THEN u.r.time ELSE s.time END AS time
FROM u FULL OUTER JOIN sensor_state s ON u.id = s.id
"""


def continuous_max_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor, value and time maxima of its latest name group, kept in a table keyed by sensor.

    Readings are grouped by ``(id, name)``; the table's key is ``id``, so the
    group holding the sensor's last-arriving reading wins.
    """
    state = read_table(spark, base, SENSOR_STATE).select(*TABLE_COLS)
    r = read_table(spark, base, READINGS).select("id", "name", "value", "ts_ms", "ingest_time", "seq")
    return L.group_then_upsert(
        state, r, "id", ["id", "name"],
        {"value": F.max("value").cast("decimal(10,2)"), "time": F.max("ts_ms")},
        _arrival(), TABLE_COLS)


CONTINUOUS_MAX_UPSERT_SQL = """
WITH g AS (
  SELECT id, name, CAST(max(value) AS DECIMAL(10,2)) AS value, max(ts_ms) AS time,
         max((epoch_us(ingest_time), seq)) AS last
  FROM readings GROUP BY id, name
), w AS (SELECT id, arg_max({'name': name, 'value': value, 'time': time}, last) AS r FROM g GROUP BY id)
SELECT id, r.name AS name, r.value AS value, r.time AS time FROM w
UNION ALL
SELECT id, name, value, time FROM sensor_state s WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.id = s.id)
"""


def append_readings_table(spark: SparkSession, base: str) -> DataFrame:
    """Rows appended to an unkeyed readings table: every reading, repeats included.

    ``sinks.tables.append_once`` appends such rows per batch and replaces a batch
    that is written again, so a restart never appends a batch twice.
    """
    r = read_table(spark, base, READINGS)
    return r.select("id", "name", F.col("value").cast("decimal(10,2)").alias("value"), F.col("ts_ms").alias("time"))


APPEND_READINGS_TABLE_SQL = """
SELECT id, name, CAST(value AS DECIMAL(10,2)) AS value, ts_ms AS time FROM readings
"""


def index_reading_documents(spark: SparkSession, base: str) -> DataFrame:
    """Search documents with every field as text and no document id (repeats stay separate).

    ``sinks.delivery.bulk_actions`` turns them into bulk requests of at most
    1,000 actions.
    """
    r = read_table(spark, base, READINGS)
    return r.select("seq", F.col("id").cast("string").alias("id"), "name",
                    double_text("value").alias("value"), F.col("ts_ms").cast("string").alias("time"))


def upsert_reading_documents(spark: SparkSession, base: str) -> DataFrame:
    """Documents keyed by sensor id (the document id), holding the last-arriving reading with its types."""
    none = spark.createDataFrame([], "id bigint, name string, value decimal(10,2), time bigint")
    upd = _as_table_rows(read_table(spark, base, READINGS))
    latest = L.upsert_latest(none, upd, "id", TABLE_COLS, _arrival())
    return latest.select(F.col("id").cast("string").alias("doc_id"), *TABLE_COLS)


UPSERT_READING_DOCUMENTS_SQL = """
WITH u AS (
  SELECT id, arg_max({'name': name, 'value': CAST(value AS DECIMAL(10,2)), 'time': ts_ms}, (epoch_us(ingest_time), seq)) AS r
  FROM readings GROUP BY id
)
SELECT CAST(id AS VARCHAR) AS doc_id, id, r.name AS name, r.value AS value, r.time AS time FROM u
"""


def latest_value_hash(spark: SparkSession, base: str) -> DataFrame:
    """The latest non-null value of every sensor as a hash entry, field and value as text."""
    r = read_table(spark, base, READINGS).select("id", "value", "ingest_time", "seq").filter(F.col("value").isNotNull())
    g = r.groupBy("id").agg(F.max_by("value", _arrival()).alias("v"))
    return g.select(F.col("id").cast("string").alias("field"), double_text("v").alias("value"))


def batched_delivery(spark: SparkSession, base: str, size: int = 10, shards: int = 8) -> DataFrame:
    """How readings are handed to an external writer in groups of ten.

    Rows are spread over ``shards`` by sensor id; within a shard they go out
    in arrival order, ``size`` at a time, and the last group of a shard may be
    partial (it is flushed, not dropped). Each row gets its shard, group number
    and position in the group. ``sinks.delivery.deliver_in_groups``
    delivers rows in groups of one partition each and recovers an open group
    after a failure by replaying it from the source.
    """
    r = read_table(spark, base, READINGS).select("seq", "id", "ingest_time")
    r = r.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    width = derived_width(r, ["shard"], arrival_ms(), (base, READINGS, "shard", shards))
    n = R.running_count(r, ["shard"], [F.col("ingest_time"), F.col("seq")], arrival_ms(), out="_n", width_ms=width)
    return n.select("seq", "id", "shard",
                    F.floor((F.col("_n") - 1) / size).cast("bigint").alias("group_no"),
                    ((F.col("_n") - 1) % size + 1).cast("int").alias("pos_in_group"))


def rolling_text_archive(spark: SparkSession, base: str, roll_minutes: int = 15) -> DataFrame:
    """Readings as archive text lines, each assigned to the 15-minute file it rolls into.

    ``sinks.files.write_rolling_text`` writes them partitioned by that bucket,
    capping rows per file so no file grows past the size limit.
    """
    r = read_table(spark, base, READINGS).select("seq", "id", "name", "value", "ts_ms", "ingest_time")
    bucket = F.date_format(F.window("ingest_time", f"{roll_minutes} minutes").start, "yyyy-MM-dd'T'HH-mm")
    line = F.concat_ws(",", F.col("id").cast("string"), F.coalesce("name", F.lit("")),
                       F.coalesce(double_text("value"), F.lit("")), F.col("ts_ms").cast("string"))
    return r.select("seq", bucket.alias("file_bucket"), line.alias("line"))


def resumable_sensor_max(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor maximum over all readings; the streaming form resumes from its checkpoint.

    ``streaming.jobs.resumable_max`` runs the same aggregate on a stream with a
    checkpoint and an idempotent table sink; its final table equals this.
    """
    r = read_table(spark, base, READINGS).select("id", "value")
    return r.groupBy("id").agg(F.max("value").alias("max_value"))


RESUMABLE_SENSOR_MAX_SQL = "SELECT id, max(value) AS max_value FROM readings GROUP BY id"


def sensor_minute_stats_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Deduplicated readings' per-sensor one-minute statistics, as the keyed table holds them at the end."""
    r = read_table(spark, base, READINGS).select("seq", "id", "name", "value", "ts_ms", "ingest_time")
    first = F.min_by("seq", F.struct("ingest_time", "seq"))
    d = r.groupBy("id", "name", "value", "ts_ms").agg(first.alias("seq"))
    ws = F.col("ts_ms") - F.pmod(F.col("ts_ms"), F.lit(60_000))
    return (d.groupBy("id", ws.alias("_ws"))
            .agg(F.count(F.lit(1)).alias("cnt"), F.min("value").alias("min_value"),
                 F.max("value").alias("max_value"), F.avg("value").alias("avg_value"))
            .select("id", F.timestamp_millis("_ws").alias("window_start"), "cnt", "min_value", "max_value",
                    "avg_value"))


SENSOR_MINUTE_STATS_UPSERT_SQL = """
WITH d AS (SELECT DISTINCT id, name, value, ts_ms FROM readings)
SELECT id, make_timestamp((ts_ms - ts_ms % 60000) * 1000) AS window_start, count(*) AS cnt,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS avg_value
FROM d GROUP BY 1, 2
"""
