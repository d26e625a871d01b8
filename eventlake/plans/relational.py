"""Projection, filter, routing, union, time-column and function jobs over readings and lines."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.text import double_text, utf16_length
from eventlake.functions.time import millis_ts, seconds_ts
from eventlake.operators import transforms as X
from eventlake.operators import udfs as U
from eventlake.sources.tables import READING_LINES, READINGS, SUB_READINGS, TEXT_LINES, read_table

# ---------------------------------------------------------------- lines


def split_fields(spark: SparkSession, base: str) -> DataFrame:
    """Split raw reading lines into one row per comma-separated field."""
    lines = read_table(spark, base, READING_LINES).select("line_id", "line")
    return X.split_fields(lines, "line", ",").select("line_id", "pos", "token")


JAVA_SPLIT_COMMA = """CASE WHEN strpos(line, ',') = 0 THEN [line]
            WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
            ELSE string_split(rtrim(line, ','), ',') END"""

SPLIT_FIELDS_SQL = f"""
WITH s AS (SELECT line_id, {JAVA_SPLIT_COMMA} AS parts FROM reading_lines)
SELECT line_id, CAST(i AS INTEGER) AS pos, parts[i] AS token
FROM s, LATERAL (SELECT unnest(generate_series(1, len(parts))) AS i)
"""


def filter_prefix(spark: SparkSession, base: str, prefix: str = "1") -> DataFrame:
    """Keep raw reading lines that start with a given prefix (nothing trimmed)."""
    lines = read_table(spark, base, READING_LINES).select("line_id", "line")
    return X.filter_prefix(lines, "line", prefix)


FILTER_PREFIX_SQL = "SELECT line_id, line FROM reading_lines WHERE starts_with(line, '1')"


def parse_reading_lines(spark: SparkSession, base: str) -> DataFrame:
    """Parse raw CSV reading lines into typed readings; invalid lines are set aside.

    The rejected side (line_id, path, line, reason) is ``X.parse_readings``'s
    second result; jobs that load the lines write it to a quarantine table.
    """
    lines = read_table(spark, base, READING_LINES).select("line_id", "line")
    valid, _ = X.parse_readings(lines, "line", keep=["line_id"])
    return valid


PARSED_LINES_CTE = """
parts AS (
  SELECT *, CASE WHEN strpos(line, ',') = 0 THEN [line]
                 WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(line, ','), ',') END AS p
  FROM {src}
), typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(p[1], '-?[0-9]+') THEN TRY_CAST(p[1] AS BIGINT) END AS f_id,
    p[2] AS f_name,
    CASE WHEN regexp_full_match(trim(p[3]), '[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(p[3]) AS DOUBLE) END AS f_value,
    CASE WHEN regexp_full_match(p[4], '-?[0-9]+') THEN TRY_CAST(p[4] AS BIGINT) END AS f_ts
  FROM parts WHERE len(p) >= 4
), valid AS (
  SELECT * FROM typed
  WHERE f_id IS NOT NULL AND f_ts IS NOT NULL AND f_value IS NOT NULL AND isfinite(f_value)
)"""

PARSE_READING_LINES_SQL = "WITH " + PARSED_LINES_CTE.format(src="reading_lines") + """
SELECT line_id, f_id AS id, f_name AS name, f_value AS value, f_ts AS ts_ms FROM valid
"""

# ---------------------------------------------------------------- projections and routing


def select_where(spark: SparkSession, base: str, sensor: int = 1000) -> DataFrame:
    """Project readings with an alias and keep one sensor by an equality filter.

    The equality reaches the Parquet scan as a pushed filter.
    """
    r = read_table(spark, base, READINGS)
    return r.filter(F.col("id") == sensor).select("seq", "id", F.col("value").alias("temp"))


SELECT_WHERE_SQL = "SELECT seq, id, value AS temp FROM readings WHERE id = 1000"


def split_high_low(spark: SparkSession, base: str) -> DataFrame:
    """Route readings to a ``high`` output when value exceeds 30 and to a ``low`` side output otherwise."""
    r = read_table(spark, base, READINGS).select("seq", "id", "value")
    return X.route(r, [("high", F.col("value") > 30)], "low")


SPLIT_HIGH_LOW_SQL = """
SELECT seq, id, value, CASE WHEN value > 30 THEN 'high' ELSE 'low' END AS route FROM readings
"""


def union_probe_streams(spark: SparkSession, base: str) -> DataFrame:
    """Bag union of the two reading streams, duplicates kept, each row tagged with its source."""
    cols = ["seq", "id", "name", "value", "ts_ms"]
    a = read_table(spark, base, READINGS).select(*cols)
    b = read_table(spark, base, SUB_READINGS).select(*cols)
    return X.tagged_union({"readings": a, "sub_readings": b}, tag="source")


UNION_PROBE_STREAMS_SQL = """
SELECT 'readings' AS source, seq, id, name, value, ts_ms FROM readings
UNION ALL SELECT 'sub_readings', seq, id, name, value, ts_ms FROM sub_readings
"""


def co_map_streams(spark: SparkSession, base: str) -> DataFrame:
    """Merge readings and text lines, each with its own projection, into one stream."""
    r = read_table(spark, base, READINGS).select(
        F.col("seq").alias("src_id"), "id", "name", "value")
    t = read_table(spark, base, TEXT_LINES).select(
        F.col("line_id").alias("src_id"), "line", utf16_length("line").alias("length"))
    u = X.tagged_union({"reading": r, "line": t}, tag="tag")
    return u.select("tag", "src_id", "id", "name", "value", "line", "length")


CO_MAP_STREAMS_SQL = """
SELECT 'reading' AS tag, seq AS src_id, id, name, value, NULL::VARCHAR AS line, NULL::INTEGER AS length
FROM readings
UNION ALL
SELECT 'line', line_id, NULL, NULL, NULL, line,
       CAST(length(line) + length(regexp_replace(line, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')) AS INTEGER)
FROM text_lines
"""


def sql_over_view(spark: SparkSession, base: str,
                  query: str = ("SELECT id, count(*) AS cnt, count(value) AS n_values, "
                                "max(value) AS max_value FROM sensor_readings GROUP BY id"),
                  view: str = "sensor_readings") -> DataFrame:
    """Register readings as a view, run a user's SQL over it and return the result.

    The view is the same DataFrame, so a streaming input gives a streaming
    result; Spark's SQL dialect is used as it is.
    """
    read_table(spark, base, READINGS).createOrReplaceTempView(view)
    return spark.sql(query)


SQL_OVER_VIEW_SQL = """
SELECT id, count(*) AS cnt, count(value) AS n_values, max(value) AS max_value FROM readings GROUP BY id
"""

# ---------------------------------------------------------------- time columns and text


def event_time_columns(spark: SparkSession, base: str) -> DataFrame:
    """Event-time columns from epoch ms: one truncated to whole seconds, one exact."""
    r = read_table(spark, base, READINGS).select("seq", "ts_ms")
    return r.select("seq", seconds_ts("ts_ms").alias("event_time_s"),
                    millis_ts("ts_ms").alias("event_time_ms"))


EVENT_TIME_COLUMNS_SQL = """
SELECT seq, make_timestamp((ts_ms // 1000) * 1000000) AS event_time_s,
       make_timestamp(ts_ms * 1000) AS event_time_ms FROM readings
"""


def with_processing_time(spark: SparkSession, base: str) -> DataFrame:
    """Every reading with the wall-clock time at which the query that processed it began."""
    return read_table(spark, base, READINGS).select(
        "seq", "id", "name", "value", "ts_ms", F.current_timestamp().alias("proc_time"))


def format_reading_records(spark: SparkSession, base: str) -> DataFrame:
    """Render readings as ``SensorData{...}`` text records with ISO UTC times to the second."""
    r = read_table(spark, base, READINGS).select("seq", "id", "name", "value", "ts_ms")
    text = F.concat(
        F.lit("SensorData{id="), F.col("id").cast("string"),
        F.lit(", name='"), F.coalesce(F.col("name"), F.lit("null")),
        F.lit("', value="), F.coalesce(double_text("value"), F.lit("null")),
        F.lit(", timestamp="), F.date_format(millis_ts("ts_ms"), "yyyy-MM-dd'T'HH:mm:ss"),
        F.lit("}"))
    return r.select("seq", text.alias("text"))


def reading_record_text(row: dict) -> str:
    """Python statement of the record format, used by the tests as a second opinion."""
    v = row["value"]
    vt = "null" if v is None or pd.isna(v) else repr(float(v))
    ts = pd.Timestamp(int(row["ts_ms"]), unit="ms").strftime("%Y-%m-%dT%H:%M:%S")
    name = "null" if row["name"] is None else row["name"]
    return f"SensorData{{id={row['id']}, name='{name}', value={vt}, timestamp={ts}}}"


def freshness_label(spark: SparkSession, base: str) -> DataFrame:
    """Label each reading ``oldData`` or ``newData`` by how long after its event time it arrived."""
    r = read_table(spark, base, READINGS).select("seq", "ts_ms", "ingest_time")
    return r.select("seq", U.freshness_label(F.col("ts_ms"), F.col("ingest_time")).alias("label"))


FRESHNESS_LABEL_SQL = """
SELECT seq, CASE WHEN epoch_us(ingest_time) - ts_ms * 1000 > 10000000 THEN 'oldData' ELSE 'newData' END AS label
FROM readings
"""


def lateral_expand(spark: SparkSession, base: str) -> DataFrame:
    """Two rows per reading: its name with event time and its name with arrival time (epoch ms)."""
    r = read_table(spark, base, READINGS).select("seq", "name", "ts_ms", "ingest_time")
    now_ms = F.floor(F.unix_micros("ingest_time") / 1000).cast("bigint")
    return U.lateral_expand(r, ["seq"], F.col("name"), F.col("ts_ms"), now_ms)


LATERAL_EXPAND_SQL = """
SELECT seq, 'time' AS kind, name, ts_ms AS at_ms FROM readings
UNION ALL SELECT seq, 'now', name, epoch_us(ingest_time) // 1000 FROM readings
"""

# ---------------------------------------------------------------- aggregates


def custom_max_floor(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor maximum by an aggregate whose accumulator starts at zero."""
    r = read_table(spark, base, READINGS).select("id", "value")
    return r.groupBy("id").agg(U.max_with_floor(F.col("value"), 0.0).alias("max_value"))


CUSTOM_MAX_FLOOR_SQL = "SELECT id, greatest(coalesce(max(value), 0), 0.0) AS max_value FROM readings GROUP BY id"


def top_values(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor, its two highest values with their rank, duplicates kept."""
    r = read_table(spark, base, READINGS).select("id", "value")
    return U.top_values(r, "id", "value", 2)


TOP_VALUES_SQL = """
SELECT id, CAST(rnk AS INTEGER) AS rnk, value FROM (
  SELECT id, value, row_number() OVER (PARTITION BY id ORDER BY value DESC) AS rnk
  FROM readings WHERE value IS NOT NULL) WHERE rnk <= 2
"""


def group_max_count(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor, the highest value and the number of non-null values."""
    r = read_table(spark, base, READINGS).select("id", "value")
    return r.groupBy("id").agg(F.max("value").alias("max_value"), F.count("value").alias("cnt"))


GROUP_MAX_COUNT_SQL = "SELECT id, max(value) AS max_value, count(value) AS cnt FROM readings GROUP BY id"


def dedupe_readings(spark: SparkSession, base: str) -> DataFrame:
    """Drop repeated deliveries: one row per (id, name, value, ts_ms), the earliest arrival kept.

    A grouped aggregate with ``min_by``, so duplicates collapse map-side
    before the shuffle; null equals null in grouping keys.
    """
    r = read_table(spark, base, READINGS).select("seq", "id", "name", "value", "ts_ms", "ingest_time")
    first = F.min_by("seq", F.struct("ingest_time", "seq"))
    return (r.groupBy("id", "name", "value", "ts_ms").agg(first.alias("seq"))
            .select("seq", "id", "name", "value", "ts_ms"))


DEDUPE_READINGS_SQL = """
SELECT arg_min(seq, (epoch_us(ingest_time), seq)) AS seq, id, name, value, ts_ms
FROM readings GROUP BY id, name, value, ts_ms
"""

# ---------------------------------------------------------------- partition placement


def partition_by_id(spark: SparkSession, base: str) -> DataFrame:
    """Place each reading in one of four partitions chosen by its sensor id modulo four."""
    r = read_table(spark, base, READINGS).select("seq", "id")
    return X.partition_by_id(r, F.col("id"), 4).select("seq", "id", "part")


PARTITION_BY_ID_SQL = "SELECT seq, id, CAST(((id % 4) + 4) % 4 AS INTEGER) AS part FROM readings"


def redistribute(spark: SparkSession, base: str,
                 modes: tuple[str, ...] = ("random", "round_robin", "rescale", "broadcast")) -> DataFrame:
    """Spread readings over four partitions by each mode and report where every row landed.

    ``single`` (everything in one partition) is left out of the combined job
    because it funnels the whole table through one task; call
    ``transforms.redistribute(df, "single")`` on small results only.
    """
    r = read_table(spark, base, READINGS).select("seq", "id")
    parts = [X.redistribute(r, m, 4).select(F.lit(m).alias("mode"), "seq", "id", "part") for m in modes]
    return X.union_all(*parts)


def tag_with_partition(batch: pd.DataFrame, ctx: dict) -> pd.DataFrame:
    """Sample per-partition function: tags rows with the partition and the setup token."""
    return pd.DataFrame({"seq": batch["seq"], "id": batch["id"], "part": ctx["partition"],
                         "opened_by": ctx["token"]})


def map_with_partition_context(spark: SparkSession, base: str) -> DataFrame:
    """A map with per-partition setup and teardown that sees its partition index."""
    r = read_table(spark, base, READINGS).select("seq", "id")

    def setup(pid: int) -> dict:
        return {"token": f"partition-{pid}"}

    def teardown(ctx: dict) -> None:
        ctx.clear()

    return X.map_with_context(r, tag_with_partition, "seq bigint, id bigint, part int, opened_by string",
                              setup, teardown)
