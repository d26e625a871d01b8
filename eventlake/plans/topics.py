"""Jobs over the topic message log: reading, replaying, decoding, republishing and loading."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions import json as J
from eventlake.functions.text import decimal_2, utf16_length
from eventlake.operators import loads as L
from eventlake.operators.transforms import with_parsed_reading
from eventlake.sources import topics as TP
from eventlake.sources.tables import MESSAGES, SCORE_BOARD, SITE_PV, TEXT_LINES, read_table

CURSOR_2026_03_05_MS = 1_772_668_800_000
LOG_COLUMNS = ["topic", "partition", "offset", "msg_time", "key", "value"]


def read_topics(spark: SparkSession, base: str,
                topics: tuple[str, ...] = ("sensor_csv", "sensor_json")) -> DataFrame:
    """The sensor topics of the message log from the earliest offset, as text messages."""
    log = read_table(spark, base, MESSAGES).select(*LOG_COLUMNS)
    return TP.from_offsets(TP.select_topics(log, topics), "earliest")


READ_TOPICS_SQL = """
SELECT topic, "partition", "offset", msg_time, "key", value FROM messages
WHERE topic IN ('sensor_csv', 'sensor_json')
"""


def replay_topics_from_cursor(spark: SparkSession, base: str,
                              topics: tuple[str, ...] = ("sensor_csv", "sensor_json", "score_json"),
                              cursor_ms: int = CURSOR_2026_03_05_MS) -> DataFrame:
    """Replay several topics from a time cursor (inclusive)."""
    log = read_table(spark, base, MESSAGES).select(*LOG_COLUMNS)
    return TP.from_time(TP.select_topics(log, topics), F.timestamp_millis(F.lit(cursor_ms)))


REPLAY_TOPICS_FROM_CURSOR_SQL = """
SELECT topic, "partition", "offset", msg_time, "key", value FROM messages
WHERE topic IN ('sensor_csv', 'sensor_json', 'score_json') AND msg_time >= TIMESTAMPTZ '2026-03-05 00:00:00+00'
"""


def _csv_messages(spark: SparkSession, base: str) -> DataFrame:
    log = TP.select_topics(read_table(spark, base, MESSAGES), ["sensor_csv"])
    return with_parsed_reading(log.select("partition", "offset", "value"), "value", "r")


def decode_csv_messages(spark: SparkSession, base: str) -> DataFrame:
    """Decode CSV reading payloads of a topic into typed rows; invalid payloads give no row."""
    m = _csv_messages(spark, base)
    return m.filter(F.col("r.reason").isNull()).select(
        "partition", "offset", "r.id", "r.name", "r.value", "r.ts_ms")


_CSV_PARSE = """
parts AS (
  SELECT *, CASE WHEN strpos(value, ',') = 0 THEN [value]
                 WHEN rtrim(value, ',') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(value, ','), ',') END AS p
  FROM messages WHERE topic = 'sensor_csv' AND value IS NOT NULL
), typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(p[1], '-?[0-9]+') THEN TRY_CAST(p[1] AS BIGINT) END AS f_id,
    p[2] AS f_name,
    CASE WHEN regexp_full_match(trim(p[3]), '[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(p[3]) AS DOUBLE) END AS f_value,
    CASE WHEN regexp_full_match(trim(p[3]), '[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(round(TRY_CAST(trim(p[3]) AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) END AS f_dec,
    CASE WHEN regexp_full_match(p[4], '-?[0-9]+') THEN TRY_CAST(p[4] AS BIGINT) END AS f_ts
  FROM parts WHERE len(p) >= 4
), valid AS (
  SELECT * FROM typed WHERE f_id IS NOT NULL AND f_ts IS NOT NULL AND f_value IS NOT NULL AND isfinite(f_value)
)"""

DECODE_CSV_MESSAGES_SQL = "WITH " + _CSV_PARSE + """
SELECT "partition", "offset", f_id AS id, f_name AS name, f_value AS value, f_ts AS ts_ms FROM valid
"""


def csv_to_json_rows(log: DataFrame, sensor: int) -> tuple[DataFrame, DataFrame]:
    """One sensor's CSV messages as rows to publish, and the messages of any sensor that fail, with a reason."""
    m = with_parsed_reading(log.select("partition", "offset", "value"), "value", "r")
    dec = decimal_2(F.col("r.value_text"))
    reason = F.coalesce("r.reason", F.when(dec.isNull(), F.lit("value does not fit DECIMAL(10,2)")))
    rows = m.filter(reason.isNull() & (F.col("r.id") == sensor)).select(
        "partition", "offset", F.col("r.id").alias("did"), F.col("r.name").alias("deviceName"),
        dec.alias("value"), F.col("r.ts_ms").alias("time"))
    return rows, m.filter(reason.isNotNull()).select("partition", "offset", "value", reason.alias("reason"))


def csv_topic_to_json_topic(spark: SparkSession, base: str, sensor: int = 1000) -> DataFrame:
    """CSV readings of one sensor from a topic, renamed for publishing as JSON messages.

    ``json_messages`` turns the result into the message values.
    ``streaming.jobs.csv_to_json_topic`` publishes them as they arrive.
    """
    log = TP.select_topics(read_table(spark, base, MESSAGES), ["sensor_csv"])
    return csv_to_json_rows(log, sensor)[0]


def json_messages(df: DataFrame, fields: tuple[str, ...] = ("did", "deviceName", "value", "time")) -> DataFrame:
    """One JSON message value per row with exactly ``fields`` as keys (nulls written as null)."""
    return df.select(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("value"))


CSV_TOPIC_TO_JSON_TOPIC_SQL = "WITH " + _CSV_PARSE + """
SELECT "partition", "offset", f_id AS did, f_name AS "deviceName", f_dec AS value, f_ts AS time
FROM valid WHERE f_dec IS NOT NULL AND f_id = 1000
"""


def decode_json_messages(spark: SparkSession, base: str) -> DataFrame:
    """Decode JSON reading payloads; unparseable messages are skipped and bad fields become null."""
    log = TP.select_topics(read_table(spark, base, MESSAGES), ["sensor_json"])
    o = J.parse_object("value")
    d = log.select("partition", "offset", o.alias("o")).filter(F.col("o").isNotNull())
    obj = F.col("o")
    return d.select("partition", "offset",
                    J.numeric_field(obj, "id", "bigint", integral=True).alias("id"),
                    J.string_field(obj, "name").alias("name"),
                    J.numeric_field(obj, "value", "double").alias("value"),
                    J.numeric_field(obj, "timestamp", "bigint", integral=True).alias("ts_ms"))


def _json_num(field: str, integral: bool, to: str) -> str:
    t = f"json_type(value, '$.{field}')"
    txt = f"(value->>'$.{field}')"
    ok = (f"({t} IN ('BIGINT','UBIGINT','DOUBLE') OR ({t} = 'VARCHAR' AND "
          f"regexp_full_match({txt}, '[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?')))")
    d = f"TRY_CAST({txt} AS DECIMAL(38,10))"
    if integral:
        return f"CASE WHEN {ok} AND {d} = floor({d}) THEN TRY_CAST({d} AS {to}) END"
    return f"CASE WHEN {ok} THEN TRY_CAST({txt} AS {to}) END"


DECODE_JSON_MESSAGES_SQL = f"""
SELECT "partition", "offset",
       {_json_num('id', True, 'BIGINT')} AS id,
       CASE WHEN json_type(value, '$.name') = 'VARCHAR' THEN value->>'$.name' END AS name,
       {_json_num('value', False, 'DOUBLE')} AS value,
       {_json_num('timestamp', True, 'BIGINT')} AS ts_ms
FROM messages
WHERE topic = 'sensor_json' AND json_valid(value) AND json_type(value) = 'OBJECT'
"""


def route_lines_to_topics(spark: SparkSession, base: str) -> DataFrame:
    """Send each text line to ``cn_test1`` when its UTF-16 length is even, else to ``cn_test2``.

    The ``topic`` column is what a Kafka sink uses to pick each record's topic.
    """
    t = read_table(spark, base, TEXT_LINES).select("line_id", "line")
    topic = F.when(utf16_length("line") % 2 == 0, F.lit("cn_test1")).otherwise(F.lit("cn_test2"))
    return t.select("line_id", topic.alias("topic"), F.col("line").alias("value"))


ROUTE_LINES_TO_TOPICS_SQL = """
SELECT line_id,
       CASE WHEN (length(line) + length(regexp_replace(line, '[^\\x{10000}-\\x{10FFFF}]', '', 'g'))) % 2 = 0
            THEN 'cn_test1' ELSE 'cn_test2' END AS topic,
       line AS value
FROM text_lines
"""

# ---------------------------------------------------------------- loads from JSON topics


def site_pv_rows(log: DataFrame, keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Page-view messages as table rows with the ``keep`` columns, and the rejected messages with a reason.

    Missing fields take the table defaults (siteid 10, username empty, pv 0;
    citycode null). A row is rejected when the value is not one JSON object,
    siteid or pv is not an integer, citycode is not a SMALLINT or username is
    longer than 32 characters.
    """
    o = J.parse_object("value")
    d = log.select("partition", "offset", "value", *keep, o.alias("o"))
    obj = F.col("o")
    siteid = F.when(J.is_missing(obj, "siteid"), F.lit(10)).otherwise(J.integer_field(obj, "siteid", "int"))
    city_null = J.is_missing(obj, "citycode") | (J.field_type(obj, "citycode") == "VOID")
    city = J.integer_field(obj, "citycode", "smallint")
    user = F.when(J.is_missing(obj, "username"), F.lit("")).otherwise(J.string_field(obj, "username"))
    pv = F.when(J.is_missing(obj, "pv"), F.lit(0).cast("bigint")).otherwise(J.integer_field(obj, "pv", "bigint"))
    reason = (F.when(obj.isNull(), F.lit("not one JSON object"))
              .when(siteid.isNull(), F.lit("siteid is not an integer"))
              .when(~city_null & city.isNull(), F.lit("citycode is not a SMALLINT"))
              .when(user.isNull() | (F.length(user) > 32), F.lit("username missing type or longer than 32"))
              .when(pv.isNull(), F.lit("pv is not an integer")))
    p = d.select("partition", "offset", "value", *keep, siteid.alias("siteid"),
                 F.when(city_null, F.lit(None).cast("smallint")).otherwise(city).alias("citycode"),
                 user.alias("username"), pv.alias("pv"), reason.alias("reason"))
    return (p.filter(F.col("reason").isNull()).select("siteid", "citycode", "username", "pv", *keep),
            p.filter(F.col("reason").isNotNull()).select("partition", "offset", "value", "reason"))


def site_pv_aggregate_load(spark: SparkSession, base: str) -> DataFrame:
    """Load JSON page-view messages into an aggregate table where equal keys merge and pv adds up."""
    log = TP.select_topics(read_table(spark, base, MESSAGES), ["site_pv_json"])
    rows, _ = site_pv_rows(log)
    target = read_table(spark, base, SITE_PV).select("siteid", "citycode", "username", "pv")
    return L.aggregate_load(target, rows, ["siteid", "citycode", "username"], ["pv"])


SITE_PV_AGGREGATE_LOAD_SQL = """
WITH m AS (
  SELECT value FROM messages
  WHERE topic = 'site_pv_json' AND json_valid(value) AND json_type(value) = 'OBJECT'
), f AS (
  SELECT
    CASE WHEN json_type(value, '$.siteid') IS NULL THEN 10
         WHEN json_type(value, '$.siteid') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(value->>'$.siteid' AS INTEGER) END AS siteid,
    json_type(value, '$.citycode') IS NULL OR json_type(value, '$.citycode') = 'NULL' AS city_null,
    CASE WHEN json_type(value, '$.citycode') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(value->>'$.citycode' AS SMALLINT) END AS citycode,
    CASE WHEN json_type(value, '$.username') IS NULL THEN ''
         WHEN json_type(value, '$.username') = 'VARCHAR' THEN value->>'$.username' END AS username,
    CASE WHEN json_type(value, '$.pv') IS NULL THEN 0
         WHEN json_type(value, '$.pv') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(value->>'$.pv' AS BIGINT) END AS pv
  FROM m
), ok AS (
  SELECT siteid, CASE WHEN city_null THEN NULL ELSE citycode END AS citycode, username, pv FROM f
  WHERE siteid IS NOT NULL AND pv IS NOT NULL AND (city_null OR citycode IS NOT NULL)
    AND username IS NOT NULL AND length(username) <= 32
)
SELECT siteid, citycode, username, CAST(sum(pv) AS BIGINT) AS pv
FROM (SELECT siteid, citycode, username, pv FROM site_pv UNION ALL SELECT * FROM ok)
GROUP BY siteid, citycode, username
"""


def score_rows(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Score messages as ``(score, name)`` rows, and the rejected messages with a reason.

    score comes from a JSON integer or a string of digits (``"66"``); name must
    be a JSON string, kept exactly. Both columns are required.
    """
    o = J.parse_object("value")
    d = log.select("partition", "offset", "value", o.alias("o"))
    obj = F.col("o")
    score = J.integer_field(obj, "score", "int", allow_text=True)
    name = J.string_field(obj, "name")
    reason = (F.when(obj.isNull(), F.lit("not one JSON object"))
              .when(score.isNull(), F.lit("score missing or not an integer"))
              .when(name.isNull(), F.lit("name missing or not a string")))
    p = d.select("partition", "offset", "value", score.alias("score"), name.alias("name"), reason.alias("reason"))
    return (p.filter(F.col("reason").isNull()).select("score", "name"),
            p.filter(F.col("reason").isNotNull()).select("partition", "offset", "value", "reason"))


def score_distinct_load(spark: SparkSession, base: str) -> DataFrame:
    """Load JSON score messages into a table whose whole row is its key, so duplicates collapse."""
    log = TP.select_topics(read_table(spark, base, MESSAGES), ["score_json"])
    rows, _ = score_rows(log)
    target = read_table(spark, base, SCORE_BOARD).select("score", "name")
    return L.distinct_load(target, rows)


SCORE_DISTINCT_LOAD_SQL = """
WITH m AS (
  SELECT value FROM messages
  WHERE topic = 'score_json' AND json_valid(value) AND json_type(value) = 'OBJECT'
), f AS (
  SELECT
    CASE WHEN json_type(value, '$.score') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(value->>'$.score' AS INTEGER)
         WHEN json_type(value, '$.score') = 'VARCHAR' AND regexp_full_match(value->>'$.score', '-?[0-9]+')
           THEN TRY_CAST(value->>'$.score' AS INTEGER) END AS score,
    CASE WHEN json_type(value, '$.name') = 'VARCHAR' THEN value->>'$.name' END AS name
  FROM m
)
SELECT DISTINCT score, name FROM (
  SELECT score, name FROM score_board UNION ALL SELECT score, name FROM f WHERE score IS NOT NULL AND name IS NOT NULL)
"""
