"""Jobs over the landing folder of reading files and the stored sensor table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.text import decimal_2
from eventlake.operators.transforms import with_parsed_reading
from eventlake.sources.tables import READING_LINES, SENSOR_STATE, read_table


def _parsed_lines(spark: SparkSession, base: str) -> DataFrame:
    lines = read_table(spark, base, READING_LINES).select("line_id", "path", "line")
    return with_parsed_reading(lines, "line", "r")


def csv_file_to_json_table(spark: SparkSession, base: str) -> DataFrame:
    """Landing CSV lines as a typed table inserted by position into a JSON table with renamed columns.

    Valid lines whose value, rounded half up to two places, fits DECIMAL(10,2)
    map by position to ``deviceId, deviceName, data, createTime``.
    ``sinks.files.insert_json_table`` writes the result keeping null fields;
    the rejected lines are ``quarantine_lines``.
    """
    p = _parsed_lines(spark, base)
    dec = decimal_2(F.col("r.value_text"))
    ok = p.filter(F.col("r.reason").isNull() & dec.isNotNull())
    return ok.select(F.col("r.id").alias("deviceId"), F.col("r.name").alias("deviceName"),
                     dec.alias("data"), F.col("r.ts_ms").alias("createTime"))


def quarantine_lines(spark: SparkSession, base: str) -> DataFrame:
    """Landing lines that ``csv_file_to_json_table`` leaves out, with line_id, path and the reason."""
    p = _parsed_lines(spark, base)
    too_large = F.when(decimal_2(F.col("r.value_text")).isNull(), F.lit("value does not fit DECIMAL(10,2)"))
    reason = F.coalesce("r.reason", too_large)
    return p.filter(reason.isNotNull()).select("line_id", "path", "line", reason.alias("reason"))


CSV_FILE_TO_JSON_TABLE_SQL = """
WITH parts AS (
  SELECT *, CASE WHEN strpos(line, ',') = 0 THEN [line]
                 WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(line, ','), ',') END AS p
  FROM reading_lines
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
)
SELECT f_id AS "deviceId", f_name AS "deviceName", f_dec AS data, f_ts AS "createTime"
FROM typed
WHERE f_id IS NOT NULL AND f_ts IS NOT NULL AND f_value IS NOT NULL AND isfinite(f_value) AND f_dec IS NOT NULL
"""


def readings_csv_stream_copy(spark: SparkSession, base: str) -> DataFrame:
    """The readings a typed CSV stream over the landing folder copies to its output folder.

    ``streaming.jobs.copy_csv_stream`` runs this on a live folder with a
    checkpoint; invalid lines go to a quarantine folder instead of failing.
    """
    p = _parsed_lines(spark, base)
    return p.filter(F.col("r.reason").isNull()).select("r.id", "r.name", "r.value", "r.ts_ms")


READINGS_CSV_STREAM_COPY_SQL = """
WITH parts AS (
  SELECT *, CASE WHEN strpos(line, ',') = 0 THEN [line]
                 WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(line, ','), ',') END AS p
  FROM reading_lines
), typed AS (
  SELECT
    CASE WHEN regexp_full_match(p[1], '-?[0-9]+') THEN TRY_CAST(p[1] AS BIGINT) END AS id,
    p[2] AS name,
    CASE WHEN regexp_full_match(trim(p[3]), '[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(p[3]) AS DOUBLE) END AS value,
    CASE WHEN regexp_full_match(p[4], '-?[0-9]+') THEN TRY_CAST(p[4] AS BIGINT) END AS ts_ms
  FROM parts WHERE len(p) >= 4
)
SELECT id, name, value, ts_ms FROM typed
WHERE id IS NOT NULL AND ts_ms IS NOT NULL AND value IS NOT NULL AND isfinite(value)
"""


def watch_reading_files(spark: SparkSession, base: str) -> DataFrame:
    """Every line of every landed file, once per file (a retry copy is another file).

    ``streaming.jobs.watch_lines`` produces the same rows from a live folder,
    polling every 5 s and remembering seen files in its checkpoint.
    """
    return read_table(spark, base, READING_LINES).select("path", "line_no", "line")


WATCH_READING_FILES_SQL = "SELECT path, line_no, line FROM reading_lines"


def read_sensor_table(spark: SparkSession, base: str) -> DataFrame:
    """Scan the keyed sensor table as a bounded table, unchanged.

    Against a database, ``sources.jdbc.read_table_in_ranges`` reads the same
    table in parallel id ranges; the result does not depend on the split.
    """
    return read_table(spark, base, SENSOR_STATE).select("id", "name", "value", "time")


READ_SENSOR_TABLE_SQL = "SELECT id, name, value, time FROM sensor_state"
