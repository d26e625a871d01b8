"""Change-data-capture jobs over the change envelopes of the user tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators import cdc as C
from eventlake.sinks.topics import Send, as_messages, publish_in_order
from eventlake.sources.tables import CHANGES, read_table

ROW_FIELDS = ["id", "name", "sex", "update_time", "created_at"]
START_2026_03_05_MS = 1_772_668_800_000


def _user_changes(spark: SparkSession, base: str) -> DataFrame:
    return C.distinct_envelopes(C.of_table(read_table(spark, base, CHANGES), "appdb", "user"))


def cdc_history_publish(spark: SparkSession, base: str) -> DataFrame:
    """Before and after images of the user table as JSON history rows with formatted times.

    ``publish_history`` sends them to a topic in log order.
    """
    h = C.history_rows(_user_changes(spark, base), ["update_time", "created_at"])
    return h.select("x.id", "p.file", "p.pos", "p.row", "x.image", "x.value")


def publish_history(spark: SparkSession, base: str, topic: str, send: Send, state: str, part_rows: int = 1_000_000) -> int:
    """Send the history rows to one topic, snapshot first, then in log order; a stopped run goes on where it was.

    ``send`` gets one part after the other, as messages keyed by user. Returns how many it sent.
    """
    def send_messages(part: DataFrame, number: int) -> None:
        send(as_messages(part, F.col("value"), topic, F.col("id")), number)

    return publish_in_order(cdc_history_publish(spark, base), ["file", "pos", "row"], ["image"], send_messages, state, part_rows)


_FMT = "strftime(make_timestamp({c} * 1000), '%Y-%m-%d %H:%M:%S')"

CDC_HISTORY_PUBLISH_SQL = f"""
WITH c AS (
  SELECT DISTINCT * FROM changes WHERE source.db = 'appdb' AND source."table" = 'user'
)
SELECT before.id AS id, source.file AS file, source.pos AS pos, source."row" AS "row", 0 AS image,
       to_json({{'id': before.id, 'name': before.name, 'sex': before.sex,
                'update_time': {_FMT.format(c="before.update_time")},
                'created_at': {_FMT.format(c="before.created_at")}}}) AS value
FROM c WHERE op = 'u' AND before IS NOT NULL
UNION ALL
SELECT after.id, source.file, source.pos, source."row", 1,
       to_json({{'id': after.id, 'name': after.name, 'sex': after.sex,
                'update_time': '9999-12-31 00:00:00',
                'created_at': {_FMT.format(c="after.created_at")}}})
FROM c WHERE op IN ('r', 'c', 'u') AND after IS NOT NULL
"""


def cdc_current_table(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild the current user table from its change log; deletes remove rows."""
    return C.current_table(_user_changes(spark, base), ROW_FIELDS)


CDC_CURRENT_TABLE_SQL = """
WITH c AS (SELECT DISTINCT * FROM changes WHERE source.db = 'appdb' AND source."table" = 'user'),
l AS (
  SELECT coalesce(after.id, before.id) AS k,
         arg_max({'op': op, 'img': after}, (source.file, source.pos, source."row", after IS NOT NULL)) AS last
  FROM c WHERE coalesce(after.id, before.id) IS NOT NULL GROUP BY 1
)
SELECT last.img.id AS id, last.img.name AS name, last.img.sex AS sex,
       last.img.update_time AS update_time, last.img.created_at AS created_at
FROM l WHERE last.op <> 'd' AND last.img IS NOT NULL
"""


def cdc_retractions(spark: SparkSession, base: str) -> DataFrame:
    """The user change log as added (true) and retracted (false) rows."""
    return C.to_retractions(_user_changes(spark, base), ROW_FIELDS)


CDC_RETRACTIONS_SQL = """
WITH c AS (SELECT DISTINCT * FROM changes WHERE source.db = 'appdb' AND source."table" = 'user')
SELECT source.file AS file, source.pos AS pos, source."row" AS "row", false AS "add",
       before.id AS id, before.name AS name, before.sex AS sex, before.update_time AS update_time,
       before.created_at AS created_at
FROM c WHERE before IS NOT NULL
UNION ALL
SELECT source.file, source.pos, source."row", true, after.id, after.name, after.sex, after.update_time,
       after.created_at
FROM c WHERE after IS NOT NULL
"""


def cdc_flatten_changes(spark: SparkSession, base: str) -> DataFrame:
    """Flatten envelopes into operation name, row data (JSON), database and table from the topic."""
    f = C.flatten_changes(C.distinct_envelopes(read_table(spark, base, CHANGES)))
    return f.select("database", "table_name", "id", "p.file", "p.pos", "p.row", "operation", "data")


CDC_FLATTEN_CHANGES_SQL = """
WITH c AS (SELECT DISTINCT * FROM changes),
i AS (SELECT *, CASE WHEN op = 'd' THEN before ELSE after END AS img FROM c)
SELECT split_part(topic, '.', 2) AS database, split_part(topic, '.', 3) AS table_name, img.id AS id,
       source.file AS file, source.pos AS pos, source."row" AS "row",
       CASE op WHEN 'r' THEN 'read' WHEN 'c' THEN 'create' WHEN 'u' THEN 'update' WHEN 'd' THEN 'delete' END
         AS operation,
       to_json(img) AS data
FROM i
"""


def read_changes_filtered(spark: SparkSession, base: str,
                          databases: tuple[str, ...] = ("appdb",),
                          tables: tuple[str, ...] = ("appdb.user", "appdb.user_archive")) -> DataFrame:
    """Typed change events limited to listed databases and tables; repeats kept."""
    c = C.read_changes(read_table(spark, base, CHANGES), databases, tables)
    return c.select("op", "ts_ms", F.col("source.db").alias("db"), F.col("source.table").alias("table_name"),
                    C.image_id().alias("id"), F.col("source.file").alias("file"),
                    F.col("source.pos").alias("pos"), F.col("source.row").alias("row"))


READ_CHANGES_FILTERED_SQL = """
SELECT op, ts_ms, source.db AS db, source."table" AS table_name, coalesce(after.id, before.id) AS id,
       source.file AS file, source.pos AS pos, source."row" AS "row"
FROM changes
WHERE source.db IN ('appdb') AND source.db || '.' || source."table" IN ('appdb.user', 'appdb.user_archive')
"""


def cdc_changes_from_time(spark: SparkSession, base: str, start_ms: int = START_2026_03_05_MS) -> DataFrame:
    """Start the user change log at a point in time instead of at the snapshot."""
    c = C.changes_from_time(_user_changes(spark, base), start_ms)
    return c.select("op", C.image_id().alias("id"), F.col("source.file").alias("file"),
                    F.col("source.pos").alias("pos"), F.col("source.row").alias("row"),
                    F.col("source.ts_ms").alias("source_ts_ms"))


CDC_CHANGES_FROM_TIME_SQL = """
WITH c AS (SELECT DISTINCT * FROM changes WHERE source.db = 'appdb' AND source."table" = 'user')
SELECT op, coalesce(after.id, before.id) AS id, source.file AS file, source.pos AS pos,
       source."row" AS "row", source.ts_ms AS source_ts_ms
FROM c WHERE op IN ('c', 'u', 'd') AND source.ts_ms >= 1772668800000
"""


OPEN_END = "9999-12-31 00:00:00"


def spelled_versions(versions: DataFrame) -> DataFrame:
    """Row versions with the user fields as columns and their span as UTC text."""
    def text(ms: str) -> Column:
        return F.date_format(F.timestamp_millis(F.col(ms)), "yyyy-MM-dd HH:mm:ss")

    return versions.select(
        "id", "version", *[F.col(f"img.{f}").alias(f) for f in ROW_FIELDS if f != "id"],
        text("from_ms").alias("valid_from"), F.coalesce(text("to_ms"), F.lit(OPEN_END)).alias("valid_to"))


def user_version_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of each user row with the time span in which it held.

    A version lasts until the next change of its id, whatever that is. To see the table
    as it was at some time, keep the rows with ``valid_from <= time < valid_to``.
    """
    steps = C.steps(C.of_table(read_table(spark, base, CHANGES), "appdb", "user"))
    return spelled_versions(C.ended_versions(steps).unionByName(C.open_versions(C.last_steps(steps))))


USER_VERSION_HISTORY_SQL = """
WITH c AS (
  SELECT coalesce(after.id, before.id) AS id, {'f': source.file, 'p': source.pos, 'r': source."row"} AS p,
         max(CASE WHEN op <> 'd' THEN after END) AS img, max(source.ts_ms) AS ms
  FROM changes WHERE source.db = 'appdb' AND source."table" = 'user' AND coalesce(after.id, before.id) IS NOT NULL
  GROUP BY 1, 2
), n AS (
  SELECT *, lead(ms) OVER w AS next_ms, count(img.id) OVER (w ROWS UNBOUNDED PRECEDING) AS version
  FROM c WINDOW w AS (PARTITION BY id ORDER BY p)
)
SELECT id, CAST(version AS INTEGER) AS version, img.name AS name, img.sex AS sex, img.update_time AS update_time,
       img.created_at AS created_at, strftime(make_timestamp(ms * 1000), '%Y-%m-%d %H:%M:%S') AS valid_from,
       coalesce(strftime(make_timestamp(next_ms * 1000), '%Y-%m-%d %H:%M:%S'), '9999-12-31 00:00:00') AS valid_to
FROM n WHERE img IS NOT NULL
"""
