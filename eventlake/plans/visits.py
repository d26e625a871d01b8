"""Who visited a site and when, from the page-view messages.

A visit is an accepted message; its day is the UTC day of the message. User names are
compared exactly, and the empty one stands for an unknown visitor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.plans.topics import site_pv_rows
from eventlake.sources import topics as TP
from eventlake.sources.tables import MESSAGES, read_table

VISITOR_DAY = ["siteid", "day", "username"]


def visitor_days(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Page views of every visitor of a site on a day, and the rejected messages with a reason."""
    rows, rejected = site_pv_rows(log, keep=["msg_time"])
    days = rows.withColumn("day", F.to_date("msg_time")).groupBy(*VISITOR_DAY).agg(F.sum("pv").alias("pv"))
    return days, rejected


def daily_visits(days: DataFrame) -> DataFrame:
    """Page views and distinct known visitors of each site and day, from ``visitor_days``.

    That has one row for each visitor, so a count is exact, and a busy site is summed up by
    visitor before its rows meet.
    """
    return days.groupBy("siteid", "day").agg(
        F.sum("pv").alias("pv"), F.count_if(F.col("username") != "").alias("visitors"))


def _visits(spark: SparkSession, base: str) -> DataFrame:
    return visitor_days(TP.select_topics(read_table(spark, base, MESSAGES), ["site_pv_json"]))[0]


def site_daily_visits(spark: SparkSession, base: str) -> DataFrame:
    """Page views and distinct visitors of every site per day."""
    return daily_visits(_visits(spark, base))


_ACCEPTED = """
f AS (
  SELECT CAST(msg_time AS DATE) AS day,
    CASE WHEN json_type(value, '$.siteid') IS NULL THEN 10
         WHEN json_type(value, '$.siteid') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(value->>'$.siteid' AS INTEGER) END AS siteid,
    coalesce(json_type(value, '$.citycode'), 'NULL') = 'NULL'
      OR json_type(value, '$.citycode') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(value->>'$.citycode' AS SMALLINT) IS NOT NULL AS city_ok,
    CASE WHEN json_type(value, '$.username') IS NULL THEN ''
         WHEN json_type(value, '$.username') = 'VARCHAR' THEN value->>'$.username' END AS username,
    CASE WHEN json_type(value, '$.pv') IS NULL THEN 0
         WHEN json_type(value, '$.pv') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(value->>'$.pv' AS BIGINT) END AS pv
  FROM messages WHERE topic = 'site_pv_json' AND json_valid(value) AND json_type(value) = 'OBJECT'
), v AS (
  SELECT * FROM f WHERE siteid IS NOT NULL AND pv IS NOT NULL AND city_ok AND username IS NOT NULL AND length(username) <= 32
)"""

SITE_DAILY_VISITS_SQL = "WITH " + _ACCEPTED + """
SELECT siteid, day, CAST(sum(pv) AS BIGINT) AS pv, count(DISTINCT username) FILTER (WHERE username <> '') AS visitors
FROM v GROUP BY siteid, day
"""


def returning_visitors(spark: SparkSession, base: str) -> DataFrame:
    """How many of each day's new visitors of a site come back so many days later."""
    known = _visits(spark, base).filter(F.col("username") != "")
    days = known.groupBy("siteid", "username").agg(F.collect_list("day").alias("days"))  # one entry a day at most
    back = days.select("siteid", F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
    return back.groupBy("siteid", "first_day", F.date_diff("day", "first_day").alias("days_later")).agg(
        F.count(F.lit(1)).alias("visitors"))


RETURNING_VISITORS_SQL = "WITH " + _ACCEPTED + """
, d AS (SELECT DISTINCT siteid, username, day FROM v WHERE username <> '')
, n AS (SELECT *, min(day) OVER (PARTITION BY siteid, username) AS first_day FROM d)
SELECT siteid, first_day, CAST(date_diff('day', first_day, day) AS INTEGER) AS days_later, count(*) AS visitors
FROM n GROUP BY ALL
"""
