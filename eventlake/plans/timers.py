"""Timer jobs: delayed markers, periodic counts and rising-value alerts, per sensor in event time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.operators import timers as TM
from eventlake.plans.chunks import event_width
from eventlake.sources.tables import READINGS, read_table


def delayed_followups(spark: SparkSession, base: str) -> DataFrame:
    """Pass every reading through and emit one marker per sensor 3 s after each distinct reading time."""
    r = read_table(spark, base, READINGS).select("seq", "id", "ts_ms", "value")
    return TM.delayed_followups(r, "id", 3000, 123.0).select("kind", "seq", "id", "at_ms", "value")


DELAYED_FOLLOWUPS_SQL = """
SELECT 'value' AS kind, seq, id, ts_ms AS at_ms, value FROM readings
UNION ALL
SELECT DISTINCT 'marker', NULL::BIGINT, id, ts_ms + 3000, 123.0 FROM readings
"""


def periodic_count(spark: SparkSession, base: str) -> DataFrame:
    """Each sensor's cumulative reading count reported when a timer armed 5 s earlier fires."""
    r = read_table(spark, base, READINGS).select("seq", "id", "ts_ms")
    return TM.periodic_count(r, "id", 5000, chunk_ms=event_width(spark, base))


PERIODIC_COUNT_SQL = """
WITH RECURSIVE t(id, report_ms) AS (
  SELECT id, min(ts_ms) + 4999 FROM readings GROUP BY id
  UNION ALL
  SELECT t.id, n.nxt + 4999
  FROM t, LATERAL (SELECT min(r.ts_ms) AS nxt FROM readings r WHERE r.id = t.id AND r.ts_ms > t.report_ms) n
  WHERE n.nxt IS NOT NULL
)
SELECT t.id, t.report_ms, (SELECT count(*) FROM readings r WHERE r.id = t.id AND r.ts_ms <= t.report_ms) AS cnt
FROM t
"""


def rising_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Alert when a sensor's readings keep rising for 10 s; the first reading counts as a rise from 0."""
    r = read_table(spark, base, READINGS).select("seq", "id", "ts_ms", "value")
    return TM.rising_alerts(r, "id", 10_000, 0.0, chunk_ms=event_width(spark, base))
