"""Spike episodes, unconfirmed spikes and alarms: what happened to a sensor from one normal reading to the next.

Readings of a sensor count in event order ``(ts_ms, seq)``. A normal reading is below 50,
a spike above 100; a null value is neither.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators import patterns as PT
from eventlake.plans.chunks import event_width
from eventlake.plans.joins import with_threshold
from eventlake.plans.patterns import HIGH, LOW, WITHIN_MS
from eventlake.plans.relational import dedupe_readings
from eventlake.sources.tables import READINGS, SUB_READINGS, read_table

AT = ("ts_ms", "seq")


def find_episodes(readings: DataFrame, chunk_ms: int) -> DataFrame:
    """Episodes among ``readings`` (``id``, ``seq``, ``ts_ms``, ``value``); see ``spike_episodes``. ``end_ms`` is their end."""
    value = F.col("value")
    spike = value > HIGH
    found = PT.match_loops(
        readings, "id", AT, edge=value < LOW, repeat=spike, settle=value.between(LOW, HIGH), within_ms=WITHIN_MS,
        measures={"spikes": F.count_if(spike), "peak_value": F.max(F.when(spike, value))}, chunk_ms=chunk_ms)
    return found.select("id", F.col("start.seq").alias("start_seq"), "spikes", "peak_value",
                        F.col("settled.seq").alias("settling_seq"), F.col("end.seq").alias("end_seq"),
                        F.col("end.ts_ms").alias("end_ms"))


def spike_episodes(spark: SparkSession, base: str) -> DataFrame:
    """Whole spike episodes within 10 s: a normal reading, spikes, perhaps a settling reading, the return to normal.

    The first spike follows the normal reading directly; other readings between the spikes
    are skipped. The settling reading is the first from 50 to 100 after the last spike.
    """
    r = read_table(spark, base, READINGS).select("id", "seq", "ts_ms", "value")
    return find_episodes(r, event_width(spark, base)).drop("end_ms")


SPIKE_EPISODES_SQL = """
WITH o AS (
  SELECT *, row_number() OVER w AS p, lead(value) OVER w AS next_value
  FROM readings WINDOW w AS (PARTITION BY id ORDER BY ts_ms, seq)
), a AS (
  SELECT *, min(p) OVER (PARTITION BY id ORDER BY p ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_low
  FROM o WHERE value < 50
), e AS (
  SELECT a.id, a.seq AS start_seq, a.p AS ap, c.p AS cp, c.seq AS end_seq
  FROM a JOIN o c ON c.id = a.id AND c.p = a.next_low
  WHERE a.next_value > 100 AND c.ts_ms - a.ts_ms < 10000
), s AS (
  SELECT e.*, count(*) AS spikes, max(x.value) AS peak_value, max(x.p) AS last_p
  FROM e JOIN o x ON x.id = e.id AND x.p > ap AND x.p < cp AND x.value > 100 GROUP BY ALL
)
SELECT s.id, start_seq, spikes, peak_value, arg_min(x.seq, x.p) AS settling_seq, end_seq
FROM s LEFT JOIN o x ON x.id = s.id AND x.p > last_p AND x.p < cp AND x.value BETWEEN 50 AND 100
GROUP BY s.id, start_seq, spikes, peak_value, end_seq
"""


def find_unconfirmed(readings: DataFrame, second: DataFrame, chunk_ms: int) -> DataFrame:
    """Spikes among ``readings`` that the ``second`` probe doesn't show; see ``unconfirmed_spikes``."""
    found = PT.match_without(readings, second.filter(F.col("value") > HIGH), "id", AT, opens=F.col("value") > HIGH,
                             closes=F.col("value") < LOW, within_ms=WITHIN_MS, chunk_ms=chunk_ms)
    return found.select("id", "seq", "value", F.col("end.seq").alias("end_seq"), F.col("end.ts_ms").alias("end_ms"))


def unconfirmed_spikes(spark: SparkSession, base: str) -> DataFrame:
    """Likely false spikes: back to normal within 10 s, while the second probe shows no spike.

    The second probe's readings count from the time of the spike to that of the normal
    reading, both included. A sensor without a second probe confirms nothing.
    """
    r = read_table(spark, base, READINGS).select("id", "seq", "ts_ms", "value")
    second = read_table(spark, base, SUB_READINGS).select("id", "ts_ms", "value")
    return find_unconfirmed(r, second, event_width(spark, base)).drop("end_ms")


UNCONFIRMED_SPIKES_SQL = """
WITH c AS (
  SELECT *, min(CASE WHEN value < 50 THEN {'t': ts_ms, 's': seq} END) OVER (
              PARTITION BY id ORDER BY ts_ms, seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS low
  FROM readings
)
SELECT id, seq, value, low.s AS end_seq FROM c
WHERE value > 100 AND low.t - ts_ms < 10000 AND NOT EXISTS (
  SELECT 1 FROM sub_readings s WHERE s.id = c.id AND s.value > 100 AND s.ts_ms >= c.ts_ms AND s.ts_ms <= low.t)
"""


def threshold_alarm_log(spark: SparkSession, base: str) -> DataFrame:
    """Alarms of each sensor: raised by a value above the threshold then in force, cleared by the next one that isn't.

    Repeated deliveries count once and null values not at all. A new threshold acts through
    the readings after it. ``cleared_ms`` is null for an alarm still open at the end.
    """
    r = dedupe_readings(spark, base).select("id", "seq", "ts_ms", "value").filter(F.col("value").isNotNull())
    judged = with_threshold(spark, base, r)
    log = PT.runs(judged, "id", AT, F.col("value") > F.col("threshold"), carry=["threshold"],
                  measures={"high_readings": F.count(F.lit(1)), "peak_value": F.max("value")},
                  chunk_ms=event_width(spark, base))
    return log.select(F.col("start.seq").alias("seq"), "id", F.col("start.ts_ms").alias("raised_ms"),
                      F.col("start.threshold").alias("threshold"), F.col("end.ts_ms").alias("cleared_ms"),
                      "high_readings", "peak_value")


THRESHOLD_ALARM_LOG_SQL = """
WITH d AS (
  SELECT arg_min(seq, (epoch_us(ingest_time), seq)) AS seq, id, value, ts_ms
  FROM readings WHERE value IS NOT NULL GROUP BY id, name, value, ts_ms
), h AS (
  SELECT d.*, coalesce((SELECT arg_max(threshold, (t.ts_ms, t.rule_id)) FROM thresholds t
                        WHERE t.ts_ms <= d.ts_ms), 0.0) AS threshold
  FROM d
), g AS (
  SELECT *, count(*) FILTER (WHERE value <= threshold) OVER (PARTITION BY id ORDER BY ts_ms, seq) AS calm FROM h
), c AS (
  SELECT id, calm, min(ts_ms) AS cleared_ms FROM g WHERE value <= threshold GROUP BY id, calm
), a AS (
  SELECT id, calm, arg_min(seq, (ts_ms, seq)) AS seq, min(ts_ms) AS raised_ms,
         arg_min(threshold, (ts_ms, seq)) AS threshold, count(*) AS high_readings, max(value) AS peak_value
  FROM g WHERE value > threshold GROUP BY id, calm
)
SELECT seq, a.id, raised_ms, threshold, cleared_ms, high_readings, peak_value
FROM a LEFT JOIN c ON c.id = a.id AND c.calm = a.calm + 1
"""
