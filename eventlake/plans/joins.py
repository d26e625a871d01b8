"""Join jobs: readings with stored sensor rows, the two probe streams, and the threshold rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators import joins as J
from eventlake.plans.chunks import event_width
from eventlake.sources.tables import READINGS, SENSOR_STATE, SUB_READINGS, THRESHOLDS, read_table


def inner_join_sensor_state(spark: SparkSession, base: str) -> DataFrame:
    """Enrich every reading with the stored row of its sensor (unwindowed inner join on id).

    The stored table holds one row per sensor; Catalyst broadcasts it when its
    estimated size is under the broadcast threshold and shuffles otherwise.
    """
    r = read_table(spark, base, READINGS).select("seq", "id", "value")
    s = read_table(spark, base, SENSOR_STATE).select(
        "id", F.col("name").alias("state_name"), F.col("value").alias("state_value"))
    return r.join(s, "id", "inner").select("seq", "id", "value", "state_name", "state_value")


INNER_JOIN_SENSOR_STATE_SQL = """
SELECT r.seq, r.id, r.value, s.name AS state_name, s.value AS state_value
FROM readings r JOIN sensor_state s USING (id)
"""


def outer_join_sensor_state(spark: SparkSession, base: str) -> DataFrame:
    """Full outer join of readings and stored sensor rows on sensor id."""
    r = read_table(spark, base, READINGS).select("seq", "id", "value")
    s = read_table(spark, base, SENSOR_STATE).select("id", F.col("value").alias("state_value"))
    return J.full_outer_by_key(r, s, "id").select("seq", "id", "value", "state_value")


OUTER_JOIN_SENSOR_STATE_SQL = """
SELECT r.seq, coalesce(r.id, s.id) AS id, r.value, s.value AS state_value
FROM readings r FULL OUTER JOIN sensor_state s ON r.id = s.id
"""

_PROBE = ["seq", "id", "name", "value", "ts_ms"]


def window_join(spark: SparkSession, base: str) -> DataFrame:
    """Pair readings of the two probe streams that share sensor and 10 s tumbling window."""
    left = read_table(spark, base, READINGS).select(*_PROBE)
    right = read_table(spark, base, SUB_READINGS).select("seq", "id", "value", "ts_ms")
    j = J.window_join(left, right, "id", 10_000)
    return j.select(F.col("l_seq").alias("left_seq"), F.col("r_seq").alias("right_seq"), "id",
                    F.col("l_name").alias("name"), (F.col("l_value") + F.col("r_value")).alias("value"),
                    F.greatest("l_ts_ms", "r_ts_ms").alias("ts_ms"))


WINDOW_JOIN_SQL = """
SELECT l.seq AS left_seq, r.seq AS right_seq, l.id, l.name, l.value + r.value AS value,
       greatest(l.ts_ms, r.ts_ms) AS ts_ms
FROM readings l JOIN sub_readings r
  ON l.id = r.id AND l.ts_ms - l.ts_ms % 10000 = r.ts_ms - r.ts_ms % 10000
"""


def window_left_join(spark: SparkSession, base: str) -> DataFrame:
    """The window join plus readings without a partner in their window, reported with value zero."""
    left = read_table(spark, base, READINGS).select(*_PROBE)
    right = read_table(spark, base, SUB_READINGS).select("seq", "id", "value", "ts_ms")
    j = J.window_join(left, right, "id", 10_000, how="left")
    matched = F.col("r_seq").isNotNull()
    return j.select(
        F.col("l_seq").alias("left_seq"), F.col("r_seq").alias("right_seq"), "id",
        F.col("l_name").alias("name"),
        F.when(matched, F.col("l_value") + F.col("r_value")).otherwise(F.lit(0.0)).alias("value"),
        F.when(matched, F.greatest("l_ts_ms", "r_ts_ms")).otherwise(F.col("l_ts_ms")).alias("ts_ms"))


WINDOW_LEFT_JOIN_SQL = """
SELECT l.seq AS left_seq, r.seq AS right_seq, l.id, l.name,
       CASE WHEN r.seq IS NULL THEN 0.0 ELSE l.value + r.value END AS value,
       CASE WHEN r.seq IS NULL THEN l.ts_ms ELSE greatest(l.ts_ms, r.ts_ms) END AS ts_ms
FROM readings l LEFT JOIN sub_readings r
  ON l.id = r.id AND l.ts_ms - l.ts_ms % 10000 = r.ts_ms - r.ts_ms % 10000
"""


def window_cogroup(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor and 10 s window, the first-arriving reading as master with all sub-readings as details."""
    m = read_table(spark, base, READINGS).select("seq", "id", "value", "ts_ms", "ingest_time")
    d = read_table(spark, base, SUB_READINGS).select("seq", "id", "ts_ms")
    g = J.window_cogroup(m, d, "id", 10_000, F.struct("ingest_time", "seq"), ["seq", "value"], "seq")
    return g.select("id", F.timestamp_millis("ws").alias("window_start"),
                    F.col("master.seq").alias("master_seq"), F.col("master.value").alias("master_value"),
                    F.col("details").alias("detail_seqs"))


WINDOW_COGROUP_SQL = """
WITH m AS (
  SELECT id, ts_ms - ts_ms % 10000 AS ws, arg_min({'s': seq, 'v': value}, (epoch_us(ingest_time), seq)) AS master
  FROM readings GROUP BY 1, 2
), d AS (
  SELECT id, ts_ms - ts_ms % 10000 AS ws, list_sort(list(seq)) AS details FROM sub_readings GROUP BY 1, 2
)
SELECT m.id, make_timestamp(m.ws * 1000) AS window_start, master.s AS master_seq, master.v AS master_value,
       coalesce(d.details, []::BIGINT[]) AS detail_seqs
FROM m LEFT JOIN d USING (id, ws)
"""


def interval_join(spark: SparkSession, base: str) -> DataFrame:
    """Pair each reading with every sub-reading of the same sensor within 5 s before or after it."""
    left = read_table(spark, base, READINGS).select("seq", "id", "value", "ts_ms")
    right = read_table(spark, base, SUB_READINGS).select("seq", "id", "value", "ts_ms")
    j = J.interval_join(left, right, "id", -5000, 5000)
    return j.select(F.col("l_seq").alias("left_seq"), F.col("r_seq").alias("right_seq"), "id",
                    F.col("l_value").alias("left_value"), F.col("r_value").alias("right_value"))


INTERVAL_JOIN_SQL = """
SELECT l.seq AS left_seq, r.seq AS right_seq, l.id, l.value AS left_value, r.value AS right_value
FROM readings l JOIN sub_readings r
  ON l.id = r.id AND r.ts_ms BETWEEN l.ts_ms - 5000 AND l.ts_ms + 5000
"""


def timed_master_detail(spark: SparkSession, base: str) -> DataFrame:
    """Collect sub-readings under the latest reading of a sensor; emit them when a 5 s timer fires."""
    m = read_table(spark, base, READINGS).select("seq", "id", "ts_ms")
    d = read_table(spark, base, SUB_READINGS).select("seq", "id", "ts_ms")
    # rows of both inputs and their timers share the chunks: a third of the readings' width
    width = max(1, event_width(spark, base) // 3)
    return J.timed_master_detail(m, d, "id", 5000, chunk_ms=width).select("id", "fire_ms", "master_seq", "detail_seqs")


TIMED_MASTER_DETAIL_SQL = """
WITH rows AS (
  SELECT id, seq, ts_ms, 0 AS side FROM readings UNION ALL SELECT id, seq, ts_ms, 1 FROM sub_readings
), timers AS (SELECT DISTINCT id, ts_ms + 5000 AS t FROM rows
), seg AS (
  SELECT r.*, (SELECT min(t) FROM timers x WHERE x.id = r.id AND x.t >= r.ts_ms) AS fire_ms FROM rows r
), g AS (
  SELECT id, fire_ms,
         max(CASE WHEN side = 0 THEN {'t': ts_ms, 's': seq} END).s AS master_seq,
         list_sort(list(seq) FILTER (WHERE side = 1)) AS detail_seqs
  FROM seg GROUP BY id, fire_ms
)
SELECT id, fire_ms, master_seq, coalesce(detail_seqs, []::BIGINT[]) AS detail_seqs
FROM g WHERE master_seq IS NOT NULL
"""


def dynamic_threshold_filter(spark: SparkSession, base: str, default: float = 0.0) -> DataFrame:
    """Keep readings whose value exceeds the global threshold in force at their event time.

    A rule applies from its own time, inclusive, until the next rule; before
    the first rule the threshold is ``default``.
    """
    r = read_table(spark, base, READINGS).select("seq", "id", "value", "ts_ms").filter(F.col("value").isNotNull())
    return with_threshold(spark, base, r, default).filter(F.col("value") > F.col("threshold")).select(
        "seq", "id", "value", "threshold", "rule_id")


def with_threshold(spark: SparkSession, base: str, readings: DataFrame, default: float = 0.0) -> DataFrame:
    """Add to each reading the ``threshold`` in force at its ``ts_ms`` and its ``rule_id``."""
    rules = read_table(spark, base, THRESHOLDS).select("rule_id", "ts_ms", "threshold")
    d = J.with_rule_in_force(readings, rules, "ts_ms", "rule_id", chunk_ms=event_width(spark, base, None))
    return d.select(*readings.columns, F.coalesce("rule.threshold", F.lit(default)).alias("threshold"), "rule.rule_id")


DYNAMIC_THRESHOLD_FILTER_SQL = """
WITH m AS (
  SELECT r.seq, r.id, r.value,
         (SELECT max({'t': t.ts_ms, 'r': t.rule_id, 'th': t.threshold}) FROM thresholds t WHERE t.ts_ms <= r.ts_ms) AS rule
  FROM readings r WHERE r.value IS NOT NULL
)
SELECT seq, id, value, coalesce(rule.th, 0.0) AS threshold, rule.r AS rule_id
FROM m WHERE value > coalesce(rule.th, 0.0)
"""
