"""Window jobs over sensor readings: tumbling, sliding, session, cumulative and count windows.

Each job takes ``(spark, base)`` where ``base`` is the folder holding the
tables, and returns the result DataFrame. The ``*_SQL`` constants state the
same result in DuckDB SQL over tables registered under their names; the test
suite compares the two.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.operators import windows as W
from eventlake.plans.chunks import arrival_width, event_width
from eventlake.sources.tables import READINGS, read_table

# ---------------------------------------------------------------- top sensors per window


def window_top_sensors(spark: SparkSession, base: str) -> DataFrame:
    """The two sensors with the most readings in each 5 s event-time window.

    Counts are partially aggregated per (window, id) before the shuffle; the
    ranking then only sees one row per sensor and window.
    """
    r = read_table(spark, base, READINGS).select("id", "ts_ms")
    counts = W.tumbling_aggregate(r, ["id"], "ts_ms", "5 seconds", [F.count(F.lit(1)).alias("cnt")])
    top = W.top_n_per_group(counts, ["window_start"], [F.col("cnt").desc(), F.col("id")], 2)
    return top.select("window_start", "window_end", F.col("row_num").cast("int"), "id", "cnt")


WINDOW_TOP_SENSORS_SQL = """
WITH c AS (
  SELECT ts_ms - ts_ms % 5000 AS ws, id, count(*) AS cnt FROM readings GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY ws ORDER BY cnt DESC, id) AS rn FROM c
)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end,
       CAST(rn AS INTEGER) AS row_num, id, cnt
FROM r WHERE rn <= 2
"""


def top_sensors(spark: SparkSession, base: str) -> DataFrame:
    """The two sensors with the most readings overall, with their rank.

    The count is a partial aggregate; the ranking sees one row per sensor and
    Spark turns ``row_number <= 2`` into a per-partition top-k before the
    single final sort, so no task holds more than k rows per partition.
    """
    r = read_table(spark, base, READINGS).select("id")
    counts = r.groupBy("id").agg(F.count(F.lit(1)).alias("cnt"))
    top = counts.orderBy(F.col("cnt").desc(), F.col("id")).limit(2)
    w = Window.orderBy(F.col("cnt").desc(), F.col("id"))
    return top.select(F.row_number().over(w).cast("int").alias("row_num"), "id", "cnt")


TOP_SENSORS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, id) AS INTEGER) AS row_num, id, cnt
FROM (SELECT id, count(*) AS cnt FROM readings GROUP BY id)
ORDER BY cnt DESC, id LIMIT 2
"""

# ---------------------------------------------------------------- time windows


def tumbling_window_stats(spark: SparkSession, base: str) -> DataFrame:
    """Count, sum and maximum per sensor in fixed 5 s event-time windows."""
    r = read_table(spark, base, READINGS).select("id", "ts_ms", "value")
    return W.tumbling_aggregate(
        r, ["id"], "ts_ms", "5 seconds",
        [F.count(F.lit(1)).alias("cnt"), F.sum("value").alias("sum_value"),
         F.max("value").alias("max_value")])


TUMBLING_WINDOW_STATS_SQL = """
SELECT id, make_timestamp((ts_ms - ts_ms % 5000) * 1000) AS window_start,
       make_timestamp((ts_ms - ts_ms % 5000 + 5000) * 1000) AS window_end,
       count(*) AS cnt, sum(value) AS sum_value, max(value) AS max_value
FROM readings GROUP BY 1, 2, 3
"""


def sliding_window_stats(spark: SparkSession, base: str) -> DataFrame:
    """Sum and count per sensor over 10 s windows that start every 5 s."""
    r = read_table(spark, base, READINGS).select("id", "ts_ms", "value")
    return W.sliding_aggregate(
        r, ["id"], "ts_ms", "10 seconds", "5 seconds",
        [F.count(F.lit(1)).alias("cnt"), F.sum("value").alias("sum_value")])


SLIDING_WINDOW_STATS_SQL = """
WITH x AS (
  SELECT id, value, ts_ms - ts_ms % 5000 AS s0 FROM readings
), e AS (
  SELECT id, value, s0 AS ws FROM x UNION ALL SELECT id, value, s0 - 5000 AS ws FROM x
)
SELECT id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end,
       count(*) AS cnt, sum(value) AS sum_value
FROM e GROUP BY 1, 2, 3
"""


def session_window_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor sessions of readings separated by more than 5 s of event-time silence."""
    r = read_table(spark, base, READINGS).select("seq", "id", "ts_ms", "value")
    return W.session_aggregate(
        r, ["id"], "ts_ms", 5000,
        [F.count(F.lit(1)).alias("cnt"), F.sum("value").alias("sum_value")],
        width_ms=event_width(spark, base))


SESSION_WINDOW_STATS_SQL = """
WITH p AS (
  SELECT id, seq, ts_ms, value,
         lag(ts_ms) OVER (PARTITION BY id ORDER BY ts_ms, seq) AS prev FROM readings
), s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR ts_ms - prev > 5000 THEN 1 ELSE 0 END)
            OVER (PARTITION BY id ORDER BY ts_ms, seq ROWS UNBOUNDED PRECEDING) AS sid
  FROM p
)
SELECT id, make_timestamp(min(ts_ms) * 1000) AS session_start,
       make_timestamp((max(ts_ms) + 5000) * 1000) AS session_end,
       count(*) AS cnt, sum(value) AS sum_value
FROM s GROUP BY id, sid
"""


def cumulative_window_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor cumulative sums within 10 s windows, reported at every 5 s step."""
    r = read_table(spark, base, READINGS).select("id", "ts_ms", "value")
    return W.cumulative_aggregate(
        r, ["id"], "ts_ms", 5000, 10000,
        {"cnt": ("count", F.lit(1)), "sum_value": ("sum", F.col("value"))})


CUMULATIVE_WINDOW_STATS_SQL = """
WITH x AS (
  SELECT id, value, ts_ms - ts_ms % 10000 AS ws, ts_ms FROM readings
), steps AS (
  SELECT id, ws, ws + 5000 AS e, value, ts_ms FROM x WHERE ts_ms < ws + 5000
  UNION ALL SELECT id, ws, ws + 10000 AS e, value, ts_ms FROM x
)
SELECT id, make_timestamp(ws * 1000) AS window_start, make_timestamp(e * 1000) AS step_end,
       count(*) AS cnt, sum(value) AS sum_value
FROM steps GROUP BY 1, 2, 3
"""

# ---------------------------------------------------------------- count windows


def count_window_stats(spark: SparkSession, base: str) -> DataFrame:
    """One result per ten consecutive readings of a sensor, in arrival order."""
    r = read_table(spark, base, READINGS).select("seq", "id", "value", "ingest_time")
    order = [F.col("ingest_time"), F.col("seq")]
    arrival = F.struct("ingest_time", "seq")
    return W.count_window(
        r, ["id"], order, F.floor(F.unix_micros("ingest_time") / 1000), 10,
        [F.min_by("seq", arrival).alias("first_seq"), F.max_by("seq", arrival).alias("last_seq"),
         F.sum("value").alias("sum_value"), F.max("value").alias("max_value")],
        width_ms=arrival_width(spark, base))


COUNT_WINDOW_STATS_SQL = """
WITH n AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingest_time, seq) AS rn FROM readings
), g AS (
  SELECT id, (rn - 1) // 10 + 1 AS window_no, count(*) AS c,
         arg_min(seq, rn) AS first_seq, arg_max(seq, rn) AS last_seq,
         sum(value) AS sum_value, max(value) AS max_value
  FROM n GROUP BY 1, 2
)
SELECT id, CAST(window_no AS BIGINT) AS window_no, first_seq, last_seq, sum_value, max_value
FROM g WHERE c = 10
"""


def sliding_count_avg(spark: SparkSession, base: str) -> DataFrame:
    """At every second reading of a sensor, the mean of its last ten readings."""
    r = read_table(spark, base, READINGS).select("seq", "id", "value", "ingest_time")
    out = W.sliding_count_window(
        r, ["id"], [F.col("ingest_time"), F.col("seq")],
        F.floor(F.unix_micros("ingest_time") / 1000), "value", size=10, slide=2,
        width_ms=arrival_width(spark, base))
    return out.select("seq", "id", "avg_value")


SLIDING_COUNT_AVG_SQL = """
WITH n AS (
  SELECT seq, id,
         row_number() OVER w AS rn,
         avg(value) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS avg_value
  FROM readings WINDOW w AS (PARTITION BY id ORDER BY ingest_time, seq)
)
SELECT seq, id, avg_value FROM n WHERE rn % 2 = 0
"""

# ---------------------------------------------------------------- whole-window user function


def count_rows_in_window(pdf: pd.DataFrame) -> pd.DataFrame:
    """Sample window function: per window it received, the bounds, the sensor and its row count."""
    g = pdf.groupby(["window_start", "window_end", "id"], sort=False).size()
    return g.rename("cnt").reset_index()[["window_start", "window_end", "id", "cnt"]]


def full_window_count(spark: SparkSession, base: str) -> DataFrame:
    """A user function that sees all readings of a 5 s window at once reports bounds, sensor and count.

    Only the columns the function reads cross into Python; each call gets an
    Arrow batch of complete windows, and a 5 s window of one sensor is bounded
    by that sensor's reporting rate.
    """
    r = read_table(spark, base, READINGS).select("id", "ts_ms")
    return W.apply_window(
        r, ["id"], "ts_ms", "5 seconds", count_rows_in_window,
        "window_start timestamp, window_end timestamp, id bigint, cnt bigint")


FULL_WINDOW_COUNT_SQL = """
SELECT make_timestamp((ts_ms - ts_ms % 5000) * 1000) AS window_start,
       make_timestamp((ts_ms - ts_ms % 5000 + 5000) * 1000) AS window_end,
       id, count(*) AS cnt
FROM readings GROUP BY 1, 2, 3
"""
