"""Event-time windows under a bounded-out-of-orderness watermark, with late data.

The watermark a row saw on arrival, ``M(r)``, is the largest event time among
rows of any sensor that arrived before it, minus 2 s. It is a global running
maximum over arrival order, computed by a chunked scan (see
``operators.windows.arrival_watermark``). With ``M`` as a column the stream's
firing rules become filters and grouped aggregates:

- a row is on time while ``M < window end``;
- it is accepted late while ``end <= M < end + lateness`` and re-fires its window;
- later rows go to a side output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.operators import windows as W
from eventlake.plans.chunks import arrival_width
from eventlake.sources.tables import READINGS, read_table

SIZE_MS = 10_000
DELAY_MS = 2_000
LATENESS_MS = 3_000


def with_watermark_seen(spark: SparkSession, base: str, chunk_ms: int | None = None) -> DataFrame:
    """Readings with ``wm`` (the watermark at arrival), ``ws``/``we`` (10 s window bounds, epoch ms).

    The watermark is a global running maximum; its arrival chunks are sized
    from the table unless ``chunk_ms`` is given.
    """
    chunk_ms = chunk_ms or arrival_width(spark, base, key=None)
    r = read_table(spark, base, READINGS).select("seq", "id", "value", "ts_ms", "ingest_time")
    d = W.arrival_watermark(r, "ts_ms", [F.col("ingest_time"), F.col("seq")],
                            F.floor(F.unix_micros("ingest_time") / 1000), DELAY_MS, "wm", chunk_ms)
    ws = F.col("ts_ms") - F.pmod(F.col("ts_ms"), F.lit(SIZE_MS))
    return d.withColumn("ws", ws).withColumn("we", ws + SIZE_MS)


def late_arrival_share(spark: SparkSession, base: str) -> DataFrame:
    """Per hour of event time, the share of readings that arrive after the watermark passed their window."""
    late = F.coalesce(F.col("wm") >= F.col("we"), F.lit(False)).cast("bigint")
    hour = F.timestamp_millis(F.col("ts_ms") - F.pmod(F.col("ts_ms"), F.lit(3_600_000)))
    return (with_watermark_seen(spark, base).groupBy(hour.alias("hour_start"))
            .agg(F.count("*").alias("cnt"), F.sum(late).alias("late"))
            .withColumn("late_share", F.col("late") / F.col("cnt")))


def lateness_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Median and 99th percentile of each sensor's arrival delay, to set its watermark delay.

    The delays are in microseconds. Ranks are off by at most 0.01 % of a sensor's readings.
    """
    delay = F.unix_micros("ingest_time") - F.col("ts_ms") * 1000
    return (read_table(spark, base, READINGS).groupBy("id")
            .agg(F.count("*").alias("n"), F.percentile_approx(delay, [0.5, 0.99], 10_000).alias("p"))
            .select("id", "n", F.get("p", F.lit(0)).alias("p50_us"), F.get("p", F.lit(1)).alias("p99_us")))


def event_window_max(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor and 10 s window, the reading with the highest value; rows arriving after the window fired are dropped.

    Ties go to the earliest arrival. Windows still open at the end of input fire then.
    """
    d = with_watermark_seen(spark, base)
    kept = d.filter(F.col("value").isNotNull() & (F.col("wm").isNull() | (F.col("wm") < F.col("we"))))
    rank = F.struct(F.col("value"), (-F.unix_micros("ingest_time")).alias("t"), (-F.col("seq")).alias("s"))
    best = F.max_by(F.struct("seq", "value", "ts_ms"), rank)
    return (kept.groupBy("id", "ws").agg(best.alias("b"))
            .select("id", F.timestamp_millis("ws").alias("window_start"),
                    F.timestamp_millis(F.col("ws") + SIZE_MS).alias("window_end"),
                    F.col("b.seq").alias("seq"), F.col("b.value").alias("value"),
                    F.col("b.ts_ms").alias("ts_ms")))


WATERMARK_CTE = """
wmk AS (
  SELECT *, max(ts_ms) OVER (ORDER BY ingest_time, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS wm,
         ts_ms - ts_ms % 10000 AS ws
  FROM readings
)"""

LATE_ARRIVAL_SHARE_SQL = "WITH " + WATERMARK_CTE + """
SELECT make_timestamp((ts_ms - ts_ms % 3600000) * 1000) AS hour_start, count(*) AS cnt,
       count(*) FILTER (wm >= ws + 10000) AS late, count(*) FILTER (wm >= ws + 10000) / count(*) AS late_share
FROM wmk GROUP BY 1
"""

EVENT_WINDOW_MAX_SQL = "WITH " + WATERMARK_CTE + """
, kept AS (SELECT * FROM wmk WHERE value IS NOT NULL AND (wm IS NULL OR wm < ws + 10000))
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id, ws ORDER BY value DESC, ingest_time, seq) AS rn FROM kept
)
SELECT id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end,
       seq, value, ts_ms
FROM ranked WHERE rn = 1
"""


def late_window_max(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor 10 s window maxima that fire on time and again for every accepted late reading.

    Firing 0 is the on-time result (or the first late row's, if none was on
    time); each accepted late row adds a firing with the best row so far,
    latest arrival winning ties. Late rows are few per window, so their
    running maximum is a window over (sensor, window) only.
    """
    d = with_watermark_seen(spark, base).filter(F.col("value").isNotNull())
    on_time = F.col("wm").isNull() | (F.col("wm") < F.col("we"))
    late = (F.col("wm") >= F.col("we")) & (F.col("wm") < F.col("we") + LATENESS_MS)
    cand = F.struct("value", F.unix_micros("ingest_time").alias("t"), "seq")

    fired = (d.filter(on_time).groupBy("id", "ws").agg(F.max(cand).alias("best"))
             .select("id", "ws", "best", F.lit(0).alias("firing"), F.lit(False).alias("late")))

    lw = Window.partitionBy("id", "ws").orderBy("ingest_time", "seq")
    late_rows = (d.filter(late)
                 .select("id", "ws", F.max(cand).over(lw.rowsBetween(Window.unboundedPreceding, 0)).alias("lb"),
                         F.row_number().over(lw).alias("k")))
    refired = (late_rows.join(fired.select("id", "ws", F.col("best").alias("ob")), ["id", "ws"], "left")
               .select("id", "ws", F.greatest("lb", "ob").alias("best"),
                       (F.col("k") - F.when(F.col("ob").isNull(), 1).otherwise(0)).cast("int").alias("firing"),
                       F.lit(True).alias("late")))
    return (fired.unionByName(refired)
            .select("id", F.timestamp_millis("ws").alias("window_start"),
                    F.timestamp_millis(F.col("ws") + SIZE_MS).alias("window_end"),
                    F.col("firing").cast("int").alias("firing"), "late",
                    F.col("best.seq").alias("seq"), F.col("best.value").alias("value")))


LATE_WINDOW_MAX_SQL = "WITH " + WATERMARK_CTE + """
, nn AS (SELECT * FROM wmk WHERE value IS NOT NULL)
, ontime AS (
  SELECT id, ws, max({'v': value, 't': epoch_us(ingest_time), 's': seq}) AS best
  FROM nn WHERE wm IS NULL OR wm < ws + 10000 GROUP BY id, ws
)
, lr AS (
  SELECT id, ws,
         max({'v': value, 't': epoch_us(ingest_time), 's': seq})
           OVER (PARTITION BY id, ws ORDER BY ingest_time, seq ROWS UNBOUNDED PRECEDING) AS lb,
         row_number() OVER (PARTITION BY id, ws ORDER BY ingest_time, seq) AS k
  FROM nn WHERE wm >= ws + 10000 AND wm < ws + 13000
)
, f AS (
  SELECT id, ws, best, 0 AS firing, false AS late FROM ontime
  UNION ALL
  SELECT lr.id, lr.ws, greatest(lr.lb, coalesce(o.best, lr.lb)),
         lr.k - CASE WHEN o.best IS NULL THEN 1 ELSE 0 END, true
  FROM lr LEFT JOIN ontime o USING (id, ws)
)
SELECT id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end,
       CAST(firing AS INTEGER) AS firing, late, best.s AS seq, best.v AS value
FROM f
"""


def late_readings_side_output(spark: SparkSession, base: str) -> DataFrame:
    """Side output of readings that arrive after their window has closed for good (lateness 3 s)."""
    d = with_watermark_seen(spark, base)
    return (d.filter(F.col("wm") >= F.col("we") + LATENESS_MS)
            .select("seq", "id", "value", "ts_ms"))


LATE_READINGS_SIDE_OUTPUT_SQL = "WITH " + WATERMARK_CTE + """
SELECT seq, id, value, ts_ms FROM wmk WHERE wm >= ws + 13000
"""


def arrival_lateness_profile(spark: SparkSession, base: str, late_after_ms: int = DELAY_MS) -> DataFrame:
    """Per sensor and hour of event time, how late readings arrive, for sizing watermark delays.

    ``cnt`` readings, ``late_cnt`` arriving more than ``late_after_ms`` after
    their event time, ``early_cnt`` arriving before it, and the largest and
    mean delay in milliseconds (arrival minus event time, truncated). A plain
    grouped aggregate, partially combined before the shuffle.
    """
    r = read_table(spark, base, READINGS).select("id", "ts_ms", "ingest_time")
    delay_us = F.unix_micros("ingest_time") - F.col("ts_ms") * 1000
    hour = F.col("ts_ms") - F.pmod(F.col("ts_ms"), F.lit(3_600_000))
    return (r.groupBy("id", hour.alias("_h"))
            .agg(F.count(F.lit(1)).alias("cnt"),
                 F.count(F.when(delay_us > late_after_ms * 1000, 1)).alias("late_cnt"),
                 F.count(F.when(delay_us < 0, 1)).alias("early_cnt"),
                 F.floor(F.max(delay_us) / 1000).cast("bigint").alias("max_delay_ms"),
                 (F.avg(delay_us) / 1000).alias("avg_delay_ms"))
            .select("id", F.timestamp_millis("_h").alias("hour_start"), "cnt", "late_cnt", "early_cnt",
                    "max_delay_ms", "avg_delay_ms"))


ARRIVAL_LATENESS_PROFILE_SQL = """
SELECT id, make_timestamp((ts_ms - ts_ms % 3600000) * 1000) AS hour_start, count(*) AS cnt,
       count(*) FILTER (WHERE epoch_us(ingest_time) - ts_ms * 1000 > 2000000) AS late_cnt,
       count(*) FILTER (WHERE epoch_us(ingest_time) - ts_ms * 1000 < 0) AS early_cnt,
       CAST(floor(max(epoch_us(ingest_time) - ts_ms * 1000) / 1000) AS BIGINT) AS max_delay_ms,
       avg(epoch_us(ingest_time) - ts_ms * 1000) / 1000 AS avg_delay_ms
FROM readings GROUP BY 1, 2
"""
