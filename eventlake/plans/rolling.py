"""Running per-reading analytics: rolling maxima, change logs, moving averages, counters, alerts.

Order-sensitive jobs state their order explicitly: arrival order is
``(ingest_time, seq)`` and event order ``(ts_ms, seq)``. All of them run on the
chunked scans, so sensor 1000 (a tenth of all rows) is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.text import java_split
from eventlake.operators import rolling as R
from eventlake.plans.chunks import arrival_width, derived_width, event_width
from eventlake.sources.tables import READINGS, TEXT_LINES, read_table


def arrival() -> list[Column]:
    return [F.col("ingest_time"), F.col("seq")]


def arrival_ms() -> Column:
    return F.floor(F.unix_micros("ingest_time") / 1000)


def event_order() -> list[Column]:
    return [F.col("ts_ms"), F.col("seq")]


# ---------------------------------------------------------------- rolling aggregates


def rolling_max(spark: SparkSession, base: str) -> DataFrame:
    """Running maximum per sensor at every reading; name and ts_ms from the sensor's first reading."""
    r = read_table(spark, base, READINGS).select("seq", "id", "name", "ts_ms", "value", "ingest_time")
    out = R.rolling_aggregate(r, "id", arrival(), arrival_ms(), "value", "max",
                              keep_first=["name", "ts_ms"], width_ms=arrival_width(spark, base))
    return out.select("seq", "id", "name", "ts_ms", "max_value")


ROLLING_MAX_SQL = """
SELECT seq, id,
       first(name) OVER w AS name, first(ts_ms) OVER w AS ts_ms,
       max(value) OVER (w ROWS UNBOUNDED PRECEDING) AS max_value
FROM readings WINDOW w AS (PARTITION BY id ORDER BY ingest_time, seq)
"""


def rolling_max_row(spark: SparkSession, base: str) -> DataFrame:
    """At every reading, the whole reading holding the sensor's running maximum, newest on ties."""
    r = read_table(spark, base, READINGS).select("seq", "id", "name", "ts_ms", "value", "ingest_time")
    out = R.rolling_extreme_row(r, "id", arrival(), arrival_ms(), "value",
                                ["seq", "name", "value", "ts_ms"],
                                tie_order=[F.unix_micros("ingest_time"), F.col("seq")], ties="last",
                                width_ms=arrival_width(spark, base))
    return out.select("seq", "id", F.col("best.seq").alias("max_seq"), F.col("best.name").alias("max_name"),
                      F.col("best.value").alias("max_value"), F.col("best.ts_ms").alias("max_ts_ms"))


ROLLING_MAX_ROW_SQL = """
WITH b AS (
  SELECT seq, id,
    max(CASE WHEN value IS NOT NULL THEN {'v': value, 't': epoch_us(ingest_time), 's': seq,
                                          'name': name, 'ts': ts_ms} END)
      OVER (PARTITION BY id ORDER BY ingest_time, seq ROWS UNBOUNDED PRECEDING) AS best
  FROM readings
)
SELECT seq, id, best.s AS max_seq, best.name AS max_name, best.v AS max_value, best.ts AS max_ts_ms FROM b
"""


def rolling_reduce(spark: SparkSession, base: str) -> DataFrame:
    """At every reading, the sensor's highest value so far with the newest reading's name and time."""
    r = read_table(spark, base, READINGS).select("seq", "id", "name", "ts_ms", "value", "ingest_time")
    out = R.rolling_aggregate(r, "id", arrival(), arrival_ms(), "value", "max", out="max_so_far",
                              width_ms=arrival_width(spark, base))
    return out.select("seq", "id", "name", "ts_ms", F.col("max_so_far").alias("value"))


ROLLING_REDUCE_SQL = """
SELECT seq, id, name, ts_ms,
       max(value) OVER (PARTITION BY id ORDER BY ingest_time, seq ROWS UNBOUNDED PRECEDING) AS value
FROM readings
"""


def running_leader(spark: SparkSession, base: str) -> DataFrame:
    """After every reading, the sensor with the most readings so far; the first to reach a count leads."""
    r = read_table(spark, base, READINGS).select("seq", "id", "ingest_time")
    out = R.running_leader(r, "id", arrival(), arrival_ms(),
                           tie=[F.unix_micros("ingest_time"), F.col("seq")],
                           key_width_ms=arrival_width(spark, base),
                           global_width_ms=arrival_width(spark, base, key=None))
    return out.select("seq", "leader_id", "leader_cnt")


RUNNING_LEADER_SQL = """
WITH n AS (
  SELECT seq, id, ingest_time,
         row_number() OVER (PARTITION BY id ORDER BY ingest_time, seq) AS n FROM readings
), l AS (
  SELECT seq, max({'n': n, 't': -epoch_us(ingest_time), 's': -seq, 'id': id})
           OVER (ORDER BY ingest_time, seq ROWS UNBOUNDED PRECEDING) AS lead FROM n
)
SELECT seq, lead.id AS leader_id, CAST(lead.n AS BIGINT) AS leader_cnt FROM l
"""


def running_row_count(spark: SparkSession, base: str) -> DataFrame:
    """Unkeyed running count of all readings in global arrival order.

    A global position needs no single task: each arrival chunk counts
    locally and adds the sizes of all earlier chunks.
    """
    r = read_table(spark, base, READINGS).select("seq", "ingest_time")
    return R.running_count(r, [], arrival(), arrival_ms(),
                           width_ms=arrival_width(spark, base, key=None)).select("seq", "cnt")


RUNNING_ROW_COUNT_SQL = """
SELECT seq, row_number() OVER (ORDER BY ingest_time, seq) AS cnt FROM readings
"""


def aggregate_changelog(spark: SparkSession, base: str) -> DataFrame:
    """The per-sensor running maximum as a change log of ``+I`` and ``-U``/``+U`` pairs."""
    r = read_table(spark, base, READINGS).select("seq", "id", "value", "ingest_time")
    out = R.aggregate_changelog(r, "id", arrival(), arrival_ms(), "value", keep=["seq", "id"],
                                width_ms=arrival_width(spark, base))
    return out.select("seq", "id", "op", "max_value")


AGGREGATE_CHANGELOG_SQL = """
WITH p AS (
  SELECT seq, id, value,
         max(value) OVER (PARTITION BY id ORDER BY ingest_time, seq
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM readings WHERE value IS NOT NULL
)
SELECT seq, id, '+I' AS op, value AS max_value FROM p WHERE prev IS NULL
UNION ALL SELECT seq, id, '-U', prev FROM p WHERE value > prev
UNION ALL SELECT seq, id, '+U', value FROM p WHERE value > prev
"""


def moving_average(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor, the mean of each reading and its three predecessors in event time."""
    r = read_table(spark, base, READINGS).select("seq", "id", "ts_ms", "value")
    out = R.moving_average(r, "id", event_order(), F.col("ts_ms"), "value", preceding=3,
                           width_ms=event_width(spark, base))
    return out.select("seq", "id", "ts_ms", "avg_value")


MOVING_AVERAGE_SQL = """
SELECT seq, id, ts_ms,
       avg(value) OVER (PARTITION BY id ORDER BY ts_ms, seq ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS avg_value
FROM readings
"""

# ---------------------------------------------------------------- keyed state


def ttl_counter(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor running count that restarts at one once 5 s passed since the previous arrival."""
    r = read_table(spark, base, READINGS).select("seq", "id", "ingest_time")
    out = R.ttl_counter(r, "id", arrival(), arrival_ms(), F.unix_micros("ingest_time"), 5_000_000,
                        width_ms=arrival_width(spark, base))
    return out.select("seq", "id", "cnt")


TTL_COUNTER_SQL = """
WITH p AS (
  SELECT seq, id, ingest_time,
         row_number() OVER w AS rn, lag(ingest_time) OVER w AS prev
  FROM readings WINDOW w AS (PARTITION BY id ORDER BY ingest_time, seq)
), s AS (
  SELECT *, max(CASE WHEN prev IS NULL OR epoch_us(ingest_time) - epoch_us(prev) >= 5000000 THEN rn END)
              OVER (PARTITION BY id ORDER BY ingest_time, seq ROWS UNBOUNDED PRECEDING) AS seg
  FROM p
)
SELECT seq, id, rn - seg + 1 AS cnt FROM s
"""


def keyed_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor profile: row total, highest reading (newest wins ties) and the longest count run.

    The longest run is the largest count the TTL counter reaches, which is also
    the number of distinct labels a keyed label map would hold.
    """
    r = read_table(spark, base, READINGS).select("seq", "id", "value", "ingest_time")
    counted = R.ttl_counter(r, "id", arrival(), arrival_ms(), F.unix_micros("ingest_time"), 5_000_000,
                            width_ms=arrival_width(spark, base))
    best = F.max(F.when(F.col("value").isNotNull(),
                        F.struct("value", F.unix_micros("ingest_time").alias("t"), "seq")))
    return (counted.groupBy("id")
            .agg(F.count(F.lit(1)).alias("total"), best.alias("_b"), F.max("cnt").alias("max_run"))
            .select("id", "total", F.col("_b.seq").alias("max_seq"), F.col("_b.value").alias("max_value"),
                    "max_run"))


KEYED_PROFILE_SQL = """
WITH t AS (""" + TTL_COUNTER_SQL + """)
SELECT r.id, count(*) AS total,
       max(CASE WHEN r.value IS NOT NULL THEN {'v': r.value, 't': epoch_us(r.ingest_time), 's': r.seq} END).s AS max_seq,
       max(CASE WHEN r.value IS NOT NULL THEN {'v': r.value, 't': epoch_us(r.ingest_time), 's': r.seq} END).v AS max_value,
       max(t.cnt) AS max_run
FROM readings r JOIN t USING (seq) GROUP BY r.id
"""


def jump_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Alert when consecutive non-null readings of a sensor differ by more than 10."""
    r = read_table(spark, base, READINGS).select("seq", "id", "value", "ingest_time")
    out = R.previous_nonnull_alerts(r, "id", arrival(), arrival_ms(), "value", 10.0,
                                    width_ms=arrival_width(spark, base))
    return out.select("seq", "id", "prev_value", "value")


JUMP_ALERTS_SQL = """
WITH p AS (
  SELECT seq, id, value, lag(value) OVER (PARTITION BY id ORDER BY ingest_time, seq) AS prev_value
  FROM readings WHERE value IS NOT NULL
)
SELECT seq, id, prev_value, value FROM p WHERE abs(value - prev_value) > 10
"""

# ---------------------------------------------------------------- words


def words(lines: DataFrame, line: str = "line") -> DataFrame:
    """One row per word of each line: pieces between single blanks, trailing empties dropped."""
    return lines.select("*", F.posexplode(java_split(line, " ")).alias("_p", "word")) \
        .withColumn("pos", (F.col("_p") + 1).cast("int")).drop("_p")


def batch_word_count(spark: SparkSession, base: str) -> DataFrame:
    """Count every word over all text lines; case, punctuation and Unicode are kept.

    Counting is a partial aggregate, so a very frequent word is summed on
    each partition before the shuffle.
    """
    t = read_table(spark, base, TEXT_LINES).select("line")
    return words(t).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


WORDS_CTE = """
w AS (
  SELECT line_id, CASE WHEN strpos(line, ' ') = 0 THEN [line]
                       WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(line, ' '), ' ') END AS ws
  FROM text_lines
), occ AS (
  SELECT line_id, CAST(i AS INTEGER) AS pos, ws[i] AS word
  FROM w, LATERAL (SELECT unnest(generate_series(1, len(ws))) AS i)
)"""

BATCH_WORD_COUNT_SQL = "WITH " + WORDS_CTE + " SELECT word, count(*) AS cnt FROM occ GROUP BY word"


def streaming_word_count(spark: SparkSession, base: str, chunk_lines: int | None = None) -> DataFrame:
    """At every word occurrence, the number of occurrences of that word so far in (line_id, pos) order.

    Words are keys of a chunked running count over ranges of line ids (sized
    from the most frequent word unless ``chunk_lines`` is given), so a very
    frequent word is spread over many tasks.
    """
    t = read_table(spark, base, TEXT_LINES).select("line_id", "line")
    w = words(t)
    chunk_lines = chunk_lines or derived_width(w, ["word"], F.col("line_id"), (base, TEXT_LINES, "word"))
    out = R.running_count(w, ["word"], [F.col("line_id"), F.col("pos")], F.col("line_id"),
                          width_ms=chunk_lines)
    return out.select("line_id", "pos", "word", "cnt")


STREAMING_WORD_COUNT_SQL = "WITH " + WORDS_CTE + """
SELECT line_id, pos, word, row_number() OVER (PARTITION BY word ORDER BY line_id, pos) AS cnt FROM occ
"""
