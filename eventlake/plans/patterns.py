"""Spike pattern jobs over each sensor's readings in event order ``(ts_ms, seq)``.

A normal reading is below 50, a spike above 100; a null value matches nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators import ordering as O
from eventlake.operators import patterns as PT
from eventlake.plans.chunks import event_width
from eventlake.sources.tables import READINGS, read_table

WITHIN_MS = 10_000
LOW, HIGH = 50.0, 100.0


def _readings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, READINGS).select("seq", "id", "value", "ts_ms")


def _order() -> list[Column]:
    return [F.col("ts_ms"), F.col("seq")]


def _order_desc() -> list[Column]:
    return [-F.col("ts_ms"), -F.col("seq")]


def spike_pattern_matches(spark: SparkSession, base: str) -> DataFrame:
    """A normal reading, exactly two spikes and a normal reading again, strictly adjacent, within 10 s."""
    steps = [
        ("a", lambda m: m["a"]["value"] < LOW),
        ("b", lambda m: m["b"]["value"] > HIGH),
        ("c", lambda m: m["c"]["value"] > HIGH),
        ("d", lambda m: m["d"]["value"] < LOW),
    ]
    m = PT.match_strict(_readings(spark, base), "id", _order(), "ts_ms", ["seq", "value"], steps, WITHIN_MS,
                        chunk_ms=event_width(spark, base))
    return m.select("id", F.col("a.seq").alias("start_seq"), F.col("a.value").alias("start_value"),
                    F.col("b.value").alias("first_spike"), F.lit(2).alias("spikes"),
                    F.col("d.value").alias("end_value"), F.col("a.ts_ms").alias("start_ms"),
                    F.col("d.ts_ms").alias("end_ms"))


EVENT_LEADS_CTE = """
e AS (
  SELECT id, seq, value, ts_ms,
         lead(seq, 1) OVER w AS s1, lead(value, 1) OVER w AS v1, lead(ts_ms, 1) OVER w AS t1,
         lead(seq, 2) OVER w AS s2, lead(value, 2) OVER w AS v2, lead(ts_ms, 2) OVER w AS t2,
         lead(seq, 3) OVER w AS s3, lead(value, 3) OVER w AS v3, lead(ts_ms, 3) OVER w AS t3
  FROM readings WINDOW w AS (PARTITION BY id ORDER BY ts_ms, seq)
)"""

SPIKE_PATTERN_MATCHES_SQL = "WITH " + EVENT_LEADS_CTE + """
SELECT id, seq AS start_seq, value AS start_value, v1 AS first_spike, 2 AS spikes, v3 AS end_value,
       ts_ms AS start_ms, t3 AS end_ms
FROM e WHERE value < 50 AND v1 > 100 AND v2 > 100 AND v3 < 50 AND t3 - ts_ms < 10000
"""


def timed_out_spikes(spark: SparkSession, base: str) -> DataFrame:
    """Partial spike patterns holding one or two spikes that ran out of the 10 s limit.

    A partial match that a wrong row in time interrupts is discarded, and one
    completed in time is a full match; neither is reported.
    """
    d = PT.next_rows(_readings(spark, base), "id", _order_desc(), "ts_ms", 3, ["value", "ts_ms"],
                     chunk_ms=event_width(spark, base))
    limit = F.col("ts_ms") + WITHIN_MS
    n1, n2, n3 = (F.get(F.col("_next"), i) for i in range(3))

    def in_time(n: Column) -> Column:
        return n.isNotNull() & (n["ts_ms"] < limit)

    start = (F.col("value") < LOW) & in_time(n1) & (n1["value"] > HIGH)
    one = start & ~in_time(n2)
    two = start & in_time(n2) & (n2["value"] > HIGH) & ~in_time(n3)
    spikes = F.when(one, 1).when(two, 2)
    return (d.filter(F.coalesce(one | two, F.lit(False)))
            .select("id", F.col("seq").alias("start_seq"), F.col("value").alias("start_value"),
                    n1["value"].alias("first_spike"), spikes.cast("int").alias("spikes")))


TIMED_OUT_SPIKES_SQL = "WITH " + EVENT_LEADS_CTE + """
, p AS (
  SELECT *, (s1 IS NOT NULL AND t1 < ts_ms + 10000) AS in1,
            (s2 IS NOT NULL AND t2 < ts_ms + 10000) AS in2,
            (s3 IS NOT NULL AND t3 < ts_ms + 10000) AS in3
  FROM e WHERE value < 50
)
SELECT id, seq AS start_seq, value AS start_value, v1 AS first_spike,
       CAST(CASE WHEN NOT in2 THEN 1 ELSE 2 END AS INTEGER) AS spikes
FROM p
WHERE in1 AND v1 > 100 AND (NOT in2 OR (v2 > 100 AND NOT in3))
"""


def relaxed_spike_matches(spark: SparkSession, base: str) -> DataFrame:
    """For each normal reading: the next spike after it, then the next normal reading after that, within 10 s."""
    r = _readings(spark, base)
    pos = F.struct(F.col("ts_ms").alias("t"), F.col("seq").alias("s"))
    width = event_width(spark, base)
    d = PT.first_after(r, "id", _order_desc(), "ts_ms", {"_nl": F.when(F.col("value") < LOW, pos)}, width)
    spike = F.when(F.col("value") > HIGH, F.struct(F.col("seq").alias("b"), F.col("_nl").alias("c")))
    d = PT.first_after(d, "id", _order_desc(), "ts_ms", {"_x": spike}, width)
    m = d.filter((F.col("value") < LOW) & F.col("_x.c").isNotNull()
                 & (F.col("_x.c.t") - F.col("ts_ms") < WITHIN_MS))
    return m.select("id", F.col("seq").alias("start_seq"), F.col("_x.b").alias("spike_seq"),
                    F.col("_x.c.s").alias("end_seq"))


RELAXED_SPIKE_MATCHES_SQL = """
WITH o AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts_ms, seq) AS p FROM readings
), a AS (SELECT * FROM o WHERE value < 50)
, b AS (
  SELECT a.id, a.seq AS start_seq, a.ts_ms AS a_t,
         (SELECT min(p) FROM o x WHERE x.id = a.id AND x.p > a.p AND x.value > 100) AS bp
  FROM a
), c AS (
  SELECT b.*, (SELECT min(p) FROM o x WHERE x.id = b.id AND x.p > b.bp AND x.value < 50) AS cp FROM b
)
SELECT c.id, c.start_seq, ob.seq AS spike_seq, oc.seq AS end_seq
FROM c JOIN o ob ON ob.id = c.id AND ob.p = c.bp JOIN o oc ON oc.id = c.id AND oc.p = c.cp
WHERE oc.ts_ms - c.a_t < 10000
"""


def relaxed_spike_matches_any(spark: SparkSession, base: str) -> DataFrame:
    """Every combination of a normal reading, a later spike and a later normal reading within 10 s."""
    r = _readings(spark, base).select("id", F.col("ts_ms").alias("t"), F.col("seq").alias("s"), "value")
    lows, spikes = r.filter(F.col("value") < LOW), r.filter(F.col("value") > HIGH)
    m = PT.match_any(lows, spikes, lows, "id", WITHIN_MS)
    return m.select("id", F.col("a_s").alias("start_seq"), F.col("b_s").alias("spike_seq"),
                    F.col("c_s").alias("end_seq"))


RELAXED_SPIKE_MATCHES_ANY_SQL = """
SELECT a.id, a.seq AS start_seq, b.seq AS spike_seq, c.seq AS end_seq
FROM readings a JOIN readings b ON a.id = b.id JOIN readings c ON a.id = c.id
WHERE a.value < 50 AND b.value > 100 AND c.value < 50
  AND (a.ts_ms, a.seq) < (b.ts_ms, b.seq) AND (b.ts_ms, b.seq) < (c.ts_ms, c.seq)
  AND c.ts_ms - a.ts_ms < 10000
"""


def absence_matches(spark: SparkSession, base: str) -> DataFrame:
    """Spikes not immediately followed by a return below 50 (a null next value is not below 50)."""
    d = PT.next_rows(_readings(spark, base), "id", _order_desc(), "ts_ms", 1, ["seq", "value"],
                     chunk_ms=event_width(spark, base))
    n = F.get(F.col("_next"), 0)
    cond = (F.col("value") > HIGH) & n.isNotNull() & ~F.coalesce(n["value"] < LOW, F.lit(False))
    return d.filter(cond).select("id", "seq", "value", n["seq"].alias("next_seq"),
                                 n["value"].alias("next_value"))


ABSENCE_MATCHES_SQL = "WITH " + EVENT_LEADS_CTE + """
SELECT id, seq, value, s1 AS next_seq, v1 AS next_value
FROM e WHERE value > 100 AND s1 IS NOT NULL AND NOT coalesce(v1 < 50, false)
"""


def repeated_spikes(spark: SparkSession, base: str) -> DataFrame:
    """Runs of two or more consecutive spikes of a sensor (gaps and islands over a chunked count)."""
    r = _readings(spark, base)
    spike = F.coalesce(F.col("value") > HIGH, F.lit(False))
    d = r.withColumn(O.CHUNK, O.time_chunk(F.col("ts_ms"), event_width(spark, base)))
    d = O.running(d, ["id"], _order(), {"_island": ("count", F.when(~spike, F.lit(1)))})
    pos = F.struct("ts_ms", "seq")
    g = (d.filter(spike).groupBy("id", "_island")
         .agg(F.min_by("seq", pos).alias("first_seq"), F.max_by("seq", pos).alias("last_seq"),
              F.count(F.lit(1)).alias("spikes"), F.max("value").alias("max_value")))
    return g.filter(F.col("spikes") >= 2).select("id", "first_seq", "last_seq", "spikes", "max_value")


REPEATED_SPIKES_SQL = """
WITH i AS (
  SELECT *, sum(CASE WHEN coalesce(value > 100, false) THEN 0 ELSE 1 END)
              OVER (PARTITION BY id ORDER BY ts_ms, seq ROWS UNBOUNDED PRECEDING) AS island
  FROM readings
), g AS (
  SELECT id, island, arg_min(seq, (ts_ms, seq)) AS first_seq, arg_max(seq, (ts_ms, seq)) AS last_seq,
         count(*) AS spikes, max(value) AS max_value
  FROM i WHERE coalesce(value > 100, false) GROUP BY id, island
)
SELECT id, first_seq, last_seq, spikes, max_value FROM g WHERE spikes >= 2
"""


def conditional_matches(spark: SparkSession, base: str) -> DataFrame:
    """Three adjacent readings whose conditions combine with and/or and refer to earlier steps.

    The sample pattern, within 10 s:

    - ``a``: a normal, non-negative reading (``0 <= value < 50``);
    - ``b``: a spike, or more than three times ``a``'s value;
    - ``c``: back under half of ``b``'s value, and either normal or at least
      one second after ``b``.
    """
    steps = [
        ("a", lambda m: (m["a"]["value"] < LOW) & (m["a"]["value"] >= 0)),
        ("b", lambda m: (m["b"]["value"] > HIGH) | (m["b"]["value"] > m["a"]["value"] * 3)),
        ("c", lambda m: (m["c"]["value"] < m["b"]["value"] / 2)
         & ((m["c"]["value"] < LOW) | (m["c"]["ts_ms"] - m["b"]["ts_ms"] >= 1000))),
    ]
    m = PT.match_strict(_readings(spark, base), "id", _order(), "ts_ms", ["seq", "value"], steps, WITHIN_MS,
                        chunk_ms=event_width(spark, base))
    return m.select("id", F.col("a.seq").alias("start_seq"), F.col("b.seq").alias("mid_seq"),
                    F.col("c.seq").alias("end_seq"), F.col("a.value").alias("start_value"),
                    F.col("b.value").alias("mid_value"), F.col("c.value").alias("end_value"))


CONDITIONAL_MATCHES_SQL = "WITH " + EVENT_LEADS_CTE + """
SELECT id, seq AS start_seq, s1 AS mid_seq, s2 AS end_seq, value AS start_value, v1 AS mid_value,
       v2 AS end_value
FROM e
WHERE value < 50 AND value >= 0 AND (v1 > 100 OR v1 > value * 3)
  AND v2 < v1 / 2 AND (v2 < 50 OR t2 - t1 >= 1000) AND t2 - ts_ms < 10000
"""


def skip_strategies(spark: SparkSession, base: str) -> DataFrame:
    """All relaxed spike combinations thinned by each skip strategy, tagged with the strategy.

    ``skip_to_first`` and ``skip_to_last`` name the spike step; with one row
    per step both anchor at the spike.
    """
    r = _readings(spark, base).select("id", F.col("ts_ms").alias("t"), F.col("seq").alias("s"), "value")
    low, spike, width = F.col("value") < LOW, F.col("value") > HIGH, event_width(spark, base)

    def named(m: DataFrame) -> DataFrame:
        return m.select("id", F.col("a_t").alias("start_t"), F.col("a_s").alias("start_s"),
                        F.col("b_t").alias("spike_t"), F.col("b_s").alias("spike_s"),
                        F.col("c_t").alias("end_t"), F.col("c_s").alias("end_s"))

    every = named(PT.match_any(r.filter(low), r.filter(spike), r.filter(low), "id", WITHIN_MS))
    firsts = named(PT.match_next(r, "id", low, spike, low, WITHIN_MS, width))
    out = PT.skip_matches_by(every, "id", list(PT.SKIP_STRATEGIES), anchor="spike", chunk_ms=width, firsts=firsts)
    return out.select("strategy", "id", F.col("start_s").alias("start_seq"),
                      F.col("spike_s").alias("spike_seq"), F.col("end_s").alias("end_seq"))
