"""Per-row running analytics: one output row per input row, in a given order.

All operators take the per-key ordering explicitly (arrival order is
``(ingest_time, seq)``, event order ``(ts_ms, seq)``) plus an epoch-ms column
that grows with that order, used to cut keys into chunks. They are built on the
chunked scans of ``eventlake.operators.ordering``, so a key holding a large
share of the rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.operators import ordering as O


def _chunked(df: DataFrame, chunk_ms: Column, width_ms: int) -> DataFrame:
    return df.withColumn(O.CHUNK, O.time_chunk(chunk_ms, width_ms))


def rolling_aggregate(df: DataFrame, key: str, order: Sequence[Column], chunk_ms: Column,
                      value: str, fn: str = "max", keep_first: Sequence[str] = (),
                      out: str = "max_value", width_ms: int = O.DEFAULT_CHUNK_MS) -> DataFrame:
    """Running ``fn`` (max, min or sum) of ``value`` per key at every row.

    ``keep_first`` columns are replaced by the values of the key's first row,
    the way a keyed rolling aggregate carries the other fields of the row that
    opened the key.
    """
    aggs = {out: (fn, F.col(value))}
    if keep_first:
        aggs["_first"] = ("first", F.struct(*keep_first))
    d = O.running(_chunked(df, chunk_ms, width_ms), [key], order, aggs)
    for c in keep_first:
        d = d.withColumn(c, F.col("_first")[c])
    return d.drop("_first", O.CHUNK)


def rolling_extreme_row(df: DataFrame, key: str, order: Sequence[Column], chunk_ms: Column,
                        value: str, fields: Sequence[str], tie_order: Sequence[Column],
                        fn: str = "max", ties: str = "last", out: str = "best",
                        width_ms: int = O.DEFAULT_CHUNK_MS) -> DataFrame:
    """At every row, the whole earlier-or-current row holding the key's running extreme.

    ``tie_order`` are numeric columns in the same order as ``order`` (e.g.
    arrival microseconds and seq). ``ties="last"`` lets the latest row win
    among equal values, ``"first"`` the earliest. ``out`` is a struct of
    ``fields``; null until a non-null value has arrived.
    """
    sign = 1 if ties == "last" else -1
    tie = [o * sign for o in tie_order]
    v = F.col(value) if fn == "max" else -F.col(value)
    cand = F.when(F.col(value).isNotNull(),
                  F.struct(v.alias("_v"), F.struct(*tie).alias("_t"),
                           F.struct(*fields).alias("row")))
    d = O.running(_chunked(df, chunk_ms, width_ms), [key], order, {"_best": ("max", cand)})
    return d.withColumn(out, F.col("_best.row")).drop("_best", O.CHUNK)


def running_count(df: DataFrame, keys: Sequence[str], order: Sequence[Column], chunk_ms: Column,
                  out: str = "cnt", width_ms: int = O.DEFAULT_CHUNK_MS) -> DataFrame:
    """1-based position of each row within its key (or globally with no keys)."""
    d = O.running(_chunked(df, chunk_ms, width_ms), list(keys), order, {out: ("count", F.lit(1))})
    return d.drop(O.CHUNK)


def running_leader(df: DataFrame, key: str, order: Sequence[Column], arrival_ms: Column,
                   tie: Sequence[Column], key_width_ms: int = O.DEFAULT_CHUNK_MS,
                   global_width_ms: int = 600_000) -> DataFrame:
    """After every row, the key with the most rows so far; the first to reach a count keeps the lead.

    Per-key running counts come from a keyed chunked scan; the leader is then a
    global running maximum of ``(count, earliest arrival)`` over arrival chunks.
    ``tie`` are the arrival-order columns, negated into the maximum so that the
    earliest arrival wins among equal counts.
    """
    d = O.running(_chunked(df, arrival_ms, key_width_ms), [key], order, {"_n": ("count", F.lit(1))})
    cand = F.struct(F.col("_n").alias("n"), *[(-t).alias(f"t{i}") for i, t in enumerate(tie)],
                    F.col(key).alias("k"))
    d = d.drop(O.CHUNK).withColumn(O.CHUNK, O.time_chunk(arrival_ms, global_width_ms))
    d = O.running(d, [], order, {"_lead": ("max", cand)})
    return (d.withColumn("leader_id", F.col("_lead.k")).withColumn("leader_cnt", F.col("_lead.n"))
            .drop("_lead", "_n", O.CHUNK))


def aggregate_changelog(df: DataFrame, key: str, order: Sequence[Column], chunk_ms: Column,
                        value: str, keep: Sequence[str], width_ms: int = O.DEFAULT_CHUNK_MS
                        ) -> DataFrame:
    """The running maximum as a change log: ``+I`` first, then ``-U`` old / ``+U`` new pairs.

    A row that leaves the maximum unchanged emits nothing; null values are
    skipped. Output: ``keep`` columns, ``op`` and ``max_value``.
    """
    d = df.filter(F.col(value).isNotNull())
    d = O.running(_chunked(d, chunk_ms, width_ms), [key], order, {"_prev": ("max", F.col(value))},
                  exclusive=True)
    prev, v = F.col("_prev"), F.col(value)
    ops = (F.when(prev.isNull(), F.array(F.struct(F.lit("+I").alias("op"), v.alias("max_value"))))
           .when(v > prev, F.array(F.struct(F.lit("-U").alias("op"), prev.alias("max_value")),
                                   F.struct(F.lit("+U").alias("op"), v.alias("max_value"))))
           .otherwise(F.array().cast("array<struct<op:string,max_value:double>>")))
    return d.select(*keep, F.inline(ops))


def previous_nonnull_alerts(df: DataFrame, key: str, order: Sequence[Column], chunk_ms: Column,
                            value: str, threshold: float, width_ms: int = O.DEFAULT_CHUNK_MS
                            ) -> DataFrame:
    """Rows whose value differs from the key's previous non-null value by more than ``threshold``.

    Adds ``prev_value``; rows with null values neither alert nor break the chain.
    """
    d = df.filter(F.col(value).isNotNull())
    d = O.running(_chunked(d, chunk_ms, width_ms), [key], order,
                  {"prev_value": ("last", F.col(value))}, exclusive=True)
    return d.filter(F.abs(F.col(value) - F.col("prev_value")) > threshold).drop(O.CHUNK)


def moving_average(df: DataFrame, key: str, order: Sequence[Column], chunk_ms: Column,
                   value: str, preceding: int = 3, out: str = "avg_value",
                   width_ms: int = O.DEFAULT_CHUNK_MS) -> DataFrame:
    """Mean of the non-null values of each row and its ``preceding`` predecessors (fewer at the start)."""
    d = O.preceding_rows(_chunked(df, chunk_ms, width_ms), [key], order, preceding,
                         {"v": F.col(value)})
    vals = F.filter(F.concat(F.transform("_prev", lambda r: r["v"]), F.array(F.col(value))),
                    lambda x: x.isNotNull())
    avg = F.when(F.size(vals) > 0, F.aggregate(vals, F.lit(0.0), lambda a, x: a + x) / F.size(vals))
    return d.withColumn(out, avg).drop("_prev", O.CHUNK)


def ttl_counter(df: DataFrame, key: str, order: Sequence[Column], chunk_ms: Column,
                time: Column, ttl: int, out: str = "cnt", width_ms: int = O.DEFAULT_CHUNK_MS
                ) -> DataFrame:
    """Running count per key that restarts at 1 once ``ttl`` passed since the key's previous row.

    ``time`` and ``ttl`` share a unit (e.g. microseconds). A gap of exactly
    ``ttl`` expires. Written as gaps and islands: the previous row's time flags
    restarts, the row number at the latest restart is a running maximum, and
    the count is the distance to it.
    """
    d = _chunked(df.withColumn("_t", time), chunk_ms, width_ms)
    d = O.running(d, [key], order, {"_pt": ("last", F.col("_t")), "_rn0": ("count", F.lit(1))},
                  exclusive=True)
    d = d.withColumn("_rn", F.col("_rn0") + 1)
    restart = F.col("_pt").isNull() | (F.col("_t") - F.col("_pt") >= ttl)
    d = d.withColumn("_rs", F.when(restart, F.col("_rn")))
    d = O.running(d, [key], order, {"_seg": ("max", F.col("_rs"))})
    return (d.withColumn(out, F.col("_rn") - F.col("_seg") + 1)
            .drop("_t", "_pt", "_rn0", "_rn", "_rs", "_seg", O.CHUNK))
