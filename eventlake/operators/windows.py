"""Time and count windows, watermarks and late data.

Time windows are epoch aligned and half open, ``[start, start + size)``. Grouped
window aggregates use Spark's partial (map-side) aggregation, so a hot key
costs no more than its number of windows after the first stage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.functions.time import millis_ts
from eventlake.operators import ordering as O


def with_window(df: DataFrame, ts_ms: str, size: str, slide: str | None = None,
                start: str = "window_start", end: str = "window_end") -> DataFrame:
    """Attach window bounds; a sliding window repeats the row once per window.

    Uses ``F.window`` so the same code runs on a stream with a watermark.
    """
    w = F.window(millis_ts(ts_ms), size, slide) if slide else F.window(millis_ts(ts_ms), size)
    return df.withColumn("_w", w).select(
        "*", F.col("_w.start").alias(start), F.col("_w.end").alias(end)).drop("_w")


def tumbling_aggregate(df: DataFrame, keys: Sequence[str], ts_ms: str, size: str,
                       aggs: Sequence[Column]) -> DataFrame:
    """Aggregate per key and fixed window; the result carries the bounds."""
    return (with_window(df, ts_ms, size)
            .groupBy(*keys, "window_start", "window_end").agg(*aggs))


def sliding_aggregate(df: DataFrame, keys: Sequence[str], ts_ms: str, size: str, slide: str,
                      aggs: Sequence[Column]) -> DataFrame:
    """Aggregate per key over overlapping windows of ``size`` starting every ``slide``."""
    return (with_window(df, ts_ms, size, slide)
            .groupBy(*keys, "window_start", "window_end").agg(*aggs))


def session_aggregate(df: DataFrame, keys: Sequence[str], ts_ms: str, gap_ms: int,
                      aggs: Sequence[Column], tiebreak: str = "seq",
                      width_ms: int = O.DEFAULT_CHUNK_MS) -> DataFrame:
    """Sessions per key: a new session starts where the gap exceeds ``gap_ms``.

    Batch form as gaps and islands over a chunked scan (a hot key is never
    one task): the previous timestamp flags session starts, a running count of
    starts numbers the sessions, and a grouped aggregate closes them. Rows
    exactly ``gap_ms`` apart share a session; the end is the last time + gap.
    ``tiebreak`` is a unique column that orders rows with equal times.
    On streams use ``F.session_window`` with a watermark.
    """
    keys = list(keys)
    order = [F.col(ts_ms), F.col(tiebreak)]
    d = df.withColumn(O.CHUNK, O.time_chunk(F.col(ts_ms), width_ms))
    d = O.running(d, keys, order, {"_prev_ts": ("last", F.col(ts_ms))}, exclusive=True)
    d = d.withColumn("_start", F.when(F.col("_prev_ts").isNull()
                                      | (F.col(ts_ms) - F.col("_prev_ts") > gap_ms), 1).otherwise(0))
    d = O.running(d, keys, order, {"_sid": ("sum", F.col("_start"))})
    return (d.groupBy(*keys, "_sid")
            .agg(millis_ts(F.min(ts_ms)).alias("session_start"),
                 millis_ts(F.max(ts_ms) + gap_ms).alias("session_end"), *aggs)
            .drop("_sid"))


def cumulative_aggregate(df: DataFrame, keys: Sequence[str], ts_ms: str, step_ms: int,
                         size_ms: int, aggs: dict[str, tuple[str, Column]]) -> DataFrame:
    """Windows of ``size_ms`` reported at every ``step_ms`` step end.

    Rows are pre-aggregated per step, then every step's partial is added to the
    steps at and after it within the window. ``aggs`` maps an output name to
    ``(kind, expr)`` with kind ``count``, ``sum``, ``max`` or ``min``.
    """
    keys = list(keys)
    t = F.col(ts_ms)
    ws = t - F.pmod(t, F.lit(size_ms))
    step_end = ws + (F.floor((t - ws) / step_ms) + 1) * step_ms
    partial_fns = {"count": F.count, "sum": F.sum, "max": F.max, "min": F.min}
    merge_fns = {"count": F.sum, "sum": F.sum, "max": F.max, "min": F.min}
    steps = (df.select(*keys, ws.alias("_ws"), step_end.alias("_se"),
                       *[e.alias(f"_e_{n}") for n, (_, e) in aggs.items()])
             .groupBy(*keys, "_ws", "_se")
             .agg(*[partial_fns[k](F.col(f"_e_{n}")).alias(f"_p_{n}") for n, (k, _) in aggs.items()]))
    # each step partial counts towards its own step end and every later one
    ends = F.sequence(F.col("_se"), F.col("_ws") + size_ms, F.lit(step_ms))
    exploded = steps.select("*", F.explode(ends).alias("_end"))
    return (exploded.groupBy(*keys, "_ws", "_end")
            .agg(*[merge_fns[k](F.col(f"_p_{n}")).alias(n) for n, (k, _) in aggs.items()])
            .select(*keys, millis_ts("_ws").alias("window_start"),
                    millis_ts("_end").alias("step_end"), *aggs.keys()))


def row_numbers(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                chunk_ms_col: Column, out: str = "rn", width_ms: int = O.DEFAULT_CHUNK_MS) -> DataFrame:
    """1-based position of each row within its key, by a chunked scan."""
    d = df.withColumn(O.CHUNK, O.time_chunk(chunk_ms_col, width_ms))
    return O.running(d, keys, order, {out: ("count", F.lit(1))}).drop(O.CHUNK)


def count_window(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                 chunk_ms_col: Column, size: int, aggs: Sequence[Column],
                 width_ms: int = O.DEFAULT_CHUNK_MS) -> DataFrame:
    """One result per ``size`` consecutive rows of a key; an incomplete tail never fires."""
    keys = list(keys)
    d = row_numbers(df, keys, order, chunk_ms_col, "_rn", width_ms)
    d = d.withColumn("window_no", F.floor((F.col("_rn") - 1) / size).cast("bigint") + 1)
    return (d.groupBy(*keys, "window_no")
            .agg(F.count(F.lit(1)).alias("_size"), *aggs)
            .filter(F.col("_size") == size).drop("_size"))


def sliding_count_window(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                         chunk_ms_col: Column, value: str, size: int = 10, slide: int = 2,
                         width_ms: int = O.DEFAULT_CHUNK_MS) -> DataFrame:
    """At every ``slide``-th row of a key, the mean of the non-null values of its last ``size`` rows."""
    keys = list(keys)
    d = df.withColumn(O.CHUNK, O.time_chunk(chunk_ms_col, width_ms))
    d = O.preceding_rows(d, keys, order, size - 1, {"v": F.col(value)}, position="_rn")
    vals = F.concat(F.transform("_prev", lambda r: r["v"]), F.array(F.col(value)))
    nn = F.filter(vals, lambda v: v.isNotNull())
    avg = F.when(F.size(nn) > 0, F.aggregate(nn, F.lit(0.0), lambda a, v: a + v) / F.size(nn))
    return (d.filter(F.col("_rn") % slide == 0)
            .select("*", avg.alias("avg_value")).drop("_prev", "_rn", O.CHUNK))


def complete_groups(batches: Iterator[pd.DataFrame], keys: Sequence[str]) -> Iterator[pd.DataFrame]:
    """Re-cut key-sorted Arrow batches so that every yielded frame holds only whole groups.

    The last group of a batch may continue in the next one, so it is held
    back and put in front of the next batch; memory stays at one batch plus
    one group.
    """
    keys = list(keys)
    held = None
    for pdf in batches:
        if held is not None:
            pdf = pd.concat([held, pdf], ignore_index=True)
            held = None
        if pdf.empty:
            continue
        k = pdf[keys]
        last = k.iloc[-1]
        tail = (k == last).all(axis=1).to_numpy()
        first_tail = int(np.argmax(tail)) if tail.any() else len(pdf)
        # rows are sorted by key, so the last key's rows form the tail of the batch
        held = pdf.iloc[first_tail:]
        if first_tail > 0:
            yield pdf.iloc[:first_tail]
    if held is not None and not held.empty:
        yield held


def apply_window(df: DataFrame, keys: Sequence[str], ts_ms: str, size: str,
                 fn: Callable[[pd.DataFrame], pd.DataFrame], schema: T.StructType | str,
                 ) -> DataFrame:
    """Hand all rows of each key and window, with the bounds, to a pandas function.

    ``fn`` receives a DataFrame holding one or more *complete* windows (every
    row of each ``(keys, window_start, window_end)`` it contains) and returns
    its result rows; it typically groups by the window columns itself. Rows
    are hash-partitioned by key and window and sorted, so one Python call
    covers a whole Arrow batch of windows instead of one call per window.
    Only the columns the function needs should be passed in.
    """
    group = [*keys, "window_start", "window_end"]
    d = with_window(df, ts_ms, size).repartition(*group).sortWithinPartitions(*group)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in complete_groups(batches, group):
            yield fn(whole)

    return d.mapInPandas(run, schema)


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    out: str = "row_num") -> DataFrame:
    """Keep the first ``n`` rows of each group by ``order``, numbered from 1.

    Spark plans this as a window group limit, so each group's sort stops at n.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(out, F.row_number().over(w)).filter(F.col(out) <= n)


# ---------------------------------------------------------------- watermarks

def arrival_watermark(df: DataFrame, ts_ms: str, arrival: Sequence[Column], arrival_ms: Column,
                      delay_ms: int, out: str = "wm", chunk_ms: int = 600_000) -> DataFrame:
    """``out`` = largest ``ts_ms`` among rows arriving before this one, minus the delay.

    This is the bounded-out-of-orderness watermark a stream would have seen
    when the row arrived; null for the first row. It is a global running
    maximum, computed as a chunked scan over arrival time so no task holds
    more than one chunk of arrivals.
    """
    d = df.withColumn(O.CHUNK, O.time_chunk(arrival_ms, chunk_ms))
    d = O.running(d, [], arrival, {"_mx": ("max", F.col(ts_ms))}, exclusive=True)
    return d.withColumn(out, F.col("_mx") - F.lit(delay_ms)).drop("_mx", O.CHUNK)
