"""Two-input operators: keyed, windowed, interval, timed and as-of joins.

Every join here is an equi-join on the sensor key plus something that bounds
the rows one key can meet: a window, a time bucket or a validity range. A hot
key therefore turns into many small join groups instead of one huge one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.operators import ordering as O


def full_outer_by_key(big: DataFrame, small: DataFrame, key: str) -> DataFrame:
    """Full outer join of a large table with a keyed table, without a skewed shuffle.

    Written as ``big LEFT JOIN small`` (the small side is broadcast when its
    estimated size allows, and adaptive skew handling applies otherwise) plus
    the keyed rows no big row matched, found by an anti join against the
    distinct keys of ``big`` (a partial aggregate, so a hot key costs nothing).
    """
    left = big.join(small, key, "left")
    unmatched = small.join(big.select(key).distinct(), key, "left_anti")
    return left.unionByName(unmatched, allowMissingColumns=True)


def window_start(ts_ms: Column, size_ms: int) -> Column:
    return ts_ms - F.pmod(ts_ms, F.lit(size_ms))


def window_join(left: DataFrame, right: DataFrame, key: str, size_ms: int, how: str = "inner"
                ) -> DataFrame:
    """Pair rows of equal key in the same tumbling window.

    Both inputs must have ``ts_ms``; columns are prefixed ``l_``/``r_`` except
    the key and ``ws`` (window start, epoch ms).
    """
    lw = left.select(*[F.col(c).alias(c if c == key else f"l_{c}") for c in left.columns],
                     window_start(F.col("ts_ms"), size_ms).alias("ws"))
    rw = right.select(*[F.col(c).alias(c if c == key else f"r_{c}") for c in right.columns],
                      window_start(F.col("ts_ms"), size_ms).alias("ws"))
    return lw.join(rw, [key, "ws"], how)


def window_cogroup(master: DataFrame, detail: DataFrame, key: str, size_ms: int,
                   master_order: Column, master_cols: Sequence[str], detail_col: str
                   ) -> DataFrame:
    """Per key and window, the first master (by ``master_order``) and the sorted list of details.

    Windows without a master give nothing; a master with no details gets an
    empty list. Details of one key and window are bounded by the window.
    """
    m = (master.withColumn("ws", window_start(F.col("ts_ms"), size_ms))
         .groupBy(key, "ws").agg(F.min_by(F.struct(*master_cols), master_order).alias("master")))
    d = (detail.withColumn("ws", window_start(F.col("ts_ms"), size_ms))
         .groupBy(key, "ws").agg(F.sort_array(F.collect_list(detail_col)).alias("details")))
    j = m.join(d, [key, "ws"], "left")
    return j.withColumn("details", F.coalesce("details", F.array().cast(d.schema["details"].dataType)))


def interval_join(left: DataFrame, right: DataFrame, key: str, lower_ms: int, upper_ms: int,
                  bucket_ms: int = 10_000) -> DataFrame:
    """Pairs with equal key and ``l.ts + lower <= r.ts <= l.ts + upper`` (both ends inclusive).

    Left rows get the time bucket of their timestamp; right rows are copied
    into every bucket their admissible left times can fall in (one or two for
    a bucket at least as wide as the interval). The equi-join on
    ``(key, bucket)`` keeps a hot key's pairs in many small groups. Columns
    are prefixed ``l_``/``r_`` except the key.
    """
    lb = left.select(*[F.col(c).alias(c if c == key else f"l_{c}") for c in left.columns],
                     F.floor(F.col("ts_ms") / bucket_ms).alias("_b"))
    lo = F.floor((F.col("ts_ms") - upper_ms) / bucket_ms)
    hi = F.floor((F.col("ts_ms") - lower_ms) / bucket_ms)
    rb = right.select(*[F.col(c).alias(c if c == key else f"r_{c}") for c in right.columns],
                      F.explode(F.sequence(lo, hi)).alias("_b"))
    cond = ((F.col("r_ts_ms") >= F.col("l_ts_ms") + lower_ms)
            & (F.col("r_ts_ms") <= F.col("l_ts_ms") + upper_ms))
    return lb.join(rb, [key, "_b"]).filter(cond).drop("_b")


def timed_master_detail(master: DataFrame, detail: DataFrame, key: str, wait_ms: int = 5000,
                        chunk_ms: int = O.DEFAULT_CHUNK_MS) -> DataFrame:
    """Timer-driven master/detail collection, as a batch computation.

    Every row of either input sets a timer at ``ts_ms + wait_ms``; equal timers
    fire once, after all rows at or before their time. A firing emits the
    latest master held and the buffered details, then clears both; with no
    master the details are dropped. Inputs need ``seq`` and ``ts_ms``.

    Each row's firing is the first timer at or after its time: a reverse
    chunked scan (running minimum of timer times over the rows that follow)
    over the rows merged with the distinct timers. Rows then group by
    ``(key, firing)``, which a timer bounds to ``wait_ms`` of data.
    """
    rows = (master.select(key, "seq", "ts_ms", F.lit(0).alias("_side"))
            .unionByName(detail.select(key, "seq", "ts_ms", F.lit(1).alias("_side"))))
    timers = rows.select(key, (F.col("ts_ms") + wait_ms).alias("ts_ms")).distinct() \
        .select(key, F.lit(None).cast("bigint").alias("seq"), "ts_ms", F.lit(2).alias("_side"))
    ev = rows.unionByName(timers)
    # reversed (time, kind, seq): timers sort after rows of the same time going forward
    rev = [-F.col("ts_ms"), -F.col("_side"), -F.coalesce(F.col("seq"), F.lit(0))]
    ev = ev.withColumn(O.CHUNK, O.time_chunk(F.col("ts_ms"), chunk_ms, reverse=True))
    fire = F.when(F.col("_side") == 2, F.col("ts_ms"))
    ev = O.running(ev, [key], rev, {"fire_ms": ("min", fire)}, exclusive=True)
    seg = ev.filter(F.col("_side") < 2)
    out = (seg.groupBy(key, "fire_ms")
           .agg(F.max(F.when(F.col("_side") == 0, F.struct("ts_ms", "seq")))["seq"].alias("master_seq"),
                F.sort_array(F.collect_list(F.when(F.col("_side") == 1, F.col("seq")))).alias("detail_seqs")))
    return out.filter(F.col("master_seq").isNotNull())


def validity_ranges(rules: DataFrame, ts: str, tiebreak: str, chunk_ms: int = 86_400_000
                    ) -> DataFrame:
    """Give each rule the half-open range ``[ts, next rule's ts)`` in which it is in force.

    Among rules with equal ``ts`` the larger ``tiebreak`` is later, so the
    earlier one gets an empty range. The next rule's time is a reverse chunked
    running minimum, so a long rule history is never one task.
    """
    r = rules.withColumn(O.CHUNK, O.time_chunk(F.col(ts), chunk_ms, reverse=True))
    r = O.running(r, [], [-F.col(ts), -F.col(tiebreak)], {"_to": ("min", F.col(ts))}, exclusive=True)
    return r.drop(O.CHUNK).withColumnRenamed("_to", "valid_to").withColumn("valid_from", F.col(ts))


def as_of_join(events: DataFrame, ranges: DataFrame, event_ts: str, bucket_ms: int = 86_400_000) -> DataFrame:
    """Join each event to the range ``[valid_from, valid_to)`` holding its time.

    ``ranges`` must cover the time line: a null ``valid_from`` is open to the
    past, a null ``valid_to`` open to the future, and ranges do not overlap, so
    each event meets exactly one range. Both sides are bucketed by time and
    joined on the bucket, each range copied into the buckets it overlaps, with
    open ends stopping at the first and last event buckets. Events without a
    time meet no range.
    """
    t = F.col(event_ts)
    first, last = events.agg(F.min(event_ts), F.max(event_ts)).first()
    start, end = F.coalesce("valid_from", F.lit(first)), F.coalesce(F.col("valid_to") - 1, F.lit(last))
    lo, hi = [F.floor(x / bucket_ms) for x in (F.greatest(start, F.lit(first)), F.least(end, F.lit(last)))]
    r = (ranges.filter((start <= end) & (start <= F.lit(last)) & (end >= F.lit(first)))
         .select(*ranges.columns, F.explode(F.sequence(lo, hi)).alias("_b")))
    cond = ((F.col("valid_from").isNull() | (t >= F.col("valid_from")))
            & (F.col("valid_to").isNull() | (t < F.col("valid_to"))))
    return events.withColumn("_b", F.floor(t / bucket_ms)).join(r, ["_b"]).filter(cond).drop("_b")


def with_rule_in_force(events: DataFrame, rules: DataFrame, ts: str, tiebreak: str, out: str = "rule",
                       chunk_ms: int = O.DEFAULT_CHUNK_MS) -> DataFrame:
    """Add to each event the latest rule whose time is at or before its own, or null.

    Both inputs have the epoch-millisecond column ``ts``; among rules of one time the one
    with the largest ``tiebreak`` holds. ``out`` is a struct of the rule's columns. Events
    and rules are merged into one chunked scan in time order, so a chunk takes its rule
    from the chunks before it, and neither many rules nor a busy day end up in one task.
    """
    rule = F.struct(*rules.columns)
    merged = events.withColumn(out, F.lit(None).cast(rules.select(rule).schema[0].dataType)).withColumn("_rule", F.lit(False))
    merged = merged.unionByName(rules.select(ts, rule.alias(out), F.lit(True).alias("_rule")), allowMissingColumns=True)
    merged = merged.withColumn(O.CHUNK, O.time_chunk(F.col(ts), chunk_ms))
    order = [F.col(ts), ~F.col("_rule"), F.col(out)[tiebreak]]
    d = O.running(merged, [], order, {"_held": ("last_nonnull", F.when(F.col("_rule"), F.col(out)))})
    return d.filter(~F.col("_rule")).select(*events.columns, F.col("_held").alias(out))
