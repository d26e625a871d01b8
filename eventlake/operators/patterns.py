"""Sequence patterns per key in event order.

Patterns are plain Python values: a list of named steps, each a predicate
over ``Column`` structs of the steps matched so far. There is no pattern
language to parse; Spark evaluates the predicates as ordinary expressions.

- strict contiguity (``next``) looks at the k rows before or after each row,
  which the chunked neighbour scans provide without collecting a key;
- relaxed contiguity (``followedBy``) needs "the first later row that
  qualifies", a reverse chunked running value;
- ``followedByAny`` takes every qualifying combination, found by time-bucketed
  self joins bounded by the ``within`` limit;
- loops (one or more, greedy, other rows skipped) group rows by the event that opened
  them, which a running value names; the rows themselves are never collected;
- absence (``notFollowedBy``) looks for the next forbidden event in the same reverse
  scan that finds the end of the interval it must stay out of.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.operators import ordering as O
from eventlake.session import checkpoint_root

Step = tuple[str, Callable[[dict[str, Column]], Column]]


def match_strict(df: DataFrame, key: str, order: Sequence[Column], time_ms: str,
                 fields: Sequence[str], steps: Sequence[Step], within_ms: int | None,
                 chunk_ms: int = O.DEFAULT_CHUNK_MS) -> DataFrame:
    """Matches of strictly adjacent rows, one per step, that may overlap.

    Each step predicate gets a dict from step name to a struct of ``fields``
    (plus ``time_ms``) for that step and every earlier one, so conditions can
    combine with ``&``/``|`` and refer to rows matched before. A match needs
    last time minus first time to be strictly under ``within_ms``. The result
    has one struct column per step name.
    """
    k = len(steps) - 1
    cols = list(dict.fromkeys([*fields, time_ms]))
    d = df.withColumn(O.CHUNK, O.time_chunk(F.col(time_ms), chunk_ms))
    d = O.preceding_rows(d, [key], order, k, {c: F.col(c) for c in cols})
    prev = F.col("_prev")
    m: dict[str, Column] = {}
    cond = F.size(prev) == k
    for i, (name, pred) in enumerate(steps):
        row = F.struct(*[F.col(c) for c in cols]) if i == k else F.get(prev, i)
        m[name] = row
        cond = cond & F.coalesce(pred(m), F.lit(False))
    first, last = steps[0][0], steps[-1][0]
    if within_ms is not None:
        cond = cond & (m[last][time_ms] - m[first][time_ms] < within_ms)
    return d.filter(cond).select(key, *[m[n].alias(n) for n, _ in steps])


def next_rows(df: DataFrame, key: str, order_desc: Sequence[Column], time_ms: str, k: int,
              fields: Sequence[str], chunk_ms: int = O.DEFAULT_CHUNK_MS) -> DataFrame:
    """Add ``_next``: the up to ``k`` rows after each row (nearest first)."""
    d = df.withColumn(O.CHUNK, O.time_chunk(F.col(time_ms), chunk_ms, reverse=True))
    d = O.following_rows(d, [key], order_desc, k, {c: F.col(c) for c in fields})
    return d.drop(O.CHUNK)


def first_after(df: DataFrame, key: str, order_desc: Sequence[Column], time_ms: str,
                outs: dict[str, Column], chunk_ms: int = O.DEFAULT_CHUNK_MS) -> DataFrame:
    """For every row, the nearest later row's value of each expression where it is not null.

    ``outs`` maps an output name to an expression that is null on rows that
    do not qualify, so the result is "the first later qualifying row". A
    reverse chunked scan; ``order_desc`` is the negated event order.
    """
    d = df.withColumn(O.CHUNK, O.time_chunk(F.col(time_ms), chunk_ms, reverse=True))
    d = O.running(d, [key], order_desc, {n: ("last_nonnull", e) for n, e in outs.items()},
                  exclusive=True)
    return d.drop(O.CHUNK)


def match_any(a: DataFrame, b: DataFrame, c: DataFrame, key: str, within_ms: int,
              bucket_ms: int = 10_000) -> DataFrame:
    """Every triple ``a`` before ``b`` before ``c`` of one key with ``c.t - a.t < within_ms``.

    Inputs hold the candidate rows of each step with ``key``, ``t`` (epoch ms)
    and ``s`` (a tie-breaking sequence); order is ``(t, s)``. Later steps are
    copied into the time buckets of the ``a`` rows that can reach them, so each
    join group is one key and one bucket, never a whole key.
    """
    def expand(x: DataFrame, p: str) -> DataFrame:
        lo = F.floor((F.col("t") - within_ms + 1) / bucket_ms)
        hi = F.floor(F.col("t") / bucket_ms)
        return x.select(key, F.col("t").alias(f"{p}_t"), F.col("s").alias(f"{p}_s"),
                        F.explode(F.sequence(lo, hi)).alias("_b"))

    aa = a.select(key, F.col("t").alias("a_t"), F.col("s").alias("a_s"),
                  F.floor(F.col("t") / bucket_ms).alias("_b"))
    def before(p: str, q: str) -> Column:
        return ((F.col(f"{p}_t") < F.col(f"{q}_t"))
                | ((F.col(f"{p}_t") == F.col(f"{q}_t")) & (F.col(f"{p}_s") < F.col(f"{q}_s"))))

    ab = aa.join(expand(b, "b"), [key, "_b"]).filter(
        before("a", "b") & (F.col("b_t") - F.col("a_t") < within_ms))
    abc = ab.join(expand(c, "c"), [key, "_b"]).filter(
        before("b", "c") & (F.col("c_t") - F.col("a_t") < within_ms))
    return abc.drop("_b")


def match_next(df: DataFrame, key: str, a: Column, b: Column, c: Column, within_ms: int,
               chunk_ms: int = O.DEFAULT_CHUNK_MS) -> DataFrame:
    """For every ``a`` row the next ``b`` row and the next ``c`` row after that, with ``c.t - a.t < within_ms``.

    This is the match of ``match_any`` that ends first, for each start. Two backward
    scans find it without listing the others. ``df`` has ``key``, ``t`` and ``s`` as there
    and the columns that the steps ``a``, ``b`` and ``c`` read.
    """
    def latest_first(same: Column) -> list[Column]:
        # rows of one position don't follow each other: those that look ahead come before those they look for
        return [-F.col("t"), -F.col("s"), ~F.coalesce(same, F.lit(False))]

    at = F.struct("t", "s")
    d = df.filter(F.col(key).isNotNull() & (a | b | c))
    d = first_after(d, key, latest_first(b), "t", {"_c": F.when(c, at)}, chunk_ms)
    d = first_after(d, key, latest_first(a), "t", {"_b": F.when(b, F.struct("t", "s", F.col("_c").alias("c")))}, chunk_ms)
    found = d.filter(a & (F.col("_b.c.t") - F.col("t") < within_ms))
    return found.select(key, F.col("t").alias("a_t"), F.col("s").alias("a_s"), F.col("_b.t").alias("b_t"),
                        F.col("_b.s").alias("b_s"), F.col("_b.c.t").alias("c_t"), F.col("_b.c.s").alias("c_s"))


def match_loops(df: DataFrame, key: str, at: Sequence[str], edge: Column, repeat: Column, settle: Column,
                within_ms: int, measures: dict[str, Column], chunk_ms: int = O.DEFAULT_CHUNK_MS) -> DataFrame:
    """An ``edge`` row, one or more ``repeat`` rows, perhaps a ``settle`` row, and the next ``edge`` row.

    The first repeat comes directly after the opening edge; later ones may have other
    rows between them, and all up to the closing edge belong to the match. The settling
    row is the first such row after the last repeat. ``at`` names the columns that order a
    key's rows, epoch milliseconds first. The closing edge comes less than ``within_ms``
    after the opening one and may open the next match.

    Columns: the key; ``start``, ``settled`` (or null) and ``end``, structs of ``at``; and
    ``measures``, aggregates over the rows after the opening edge up to the closing one.
    One chunked scan tells each row its opening edge, so a match may span any number of
    chunks, and partial aggregates join its parts.
    """
    here, time = F.struct(*at), F.col(at[0])
    edge, repeat, settle = (F.coalesce(c, F.lit(False)) for c in (edge, repeat, settle))
    d = df.withColumn(O.CHUNK, O.time_chunk(time, chunk_ms))
    d = O.running(d, [key], [F.col(c) for c in at], {
        "_start": ("last_nonnull", F.when(edge, here)),
        "_after_edge": ("last", edge),
        "_after_repeat": ("last_nonnull", F.when(edge | repeat | settle, repeat)),
    }, exclusive=True)
    in_time = d.filter(time - F.col("_start")[at[0]] < within_ms)
    settled, last = F.max(F.when(settle & F.col("_after_repeat"), here)), F.max(F.when(repeat, here))
    found = in_time.groupBy(key, F.col("_start").alias("start")).agg(
        F.when(settled > last, settled).alias("settled"), F.max(F.when(edge, here)).alias("end"),
        F.count_if(repeat & F.col("_after_edge")).alias("_opened"), *[m.alias(n) for n, m in measures.items()])
    return found.filter((F.col("_opened") > 0) & F.col("end").isNotNull()).drop("_opened")


def runs(df: DataFrame, key: str, at: Sequence[str], holds: Column, carry: Sequence[str], measures: dict[str, Column],
         chunk_ms: int = O.DEFAULT_CHUNK_MS) -> DataFrame:
    """Unbroken runs of a key's rows for which ``holds`` is true, in the order of the columns ``at``.

    Columns: the key; ``start``, a struct of ``at`` and ``carry`` of the run's first row;
    ``end``, a struct of ``at`` of the row that ended it, null if none did; and ``measures``,
    aggregates over the run's rows. The number of breaks before a row names its run.
    """
    holds = F.coalesce(holds, F.lit(False))
    d = df.withColumn("_holds", holds).withColumn(O.CHUNK, O.time_chunk(F.col(at[0]), chunk_ms))
    d = O.running(d, [key], [F.col(c) for c in at], {"_breaks": ("count", F.when(~F.col("_holds"), 1))}, exclusive=True)
    # a run and the row that ends it have the same number of breaks before them
    both = d.groupBy(key, "_breaks", "_holds").agg(
        F.min(F.struct(*at, *carry)).alias("start"), *[m.alias(n) for n, m in measures.items()])
    ended = F.min(F.when(~F.col("_holds"), F.struct(*[F.col("start")[c].alias(c) for c in at]))).alias("end")
    run = [F.max(F.when(F.col("_holds"), F.col(c))).alias(c) for c in ("start", *measures)]
    return both.groupBy(key, "_breaks").agg(ended, *run).filter(F.col("start").isNotNull()).drop("_breaks")


def match_without(df: DataFrame, forbidden: DataFrame, key: str, at: Sequence[str], opens: Column, closes: Column,
                  within_ms: int, chunk_ms: int = O.DEFAULT_CHUNK_MS) -> DataFrame:
    """Rows that ``opens`` marks whose next ``closes`` row comes in time, with no forbidden event until then.

    ``at`` names the columns that order a key's rows, epoch milliseconds first;
    ``forbidden`` has the key and that time. An event at the time of either end counts as
    between them. The result is the opening rows of ``df`` with ``end``, a struct of ``at``.
    Every opening row is judged by itself, so several may share an end.
    """
    time = at[0]
    rows = df.withColumn("_event", F.lit(None).cast("bigint"))
    events = forbidden.select(key, time, F.col(time).alias("_event"))
    merged = rows.unionByName(events, allowMissingColumns=True)
    # Scanned backwards, events come before the rows of their own time: they are after or at the opening row.
    order = [-F.col(time), F.col("_event").isNull(), *[-F.col(c) for c in at[1:]]]
    is_row = F.col("_event").isNull()
    d = first_after(merged, key, order, time, {
        "end": F.when(is_row & closes, F.struct(*at)), "_next_event": F.col("_event")}, chunk_ms)
    clean = F.col("_next_event").isNull() | (F.col("_next_event") > F.col("end")[time])
    in_time = F.col("end")[time] - F.col(time) < within_ms
    return d.filter(is_row & opens & in_time & clean).select(*df.columns, "end")


# ---------------------------------------------------------------- skipping overlapping matches

SKIP_STRATEGIES = ("no_skip", "skip_to_next", "skip_past_last_event", "skip_to_first", "skip_to_last")


def skip_matches(matches: DataFrame, key: str, strategy: str, anchor: str = "end",
                 chunk_ms: int = O.DEFAULT_CHUNK_MS) -> DataFrame:
    """Thin overlapping matches of each key the way an after-match skip strategy does.

    ``matches`` has one row per match with event positions as pairs of
    columns ``start_t, start_s``, ``end_t, end_s`` and, for
    ``skip_to_first``/``skip_to_last``, ``<anchor>_t, <anchor>_s`` for the
    step the strategy names (``_t`` epoch ms, ``_s`` a tie-breaking sequence).
    Matches are taken in order of start, then end, then the other positions:

    - ``no_skip`` keeps all;
    - ``skip_to_next`` keeps the first match of each start row;
    - ``skip_past_last_event`` keeps a match that starts after the last kept
      match ended;
    - ``skip_to_first`` / ``skip_to_last`` keep a match that starts at or after
      the anchor event of the last kept match, other than at its start.
    """
    return skip_matches_by(matches, key, [strategy], anchor, chunk_ms).drop("strategy")


def skip_matches_by(matches: DataFrame, key: str, strategies: list[str], anchor: str = "end",
                    chunk_ms: int = O.DEFAULT_CHUNK_MS, firsts: DataFrame | None = None) -> DataFrame:
    """``skip_matches`` for several strategies at once, tagged with a ``strategy`` column.

    All strategies but ``no_skip`` keep at most the first match of each start row: once it
    is kept or skipped, so are the others. ``firsts`` holds these matches, if the caller
    can find them without sorting all; there may be far more matches than rows.

    The greedy strategies are sequential, so these are cut into clusters
    whose start lies after every earlier match's end (a chunked running
    maximum): no greedy choice reaches across such a start, whatever the
    strategy. All greedy strategies then walk each cluster in one sorted scan.
    """
    unknown = [s for s in strategies if s not in SKIP_STRATEGIES]
    if unknown:
        raise ValueError(f"unknown skip strategies {unknown!r}")
    pos_cols = ["start_t", "start_s", "end_t", "end_s"] + [
        c for c in matches.columns if c.endswith(("_t", "_s")) and c not in ("start_t", "start_s", "end_t", "end_s")]
    cols = list(matches.columns)
    parts = []
    if "no_skip" in strategies:
        parts.append(matches.select(F.lit("no_skip").alias("strategy"), *cols))
    if set(strategies) == {"no_skip"}:
        return parts[0]
    if firsts is None:
        w = Window.partitionBy(key, "start_t", "start_s").orderBy(*pos_cols[2:])
        firsts = matches.withColumn("_r", F.row_number().over(w)).filter("_r = 1")
    else:
        firsts = firsts.dropDuplicates([key, "start_t", "start_s"])
    # the scans below read them several times
    path = f"{checkpoint_root(matches.sparkSession)}/first-matches-{uuid4().hex}"
    firsts.select(*cols).write.parquet(path)
    firsts = matches.sparkSession.read.schema(matches.schema).parquet(path)
    if "skip_to_next" in strategies:
        parts.append(firsts.select(F.lit("skip_to_next").alias("strategy"), *cols))
    greedy = [s for s in strategies if s not in ("no_skip", "skip_to_next")]
    if greedy:
        order = [F.col(c) for c in pos_cols]
        m = firsts.withColumn(O.CHUNK, O.time_chunk(F.col("start_t"), chunk_ms))
        m = O.running(m, [key], order, {"_reach": ("max", F.struct("end_t", "end_s"))}, exclusive=True)
        fresh = F.col("_reach").isNull() | (F.struct("start_t", "start_s") > F.col("_reach"))
        m = m.withColumn("_new", F.when(fresh, 1).otherwise(0))
        m = O.running(m, [key], order, {"_cluster": ("sum", F.col("_new"))}).drop("_reach", "_new", O.CHUNK)
        schema = T.StructType([T.StructField("strategy", T.StringType())] + list(matches.schema.fields))
        from eventlake.operators.timers import sorted_scan
        parts.append(sorted_scan(m, [key, "_cluster"], pos_cols, lambda: _SkipFold(cols, greedy, anchor), schema))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class _SkipFold:
    """Greedy thinning of each cluster's matches, walked in order, for several strategies at once."""

    def __init__(self, cols: list[str], strategies: list[str], anchor: str):
        self.cols, self.strategies, self.anchor = cols, strategies, anchor
        self.state = {s: (None, None) for s in strategies}

    def scan(self, cols: dict[str, list], new_group: list[bool]) -> list[tuple]:
        out = []
        idx = {c: i for i, c in enumerate(self.cols)}
        st, ss = idx["start_t"], idx["start_s"]
        for row, new in zip(zip(*[cols[c] for c in self.cols]), new_group):
            if new:
                self.state = {s: (None, None) for s in self.strategies}
            start = (row[st], row[ss])
            for s in self.strategies:
                bound, last = self.state[s]
                strict = s == "skip_past_last_event"
                if bound is None or (start > bound if strict else (start >= bound and start != last)):
                    out.append((s, *row))
                    reach = "end" if strict else self.anchor
                    self.state[s] = ((row[idx[f"{reach}_t"]], row[idx[f"{reach}_s"]]), start)
        return out

    def finish(self) -> list[tuple]:
        return []
