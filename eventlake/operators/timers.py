"""Timer-driven keyed logic as batch computations.

Timers fire "after all rows at or before their time and before later rows", so
in a batch a firing is decided by the rows of its key in event order. A timer is
armed only while none is, so each decision depends on the one before it. To keep a
busy key parallel all the same, ``timer_firings`` cuts its rows into time chunks:

1. every chunk is summed up as a map from the timer that enters it to the one that
   leaves it, without knowing which one will;
2. the maps of a key are joined in order, which gives each chunk its entering timer;
3. all chunks are walked at once, each from its own entering timer.

Chunks are walked as *sorted scans*: rows are hash-partitioned by key and chunk,
sorted within the partition, and a small stateful fold takes the Arrow batches in
order, so a chunk never has to fit in memory.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.operators import ordering as O


class Fold:
    """A state machine walked over rows in order; groups start where ``new_group`` is true.

    ``scan`` receives one Arrow batch as a dict of column lists plus a list of
    group-start flags (the first row of a batch continues the previous
    group when its key is unchanged) and returns output tuples; ``finish``
    flushes the state after the last row. One call per batch keeps Python
    overhead per row, not per group.
    """

    def scan(self, cols: dict[str, list], new_group: list[bool]) -> list[tuple]:
        raise NotImplementedError

    def finish(self) -> list[tuple]:
        return []


def sorted_scan(df: DataFrame, group: Sequence[str], order: Sequence[str],
                make_fold: Callable[[], Fold], schema: T.StructType | str) -> DataFrame:
    """Run a fold over each group's rows in ``order``; the fold's tuples form the result.

    Rows are hash-partitioned by ``group`` and sorted within partitions, so a
    group's rows are contiguous and ordered; many groups share one pass.
    """
    group, order = list(group), list(order)
    names = (schema.fieldNames() if isinstance(schema, T.StructType)
             else [f.strip().split(" ")[0] for f in schema.split(",")])
    d = df.repartition(*group).sortWithinPartitions(*group, *order)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fold, prev = make_fold(), None
        for pdf in batches:
            if pdf.empty:
                continue
            keys = pdf[group].to_numpy()
            new = np.ones(len(pdf), dtype=bool)
            if len(pdf) > 1:
                new[1:] = (keys[1:] != keys[:-1]).any(axis=1)
            if prev is not None:
                new[0] = bool((keys[0] != prev).any())
            prev = keys[-1]
            cols = {c: pdf[c].tolist() for c in pdf.columns}
            out = fold.scan(cols, new.tolist())
            if out:
                yield pd.DataFrame(out, columns=names)
        tail = fold.finish()
        if tail:
            yield pd.DataFrame(tail, columns=names)

    return d.mapInPandas(run, schema)


#: Stands for "no timer is armed" where a time in milliseconds is expected.
IDLE = -(2**63)


class TimerRule:
    """When a row arms a timer and when it cancels one.

    A row of which ``arms(value, last)`` is true arms a timer ``delay_ms`` after it, if
    none is armed; any other row cancels an armed one. ``last`` is the value of the key's
    row before, and ``start`` before the first.
    """

    def __init__(self, delay_ms: int, arms: Callable[[float, float], bool], start: float = 0.0):
        self.delay_ms, self.arms, self.start = delay_ms, arms, start

    def after(self, timer: int, t: int, value: float, last: float) -> int:
        """The timer armed after a row at ``t``, if ``timer`` was armed before it."""
        if not self.arms(value, last):
            return IDLE
        return timer if timer >= t else t + self.delay_ms


class _ChunkMap(Fold):
    """Sums up each chunk as a map from the timer after its first row to the timer after its last.

    Entering timers between two bounds fire at the same row and share their fate from
    then on. ``running`` holds such groups with the timer they have now, soonest first,
    ``idle`` those with none. Entering timers at or after the last bound have not fired.
    """

    def __init__(self, key: str, rule: TimerRule):
        self.key, self.rule, self.at = key, rule, None

    def scan(self, cols: dict[str, list], new_group: list[bool]) -> list[tuple]:
        out, rule = [], self.rule
        for k, chunk, t, v, new in zip(cols[self.key], cols[O.CHUNK], cols["ts_ms"], cols["value"], new_group):
            if new:
                out.extend(self.finish())
                self.at, self.first, self.rows, self.last = (k, chunk), (t, v), 1, v
                self.bounds, self.idle, self.running = [IDLE], [0], deque()
                self.open = True
                continue
            self.rows += 1
            if self.open and t > max(self.bounds[-1], self.first[0]):
                self.idle.append(len(self.bounds))
                self.bounds.append(t)
                self.open = t <= self.first[0] + rule.delay_ms
            while self.running and self.running[0][0] < t:
                self._join(self.running.popleft()[1])
            if not rule.arms(v, self.last):
                while self.running:
                    self._join(self.running.popleft()[1])
                if self.open:
                    self.idle.append(len(self.bounds))
                    self.bounds.append(-IDLE - 1)
                    self.open = False
            elif self.idle:
                self.running.append((t + rule.delay_ms, self.idle))
                self.idle = []
            self.last = v
        return out

    def _join(self, group: list[int]) -> None:
        small, large = sorted((self.idle, group), key=len)
        large.extend(small)
        self.idle = large

    def finish(self) -> list[tuple]:
        if self.at is None:
            return []
        leaves = [IDLE] * len(self.bounds)
        for timer, group in self.running:
            for i in group:
                leaves[i] = timer
        # neighbours with one fate need one bound; the first entry is for no timer at all
        ends = [i for i in range(len(leaves)) if i in (0, len(leaves) - 1) or leaves[i] != leaves[i + 1]]
        out = (*self.at, *self.first, self.last, self.rows, [self.bounds[i] for i in ends], [leaves[i] for i in ends])
        self.at = None
        return [out]


class _Entering(Fold):
    """Joins the maps of a key's chunks in order: the timer, last value and rows before each chunk."""

    def __init__(self, key: str, rule: TimerRule):
        self.key, self.rule, self.held = key, rule, None

    def scan(self, cols: dict[str, list], new_group: list[bool]) -> list[tuple]:
        out = []
        names = (self.key, O.CHUNK, "ts_ms", "value", "last", "rows", "bounds", "leaves")
        for (k, chunk, t, v, last, rows, bounds, leaves), new in zip(zip(*[cols[n] for n in names]), new_group):
            if new:
                out.extend(self.finish())
                self.timer, self.last, self.before = IDLE, self.rule.start, 0
            elif self.held:
                out.append((*self.held, False))
            self.held = (k, chunk, self.timer, self.last, self.before)
            timer = self.rule.after(self.timer, t, v, self.last)
            if timer == IDLE:
                timer = leaves[0]
            else:
                timer = next((leave for bound, leave in zip(bounds[1:], leaves[1:]) if timer < bound), timer)
            self.timer, self.last, self.before = timer, last, self.before + rows
        return out

    def finish(self) -> list[tuple]:
        out = [(*self.held, True)] if self.held else []
        self.held = None
        return out


class _Firings(Fold):
    """Walks a chunk from its entering timer. Its first row, a header, holds what enters the chunk."""

    def __init__(self, key: str, rule: TimerRule):
        self.key, self.rule, self.timer, self.ends = key, rule, IDLE, False

    def scan(self, cols: dict[str, list], new_group: list[bool]) -> list[tuple]:
        out, rule = [], self.rule
        for k, t, n, v, part, new in zip(cols[self.key], cols["ts_ms"], cols["seq"], cols["value"], cols["part"], new_group):
            if new:
                out.extend(self.finish())
                self.at, self.timer, self.rows, self.last, self.ends = k, t, n, v, part == _LAST_HEADER
                continue
            if IDLE < self.timer < t:
                out.append((k, self.timer, self.rows, self.last))
            self.timer = rule.after(self.timer, t, v, self.last)
            self.rows += 1
            self.last = v
        return out

    def finish(self) -> list[tuple]:
        return [(self.at, self.timer, self.rows, self.last)] if self.ends and self.timer > IDLE else []


_HEADER, _LAST_HEADER, _ROW = 0, 1, 2


def _in_chunks(df: DataFrame, key: str, chunk_ms: int) -> DataFrame:
    return df.select(key, O.time_chunk(F.col("ts_ms"), chunk_ms).alias(O.CHUNK), "seq", "ts_ms", "value")


def chunk_maps(df: DataFrame, key: str, rule: TimerRule, chunk_ms: int) -> DataFrame:
    """One row for each key and time chunk: how any timer that enters it leaves it.

    ``ts_ms`` and ``value`` are those of the chunk's first row, ``last`` is its last value and
    ``rows`` their number. A timer armed after the first row leaves as the entry of ``leaves``
    at the first of ``bounds`` above it, as itself if none is; the first entry is for no timer.
    """
    kind = df.schema[key].dataType.simpleString()
    return sorted_scan(_in_chunks(df, key, chunk_ms), [key, O.CHUNK], ["ts_ms", "seq"], lambda: _ChunkMap(key, rule),
                       f"{key} {kind}, {O.CHUNK} bigint, ts_ms bigint, value double, last double, rows bigint, "
                       "bounds array<bigint>, leaves array<bigint>")


def timer_firings(df: DataFrame, key: str, rule: TimerRule, chunk_ms: int = O.DEFAULT_CHUNK_MS) -> DataFrame:
    """Every firing of each key's timer, armed and cancelled as ``rule`` says.

    ``df`` has ``key``, ``seq``, ``ts_ms`` and ``value``; rows count in the order of time,
    then ``seq``. A timer still armed after the last row fires too. Columns: the key,
    ``fire_ms``, ``rows``, how many rows of the key came up to then, and ``value``, the last of them.
    """
    kind = df.schema[key].dataType.simpleString()
    d = _in_chunks(df, key, chunk_ms)
    entering = sorted_scan(chunk_maps(df, key, rule, chunk_ms), [key], [O.CHUNK], lambda: _Entering(key, rule),
                           f"{key} {kind}, {O.CHUNK} bigint, ts_ms bigint, value double, seq bigint, ends boolean")
    headers = entering.select(key, O.CHUNK, "seq", "ts_ms", "value",
                              F.when(F.col("ends"), _LAST_HEADER).otherwise(_HEADER).alias("part"))
    return sorted_scan(headers.unionByName(d.withColumn("part", F.lit(_ROW))), [key, O.CHUNK], ["part", "ts_ms", "seq"],
                       lambda: _Firings(key, rule), f"{key} {kind}, fire_ms bigint, rows bigint, value double")


def periodic_count(df: DataFrame, key: str, period_ms: int = 5000, chunk_ms: int = O.DEFAULT_CHUNK_MS) -> DataFrame:
    """Report each key's cumulative row count ``period_ms - 1`` after a row arms a timer.

    A row arriving while no timer is armed arms one; the firing counts the
    key's rows with ``ts_ms`` at or before the timer (never reset). Input needs
    ``seq`` and ``ts_ms``.
    """
    rule = TimerRule(period_ms - 1, lambda value, last: True)
    fired = timer_firings(df.select(key, "seq", "ts_ms", F.lit(0.0).alias("value")), key, rule, chunk_ms)
    return fired.select(key, F.col("fire_ms").alias("report_ms"), F.col("rows").alias("cnt"))


def rising_alerts(df: DataFrame, key: str, duration_ms: int = 10_000, start: float = 0.0,
                  chunk_ms: int = O.DEFAULT_CHUNK_MS) -> DataFrame:
    """Alert when a key's values keep rising for ``duration_ms``.

    A rise arms a timer if none is armed, an equal or lower value cancels it. Null
    values are skipped. The first value is compared with ``start``.
    """
    rule = TimerRule(duration_ms, lambda value, last: value > last, start)
    return timer_firings(df.filter(F.col("value").isNotNull()), key, rule, chunk_ms).select(key, "fire_ms", "value")


def delayed_followups(df: DataFrame, key: str, delay_ms: int = 3000, marker: float = 123.0) -> DataFrame:
    """Pass every row through and add one marker per key and distinct ``ts_ms + delay_ms``.

    Timers of one key at the same time fire once, hence the distinct; it is a
    partial aggregate, so repeated times collapse before the shuffle.
    """
    values = df.select(F.lit("value").alias("kind"), "seq", key, F.col("ts_ms").alias("at_ms"), "value")
    markers = (df.select(key, (F.col("ts_ms") + delay_ms).alias("at_ms")).distinct()
               .select(F.lit("marker").alias("kind"), F.lit(None).cast("bigint").alias("seq"), key,
                       "at_ms", F.lit(marker).alias("value")))
    return values.unionByName(markers)
