"""Streams that keep a small state for each sensor, with timers, in Spark's state store.

Every function takes a streaming DataFrame and returns one. The query that writes it needs the
RocksDB state store (``USE_ROCKSDB``) and a checkpoint, from which state and timers go on
after a stop. A sensor's rows are taken in order of arrival; those of one micro-batch are
sorted in memory, so its size is the bound to set (``maxFilesPerTrigger``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from eventlake.functions.time import millis_ts

#: The setting, and its value, that a session needs for these streams.
USE_ROCKSDB = ("spark.sql.streaming.stateStore.providerClass",
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def _by_arrival(rows: Iterator[pd.DataFrame]) -> pd.DataFrame:
    return pd.concat(list(rows), ignore_index=True).sort_values(["arrived_us", "seq"], ignore_index=True)


class _TtlCounter(StatefulProcessor):
    """Counts a key's rows and starts again at one when ``ttl_us`` passed since the last arrival."""

    def __init__(self, ttl_us: int):
        self.ttl_us = ttl_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("count", "arrived_us bigint, cnt bigint")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        d = _by_arrival(rows)
        last, count = self.state.get() if self.state.exists() else (None, 0)
        gaps = np.diff(d["arrived_us"], prepend=d["arrived_us"][0] - self.ttl_us if last is None else last)
        place = np.arange(1, len(d) + 1)
        # rows before the first restart go on from the stored count
        start = np.maximum.accumulate(np.where(gaps >= self.ttl_us, place, 0))
        cnt = np.where(start > 0, place - start + 1, count + place)
        self.state.update((int(d["arrived_us"].iloc[-1]), int(cnt[-1])))
        yield pd.DataFrame({"seq": d["seq"], "id": key[0], "cnt": cnt})

    def close(self) -> None:
        pass


class _Jumps(StatefulProcessor):
    """Compares each value with the key's value before, over micro-batches."""

    def __init__(self, limit: float):
        self.limit = limit

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("last", "value double")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        d = _by_arrival(rows)
        d["prev_value"] = d["value"].shift(fill_value=self.state.get()[0] if self.state.exists() else np.nan)
        self.state.update((float(d["value"].iloc[-1]),))
        d["id"] = key[0]
        yield d.loc[(d["value"] - d["prev_value"]).abs() > self.limit, ["seq", "id", "prev_value", "value"]]

    def close(self) -> None:
        pass


class _Followups(StatefulProcessor):
    """Passes rows through and sets a timer for each; equal timers of a key are one and fire once."""

    def __init__(self, delay_ms: int, marker: float):
        self.delay_ms, self.marker = delay_ms, marker

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        for d in rows:
            for t in d["ts_ms"].unique():
                self.handle.registerTimer(int(t) + self.delay_ms)
            yield pd.DataFrame({"kind": "value", "seq": d["seq"].astype("Int64"), "id": key[0], "at_ms": d["ts_ms"], "value": d["value"]})

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        at = expiredTimerInfo.getExpiryTimeInMs()
        yield pd.DataFrame({"kind": ["marker"], "seq": pd.array([None], "Int64"), "id": [key[0]], "at_ms": [at], "value": [self.marker]})

    def close(self) -> None:
        pass


def ttl_counter(readings: DataFrame, ttl_ms: int = 5_000) -> DataFrame:
    """Each reading with its sensor's running count, which restarts once ``ttl_ms`` passed since the last arrival."""
    rows = readings.select("id", "seq", F.unix_micros("ingest_time").alias("arrived_us"))
    return rows.groupBy("id").transformWithStateInPandas(
        _TtlCounter(1_000 * ttl_ms), "seq bigint, id bigint, cnt bigint", "Append", "None")


def jump_alerts(readings: DataFrame, limit: float = 10.0) -> DataFrame:
    """Readings that differ from their sensor's reading before by more than ``limit``; nulls are skipped."""
    rows = readings.filter(F.col("value").isNotNull()).select("id", "seq", F.unix_micros("ingest_time").alias("arrived_us"), "value")
    return rows.groupBy("id").transformWithStateInPandas(
        _Jumps(limit), "seq bigint, id bigint, prev_value double, value double", "Append", "None")


def delayed_followups(readings: DataFrame, delay_ms: int = 3_000, marker: float = 123.0, late: str = "2 seconds") -> DataFrame:
    """Every reading, and a marker for its sensor when event time has moved ``delay_ms`` past it.

    The watermark trails the largest event time by ``late``; readings behind it are dropped.
    """
    rows = readings.select("id", "seq", "ts_ms", "value", millis_ts("ts_ms").alias("event_time")).withWatermark("event_time", late)
    return rows.groupBy("id").transformWithStateInPandas(
        _Followups(delay_ms, marker), "kind string, seq bigint, id bigint, at_ms bigint, value double", "Append", "EventTime")
