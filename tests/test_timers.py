"""Timer jobs against direct step-by-step loops over each sensor's rows."""

from __future__ import annotations

import os
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventlake.operators import timers as operators
from eventlake.plans import timers
from tests.conftest import data_root


def rising_alerts_by_loop(readings: pd.DataFrame) -> set[tuple]:
    out = set()
    r = readings[readings["value"].notna()].sort_values(["id", "ts_ms", "seq"])
    for key, g in r.groupby("id", sort=False):
        last, timer = 0.0, None
        for t, v in zip(g["ts_ms"], g["value"]):
            if timer is not None and t > timer:
                out.add((key, timer, last))
                timer = None
            if v > last:
                if timer is None:
                    timer = t + 10_000
            else:
                timer = None
            last = v
        if timer is not None:
            out.add((key, timer, last))
    return out


def periodic_count_by_loop(readings: pd.DataFrame) -> set[tuple]:
    out = set()
    r = readings.sort_values(["id", "ts_ms", "seq"])
    for key, g in r.groupby("id", sort=False):
        ts = g["ts_ms"].tolist()
        timer, seen = None, 0
        for t in ts:
            if timer is not None and t > timer:
                out.add((key, timer, seen))
                timer = None
            if timer is None:
                timer = t + 4999
            seen += 1
        if timer is not None:
            out.add((key, timer, seen))
    return out


def _readings(folder: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(data_root(), folder, "readings.parquet"))


def test_rising_alerts_matches_loop(spark):
    for folder in ("sf0.001", "odd"):
        got = {tuple(r) for r in timers.rising_alerts(spark, os.path.join(data_root(), folder)).collect()}
        assert got == rising_alerts_by_loop(_readings(folder))


def test_periodic_count_matches_loop(spark):
    for folder in ("sf0.001", "odd"):
        got = {tuple(r) for r in timers.periodic_count(spark, os.path.join(data_root(), folder)).collect()}
        assert got == periodic_count_by_loop(_readings(folder))


def test_rising_alerts_first_reading_not_positive_arms_nothing(spark):
    rows = [(1, 1, 0, -5.0), (2, 1, 1000, -4.0), (3, 1, 20_000, -3.0), (4, 2, 0, 1.0)]
    df = spark.createDataFrame(rows, "seq bigint, id bigint, ts_ms bigint, value double")
    from eventlake.operators.timers import rising_alerts
    got = sorted(tuple(r) for r in rising_alerts(df, "id").collect())
    # id 1: -5 <= 0 arms nothing, -4 > -5 arms at 11000 which fires before 20000
    assert got == [(1, 11_000, -4.0), (1, 30_000, -3.0), (2, 10_000, 1.0)]


@pytest.mark.parametrize("chunk_ms", [700, 20_000, 10_000_000])
def test_busy_sensors_match_the_loop_whatever_the_chunks(spark, chunk_ms):
    """Sensors without a pause as long as the timer: one steady, one that nearly always rises, one at random."""
    rng, rows, t = random.Random(3), [], 0
    for i in range(2_000):
        t += rng.choice([0, 1, 300, 999, 2_500])
        rows += [(3 * i, 1, 1_000 * i, float(i % 700)), (3 * i + 1, 2, t, i + 0.5 if i % 40 else -1.0),
                 (3 * i + 2, 3, t, rng.random())]
    readings = pd.DataFrame(rows, columns=["seq", "id", "ts_ms", "value"])
    df = spark.createDataFrame(readings)
    counts = {tuple(r) for r in operators.periodic_count(df, "id", chunk_ms=chunk_ms).collect()}
    assert counts == periodic_count_by_loop(readings)
    alerts = {tuple(r) for r in operators.rising_alerts(df, "id", chunk_ms=chunk_ms).collect()}
    assert alerts == rising_alerts_by_loop(readings) and len(alerts) > 100


def test_one_busy_sensor_uses_many_tasks(spark):
    """The rows of one sensor lie in several partitions, none of which holds over half of them."""
    small = "spark.sql.adaptive.coalescePartitions.enabled"  # would join the partitions of so few rows
    spark.conf.set(small, "false")
    df = spark.range(20_000).selectExpr("id AS seq", "1L AS id", "1000 * id AS ts_ms", "0D AS value")
    rule = operators.TimerRule(4_999, lambda value, last: True)
    maps = operators.chunk_maps(df, "id", rule, chunk_ms=200_000)
    tasks = [r.n for r in maps.groupBy(F.spark_partition_id()).agg(F.sum("rows").alias("n")).collect()]
    spark.conf.unset(small)
    assert len(tasks) >= 6 and max(tasks) <= 10_000 and sum(tasks) == 20_000
