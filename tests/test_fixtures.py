"""Small hand-made reading tables with known results, run through the jobs themselves.

Every table here is made up for the test: sensor ids 1 to 4, values chosen so
that window sums, ties, spikes and late arrivals are easy to check by hand.
"""

from __future__ import annotations

import os
import re
import tempfile
from datetime import datetime, timedelta, timezone

import pytest

from eventlake.plans import episodes, joins, lateness, patterns, relational, rolling, windows

ARRIVAL0 = datetime(2026, 1, 1, tzinfo=timezone.utc)
READING_SCHEMA = "seq bigint, id bigint, name string, value double, ts_ms bigint, ingest_time timestamp"


def _table(spark, rows, name="readings", folder=None):
    """rows: (id, value, ts_ms) in arrival order; seq and ingest_time follow that order."""
    folder = folder or tempfile.mkdtemp(prefix="fixture-")
    data = [(i + 1, r[0], f"sensor{r[0]}", float(r[1]), int(r[2]), ARRIVAL0 + timedelta(seconds=i))
            for i, r in enumerate(rows)]
    spark.createDataFrame(data, READING_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


# ---------------------------------------------------------------- window readings
T0 = 1_640_966_400_000


@pytest.fixture(scope="module")
def window_readings(spark):
    rows = [(1, 9 + s, T0 + 1000 * s) for s in range(1, 14)] + [(2, 10, T0 + 1000), (2, 11, T0 + 2000),
                                                                   (3, 10, T0 + 1000)]
    return _table(spark, rows)


def _ends(df, end_col, value_col, sensor):
    return sorted((int((r[end_col].timestamp() * 1000 - T0) / 1000), r[value_col])
                  for r in df.filter(f"id = {sensor}").collect())


def test_tumbling_sums(spark, window_readings):
    out = windows.tumbling_window_stats(spark, window_readings)
    assert _ends(out, "window_end", "sum_value", 1) == [(5, 46), (10, 80), (15, 82)]
    assert _ends(out, "window_end", "sum_value", 2) == [(5, 21)]


def test_sliding_sums(spark, window_readings):
    out = windows.sliding_window_stats(spark, window_readings)
    assert _ends(out, "window_end", "sum_value", 1) == [(5, 46), (10, 126), (15, 162), (20, 82)]
    assert _ends(out, "window_end", "sum_value", 3) == [(5, 10), (10, 10)]


def test_cumulative_sums(spark, window_readings):
    out = windows.cumulative_window_stats(spark, window_readings)
    assert _ends(out, "step_end", "sum_value", 1) == [(5, 46), (10, 126), (15, 82), (20, 82)]
    assert _ends(out, "step_end", "sum_value", 2) == [(5, 21), (10, 21)]


def test_sliding_count_means(spark, window_readings):
    out = windows.sliding_count_avg(spark, window_readings)
    got = [r["avg_value"] for r in out.filter("id = 1").orderBy("seq").collect()]
    assert got == [10.5, 11.5, 12.5, 13.5, 14.5, 16.5]
    assert [r["avg_value"] for r in out.filter("id = 2").collect()] == [10.5]
    assert out.filter("id = 3").count() == 0


def test_window_top_counts(spark, window_readings):
    out = windows.window_top_sensors(spark, window_readings)
    got = sorted((int((r["window_end"].timestamp() * 1000 - T0) / 1000), r["row_num"], r["id"], r["cnt"])
                 for r in out.collect())
    assert got == [(5, 1, 1, 4), (5, 2, 2, 2), (10, 1, 1, 5), (15, 1, 1, 4)]


# ---------------------------------------------------------------- general readings


@pytest.fixture(scope="module")
def general_readings(spark):
    rows = []
    for k, t in enumerate((0, 10, 20, 30)):
        for i in (1, 2, 3, 4):
            v = (10 * i + 0.1, 110 * i + 1.1, 10 * i + 1.1, 110 * i + 1.1)[k]
            rows.append((i, round(v, 1), T0 + 1000 * t))
    return _table(spark, rows)


def test_group_max(spark, general_readings):
    out = relational.group_max_count(spark, general_readings)
    assert _rows(out, "id", "max_value") == [(1, 111.1), (2, 221.1), (3, 331.1), (4, 441.1)]


def test_running_leader_first_to_reach_keeps_the_lead(spark, general_readings):
    out = rolling.running_leader(spark, general_readings).orderBy("seq").collect()
    assert (out[-1]["leader_id"], out[-1]["leader_cnt"]) == (1, 4)


def test_jump_alerts_count(spark, general_readings):
    assert rolling.jump_alerts(spark, general_readings).count() == 12


def test_changelog_for_first_sensor(spark, general_readings):
    out = rolling.aggregate_changelog(spark, general_readings)
    assert out.count() == 12
    got = [(r["op"], r["max_value"]) for r in out.filter("id = 1").orderBy("seq", _retraction_first()).collect()]
    assert got == [("+I", 10.1), ("-U", 10.1), ("+U", 111.1)]


def _retraction_first():
    from pyspark.sql import functions as F
    return F.when(F.col("op") == "-U", 0).otherwise(1)


def test_top_values_with_ties(spark, general_readings):
    out = relational.top_values(spark, general_readings)
    assert _rows(out.filter("id = 1"), "rnk", "value") == [(1, 111.1), (2, 111.1)]


def test_top_values_demotes_old_maximum(spark):
    folder = _table(spark, [(1, 1, T0), (1, 2, T0 + 1), (1, 3, T0 + 2)])
    assert _rows(relational.top_values(spark, folder), "rnk", "value") == [(1, 3.0), (2, 2.0)]


def test_split_high_low(spark, general_readings):
    out = relational.split_high_low(spark, general_readings)
    assert _rows(out.groupBy("route").count(), "route", "count") == [("high", 12), ("low", 4)]


# ---------------------------------------------------------------- spike pattern


def test_spike_patterns(spark):
    rows = [(1, 10, 0), (1, 111, 1000), (1, 1111, 2000), (1, 11, 3000),
            (2, 20, 0), (2, 221, 1000), (2, 2221, 2000), (2, 21, 3000),
            (3, 30, 0), (3, 331, 1000), (3, 31, 3000), (3, 3331, 2000),
            (4, 40, 0), (4, 441, 1000)]
    folder = _table(spark, [(i, v, T0 + t) for i, v, t in rows])
    full = patterns.spike_pattern_matches(spark, folder)
    assert _rows(full, "id", "start_value", "first_spike", "spikes", "end_value") == [
        (1, 10.0, 111.0, 2, 11.0), (2, 20.0, 221.0, 2, 21.0), (3, 30.0, 331.0, 2, 31.0)]
    timed_out = patterns.timed_out_spikes(spark, folder)
    assert _rows(timed_out, "id", "start_value", "first_spike", "spikes") == [(4, 40.0, 441.0, 1)]


# ---------------------------------------------------------------- watermark and lateness
T5 = 1_640_000_000_000


def test_event_window_max_drops_rows_after_firing(spark):
    arrivals = [(11, 1), (12, 2), (13, 3), (14, 4), (15, 5), (16, 6), (22, 12), (117, 7), (118, 8), (119, 9),
                (20, 10), (21, 11), (23, 13), (25, 15), (27, 17), (29, 19), (30, 20), (31, 21), (32, 22)]
    folder = _table(spark, [(1, v, T5 + 1000 * s) for v, s in arrivals])
    out = lateness.event_window_max(spark, folder)
    assert sorted(r["value"] for r in out.collect()) == [16.0, 29.0, 32.0]


def test_late_firings_and_side_output(spark):
    arrivals = [(11, 1), (12, 2), (13, 3), (14, 4), (15, 5), (16, 6), (19, 9), (20, 10), (22, 12), (23, 1),
                (18, 8), (24, 9), (25, 15), (26, 7)]
    folder = _table(spark, [(1, v, T5 + 1000 * s) for v, s in arrivals])
    out = lateness.late_window_max(spark, folder).orderBy("window_start", "firing").collect()
    assert [(int((r["window_start"].timestamp() * 1000 - T5) / 1000), r["firing"], r["late"], r["value"])
            for r in out] == [(0, 0, False, 19.0), (0, 1, True, 23.0), (0, 2, True, 23.0), (0, 3, True, 24.0),
                              (10, 0, False, 25.0)]
    side = lateness.late_readings_side_output(spark, folder).collect()
    assert [(r["value"], r["ts_ms"] - T5) for r in side] == [(26.0, 7000)]


# ---------------------------------------------------------------- two-stream joins


def test_window_join_and_left_join(spark):
    folder = _table(spark, [(1, 10, T5)])
    _table(spark, [(1, 20, T5), (1, 30, T5)], name="sub_readings", folder=folder)
    assert sorted(r["value"] for r in joins.window_join(spark, folder).collect()) == [30.0, 40.0]
    lonely = _table(spark, [(1, 10, T5)])
    _table(spark, [(2, 5, T5)], name="sub_readings", folder=lonely)
    assert _rows(joins.window_left_join(spark, lonely), "value", "ts_ms") == [(0.0, T5)]


def test_interval_join_pairs(spark):
    folder = _table(spark, [(1, 10, T5 + 1000), (1, 11, T5 + 2000)])
    _table(spark, [(1, v, T5 + 1000 * s) for v, s in ((11, 0), (12, 3), (11, 6), (11, 7))],
           name="sub_readings", folder=folder)
    out = joins.interval_join(spark, folder)
    assert out.count() == 7
    assert out.filter("left_seq = 1 AND right_seq = 4").count() == 0


def test_cogroup_and_timed_master_detail(spark):
    folder = _table(spark, [(1, 30, T5)])
    _table(spark, [(1, 10, T5), (1, 20, T5)], name="sub_readings", folder=folder)
    g = joins.window_cogroup(spark, folder).collect()
    assert [(r["master_value"], list(r["detail_seqs"])) for r in g] == [(30.0, [1, 2])]
    t = joins.timed_master_detail(spark, folder).collect()
    assert [(r["fire_ms"] - T5, r["master_seq"], list(r["detail_seqs"])) for r in t] == [(5000, 1, [1, 2])]


def test_as_of_join_finds_the_range_in_force_for_any_bucket_width(spark):
    from pyspark.sql import functions as F

    from eventlake.operators import joins as J
    events = spark.createDataFrame([(i, 1000 * i) for i in range(200)], "seq bigint, ts_ms bigint")
    rules = spark.createDataFrame([(1, 5000, 1.0), (2, 5000, 2.0), (3, 77_000, 3.0), (4, 150_500, 4.0)],
                                  "rule_id bigint, ts_ms bigint, threshold double")
    ranges = J.validity_ranges(rules, "ts_ms", "rule_id").select("rule_id", "valid_from", "valid_to")
    first = rules.agg(F.min("ts_ms").alias("valid_to")).select(
        F.lit(None).cast("bigint").alias("rule_id"), F.lit(None).cast("bigint").alias("valid_from"), "valid_to")
    ranges = ranges.unionByName(first)
    in_force = lambda s: None if s < 5 else 2 if s < 77 else 3 if s < 151 else 4
    for width in (7000, 86_400_000):
        joined = J.as_of_join(events, ranges, "ts_ms", bucket_ms=width)
        assert sorted(map(tuple, joined.select("seq", "rule_id").collect())) == [(s, in_force(s)) for s in range(200)]
        assert "NestedLoop" not in joined._jdf.queryExecution().toString()
    assert J.as_of_join(events.limit(0), ranges, "ts_ms").count() == 0


def test_sliding_average_sorts_no_copies_of_a_row(spark, window_readings):
    plan = windows.sliding_count_avg(spark, window_readings)._jdf.queryExecution().executedPlan().toString()
    # what is sorted for the nine earlier values are the columns themselves
    assert "lag(value#" in plan and not re.search(r"AS _w\d+#", plan)


def test_sliding_average_skips_nulls_and_keeps_repeats(spark):
    folder = tempfile.mkdtemp(prefix="fixture-")
    values = [None, None, 1.0, 1.0, None, 4.0]
    data = [(i, 1, None, v, T0, ARRIVAL0) for i, v in enumerate(values)]
    spark.createDataFrame(data, READING_SCHEMA).write.parquet(os.path.join(folder, "readings.parquet"))
    assert _rows(windows.sliding_count_avg(spark, folder), "seq", "avg_value") == [(1, None), (3, 1.0), (5, 2.0)]
