"""The chunked scans give the same answers when every key is cut into many small chunks.

At test scale each key fits in one chunk, so this suite shrinks the chunk
target to a few dozen rows and reruns the ordered jobs against their
reference SQL on the table copy with nulls, repeats and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from eventlake.operators import ordering
from eventlake.plans import episodes, joins, lateness, loads, patterns, rolling, timers, windows
from tests.conftest import data_root
from tests.oracle import assert_same, duckdb_result

JOBS = [
    (rolling, "rolling_max"), (rolling, "rolling_max_row"), (rolling, "running_leader"),
    (rolling, "running_row_count"), (rolling, "aggregate_changelog"), (rolling, "moving_average"),
    (rolling, "ttl_counter"), (rolling, "keyed_profile"), (rolling, "jump_alerts"),
    (rolling, "streaming_word_count"), (windows, "session_window_stats"), (windows, "count_window_stats"),
    (windows, "sliding_count_avg"), (lateness, "late_window_max"), (lateness, "event_window_max"),
    (patterns, "spike_pattern_matches"), (patterns, "timed_out_spikes"), (patterns, "relaxed_spike_matches"),
    (patterns, "absence_matches"), (patterns, "repeated_spikes"), (timers, "periodic_count"),
    (joins, "timed_master_detail"), (joins, "dynamic_threshold_filter"), (episodes, "spike_episodes"),
    (episodes, "unconfirmed_spikes"), (episodes, "threshold_alarm_log"),
]


@pytest.fixture()
def small_chunks(monkeypatch):
    monkeypatch.setattr(ordering, "TARGET_CHUNK_ROWS", 50)
    yield


@pytest.mark.parametrize("mod,name", JOBS, ids=[n for _, n in JOBS])
def test_many_chunks_match_reference(spark, small_chunks, mod, name):
    base = os.path.join(data_root(), "odd")
    got = getattr(mod, name)(spark, base)
    assert_same(got, duckdb_result(base, getattr(mod, name.upper() + "_SQL")))
    widths = [w for k, w in ordering._WIDTHS.items() if k[0] == base and k[-1] == 50]
    assert widths and max(widths) < 24 * 3_600_000


def test_many_chunks_batched_delivery(spark, small_chunks):
    base = os.path.join(data_root(), "odd")
    out = loads.batched_delivery(spark, base).toPandas()
    sizes = out.groupby(["shard", "group_no"]).size().reset_index(name="n")
    last = sizes.groupby("shard")["group_no"].transform("max")
    assert (sizes.loc[sizes["group_no"] < last, "n"] == 10).all()
