"""Streams of episodes, versions, visits and unified readings give what the batch jobs give, across restarts."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventlake.plans import cdc, episodes, unified, visits
from eventlake.sinks.tables import latest_snapshot
from eventlake.streaming import histories
from eventlake.streaming.jobs import readings_stream, run_to_end
from tests.conftest import data_root
from tests.oracle import assert_same

ONCE = {"availableNow": True}
#: Longer than any reading of the tables is late.
DELAY_MS = 7 * 3_600_000


def _base() -> str:
    return os.path.join(data_root(), "odd")


def _land(table: str, folder: str, parts: int, order: list[str]) -> None:
    """Write a table as files that arrive one after the other, and a last row made up to push the watermark on."""
    t = pq.read_table(os.path.join(_base(), f"{table}.parquet"))
    df = t.to_pandas().sort_values(order).reset_index(drop=True)
    last = df.iloc[:1].copy()
    last["id"], last["ts_ms"], last["seq"] = -1, 4_000_000_000_000, -1
    size = -(-len(df) // parts)
    for i, part in enumerate([*(df.iloc[k * size:(k + 1) * size] for k in range(parts)), last]):
        pq.write_table(pa.Table.from_pandas(part, schema=t.schema, preserve_index=False), os.path.join(folder, f"{i}.parquet"))


def _folders(*names: str) -> list[str]:
    root = tempfile.mkdtemp(prefix="histories-")
    return [os.path.join(root, n) for n in names]


def test_episodes_on_a_stream(spark):
    src, out, state, checkpoint = _folders("in", "out", "state", "checkpoint")
    os.makedirs(src)
    _land("readings", src, 3, ["ingest_time", "seq"])
    run_to_end(histories.spike_episodes(readings_stream(spark, src, 1), out, state, checkpoint, DELAY_MS, ONCE))
    assert_same(spark.read.parquet(out).drop("batch"), episodes.spike_episodes(spark, _base()).toPandas())


def test_unconfirmed_spikes_on_two_streams(spark):
    first, second, out, state, checkpoint = _folders("first", "second", "out", "state", "checkpoint")
    for table, folder in (("readings", first), ("sub_readings", second)):
        os.makedirs(folder)
        _land(table, folder, 2, ["ts_ms", "seq"])
    streams = [readings_stream(spark, f, 1) for f in (first, second)]
    run_to_end(histories.unconfirmed_spikes(*streams, out, state, checkpoint, DELAY_MS, ONCE))
    assert_same(spark.read.parquet(out).drop("batch"), episodes.unconfirmed_spikes(spark, _base()).toPandas())


def test_version_history_goes_on_after_a_stop(spark):
    src, table, checkpoint = _folders("in", "table", "checkpoint")
    os.makedirs(src)
    changes = spark.read.parquet(os.path.join(_base(), "changes.parquet"))
    users = changes.filter("source.db = 'appdb' AND source.`table` = 'user'")
    rows = users.orderBy("source.file", "source.pos", "source.row").toArrow()
    at = [(r["file"], r["pos"], r["row"]) for r in rows["source"].to_pylist()]
    cut = next(i for i in range(len(at) // 2, len(at)) if at[i] != at[i - 1])

    def run():
        stream = spark.readStream.schema(changes.schema).option("maxFilesPerTrigger", 1).parquet(src)
        run_to_end(histories.version_history(stream, table, checkpoint, ONCE))

    pq.write_table(rows.slice(0, cut), os.path.join(src, "0.parquet"))
    run()
    # the second delivery repeats part of the first
    pq.write_table(rows.slice(cut // 2), os.path.join(src, "1.parquet"))
    run()
    image = changes.schema["after"].dataType.simpleString()
    expected = cdc.user_version_history(spark, _base())
    assert_same(histories.read_version_history(spark, table, image), expected.toPandas())
    # a second attempt at the last batch, with its mark gone as after a stop
    aside = tempfile.mkdtemp(prefix="histories-")
    for name in (f"{table}/last/_done/v=1", f"{checkpoint}/commits/1", f"{checkpoint}/commits/.1.crc"):
        shutil.move(name, aside)
    run()
    assert_same(histories.read_version_history(spark, table, image), expected.toPandas())
    assert expected.filter(F.col("valid_to") != cdc.OPEN_END).count() > 0


def _halves(table: str, folder: str, half: int) -> None:
    os.makedirs(folder, exist_ok=True)
    t = pq.read_table(os.path.join(_base(), f"{table}.parquet"))
    middle = t.num_rows // 2
    pq.write_table(t.slice(0, middle) if half == 0 else t.slice(middle), os.path.join(folder, f"{half}.parquet"))


def _stream(spark, table: str, folder: str):
    return spark.readStream.schema(spark.read.parquet(os.path.join(_base(), f"{table}.parquet")).schema).parquet(folder)


def test_daily_visits_grow_with_the_messages(spark):
    src, table, rejected, checkpoint = _folders("in", "table", "rejected", "checkpoint")
    for half in (0, 1):
        _halves("messages", src, half)
        run_to_end(histories.daily_visits(_stream(spark, "messages", src), table, rejected, checkpoint, ONCE))
    assert_same(histories.read_daily_visits(spark, table), visits.site_daily_visits(spark, _base()).toPandas())


def test_unified_readings_grow_with_lines_and_messages(spark):
    lines, messages, table, rejected, checkpoint = _folders("lines", "messages", "table", "rejected", "checkpoint")
    for half in (0, 1):
        _halves("reading_lines", lines, half)
        _halves("messages", messages, half)
        run_to_end(histories.unified_readings(_stream(spark, "reading_lines", lines), _stream(spark, "messages", messages),
                                              table, rejected, checkpoint, ONCE))
    got = latest_snapshot(spark, table, histories.READINGS_TABLE_SCHEMA)[1]
    assert_same(got, unified.unified_reading_table(spark, _base()).toPandas())
    counted = got.agg(F.sum(F.expr("file_lines + csv_messages + json_messages"))).first()[0]
    deliveries = (spark.read.parquet(f"{_base()}/reading_lines.parquet").count()
                  + spark.read.parquet(f"{_base()}/messages.parquet").filter("topic IN ('sensor_csv', 'sensor_json')").count())
    assert counted + spark.read.parquet(rejected).count() == deliveries


def test_a_stopped_publisher_goes_on_in_log_order(spark):
    (state,) = _folders("state")
    received: dict[int, list[str]] = {}

    def send(part, number):
        assert part.rdd.getNumPartitions() == 1
        received[number] = [r.value for r in part.collect()]
        if number == 2 and len(received) == 3 and not stopped:
            stopped.append(number)
            raise ConnectionError("made up for the test: the topic is gone after the part was sent")

    stopped: list[int] = []
    expected = [r.value for r in cdc.cdc_history_publish(spark, _base()).orderBy("file", "pos", "row", "image").collect()]
    size = len(expected) // 6
    with pytest.raises(ConnectionError):
        cdc.publish_history(spark, _base(), "history", send, state, size)
    assert cdc.publish_history(spark, _base(), "history", send, state, size) >= 3
    assert [v for n in sorted(received) for v in received[n]] == expected
    assert cdc.publish_history(spark, _base(), "history", send, state, size) == 0
