"""Streams with keyed state and timers give what the batch jobs give, also over a stop."""

from __future__ import annotations

import os

import pytest

from eventlake.plans import rolling, timers
from eventlake.streaming import keyed_state
from eventlake.streaming.jobs import readings_stream, run_to_end
from tests.oracle import assert_same
from tests.test_histories import _base, _folders, _land

#: Made-up readings that only push the watermark on have this sensor id.
PUSH = -1


@pytest.fixture()
def rocksdb(spark):
    spark.conf.set(*keyed_state.USE_ROCKSDB)
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.unset(keyed_state.USE_ROCKSDB[0])
    spark.conf.set("spark.sql.shuffle.partitions", "8")


@pytest.mark.parametrize("stream_job,batch_job", [
    (keyed_state.ttl_counter, rolling.ttl_counter), (keyed_state.jump_alerts, rolling.jump_alerts),
    (lambda r: keyed_state.delayed_followups(r, late="7 hours"), timers.delayed_followups),
], ids=["ttl_counter", "jump_alerts", "delayed_followups"])
def test_state_goes_on_after_a_stop(spark, rocksdb, stream_job, batch_job):
    landed, src, out, checkpoint = _folders("landed", "in", "out", "checkpoint")
    os.makedirs(landed)
    os.makedirs(src)
    _land("readings", landed, 2, ["ingest_time", "seq"])
    for names in (["0.parquet"], ["1.parquet", "2.parquet"]):
        for name in names:
            os.rename(os.path.join(landed, name), os.path.join(src, name))
        query = stream_job(readings_stream(spark, src, 1)).writeStream.option("checkpointLocation", checkpoint)
        run_to_end(query.trigger(availableNow=True).start(out))
    assert_same(spark.read.parquet(out).filter(f"id <> {PUSH}"), batch_job(spark, _base()).toPandas())
