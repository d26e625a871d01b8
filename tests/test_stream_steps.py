"""Deliveries and keyed loads of streams: stopped and restarted, they end as the batch jobs do."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from eventlake.plans import loads as LP
from eventlake.plans import relational as LR
from eventlake.plans import rolling as RP
from eventlake.plans import topics as TP
from eventlake.sinks import tables as ST
from eventlake.streaming import jobs as SJ
from tests.conftest import data_root
from tests.oracle import assert_same

BASE = os.path.join(data_root(), "sf0.001")
ONCE = {"availableNow": True}
STATE_SCHEMA = "id bigint, name string, value decimal(10,2), time bigint"


@pytest.fixture
def root():
    return tempfile.mkdtemp(prefix="stream-steps-")


def run_with_restart(spark, root, table, order, start):
    """Run ``start`` over the first two thirds of a table, then again when the rest has landed."""
    src = os.path.join(root, "in")
    os.makedirs(src)
    t = pq.read_table(os.path.join(BASE, f"{table}.parquet"))
    t = t.sort_by([(c, "ascending") for c in order])
    size = -(-t.num_rows // 3)
    schema = spark.read.parquet(os.path.join(BASE, f"{table}.parquet")).schema
    for parts in ((0, 1), (2,)):
        for i in parts:
            pq.write_table(pa.table(t.slice(i * size, size)), os.path.join(src, f"part-{i}.parquet"))
        SJ.run_to_end(start(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)))


def stored(spark, table, *columns):
    return spark.read.parquet(os.path.join(BASE, f"{table}.parquet")).select(*columns)


@pytest.mark.parametrize("update_cols, batch_job", [
    (None, LP.keyed_upsert_latest), (["value", "time"], LP.upsert_keep_first_name)])
def test_upserts_start_from_the_stored_table(spark, root, update_cols, batch_job):
    table, ckpt = os.path.join(root, "table"), os.path.join(root, "ckpt")
    initial = stored(spark, "sensor_state", "id", "name", "value", "time")
    run_with_restart(spark, root, "readings", ["ingest_time", "seq"], lambda s: SJ.keyed_upsert(
        s, table, ckpt, ONCE, initial=initial, update_cols=update_cols))
    assert_same(ST.latest_snapshot(spark, table, STATE_SCHEMA)[1], batch_job(spark, BASE).toPandas())


def test_minute_statistics_count_no_reading_twice(spark, root):
    table, ckpt = os.path.join(root, "table"), os.path.join(root, "ckpt")
    run_with_restart(spark, root, "readings", ["ingest_time", "seq"],
                     lambda s: SJ.sensor_minute_stats(s, table, ckpt, ONCE))
    assert_same(SJ.read_minute_stats(spark, table), LP.sensor_minute_stats_upsert(spark, BASE).toPandas())


def test_scores_are_loaded_or_set_aside(spark, root):
    table, bad, ckpt = (os.path.join(root, x) for x in ("table", "bad", "ckpt"))
    initial = stored(spark, "score_board", "score", "name")
    run_with_restart(spark, root, "messages", ["msg_time", "offset"],
                     lambda s: SJ.score_load(s, table, bad, ckpt, initial, ONCE))
    assert_same(ST.latest_snapshot(spark, table, "score int, name string")[1],
                TP.score_distinct_load(spark, BASE).toPandas())
    log = stored(spark, "messages", "*").filter("topic = 'score_json'")
    assert spark.read.parquet(bad).count() == TP.score_rows(log)[1].count() > 0


def test_csv_messages_are_republished_as_json_or_set_aside(spark, root):
    out, bad, ckpt = (os.path.join(root, x) for x in ("out", "bad", "ckpt"))
    run_with_restart(spark, root, "messages", ["msg_time", "offset"], lambda s: SJ.csv_to_json_topic(
        s, lambda m, n: ST.append_once(m, n, out), "readings_json", bad, ckpt, trigger=ONCE))
    sent = spark.read.parquet(out).collect()
    assert {m.topic for m in sent} == {"readings_json"}
    got = sorted((json.loads(m.value)["did"], json.loads(m.value)["time"]) for m in sent)
    assert got == sorted((r.did, r.time) for r in TP.csv_topic_to_json_topic(spark, BASE).collect())
    log = stored(spark, "messages", "*").filter("topic = 'sensor_csv'")
    assert spark.read.parquet(bad).count() == TP.csv_to_json_rows(log, 1000)[1].count() > 0


def test_every_value_reaches_the_hash_in_order(spark, root):
    out, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")
    run_with_restart(spark, root, "readings", ["ingest_time", "seq"],
                     lambda s: SJ.value_changes(s, lambda e, n: ST.append_once(e, n, out), ckpt, ONCE))
    sent = spark.read.parquet(out)
    assert sent.count() == stored(spark, "readings", "value").filter("value IS NOT NULL").count()
    last = sent.groupBy("field").agg(F.max_by("value", F.struct("batch", "ingest_time", "seq")).alias("value"))
    assert_same(last, LP.latest_value_hash(spark, BASE).toPandas())


def test_high_and_low_readings_go_to_two_tables(spark, root):
    high, low, ckpt = (os.path.join(root, x) for x in ("high", "low", "ckpt"))
    run_with_restart(spark, root, "readings", ["ingest_time", "seq"],
                     lambda s: SJ.split_high_low(s, high, low, ckpt, trigger=ONCE))
    got = spark.read.parquet(high).withColumn("route", F.lit("high")).unionByName(
        spark.read.parquet(low).withColumn("route", F.lit("low"))).drop("batch")
    assert_same(got, LR.split_high_low(spark, BASE).toPandas())


def test_the_row_count_goes_on_after_a_restart(spark, root):
    out, state, ckpt = (os.path.join(root, x) for x in ("out", "state", "ckpt"))
    run_with_restart(spark, root, "readings", ["ingest_time", "seq"],
                     lambda s: SJ.row_count(s, out, state, ckpt, ONCE))
    assert_same(spark.read.parquet(out).drop("batch"), RP.running_row_count(spark, BASE).toPandas())
