"""Streams that find patterns in event time and keep histories.

Spike episodes, unconfirmed spikes, versions of table rows, visits by day, and one reading
table from all sources.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlake.operators import cdc as C
from eventlake.operators import ordering as O
from eventlake.plans import cdc, episodes, unified, visits
from eventlake.plans.patterns import WITHIN_MS
from eventlake.sinks import tables as ST
from eventlake.sinks.storage import committed_versions
from eventlake.streaming.jobs import _start


def matches_in_event_time(stream: DataFrame, find: Callable[[DataFrame], DataFrame], out: str, state: str,
                          checkpoint: str, delay_ms: int, within_ms: int, trigger: dict | None = None) -> StreamingQuery:
    """Append to ``out`` what ``find`` finds among a stream's rows, once each, when its end is certain.

    ``find`` gives matches with ``end_ms`` that reach back less than ``within_ms``. The
    watermark is the largest ``ts_ms`` seen minus ``delay_ms``. A match is reported when
    the watermark reaches its end, so rows may come in any order within the delay; a row
    that comes later can't end a match. The state holds only the rows that matches may
    still need. Each batch reads the state as of before it and replaces its own output if
    repeated, so a restart neither loses nor repeats matches.
    """
    rows_path, mark_path = f"{state.rstrip('/')}/rows", f"{state.rstrip('/')}/mark"
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in stream.schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = ST.snapshot_before(spark, mark_path, "mark bigint", batch_id).first()
        before = None if before is None else before[0]
        rows = ST.snapshot_before(spark, rows_path, schema, batch_id).unionByName(batch).persist()
        latest = rows.agg(F.max("ts_ms")).first()[0]
        mark = max((m for m in (before, None if latest is None else latest - delay_ms) if m is not None), default=None)
        if mark is None:
            found = find(rows.limit(0))
        else:
            found = find(rows.filter(F.col("ts_ms") <= mark))
            rows_left = rows.filter(F.col("ts_ms") > mark - within_ms)
            ST.write_snapshot(rows_left, rows_path, batch_id)
        if before is not None:
            found = found.filter(F.col("end_ms") > before)
        ST.append_once(found.drop("end_ms"), batch_id, out)
        ST.write_snapshot(spark.createDataFrame([(mark,)], "mark bigint"), mark_path, batch_id)
        rows.unpersist()

    return _start(stream, checkpoint, handle, trigger, mode="append")


def spike_episodes(readings: DataFrame, out: str, state: str, checkpoint: str, delay_ms: int = 2_000,
                   trigger: dict | None = None) -> StreamingQuery:
    """Spike episodes on a stream of readings, each reported once its closing reading is certain."""
    return matches_in_event_time(
        readings.select("id", "seq", "ts_ms", "value"), lambda rows: episodes.find_episodes(rows, O.DEFAULT_CHUNK_MS),
        out, state, checkpoint, delay_ms, WITHIN_MS, trigger)


def unconfirmed_spikes(readings: DataFrame, second: DataFrame, out: str, state: str, checkpoint: str,
                       delay_ms: int = 2_000, trigger: dict | None = None) -> StreamingQuery:
    """Spikes of one probe that the second doesn't show, on the streams of both.

    ``delay_ms`` must also cover how far one stream may run ahead of the other.
    """
    cols = ["id", "seq", "ts_ms", "value"]
    both = readings.select(*cols, F.lit(False).alias("second")).unionByName(second.select(*cols, F.lit(True).alias("second")))

    def find(rows: DataFrame) -> DataFrame:
        first = rows.filter(~F.col("second")).drop("second")
        return episodes.find_unconfirmed(first, rows.filter("second"), O.DEFAULT_CHUNK_MS)

    return matches_in_event_time(both, find, out, state, checkpoint, delay_ms, WITHIN_MS, trigger)


def _last_schema(img_type: str) -> str:
    return f"id bigint, p struct<file:string,pos:bigint,row:int>, img {img_type}, at_ms bigint, versions int"


def version_history(changes: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Extend the version history of a table's rows from a stream of its changes in log order.

    ``<table>/ended`` takes the versions that each batch ends, ``<table>/last`` keeps the
    last change of every id, from which the next batch goes on. Changes up to an id's stored
    log position are skipped, so envelopes delivered again after a stop change nothing.
    """
    ended, last = f"{table.rstrip('/')}/ended", f"{table.rstrip('/')}/last"
    schema, bucket = _last_schema(changes.schema["after"].dataType.simpleString()), ST.key_bucket("id")

    def going_on(stored: DataFrame, new: DataFrame) -> DataFrame:
        known = stored.select("id", F.col("p").alias("_known"))
        later = new.join(known, "id", "left").filter(F.col("_known").isNull() | (F.col("p") > F.col("_known")))
        return stored.unionByName(later.drop("_known"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = C.steps(batch)
        # First, and only once: after the merge, the stored changes no longer tell what the batch ended.
        if batch_id not in committed_versions(batch.sparkSession, ended, "batch="):
            stored = ST.rows_to_merge(new, last, schema, bucket)
            ST.append_once(C.ended_versions(going_on(stored, new)), batch_id, ended)
        ST.merge_batch(new, batch_id, last, schema, lambda cur, b: C.last_steps(going_on(cur, b)), bucket)

    return _start(changes, checkpoint, handle, trigger, mode="append")


def read_version_history(spark: SparkSession, table: str, img_type: str) -> DataFrame:
    """The history kept by ``version_history``, in the columns of the batch job ``user_version_history``."""
    _, last = ST.latest_snapshot(spark, f"{table.rstrip('/')}/last", _last_schema(img_type))
    ended = ST.read_appended(spark, f"{table.rstrip('/')}/ended").drop("batch")
    return cdc.spelled_versions(ended.unionByName(C.open_versions(last)))


def _spread_days(day: str, *keys: str) -> Column:
    """Buckets for a table that grows by days: old days stay as they are, and a day has several buckets."""
    return F.unix_date(day) * 32 + ST.key_bucket(*keys, buckets=32)


VISITOR_DAYS_SCHEMA = "siteid int, day date, username string, pv bigint"


def daily_visits(messages: DataFrame, table: str, rejected: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the page views of every site, day and visitor current, from a stream of messages.

    The visitors seen are stored, so distinct counts stay exact from batch to batch; see
    ``read_daily_visits``. Rejected messages go to ``rejected`` with a reason.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        days, bad = visits.visitor_days(batch)
        ST.append_once(bad, batch_id, rejected)
        ST.merge_batch(days, batch_id, table, VISITOR_DAYS_SCHEMA, lambda cur, new: (
            cur.unionByName(new).groupBy(*visits.VISITOR_DAY).agg(F.sum("pv").alias("pv"))), _spread_days("day", "username"))

    return _start(messages.filter(F.col("topic") == "site_pv_json"), checkpoint, handle, trigger, mode="append")


def read_daily_visits(spark: SparkSession, table: str) -> DataFrame:
    """Page views and distinct visitors of each site and day so far."""
    return visits.daily_visits(ST.latest_snapshot(spark, table, VISITOR_DAYS_SCHEMA)[1])


READINGS_TABLE_SCHEMA = ("id bigint, name string, value double, ts_ms bigint, "
                         "file_lines bigint, csv_messages bigint, json_messages bigint")


def unified_readings(lines: DataFrame, messages: DataFrame, table: str, rejected: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Keep the reading table of all sources current from new landing-file lines and messages.

    A batch replayed after a stop is not counted twice. Invalid lines and payloads go to
    ``rejected`` with their origin and a reason.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        readings, bad = unified.counted_readings(batch)
        ST.append_once(bad, batch_id, rejected)
        day = F.floor(F.col("ts_ms") / 86_400_000) * 32 + ST.key_bucket("id", buckets=32)
        ST.merge_batch(readings, batch_id, table, READINGS_TABLE_SCHEMA, unified.add_counts, day)

    both = unified.delivered_lines(lines).unionByName(unified.delivered_messages(messages))
    return _start(both, checkpoint, handle, trigger, mode="append")
