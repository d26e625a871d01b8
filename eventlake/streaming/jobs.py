"""Streaming jobs over reading streams.

Every job takes a streaming DataFrame and a checkpoint folder and returns the
started query. Sources record their positions and stateful operators their
state in the checkpoint; sinks write through ``eventlake.sinks.tables``, which
skips or replaces a micro-batch that is replayed after a restart, so a stopped
and restarted job ends with the same table as an uninterrupted run.

With an event-time watermark, the last windows of a finite replay only close
when a later row arrives; a replay that must flush everything ends its input
with a far-future row and filters it out downstream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlake.functions.text import double_text
from eventlake.functions.time import millis_ts
from eventlake.operators import loads as L
from eventlake.operators import rolling as R
from eventlake.operators.transforms import parse_reading_line
from eventlake.plans.chunks import arrival_ms
from eventlake.sinks import tables as ST
from eventlake.sinks.topics import Send, as_messages
from eventlake.sources.files import numbered_lines, watch_directory

READINGS_SCHEMA = "seq bigint, id bigint, name string, value double, ts_ms bigint, ingest_time timestamp"


def readings_stream(spark: SparkSession, folder: str, max_files: int | None = None,
                    schema: str = READINGS_SCHEMA) -> DataFrame:
    """A stream of reading rows from Parquet files landing in ``folder``."""
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(folder)


def _start(df: DataFrame, checkpoint: str, handler, trigger: dict | None, mode: str = "update") -> StreamingQuery:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    return w.trigger(**(trigger or {"processingTime": "1 second"})).start()


def resumable_max(stream: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Per sensor maximum value, kept in a keyed table that survives stops and restarts.

    The running maxima live in the checkpointed state store; each micro-batch
    carries the new maximum of every changed sensor, merged into the table
    unless that batch was already committed.
    """
    agg = stream.groupBy("id").agg(F.max("value").alias("max_value"))
    schema = "id bigint, max_value double"

    def handle(batch: DataFrame, batch_id: int) -> None:
        ST.merge_batch(batch, batch_id, table, schema, lambda cur, b: L.replace_keys(cur, b, ["id"]),
                       bucket=ST.key_bucket("id"))

    return _start(agg, checkpoint, handle, trigger)


def group_max_count(stream: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Per sensor highest value and non-null count, kept current as readings arrive."""
    agg = stream.groupBy("id").agg(F.max("value").alias("max_value"), F.count("value").alias("cnt"))
    schema = "id bigint, max_value double, cnt bigint"

    def handle(batch: DataFrame, batch_id: int) -> None:
        ST.merge_batch(batch, batch_id, table, schema, lambda cur, b: L.replace_keys(cur, b, ["id"]),
                       bucket=ST.key_bucket("id"))

    return _start(agg, checkpoint, handle, trigger)


def window_top_sensors(stream: DataFrame, table: str, checkpoint: str, delay: str = "2 seconds",
                       size: str = "5 seconds", n: int = 2, trigger: dict | None = None) -> StreamingQuery:
    """The ``n`` sensors with the most readings per event-time window, each window emitted once complete.

    Counts are an append-mode windowed aggregate: a window leaves the state
    store once the watermark passes its end, and only then is it ranked and
    appended.
    """
    counts = (stream.withColumn("event_time", millis_ts("ts_ms")).withWatermark("event_time", delay)
              .groupBy(F.window("event_time", size), "id").agg(F.count(F.lit(1)).alias("cnt")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        from eventlake.operators.windows import top_n_per_group
        b = batch.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                         "id", "cnt")
        top = top_n_per_group(b, ["window_start"], [F.col("cnt").desc(), F.col("id")], n)
        ST.append_once(top.select("window_start", "window_end", F.col("row_num").cast("int"), "id", "cnt"),
                       batch_id, table)

    return _start(counts, checkpoint, handle, trigger, mode="append")


def dedupe(stream: DataFrame, keys: Sequence[str] = ("id", "name", "value", "ts_ms"),
           horizon: str = "2 minutes") -> DataFrame:
    """Drop redeliveries: a row equal in ``keys`` to one seen within ``horizon`` of arrival time is dropped.

    The state keeps each reading only until the arrival-time watermark passes
    it, which must exceed the redelivery delay.
    """
    return stream.withWatermark("ingest_time", horizon).dropDuplicatesWithinWatermark(list(keys))


def keyed_upsert(stream: DataFrame, table: str, checkpoint: str, trigger: dict | None = None,
                 initial: DataFrame | None = None, update_cols: Sequence[str] | None = None) -> StreamingQuery:
    """Upsert readings into a keyed sensor table, one merge per micro-batch; committed batches are skipped.

    The first merge starts from ``initial``, the rows stored so far. A sensor
    already in the table takes only ``update_cols`` from its last reading, or
    the whole row if none are named.
    """
    rows = stream.select("id", "name", F.col("value").cast("decimal(10,2)").alias("value"),
                         F.col("ts_ms").alias("time"), "ingest_time", "seq")
    schema = "id bigint, name string, value decimal(10,2), time bigint"
    cols, arrival = ["id", "name", "value", "time"], F.struct("ingest_time", "seq")

    def merge(cur: DataFrame, b: DataFrame) -> DataFrame:
        if update_cols is None:
            return L.upsert_latest(cur, b, "id", cols, arrival)
        return L.upsert_columns(cur, b, "id", cols, update_cols, arrival)

    def handle(batch: DataFrame, batch_id: int) -> None:
        ST.merge_batch(batch, batch_id, table, schema, merge, ST.key_bucket("id"), initial)

    return _start(rows, checkpoint, handle, trigger, mode="append")


MINUTE_STATS_SCHEMA = ("id bigint, window_start timestamp, cnt bigint, min_value double, max_value double, "
                       "counted bigint, total double")


def sensor_minute_stats(stream: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Per sensor one-minute statistics of readings without redeliveries, in a table keyed by sensor and minute.

    Each micro-batch adds its counts and sums to the minutes it touches. A batch
    replayed after a restart is skipped, so no reading counts twice.
    """
    def merge(cur: DataFrame, new: DataFrame) -> DataFrame:
        return cur.unionByName(new).groupBy("id", "window_start").agg(
            F.sum("cnt").alias("cnt"), F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"),
            F.sum("counted").alias("counted"), F.sum("total").alias("total"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        start = F.timestamp_millis(F.col("ts_ms") - F.pmod("ts_ms", F.lit(60_000)))
        new = batch.groupBy("id", start.alias("window_start")).agg(
            F.count(F.lit(1)).alias("cnt"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
            F.count("value").alias("counted"), F.sum("value").alias("total"))
        ST.merge_batch(new, batch_id, table, MINUTE_STATS_SCHEMA, merge, ST.day_bucket(F.col("window_start")))

    return _start(dedupe(stream), checkpoint, handle, trigger, mode="append")


def read_minute_stats(spark: SparkSession, table: str) -> DataFrame:
    """The statistics kept by ``sensor_minute_stats``, with the average of each minute."""
    _, t = ST.latest_snapshot(spark, table, MINUTE_STATS_SCHEMA)
    average = F.when(F.col("counted") > 0, F.col("total") / F.col("counted"))
    return t.select("id", "window_start", "cnt", "min_value", "max_value", average.alias("avg_value"))


def watch_lines(spark: SparkSession, src: str, out: str, checkpoint: str, max_files: int | None = None,
                trigger: dict | None = None) -> StreamingQuery:
    """Append the numbered lines of every new file in ``src`` to ``out``, looking every 5 s."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        ST.append_once(numbered_lines(batch), batch_id, out)

    return _start(watch_directory(spark, src, max_files), checkpoint, handle, trigger or {"processingTime": "5 seconds"}, "append")


def copy_csv_stream(spark: SparkSession, src: str, out: str, quarantine: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Copy valid reading lines of new landing files to CSV output; invalid lines go to quarantine.

    The folder is read as text with a fixed parse instead of a CSV reader in
    fail-fast mode, so one bad line is set aside instead of stopping the job.
    Each micro-batch writes its own folders, replaced if the batch is replayed.
    """
    files = spark.readStream.text(src).withColumn("path", F.col("_metadata.file_path"))
    parsed = files.select("path", F.col("value").alias("line"), parse_reading_line("value").alias("r"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        ok = batch.filter(F.col("r.reason").isNull()).select("r.id", "r.name", "r.value", "r.ts_ms")
        (ok.write.mode("overwrite").option("ignoreLeadingWhiteSpace", "false")
         .option("ignoreTrailingWhiteSpace", "false").csv(f"{out.rstrip('/')}/batch={batch_id}"))
        bad = batch.filter(F.col("r.reason").isNotNull()).select("path", "line", F.col("r.reason").alias("reason"))
        bad.write.mode("overwrite").parquet(f"{quarantine.rstrip('/')}/batch={batch_id}")
        batch.unpersist()

    return _start(parsed, checkpoint, handle, trigger, mode="append")


def interval_join(left: DataFrame, right: DataFrame, lower_ms: int = -5000, upper_ms: int = 5000,
                  delay: str = "10 seconds") -> DataFrame:
    """Stream-stream interval join on sensor id; both watermarks bound the join state by event time."""
    lw = left.select(F.col("seq").alias("left_seq"), "id", F.col("value").alias("left_value"),
                     millis_ts("ts_ms").alias("lt")).withWatermark("lt", delay)
    rw = right.select(F.col("seq").alias("right_seq"), F.col("id").alias("rid"),
                      F.col("value").alias("right_value"), millis_ts("ts_ms").alias("rt")).withWatermark("rt", delay)
    cond = ((F.col("id") == F.col("rid"))
            & (F.col("rt") >= F.col("lt") + F.expr(f"INTERVAL {lower_ms} MILLISECONDS"))
            & (F.col("rt") <= F.col("lt") + F.expr(f"INTERVAL {upper_ms} MILLISECONDS")))
    return lw.join(rw, cond).select("left_seq", "right_seq", "id", "left_value", "right_value")


def cdc_table(changes: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep a keyed table current from a stream of change envelopes.

    Each id keeps its last change in log order, deletes included as
    tombstones, so a change delivered late cannot bring back a deleted row;
    ``read_cdc_table`` hides the tombstones. Redelivered envelopes change nothing.
    """
    from eventlake.operators import cdc as C
    schema = cdc_schema(changes.schema["after"].dataType.simpleString())

    def merge(cur: DataFrame, b: DataFrame) -> DataFrame:
        return C.last_steps(cur.unionByName(b))

    def handle(batch: DataFrame, batch_id: int) -> None:
        ST.merge_batch(C.steps(batch), batch_id, table, schema, merge, ST.key_bucket("id"))

    return _start(changes, checkpoint, handle, trigger, mode="append")


def cdc_schema(img_type: str) -> str:
    return f"id bigint, p struct<file:string,pos:bigint,row:int>, img {img_type}, at_ms bigint, versions int"


def read_cdc_table(spark: SparkSession, table: str, img_type: str, row_fields: Sequence[str]) -> DataFrame:
    """The current rows of a table kept by ``cdc_table`` (tombstones hidden)."""
    _, t = ST.latest_snapshot(spark, table, cdc_schema(img_type))
    return t.filter(F.col("img").isNotNull()).select(*[F.col(f"img.{f}").alias(f) for f in row_fields])


def site_pv_load(messages: DataFrame, table: str, checkpoint: str, initial: DataFrame,
                 trigger: dict | None = None) -> StreamingQuery:
    """Load page-view messages into an aggregate table, one merge per micro-batch.

    Accepted rows are summed into the table keyed by ``(siteid, citycode,
    username)``; a micro-batch replayed after a restart is skipped, so page
    views are never added twice. Rejected messages are written beside the
    table under ``_rejected/batch=<id>``.
    """
    from eventlake.plans.topics import site_pv_rows
    keys = ["siteid", "citycode", "username"]
    schema = "siteid int, citycode smallint, username string, pv bigint"
    src = messages.filter(F.col("topic") == "site_pv_json")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows, rejected = site_pv_rows(batch)
        # First, on every attempt: a stop after the merge would otherwise lose them.
        ST.append_once(rejected, batch_id, f"{table.rstrip('/')}/_rejected")
        ST.merge_batch(rows, batch_id, table, schema, lambda cur, b: L.aggregate_load(cur, b, keys, ["pv"]),
                       ST.key_bucket(*keys), initial)

    return _start(src, checkpoint, handle, trigger, mode="append")


def continuous_max_upsert(stream: DataFrame, table: str, checkpoint: str, initial: DataFrame,
                          trigger: dict | None = None) -> StreamingQuery:
    """Per (sensor, name) maxima of value and time, upserted into a table keyed by sensor.

    The grouped maxima and each group's latest arrival live in the state
    store (update mode); a micro-batch carries every changed group, and the
    group holding a sensor's latest arrival replaces the stored row. The
    table keeps that arrival in ``_last`` so later batches compare against it.
    """
    agg = (stream.groupBy("id", "name")
           .agg(F.max("value").cast("decimal(10,2)").alias("value"), F.max("ts_ms").alias("time"),
                F.max(F.struct("ingest_time", "seq")).alias("_last")))
    cols = ["id", "name", "value", "time", "_last"]
    schema = "id bigint, name string, value decimal(10,2), time bigint, _last struct<ingest_time:timestamp,seq:bigint>"
    start = initial.select("id", "name", "value", "time",
                           F.lit(None).cast("struct<ingest_time:timestamp,seq:bigint>").alias("_last"))

    def merge(cur: DataFrame, b: DataFrame) -> DataFrame:
        both = cur.select(*cols, F.lit(0).alias("_src")).unionByName(b.select(*cols, F.lit(1).alias("_src")))
        best = F.max_by(F.struct(*cols), F.struct("_last", "_src"))
        return both.groupBy("id").agg(best.alias("_r")).select(*[F.col(f"_r.{c}").alias(c) for c in cols])

    def handle(batch: DataFrame, batch_id: int) -> None:
        ST.merge_batch(batch, batch_id, table, schema, merge, ST.key_bucket("id"), start)

    return _start(agg, checkpoint, handle, trigger)


def word_counts(lines: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running count of every word over a stream of text lines, kept current in a keyed table.

    Counts live in the state store and each micro-batch replaces the counts
    of the words it touched; a restart continues from the checkpoint.
    """
    from eventlake.plans.rolling import words
    counts = words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        ST.merge_batch(batch, batch_id, table, "word string, cnt bigint",
                       lambda cur, b: L.replace_keys(cur, b, ["word"]), ST.key_bucket("word"))

    return _start(counts, checkpoint, handle, trigger)


def window_max_with_late_output(stream: DataFrame, table: str, late_table: str, checkpoint: str,
                                size_ms: int = 10_000, delay_ms: int = 2_000, lateness_ms: int = 3_000,
                                trigger: dict | None = None) -> StreamingQuery:
    """Per sensor window maxima that keep accepting late rows, with a side output of rows too late.

    Spark's stateful operators drop rows behind the watermark without a
    trace, so this job keeps the watermark itself: the largest event time
    seen so far lives in a one-row state table. Each micro-batch is judged
    against the watermark as of its start (``max - delay``): rows whose
    window closed for good (``watermark >= end + lateness``) are appended to
    ``late_table``; the others update their window's best row (largest
    value, latest arrival on ties) in ``table``. All three writes skip or
    replace a replayed batch, so restarts neither lose nor repeat rows.
    """
    best_type = "struct<value:double,t:bigint,seq:bigint,ts_ms:bigint>"
    schema = f"id bigint, ws bigint, best {best_type}"
    wm_path = f"{table.rstrip('/')}/_max_event_time"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        row = ST.snapshot_before(spark, wm_path, "max_ts bigint", batch_id).first()
        mark = None if row is None or row[0] is None else row[0] - delay_ms
        b = batch.withColumn("ws", F.col("ts_ms") - F.pmod(F.col("ts_ms"), F.lit(size_ms)))
        closed = F.lit(False) if mark is None else (F.lit(mark) >= F.col("ws") + size_ms + lateness_ms)
        b = b.withColumn("_closed", closed).persist()
        ST.append_once(b.filter("_closed").select("seq", "id", "value", "ts_ms"), batch_id, late_table)
        cand = F.struct("value", F.unix_micros("ingest_time").alias("t"), "seq", "ts_ms")
        upd = (b.filter(~F.col("_closed") & F.col("value").isNotNull())
               .groupBy("id", "ws").agg(F.max(cand).alias("best")))

        def merge(cur: DataFrame, new: DataFrame) -> DataFrame:
            both = cur.unionByName(new)
            return both.groupBy("id", "ws").agg(F.max("best").alias("best"))

        ST.merge_batch(upd, batch_id, table, schema, merge, ST.day_bucket(F.timestamp_millis("ws")))
        largest = F.greatest(F.max("ts_ms"), F.lit(None if row is None else row[0]).cast("bigint"))
        ST.write_snapshot(b.agg(largest.alias("max_ts")), wm_path, batch_id)
        b.unpersist()

    return _start(stream, checkpoint, handle, trigger, mode="append")


def threshold_filter(stream: DataFrame, rules_path: str, out: str, checkpoint: str, default: float = 0.0,
                     trigger: dict | None = None) -> StreamingQuery:
    """Keep streamed readings above the global threshold in force at their event time.

    Rules arrive in their own table (``rule_id, ts_ms, threshold``); every
    micro-batch rereads it, so a rule applies to readings processed after it
    landed. The as-of join is the batch one (validity ranges joined by time
    bucket). Output batches are replaced if replayed.
    """
    from eventlake.operators import joins as J

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rules = spark.read.parquet(rules_path).select("rule_id", "ts_ms", "threshold")
        ranges = J.validity_ranges(rules, "ts_ms", "rule_id").select("rule_id", "threshold", "valid_from", "valid_to")
        first = rules.agg(F.min("ts_ms").alias("valid_to")).select(
            F.lit(None).cast("bigint").alias("rule_id"), F.lit(default).alias("threshold"),
            F.lit(None).cast("bigint").alias("valid_from"), "valid_to")
        r = batch.select("seq", "id", "value", "ts_ms").filter(F.col("value").isNotNull())
        kept = J.as_of_join(r, ranges.unionByName(first), "ts_ms").filter(F.col("value") > F.col("threshold"))
        ST.append_once(kept.select("seq", "id", "value", "threshold", "rule_id"), batch_id, out)

    return _start(stream, checkpoint, handle, trigger, mode="append")


def spike_matches(stream: DataFrame, out: str, state: str, checkpoint: str, delay_ms: int = 2_000,
                  within_ms: int = 10_000, trigger: dict | None = None) -> StreamingQuery:
    """Spike patterns (normal, two spikes, normal; strictly adjacent, within ``within_ms``) on a stream in event time.

    Rows wait in a pending table until the watermark (largest event time
    seen minus ``delay_ms``) passes them, so each sensor's rows are released
    in event order; the last three released rows of every sensor carry over,
    so a pattern may span micro-batches. Each batch reads the state as of
    before it and writes its own version, and its matches replace any earlier
    attempt, so restarts neither lose nor repeat matches. Rows arriving after
    the watermark passed them are matched in arrival order.
    """
    from eventlake.operators.patterns import match_strict
    from eventlake.plans.patterns import HIGH, LOW

    row_schema = "seq bigint, id bigint, value double, ts_ms bigint"
    pending_path, tail_path, mark_path = (f"{state.rstrip('/')}/{x}" for x in ("pending", "tail", "max_ts"))
    steps = [
        ("a", lambda m: m["a"]["value"] < LOW),
        ("b", lambda m: m["b"]["value"] > HIGH),
        ("c", lambda m: m["c"]["value"] > HIGH),
        ("d", lambda m: m["d"]["value"] < LOW),
    ]
    order = [F.col("ts_ms"), F.col("seq")]

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        pending = ST.snapshot_before(spark, pending_path, row_schema, batch_id)
        tail = ST.snapshot_before(spark, tail_path, row_schema, batch_id)
        seen = ST.snapshot_before(spark, mark_path, "max_ts bigint", batch_id)
        rows = pending.unionByName(batch.select("seq", "id", "value", "ts_ms")).persist()
        latest = seen.unionByName(rows.agg(F.max("ts_ms").alias("max_ts"))).agg(F.max("max_ts")).first()[0]
        mark = None if latest is None else latest - delay_ms
        released = rows.filter(F.lit(False) if mark is None else F.col("ts_ms") <= mark)
        work = (tail.withColumn("_old", F.lit(True)).unionByName(released.withColumn("_old", F.lit(False))))
        m = match_strict(work, "id", order, "ts_ms", ["seq", "value", "_old"], steps, within_ms)
        found = m.filter(~F.col("d._old")).select(
            "id", F.col("a.seq").alias("start_seq"), F.col("a.value").alias("start_value"),
            F.col("b.value").alias("first_spike"), F.lit(2).alias("spikes"), F.col("d.value").alias("end_value"),
            F.col("a.ts_ms").alias("start_ms"), F.col("d.ts_ms").alias("end_ms"))
        ST.append_once(found, batch_id, out)
        last3 = F.row_number().over(Window.partitionBy("id").orderBy(F.col("ts_ms").desc(), F.col("seq").desc()))
        ST.write_snapshot(work.withColumn("_r", last3).filter("_r <= 3").drop("_r", "_old"), tail_path, batch_id)
        ST.write_snapshot(rows.filter(F.lit(True) if mark is None else F.col("ts_ms") > mark), pending_path, batch_id)
        ST.write_snapshot(spark.createDataFrame([(latest,)], "max_ts bigint"), mark_path, batch_id)
        rows.unpersist()

    return _start(stream, checkpoint, handle, trigger, mode="append")


def score_load(messages: DataFrame, table: str, rejected: str, checkpoint: str, initial: DataFrame,
               trigger: dict | None = None) -> StreamingQuery:
    """Load score messages into a table whose whole row is its key; rejected messages go to ``rejected``."""
    from eventlake.plans.topics import score_rows

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows, bad = score_rows(batch)
        ST.append_once(bad, batch_id, rejected)
        ST.merge_batch(rows, batch_id, table, "score int, name string", L.distinct_load,
                       ST.key_bucket("score", "name"), initial)

    return _start(messages.filter(F.col("topic") == "score_json"), checkpoint, handle, trigger, mode="append")


def csv_to_json_topic(messages: DataFrame, send: Send, topic: str, rejected: str, checkpoint: str,
                      sensor: int = 1000, trigger: dict | None = None) -> StreamingQuery:
    """Republish one sensor's CSV messages as JSON messages of ``topic``; payloads that fail go to ``rejected``.

    The checkpoint holds the offsets read so far, so a restarted job goes on from
    there. A batch that was under way at the stop is sent again.
    """
    from eventlake.plans.topics import csv_to_json_rows, json_messages

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows, bad = csv_to_json_rows(batch, sensor)
        ST.append_once(bad, batch_id, rejected)
        send(as_messages(json_messages(rows), F.col("value"), topic), batch_id)

    return _start(messages.filter(F.col("topic") == "sensor_csv"), checkpoint, handle, trigger, mode="append")


def value_changes(stream: DataFrame, send: Send, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Send every non-null value as a hash entry (``field``, ``value``), in order of arrival for each sensor.

    A receiver that sets the entries in the order it gets them ends with each
    sensor's latest value, also when a batch is sent again after a restart.
    """
    entries = stream.filter(F.col("value").isNotNull()).select(
        F.col("id").cast("string").alias("field"), double_text("value").alias("value"), "ingest_time", "seq")

    def handle(batch: DataFrame, batch_id: int) -> None:
        send(batch.repartition("field").sortWithinPartitions("field", "ingest_time", "seq"), batch_id)

    return _start(entries, checkpoint, handle, trigger, mode="append")


def split_high_low(stream: DataFrame, high: str, low: str, checkpoint: str, limit: float = 30,
                   trigger: dict | None = None) -> StreamingQuery:
    """Write readings above ``limit`` to table ``high`` and all others, nulls included, to table ``low``."""
    is_high = F.coalesce(F.col("value") > limit, F.lit(False))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        ST.append_once(batch.filter(is_high), batch_id, high)
        ST.append_once(batch.filter(~is_high), batch_id, low)
        batch.unpersist()

    return _start(stream.select("seq", "id", "value"), checkpoint, handle, trigger, mode="append")


def row_count(stream: DataFrame, out: str, state: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Number all readings in order of arrival, from 1, going on after a restart.

    The count before each micro-batch is kept in table ``state``, and a replayed
    batch reads the count that its first attempt read.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        before = ST.snapshot_before(batch.sparkSession, state, "n bigint", batch_id).first()
        before = 0 if before is None else before.n
        numbered = R.running_count(batch, [], [F.col("ingest_time"), F.col("seq")], arrival_ms())
        ST.append_once(numbered.select("seq", (F.col("cnt") + before).alias("cnt")), batch_id, out)
        ST.write_snapshot(batch.agg((F.count(F.lit(1)) + before).alias("n")), state, batch_id)

    return _start(stream.select("seq", "ingest_time"), checkpoint, handle, trigger, mode="append")


def run_to_end(query: StreamingQuery, timeout_s: int | None = None) -> None:
    """Wait until an ``availableNow`` query has drained its input.

    With a time limit, a query that is not done by then is stopped and an error
    raised: its output holds only part of the input.
    """
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"the input was not drained within {timeout_s} s")
