"""Streaming jobs: restarts lose and repeat nothing, and final results equal the batch jobs."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from eventlake.plans import files as FP
from eventlake.plans import loads as LP
from eventlake.plans import windows as WP
from eventlake.sinks import tables as ST
from eventlake.streaming import jobs as SJ
from tests.conftest import data_root
from tests.oracle import assert_same

BASE = os.path.join(data_root(), "sf0.001")
ONCE = {"availableNow": True}


def _readings_parts(n: int) -> list[pa.Table]:
    t = pq.read_table(os.path.join(BASE, "readings.parquet"))
    df = t.to_pandas().sort_values(["ingest_time", "seq"]).reset_index(drop=True)
    size = (len(df) + n - 1) // n
    return [pa.Table.from_pandas(df.iloc[i * size:(i + 1) * size], schema=t.schema, preserve_index=False)
            for i in range(n)]


def test_resumable_max_survives_restart(spark):
    root = tempfile.mkdtemp(prefix="stream-max-")
    src, table, ckpt = (os.path.join(root, x) for x in ("in", "table", "ckpt"))
    os.makedirs(src)
    parts = _readings_parts(3)
    for i in (0, 1):
        pq.write_table(parts[i], os.path.join(src, f"part-{i}.parquet"))
    SJ.run_to_end(SJ.resumable_max(SJ.readings_stream(spark, src, max_files=1), table, ckpt, ONCE))
    pq.write_table(parts[2], os.path.join(src, "part-2.parquet"))
    SJ.run_to_end(SJ.resumable_max(SJ.readings_stream(spark, src, max_files=1), table, ckpt, ONCE))
    _, got = ST.latest_snapshot(spark, table, "id bigint, max_value double")
    assert_same(got, LP.resumable_sensor_max(spark, BASE).toPandas())


def test_window_top_sensors_stream_equals_batch(spark):
    root = tempfile.mkdtemp(prefix="stream-top-")
    src, table, ckpt = (os.path.join(root, x) for x in ("in", "table", "ckpt"))
    os.makedirs(src)
    parts = _readings_parts(4)
    for i, p in enumerate(parts):
        pq.write_table(p, os.path.join(src, f"part-{i}.parquet"))
    # two rows far in the future close every real window; they are made up for the test
    sentinel = parts[0].slice(0, 1).to_pandas()
    sentinel["id"], sentinel["ts_ms"] = -1, 4_000_000_000_000
    for i in (0, 1):
        pq.write_table(pa.Table.from_pandas(sentinel, schema=parts[0].schema, preserve_index=False),
                       os.path.join(src, f"zz-sentinel-{i}.parquet"))
    q = SJ.window_top_sensors(SJ.readings_stream(spark, src, max_files=1), table, ckpt,
                              delay="7 hours", trigger=ONCE)
    SJ.run_to_end(q)
    got = ST.read_appended(spark, table).drop("batch")
    assert_same(got, WP.window_top_sensors(spark, BASE).toPandas())


def _landing_files(root: str) -> str:
    lines = pd.read_parquet(os.path.join(BASE, "reading_lines.parquet")).sort_values(["path", "line_no"])
    src = os.path.join(root, "landing")
    os.makedirs(src)
    for i, (_, g) in enumerate(lines.groupby("path", sort=True)):
        with open(os.path.join(src, f"file-{i:04d}.csv"), "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(g["line"]) + "\n")
    return src


def test_copy_csv_stream_keeps_valid_lines_and_quarantines_the_rest(spark):
    root = tempfile.mkdtemp(prefix="stream-csv-")
    src = _landing_files(root)
    out, bad, ckpt = (os.path.join(root, x) for x in ("out", "quarantine", "ckpt"))
    SJ.run_to_end(SJ.copy_csv_stream(spark, src, out, bad, ckpt, ONCE))
    got = (spark.read.schema("id bigint, name string, value double, ts_ms bigint")
           .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(out)
           .select("id", "name", "value", "ts_ms"))
    assert_same(got, FP.readings_csv_stream_copy(spark, BASE).toPandas())
    n_lines = len(pd.read_parquet(os.path.join(BASE, "reading_lines.parquet")))
    assert got.count() + spark.read.parquet(bad).count() == n_lines


def test_watch_directory_reads_every_line_once(spark):
    root = tempfile.mkdtemp(prefix="stream-watch-")
    src = _landing_files(root)
    out, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")
    SJ.run_to_end(SJ.watch_lines(spark, src, out, ckpt, max_files=5, trigger=ONCE))
    # a second run over the same folder must not read the files again
    SJ.run_to_end(SJ.watch_lines(spark, src, out, ckpt, trigger=ONCE))
    got = ST.read_appended(spark, out)
    assert got.count() == len(pd.read_parquet(os.path.join(BASE, "reading_lines.parquet")))
    per_file = got.groupBy("path").agg(F.max("line_no").alias("n"), F.count(F.lit(1)).alias("c"))
    assert per_file.filter(F.col("n") != F.col("c")).count() == 0


def test_append_once_replay_does_not_duplicate(spark):
    root = tempfile.mkdtemp(prefix="append-")
    df = spark.range(5).withColumnRenamed("id", "x")
    ST.append_once(df, 0, root)
    ST.append_once(df, 1, root)
    ST.append_once(df, 1, root)
    assert ST.read_appended(spark, root).count() == 10


def test_merge_batch_skips_committed_batches(spark):
    root = tempfile.mkdtemp(prefix="merge-")
    schema = "id bigint, v bigint"
    from eventlake.operators.loads import replace_keys
    b1 = spark.createDataFrame([(1, 10), (2, 20)], schema)
    b2 = spark.createDataFrame([(2, 21), (3, 30)], schema)
    assert ST.merge_batch(b1, 0, root, schema, lambda c, b: replace_keys(c, b, ["id"]), ST.key_bucket("id"))
    assert ST.merge_batch(b2, 1, root, schema, lambda c, b: replace_keys(c, b, ["id"]), ST.key_bucket("id"))
    assert not ST.merge_batch(b2, 1, root, schema, lambda c, b: replace_keys(c, b, ["id"]), ST.key_bucket("id"))
    _, t = ST.latest_snapshot(spark, root, schema)
    assert sorted(tuple(r) for r in t.collect()) == [(1, 10), (2, 21), (3, 30)]


def test_merge_batch_rewrites_only_the_buckets_it_touches(spark):
    """Also after a stop half-way: the bucket already replaced isn't merged twice."""
    root, schema = tempfile.mkdtemp(prefix="merge-"), "id bigint, n bigint"
    bucket = F.col("id") % 4

    def merge(current, new):
        return current.unionByName(new).groupBy("id").agg(F.sum("n").alias("n"))

    def files() -> dict[str, set]:
        return {d: set(os.listdir(os.path.join(root, d))) for d in os.listdir(root) if d.startswith("_bucket=")}

    initial = spark.createDataFrame([(i, 100) for i in range(8)], schema)
    ST.merge_batch(spark.createDataFrame([(1, 1)], schema), 0, root, schema, merge, bucket, initial)
    before = files()
    ST.merge_batch(spark.createDataFrame([(2, 1), (6, 1)], schema), 1, root, schema, merge, bucket)
    assert {d for d, names in files().items() if names != before[d]} == {"_bucket=2"}
    two = spark.createDataFrame([(1, 5), (3, 5)], schema)
    # the state that a stop leaves between the two buckets of a batch
    ST._replace_buckets(merge(ST.latest_snapshot(spark, root, schema)[1].filter("id % 4 = 1"), two.filter("id = 1")),
                        2, root, bucket)
    assert ST.merge_batch(two, 2, root, schema, merge, bucket)
    got = {r.id: r.n for r in ST.latest_snapshot(spark, root, schema)[1].collect()}
    assert got == {0: 100, 1: 106, 2: 101, 3: 105, 4: 100, 5: 100, 6: 101, 7: 100}


def _parts_of(table: str, n: int) -> list[pa.Table]:
    t = pq.read_table(os.path.join(BASE, f"{table}.parquet"))
    size = (t.num_rows + n - 1) // n
    return [t.slice(i * size, size) for i in range(n)]


def test_cdc_table_stream_equals_batch_current_table(spark):
    from eventlake.plans import cdc as CP
    root = tempfile.mkdtemp(prefix="stream-cdc-")
    src, table, ckpt = (os.path.join(root, x) for x in ("in", "table", "ckpt"))
    os.makedirs(src)
    parts = _parts_of("changes", 3)
    schema = spark.read.parquet(os.path.join(BASE, "changes.parquet")).schema
    for i in (0, 1):
        pq.write_table(parts[i], os.path.join(src, f"part-{i}.parquet"))

    def stream():
        s = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
        return s.filter((F.col("source.db") == "appdb") & (F.col("source.table") == "user"))

    SJ.run_to_end(SJ.cdc_table(stream(), table, ckpt, ONCE))
    pq.write_table(parts[2], os.path.join(src, "part-2.parquet"))
    SJ.run_to_end(SJ.cdc_table(stream(), table, ckpt, ONCE))
    img = schema["after"].dataType.simpleString()
    got = SJ.read_cdc_table(spark, table, img, CP.ROW_FIELDS)
    assert_same(got, CP.cdc_current_table(spark, BASE).toPandas())


def test_site_pv_stream_is_replay_safe(spark):
    from eventlake.plans import topics as TP
    root = tempfile.mkdtemp(prefix="stream-pv-")
    src, table, ckpt = (os.path.join(root, x) for x in ("in", "table", "ckpt"))
    os.makedirs(src)
    for i, p in enumerate(_parts_of("messages", 2)):
        pq.write_table(p, os.path.join(src, f"part-{i}.parquet"))
    schema = spark.read.parquet(os.path.join(BASE, "messages.parquet")).schema
    initial = spark.read.parquet(os.path.join(BASE, "site_pv.parquet")).select("siteid", "citycode", "username", "pv")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
    SJ.run_to_end(SJ.site_pv_load(stream, table, ckpt, initial, ONCE))
    v, got = ST.latest_snapshot(spark, table, "siteid int, citycode smallint, username string, pv bigint")
    assert_same(got, TP.site_pv_aggregate_load(spark, BASE).toPandas())
    # a replayed batch id is skipped, so nothing is added twice
    batch = spark.read.schema(schema).parquet(src).filter("topic = 'site_pv_json'")
    rows, _ = TP.site_pv_rows(batch)
    from eventlake.operators.loads import aggregate_load
    assert not ST.merge_batch(rows, v, table, "siteid int, citycode smallint, username string, pv bigint",
                              lambda c, b: aggregate_load(c, b, ["siteid", "citycode", "username"], ["pv"]),
                              ST.key_bucket("siteid", "citycode", "username"))


def test_continuous_max_upsert_stream_equals_batch(spark):
    root = tempfile.mkdtemp(prefix="stream-cmax-")
    src, table, ckpt = (os.path.join(root, x) for x in ("in", "table", "ckpt"))
    os.makedirs(src)
    parts = _readings_parts(3)
    for i in (0, 1):
        pq.write_table(parts[i], os.path.join(src, f"part-{i}.parquet"))
    initial = spark.read.parquet(os.path.join(BASE, "sensor_state.parquet")).select("id", "name", "value", "time")
    SJ.run_to_end(SJ.continuous_max_upsert(SJ.readings_stream(spark, src, max_files=1), table, ckpt, initial, ONCE))
    pq.write_table(parts[2], os.path.join(src, "part-2.parquet"))
    SJ.run_to_end(SJ.continuous_max_upsert(SJ.readings_stream(spark, src, max_files=1), table, ckpt, initial, ONCE))
    _, got = ST.latest_snapshot(spark, table, "id bigint, name string, value decimal(10,2), time bigint, "
                                "_last struct<ingest_time:timestamp,seq:bigint>")
    assert_same(got.drop("_last"), LP.continuous_max_upsert(spark, BASE).toPandas())


def test_word_count_stream_equals_batch(spark):
    from eventlake.plans import rolling as RP
    root = tempfile.mkdtemp(prefix="stream-words-")
    src, table, ckpt = (os.path.join(root, x) for x in ("in", "table", "ckpt"))
    os.makedirs(src)
    for i, p in enumerate(_parts_of("text_lines", 3)):
        pq.write_table(p, os.path.join(src, f"part-{i}.parquet"))
    schema = spark.read.parquet(os.path.join(BASE, "text_lines.parquet")).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
    SJ.run_to_end(SJ.word_counts(stream, table, ckpt, ONCE))
    _, got = ST.latest_snapshot(spark, table, "word string, cnt bigint")
    assert_same(got, RP.batch_word_count(spark, BASE).toPandas())


def test_stream_stream_interval_join_equals_batch(spark):
    from eventlake.plans import joins as JP
    root = tempfile.mkdtemp(prefix="stream-ij-")
    left_src, right_src, out, ckpt = (os.path.join(root, x) for x in ("left", "right", "out", "ckpt"))
    os.makedirs(left_src)
    os.makedirs(right_src)
    pq.write_table(pq.read_table(os.path.join(BASE, "readings.parquet")), os.path.join(left_src, "l.parquet"))
    pq.write_table(pq.read_table(os.path.join(BASE, "sub_readings.parquet")), os.path.join(right_src, "r.parquet"))
    left = SJ.readings_stream(spark, left_src)
    right = SJ.readings_stream(spark, right_src)
    joined = SJ.interval_join(left, right, delay="7 days")
    q = (joined.writeStream.format("parquet").option("path", out).option("checkpointLocation", ckpt)
         .trigger(availableNow=True).start())
    SJ.run_to_end(q)
    assert_same(spark.read.parquet(out), JP.interval_join(spark, BASE).toPandas())


def test_window_max_with_late_output_follows_batch_watermarks(spark):
    root = tempfile.mkdtemp(prefix="stream-late-")
    src, table, late, ckpt = (os.path.join(root, x) for x in ("in", "table", "late", "ckpt"))
    os.makedirs(src)
    parts = _readings_parts(5)
    for i, p in enumerate(parts):
        pq.write_table(p, os.path.join(src, f"part-{i}.parquet"))
    q = SJ.window_max_with_late_output(SJ.readings_stream(spark, src, max_files=1), table, late, ckpt,
                                       trigger=ONCE)
    SJ.run_to_end(q)
    # the same rule written directly: each file is one micro-batch judged by the watermark before it
    frames = [p.to_pandas() for p in parts]
    seen, late_rows, kept = None, [], []
    for f in frames:
        ws = f["ts_ms"] - f["ts_ms"] % 10_000
        closed = pd.Series(False, index=f.index) if seen is None else (seen - 2000 >= ws + 13_000)
        late_rows.extend(f.loc[closed, "seq"].tolist())
        kept.append(f.loc[~closed].assign(ws=ws[~closed]))
        m = int(f["ts_ms"].max())
        seen = m if seen is None else max(seen, m)
    got_late = sorted(r[0] for r in spark.read.parquet(late).select("seq").collect())
    assert got_late == sorted(late_rows)
    k = pd.concat(kept)
    k = k[k["value"].notna()].sort_values(["value", "ingest_time", "seq"]).groupby(["id", "ws"]).tail(1)
    _, t = ST.latest_snapshot(spark, table, "id bigint, ws bigint, best struct<value:double,t:bigint,seq:bigint,ts_ms:bigint>")
    got = {(r["id"], r["ws"]): r["best"]["seq"] for r in t.collect()}
    assert got == {(i, w): s for i, w, s in zip(k["id"], k["ws"], k["seq"])}


def test_threshold_filter_stream_equals_batch(spark):
    from eventlake.plans import joins as JP
    root = tempfile.mkdtemp(prefix="stream-rules-")
    src, out, ckpt = (os.path.join(root, x) for x in ("in", "out", "ckpt"))
    os.makedirs(src)
    for i, p in enumerate(_readings_parts(3)):
        pq.write_table(p, os.path.join(src, f"part-{i}.parquet"))
    rules = os.path.join(BASE, "thresholds.parquet")
    SJ.run_to_end(SJ.threshold_filter(SJ.readings_stream(spark, src, max_files=1), rules, out, ckpt, trigger=ONCE))
    assert_same(spark.read.parquet(out).drop("batch"), JP.dynamic_threshold_filter(spark, BASE).toPandas())


def test_spike_matches_stream_equals_batch(spark):
    from eventlake.plans import patterns as PP
    root = tempfile.mkdtemp(prefix="stream-spikes-")
    src, out, state, ckpt = (os.path.join(root, x) for x in ("in", "out", "state", "ckpt"))
    os.makedirs(src)
    base = os.path.join(data_root(), "odd")
    t = pq.read_table(os.path.join(base, "readings.parquet"))
    df = t.to_pandas().sort_values(["ingest_time", "seq"]).reset_index(drop=True)
    size = (len(df) + 3) // 4
    for i in range(4):
        pq.write_table(pa.Table.from_pandas(df.iloc[i * size:(i + 1) * size], schema=t.schema, preserve_index=False),
                       os.path.join(src, f"part-{i}.parquet"))
    # a row far in the future releases every pending real row; it is made up for the test
    sentinel = df.iloc[:1].copy()
    sentinel["id"], sentinel["ts_ms"], sentinel["seq"] = -1, 4_000_000_000_000, -1
    pq.write_table(pa.Table.from_pandas(sentinel, schema=t.schema, preserve_index=False),
                   os.path.join(src, "zz-sentinel.parquet"))
    q = SJ.spike_matches(SJ.readings_stream(spark, src, max_files=1), out, state, ckpt, delay_ms=7 * 3_600_000,
                         trigger=ONCE)
    SJ.run_to_end(q)
    got = spark.read.parquet(out).drop("batch")
    assert_same(got, PP.spike_pattern_matches(spark, base).toPandas())
