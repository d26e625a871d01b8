"""Sources and sinks: round trips through fresh folders, and idempotent streaming sinks."""

from __future__ import annotations

import glob
import json
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventlake.operators import cdc as C
from eventlake.operators import udfs as U
from eventlake.plans import files as FP
from eventlake.plans import loads as LP
from eventlake.sinks import delivery as D
from eventlake.sinks import files as SF
from eventlake.sinks import tables as ST
from eventlake.sources import files as SRC
from eventlake.streaming import jobs as SJ
from tests.conftest import data_root

BASE = os.path.join(data_root(), "sf0.001")


def test_read_lines_and_typed_csv(spark):
    root = tempfile.mkdtemp(prefix="io-csv-")
    # made-up sample lines: two valid readings and one malformed line
    with open(os.path.join(root, "a.csv"), "w") as f:
        f.write("1,sensor1,10.5,1000\n2,sensor2,11.5,2000\n")
    with open(os.path.join(root, "b.csv"), "w") as f:
        f.write("3,sensor3,n/a,3000\n")
    assert SRC.read_lines(spark, root).count() == 3
    schema = "id bigint, name string, value double, ts_ms bigint"
    ok = SRC.read_csv_table(spark, os.path.join(root, "a.csv"), schema)
    assert sorted(tuple(r) for r in ok.collect()) == [(1, "sensor1", 10.5, 1000), (2, "sensor2", 11.5, 2000)]
    with pytest.raises(Exception, match="(?i)malformed|FAILFAST"):
        SRC.read_csv_table(spark, root, schema).collect()
    lenient = SRC.read_csv_table(spark, root, schema, mode="PERMISSIVE")
    assert lenient.filter(F.col("value").isNull()).count() == 1


def test_insert_json_table_keeps_names_positions_and_nulls(spark):
    out = tempfile.mkdtemp(prefix="io-json-") + "/t"
    df = FP.csv_file_to_json_table(spark, BASE)
    SF.insert_json_table(df.select("deviceId", "deviceName", "data", "createTime"), out,
                         ["deviceId", "deviceName", "data", "createTime"])
    lines = [json.loads(x) for p in glob.glob(out + "/*.json") for x in open(p)]
    assert len(lines) == df.count()
    assert all(list(x.keys()) == ["deviceId", "deviceName", "data", "createTime"] for x in lines)


def test_rolling_text_files_per_bucket_with_row_cap(spark):
    out = tempfile.mkdtemp(prefix="io-roll-") + "/archive"
    df = LP.rolling_text_archive(spark, BASE)
    SF.write_rolling_text(df, out, max_rows_per_file=50)
    back = spark.read.text(out)
    assert back.count() == df.count()
    per_file = back.groupBy(F.input_file_name()).count()
    assert per_file.agg(F.max("count")).first()[0] <= 50
    assert {os.path.basename(p).split("=")[1] for p in glob.glob(out + "/file_bucket=*")} == \
        {r[0] for r in df.select("file_bucket").distinct().collect()}


def test_bulk_actions_are_capped_and_name_ids_only_when_asked(spark):
    docs = LP.index_reading_documents(spark, BASE).repartition(3)
    b = D.bulk_actions(docs, "readings", ["id", "name", "value", "time"], bulk=100).toPandas()
    assert len(b) == docs.count()
    assert b.groupby(["partition", "bulk_no"]).size().max() <= 100
    assert all("_id" not in json.loads(a)["index"] for a in b["action"])
    keyed = D.bulk_actions(LP.upsert_reading_documents(spark, BASE), "sensors", ["id", "name", "value", "time"],
                           id_col="doc_id").toPandas()
    assert all(json.loads(a)["index"]["_id"] for a in keyed["action"])


class _FileWriter(D.GroupWriter):
    """Test writer: appends each delivered group as one JSON line to a per-partition file."""

    def __init__(self, folder: str):
        self.folder, self.f = folder, None

    def open(self, partition_id: int) -> None:
        self.f = open(os.path.join(self.folder, f"p{partition_id}.jsonl"), "a")

    def write(self, group_no: int, rows) -> None:
        self.f.write(json.dumps({"group": group_no, "seqs": [r["seq"] for r in rows]}) + "\n")

    def close(self, error) -> None:
        self.f.close()


def test_deliver_in_groups_flushes_the_last_partial_group(spark):
    folder = tempfile.mkdtemp(prefix="io-deliver-")
    df = spark.read.parquet(os.path.join(BASE, "readings.parquet")).select("seq").repartition(4)
    D.deliver_in_groups(df, lambda: _FileWriter(folder), size=10)
    groups = [json.loads(x) for p in glob.glob(folder + "/*.jsonl") for x in open(p)]
    seqs = [s for g in groups for s in g["seqs"]]
    assert sorted(seqs) == sorted(r[0] for r in df.collect())
    assert all(len(g["seqs"]) <= 10 for g in groups)
    assert sum(len(g["seqs"]) < 10 for g in groups) <= 4


def test_freshness_label_registered_for_sql(spark):
    U.register_freshness_label(spark, "freshness_label_py")
    spark.read.parquet(os.path.join(BASE, "readings.parquet")).createOrReplaceTempView("io_readings")
    got = spark.sql("SELECT seq, freshness_label_py(ts_ms, unix_micros(ingest_time)) AS label FROM io_readings")
    from eventlake.plans import relational
    want = relational.freshness_label(spark, BASE)
    assert got.join(want.withColumnRenamed("label", "w"), "seq").filter("label <> w").count() == 0


def test_changes_from_position_resumes_after_a_stored_position(spark):
    ch = spark.read.parquet(os.path.join(BASE, "changes.parquet"))
    log = ch.filter(F.col("op").isin("c", "u", "d")).orderBy("source.file", "source.pos")
    mid = log.select("source.file", "source.pos").collect()[log.count() // 2]
    after = C.changes_from_position(ch, mid["file"], mid["pos"])
    assert after.count() > 0
    stored = F.struct(F.lit(mid["file"]).alias("file"), F.lit(mid["pos"]).cast("bigint").alias("pos"))
    here = F.struct(F.col("source.file").alias("file"), F.col("source.pos").alias("pos"))
    assert after.filter(here < stored).count() == 0


def test_stream_dedupe_and_keyed_upsert(spark):
    root = tempfile.mkdtemp(prefix="io-stream-")
    src, table, ckpt = (os.path.join(root, x) for x in ("in", "table", "ckpt"))
    os.makedirs(src)
    pd.read_parquet(os.path.join(BASE, "readings.parquet")).to_parquet(os.path.join(src, "part-0.parquet"))
    q = SJ.keyed_upsert(SJ.readings_stream(spark, src), table, ckpt, {"availableNow": True})
    SJ.run_to_end(q)
    _, got = ST.latest_snapshot(spark, table, "id bigint, name string, value decimal(10,2), time bigint")
    from tests.oracle import assert_same
    empty = spark.createDataFrame([], "id bigint, name string, value decimal(10,2), time bigint")
    from eventlake.operators.loads import upsert_latest
    r = spark.read.parquet(os.path.join(BASE, "readings.parquet"))
    want = upsert_latest(empty, r.select("id", "name", F.col("value").cast("decimal(10,2)").alias("value"),
                                         F.col("ts_ms").alias("time"), "ingest_time", "seq"),
                         "id", ["id", "name", "value", "time"], F.struct("ingest_time", "seq"))
    assert_same(got, want.toPandas())
    out, ck2 = os.path.join(root, "dedupe"), os.path.join(root, "ckpt2")
    d = SJ.dedupe(SJ.readings_stream(spark, src), horizon="7 days")
    qq = (d.select("seq", "id").writeStream.format("parquet").option("path", out)
          .option("checkpointLocation", ck2).trigger(availableNow=True).start())
    SJ.run_to_end(qq)
    assert spark.read.parquet(out).count() == LP.sensor_minute_stats_upsert(spark, BASE).agg(F.sum("cnt")).first()[0]


def test_write_csv_stream_copies_a_stream(spark):
    root = tempfile.mkdtemp(prefix="io-csvstream-")
    src, out, ckpt = (os.path.join(root, x) for x in ("in", "out", "ckpt"))
    os.makedirs(src)
    pd.read_parquet(os.path.join(BASE, "readings.parquet"))[["seq", "id"]].to_parquet(os.path.join(src, "p.parquet"))
    stream = spark.readStream.schema("seq bigint, id bigint").parquet(src)
    q = SF.write_csv_stream(stream, out, ckpt)
    q.processAllAvailable()
    q.stop()
    assert spark.read.schema("seq bigint, id bigint").csv(out).count() == spark.read.parquet(src).count()


def test_a_large_file_is_numbered_by_many_tasks(spark):
    root = tempfile.mkdtemp(prefix="lines-")
    texts = {"a.txt": ["x" * (i % 90) if i % 7 else "" for i in range(5_000)], "b.txt": ["é\r", "", "last"], "c.txt": []}
    for name, lines in texts.items():
        with open(os.path.join(root, name), "w", encoding="utf-8", newline="") as f:
            f.write("".join(f"{line}\n" for line in lines))
    whole = "spark.sql.files.maxPartitionBytes"
    spark.conf.set(whole, "20000")
    got = SRC.read_numbered_lines(spark, root).collect()
    blocks = SRC.split_lines(spark.read.text(root, lineSep="\n")).filter("path LIKE '%a.txt'").select("block").distinct().count()
    spark.conf.unset(whole)
    assert blocks >= 8
    assert sorted((os.path.basename(r.path), r.line_no, r.line) for r in got) == sorted(
        (name, i + 1, line) for name, lines in texts.items() for i, line in enumerate(lines))
