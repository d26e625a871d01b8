"""Jobs without reference SQL, checked against direct Python statements of their rules."""

from __future__ import annotations

import os
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventlake.operators import timers
from eventlake.operators import udfs as U
from eventlake.plans import loads, patterns, relational
from tests.conftest import data_root

FOLDERS = ["sf0.001", "odd"]


def _readings(folder: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(data_root(), folder, "readings.parquet"))


def _text(v) -> str | None:
    return None if v is None or pd.isna(v) else repr(float(v))


@pytest.mark.parametrize("folder", FOLDERS)
def test_record_text(spark, folder):
    base = os.path.join(data_root(), folder)
    got = dict(relational.format_reading_records(spark, base).select("seq", "text").collect())
    r = _readings(folder)
    for row in r.to_dict("records"):
        row["value"] = None if pd.isna(row["value"]) else row["value"]
        assert got[row["seq"]] == relational.reading_record_text(row)


@pytest.mark.parametrize("folder", FOLDERS)
def test_documents_and_hash_text(spark, folder):
    base = os.path.join(data_root(), folder)
    r = _readings(folder)
    docs = {x["seq"]: x for x in loads.index_reading_documents(spark, base).collect()}
    assert len(docs) == len(r)
    for row in r.itertuples():
        d = docs[row.seq]
        assert (d["id"], d["name"], d["value"], d["time"]) == (str(row.id), row.name, _text(row.value), str(row.ts_ms))
    h = dict(loads.latest_value_hash(spark, base).collect())
    nn = r[r["value"].notna()].sort_values(["ingest_time", "seq"]).groupby("id").tail(1)
    assert h == {str(i): _text(v) for i, v in zip(nn["id"], nn["value"])}


def test_batched_delivery_groups(spark):
    base = os.path.join(data_root(), "sf0.001")
    out = loads.batched_delivery(spark, base).toPandas()
    assert out["seq"].is_unique and len(out) == len(_readings("sf0.001"))
    sizes = out.groupby(["shard", "group_no"]).size().reset_index(name="n")
    last = sizes.groupby("shard")["group_no"].transform("max")
    assert (sizes.loc[sizes["group_no"] < last, "n"] == 10).all()
    assert (sizes["n"] <= 10).all()


def test_redistribute_and_partition_context(spark):
    base = os.path.join(data_root(), "sf0.001")
    n = len(_readings("sf0.001"))
    r = relational.redistribute(spark, base).toPandas()
    counts = r.groupby("mode").size().to_dict()
    assert counts == {"random": n, "round_robin": n, "rescale": n, "broadcast": 4 * n}
    assert r["part"].between(0, 3).all()
    b = r[r["mode"] == "broadcast"].groupby("seq")["part"].apply(lambda s: sorted(s))
    assert all(x == [0, 1, 2, 3] for x in b)
    m = relational.map_with_partition_context(spark, base).toPandas()
    assert len(m) == n and (m["opened_by"] == "partition-" + m["part"].astype(str)).all()
    p = relational.partition_by_id(spark, base).toPandas()
    assert (p["part"] == p["id"] % 4).all()


def test_rolling_archive_buckets(spark):
    base = os.path.join(data_root(), "sf0.001")
    out = loads.rolling_text_archive(spark, base).toPandas()
    r = _readings("sf0.001").set_index("seq")
    want = r["ingest_time"].dt.tz_convert("UTC").dt.floor("15min").dt.strftime("%Y-%m-%dT%H-%M")
    assert (out.set_index("seq")["file_bucket"] == want.loc[out["seq"]].values).all()


def _skip_by_loop(matches: pd.DataFrame, strategy: str) -> set[tuple]:
    keep = set()
    for _, g in matches.sort_values(["start_t", "start_s", "end_t", "end_s", "spike_t", "spike_s"]).groupby("id"):
        if strategy == "skip_to_next":
            for _, s in g.groupby(["start_t", "start_s"]):
                keep.add(tuple(s.iloc[0][["id", "start_s", "spike_s", "end_s"]]))
            continue
        bound, last = None, None
        for m in g.itertuples():
            start = (m.start_t, m.start_s)
            ok = bound is None or (start > bound if strategy == "skip_past_last_event"
                                   else (start >= bound and start != last))
            if ok:
                keep.add((m.id, m.start_s, m.spike_s, m.end_s))
                bound = (m.end_t, m.end_s) if strategy == "skip_past_last_event" else (m.spike_t, m.spike_s)
                last = start
    return keep


def test_skip_strategies_match_a_loop(spark):
    base = os.path.join(data_root(), "odd")
    out = patterns.skip_strategies(spark, base).toPandas()
    r = _readings("odd")
    pos = r.set_index("seq")["ts_ms"]
    allm = out[out["strategy"] == "no_skip"].copy()
    every = patterns.relaxed_spike_matches_any(spark, base).toPandas()
    assert sorted(map(tuple, allm[["id", "start_seq", "spike_seq", "end_seq"]].values)) == \
        sorted(map(tuple, every[["id", "start_seq", "spike_seq", "end_seq"]].values))
    allm["start_t"], allm["spike_t"], allm["end_t"] = (pos.loc[allm[c]].values for c in ("start_seq", "spike_seq", "end_seq"))
    allm = allm.rename(columns={"start_seq": "start_s", "spike_seq": "spike_s", "end_seq": "end_s"})
    for strategy in ("skip_to_next", "skip_past_last_event", "skip_to_first"):
        got = {tuple(x) for x in out[out["strategy"] == strategy][["id", "start_seq", "spike_seq", "end_seq"]].values}
        assert got == _skip_by_loop(allm, strategy), strategy


def test_only_first_matches_are_thinned(spark, monkeypatch, tmp_path):
    # made-up readings, one every 50 ms, with equal positions among them
    r = random.Random(4)
    rows = [(s // 2 * 2, 7, "x", r.choice([1.0, 1.0, 1.0, 70.0, 120.0, None]), s // 4 * 200) for s in range(240)]
    df = spark.createDataFrame(rows, "seq long, id long, name string, value double, ts_ms long")
    df.write.parquet(str(tmp_path / "readings.parquet"))
    scanned, scan = [], timers.sorted_scan
    monkeypatch.setattr(timers, "sorted_scan", lambda d, *a: scanned.append(d.count()) or scan(d, *a))
    out = patterns.skip_strategies(spark, str(tmp_path)).toPandas()
    starts = {row[0] for row in rows if row[3] == 1.0}
    assert 0 < scanned[0] <= len(starts) < 0.01 * (out["strategy"] == "no_skip").sum()
    cols = ["start_seq", "end_seq", "spike_seq"]
    every = out[out["strategy"] == "no_skip"].sort_values(cols).drop_duplicates("start_seq")
    got = out[out["strategy"] == "skip_to_next"].sort_values(cols)
    assert got[cols].values.tolist() == every[cols].values.tolist()


def test_udf_surfaces_agree_with_builtins(spark):
    base = os.path.join(data_root(), "sf0.001")
    r = spark.read.parquet(os.path.join(base, "readings.parquet"))
    both = r.select(U.freshness_label(F.col("ts_ms"), F.col("ingest_time")).alias("a"),
                    U.freshness_label_udf(F.col("ts_ms"), F.unix_micros("ingest_time")).alias("b"))
    assert both.filter("a <> b").count() == 0
    mx = r.groupBy("id").agg(U.max_with_floor(F.col("value")).alias("a")).join(
        r.groupBy("id").agg(U.max_with_zero_floor_udf("value").alias("b")), "id")
    assert mx.count() == r.select("id").distinct().count() and mx.filter("a <> b").count() == 0
    a = {tuple(x) for x in U.top_values(r, "id", "value").collect()}
    b = {tuple(x) for x in U.top_values_pandas(r, "id", "value").collect()}
    assert a == b
    spark.udtf.register("name_times", U.NameTimes)
    r.createOrReplaceTempView("udtf_readings")
    t = spark.sql("SELECT seq, t.* FROM udtf_readings, LATERAL name_times(name, ts_ms, "
                  "CAST(floor(unix_micros(ingest_time) / 1000) AS BIGINT)) t")
    assert {tuple(x) for x in t.collect()} == {tuple(x) for x in relational.lateral_expand(spark, base).collect()}
