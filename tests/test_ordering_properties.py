"""Property tests: the chunked scans equal a direct per-key loop for any data and chunk width.

Rows are generated at random (a few keys, tied timestamps, null values); the
chunk width is random too, from one chunk per row to one chunk per key.
"""

from __future__ import annotations

import math

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventlake.operators import ordering as O

ROWS = st.lists(
    st.tuples(st.integers(1, 3), st.integers(0, 40), st.one_of(st.none(), st.integers(-5, 5).map(float))),
    min_size=1, max_size=60)


def _expected(pdf: pd.DataFrame, exclusive: bool) -> dict[int, tuple]:
    out = {}
    for _, g in pdf.sort_values(["k", "t", "seq"]).groupby("k"):
        vals, seqs = g["v"].tolist(), g["seq"].tolist()
        for i, s in enumerate(seqs):
            frame = vals[:i] if exclusive else vals[:i + 1]
            nn = [v for v in frame if v is not None and not math.isnan(v)]
            out[s] = (
                max(nn) if nn else None,
                sum(nn) if nn else None,
                len(nn),
                frame[0] if frame else None,
                frame[-1] if frame else None,
                nn[-1] if nn else None,
            )
    return out


def _norm(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=ROWS, width=st.integers(1, 50), exclusive=st.booleans())
def test_running_equals_loop(spark, rows, width, exclusive):
    data = [(i, k, t, v) for i, (k, t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq bigint, k bigint, t bigint, v double")
    d = df.withColumn(O.CHUNK, O.time_chunk(F.col("t"), width))
    v = F.col("v")
    out = O.running(d, ["k"], [F.col("t"), F.col("seq")], {
        "mx": ("max", v), "sm": ("sum", v), "ct": ("count", v),
        "fi": ("first", v), "la": ("last", v), "ln": ("last_nonnull", v)}, exclusive=exclusive)
    got = {r["seq"]: tuple(_norm(r[c]) for c in ("mx", "sm", "ct", "fi", "la", "ln")) for r in out.collect()}
    pdf = pd.DataFrame(data, columns=["seq", "k", "t", "v"]).astype({"v": object})
    want = _expected(pdf, exclusive)
    assert got.keys() == want.keys()
    for s in want:
        g, w = got[s], tuple(_norm(x) for x in want[s])
        assert g[0] == w[0] and g[2] == w[2] and g[3] == w[3] and g[4] == w[4] and g[5] == w[5], (s, g, w)
        assert (g[1] is None and w[1] is None) or abs(g[1] - w[1]) < 1e-9


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=ROWS, width=st.integers(1, 50), k=st.integers(1, 4))
def test_preceding_rows_equals_shift(spark, rows, width, k):
    data = [(i, key, t, v) for i, (key, t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq bigint, k bigint, t bigint, v double")
    d = df.withColumn(O.CHUNK, O.time_chunk(F.col("t"), width))
    out = O.preceding_rows(d, ["k"], [F.col("t"), F.col("seq")], k, {"s": F.col("seq")}, position="pos")
    got = {r["seq"]: ([x["s"] for x in r["_prev"]], r["pos"]) for r in out.collect()}
    pdf = pd.DataFrame(data, columns=["seq", "k", "t", "v"])
    for _, g in pdf.sort_values(["k", "t", "seq"]).groupby("k"):
        seqs = g["seq"].tolist()
        for i, s in enumerate(seqs):
            assert got[s] == (seqs[max(0, i - k):i], i + 1)


def test_wrong_clocks_and_bursts_leave_chunks_near_their_target(spark):
    start = 1_700_000_000_000
    even = spark.range(20_000).select(F.lit(1).alias("k"), (start + F.col("id") * 1000).alias("t"))
    epoch = spark.createDataFrame([(1, 0)], "k int, t bigint")
    burst = spark.range(5_000).select(F.lit(1).alias("k"), (start + 7_000_000 + F.col("id") * 100).alias("t"))
    for rows in (even, even.union(epoch), even.union(burst)):
        width = O.chunk_width_ms(rows, ["k"], F.col("t"), target_rows=100)
        sizes = rows.groupBy(O.time_chunk(F.col("t"), width)).count()
        assert sizes.agg(F.max("count")).first()[0] <= 200


def test_full_rows_are_shuffled_once(spark, tmp_path):
    spark.range(1000).selectExpr("id % 3 k", "id t", "cast(id as double) v", "'x' as wide").write.parquet(f"{tmp_path}/rows")
    d = spark.read.parquet(f"{tmp_path}/rows").withColumn(O.CHUNK, O.time_chunk(F.col("t"), 100))
    out = O.running(d, ["k"], [F.col("t")], {"mx": ("max", F.col("v"))})
    plan = out._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Window [max(v") == 1 and "partial_max(v" in out._jdf.queryExecution().executedPlan().toString()
