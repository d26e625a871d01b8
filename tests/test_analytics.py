"""Approximate aggregates within their stated error, and k-means at a fixed point."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from eventlake.plans import analytics
from tests.conftest import data_root
from tests.oracle import duckdb_result

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_within_five_percent(spark, folder):
    base = os.path.join(data_root(), folder)
    got = analytics.approx_distinct_sensors_per_hour(spark, base).toPandas()
    exact = duckdb_result(base, """
        SELECT make_timestamp((ts_ms - ts_ms % 3600000) * 1000) AS window_start, count(DISTINCT id) AS n
        FROM readings GROUP BY 1""")
    m = got.merge(exact, on="window_start", how="outer")
    assert len(m) == len(exact) == len(got)
    assert ((m["approx_sensors"] - m["n"]).abs() <= 0.05 * m["n"]).all()


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_quantiles_rank_within_one_percent(spark, folder):
    base = os.path.join(data_root(), folder)
    got = analytics.approx_value_quantiles(spark, base).toPandas().set_index("id")
    vals = duckdb_result(base, "SELECT id, list_sort(list(value)) AS v FROM readings WHERE value IS NOT NULL GROUP BY id")
    assert set(got.index) == set(vals["id"])
    for row in vals.itertuples(index=False):
        v = np.asarray(row.v, dtype=float)
        n = len(v)
        g = got.loc[row.id]
        assert g["n"] == n
        tol = max(1, math.floor(0.01 * n))
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            want = math.ceil(q * n)
            lo = int(np.searchsorted(v, g[col], side="left")) + 1
            hi = int(np.searchsorted(v, g[col], side="right"))
            assert hi >= lo, "returned value is not one of the sensor's values"
            assert lo - tol <= want <= hi + tol


def test_kmeans_is_a_fixed_point(spark):
    base = os.path.join(data_root(), "sf0.001")
    out = analytics.kmeans_clusters(spark, base).toPandas()
    spec = duckdb_result(base, "SELECT * FROM specimens")
    m = out.merge(spec, on="specimen_id")
    assert len(m) == len(spec)
    feats = m[analytics.FEATURES].to_numpy()
    dist = np.stack(m["distances"].to_numpy())
    assert (m["cluster"].to_numpy() == dist.argmin(axis=1)).all()
    centres = [feats[m["cluster"] == c].mean(axis=0) for c in range(3)]
    assert all(len(feats[m["cluster"] == c]) > 0 for c in range(3))
    for c in range(3):
        recomputed = np.sqrt(((feats - centres[c]) ** 2).sum(axis=1))
        assert np.allclose(recomputed, dist[:, c], rtol=1e-6, atol=1e-9)
    assert [tuple(c) for c in centres] == sorted(tuple(c) for c in centres)
