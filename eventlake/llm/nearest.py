"""Exact top-k search by inner product over norm-sorted vectors.

All vectors are rotated onto the singular directions of the whole table, which puts
most of an inner product into the first coordinates. Candidates are taken in blocks of
descending length. The lengths of query and candidate bound the product, so a query
is done as soon as the longest vector left can't reach its k-th score. Within a block,
the product over the first coordinates plus a Cauchy-Schwarz bound on the rest decides
which candidates need their exact integer score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.storage import saved
from eventlake.sources.tables import read_table

TOP = 5
SCALE = 256
#: Queries and candidates that meet in one task, on average.
QUERY_BLOCK = 2_048
CANDIDATE_BLOCK = 65_536
#: Candidates scored between two looks at the bounds.
STEP = 4_096


def integers(vector: Column, scale: int = SCALE) -> Column:
    """Each component times ``scale``, rounded down; null if any is null or not finite."""
    x = F.transform(vector, lambda v: v.cast("double"))
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return F.when(vector.isNotNull() & ~bad, F.transform(x, lambda v: F.floor(v * scale).cast("bigint")))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of equal width; a shorter vector is filled up with zeros."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return out


def _rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of the whole table, from sums of squares made in each task."""
    def squares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for batch in batches:
            x = _matrix(batch["vector"], width)
            total += x.T @ x
        yield pd.DataFrame({"at": np.arange(width * width), "sum": total.ravel()})

    sums = vectors.select("vector").mapInPandas(squares, "at int, sum double").groupBy("at").agg(F.sum("sum").alias("sum"))
    total = sums.toPandas().sort_values("at")["sum"].to_numpy().reshape(width, width)
    return np.linalg.eigh(total)[1][:, ::-1]


def best(queries: pd.DataFrame, rows: pd.DataFrame, rotation: np.ndarray, top: int) -> pd.DataFrame:
    """The ``top`` candidates of each query among ``rows``: highest score, then smallest id."""
    width = len(rotation)
    head = max(1, width // 4)
    rows = rows.sort_values(["norm", "id"], ascending=[False, True])
    ids, norms = rows["id"].to_numpy("i8"), rows["norm"].to_numpy()
    exact, asked, asked_ids = _matrix(rows["vector"], width), _matrix(queries["vector"], width), queries["id"].to_numpy("i8")
    turned, q = exact @ rotation, asked @ rotation
    rest = np.sqrt(np.maximum(0, (turned[:, head:] ** 2).sum(axis=1)))
    q_norm, q_rest = np.sqrt((q ** 2).sum(axis=1)), np.sqrt((q[:, head:] ** 2).sum(axis=1))
    scores = np.full((len(q), top), -np.inf)
    found = np.full((len(q), top), np.iinfo("i8").max)
    active = np.arange(len(q))
    for at in range(0, len(ids), STEP):
        # Rounding of the rotated sums is far below this slack; equal scores are always looked at.
        slack = 1e-6 * (1 + q_norm * norms[at])
        active = active[(q_norm * norms[at] + slack)[active] >= scores[active, -1]]
        if not len(active):
            break
        part = slice(at, at + STEP)
        bound = q[active, :head] @ turned[part, :head].T + q_rest[active, None] * rest[None, part]
        near = np.flatnonzero((bound + slack[active, None] >= scores[active, -1:]).any(axis=0)) + at
        products = np.rint(asked[active] @ exact[near].T)
        products[asked_ids[active, None] == ids[None, near]] = -np.inf
        for i, line in zip(active, products):
            good = np.flatnonzero(line >= scores[i, -1])
            if len(good) > top:  # all that tie with the k-th score stay for now
                good = good[line[good] >= np.partition(line[good], -top)[-top]]
            s, v = np.append(scores[i], line[good]), np.append(found[i], ids[near[good]])
            order = np.lexsort((v, -s))[:top]
            scores[i], found[i] = s[order], v[order]
    real = np.isfinite(scores)
    return pd.DataFrame({"query_id": np.repeat(asked_ids, top)[real.ravel()],
                         "id": found[real], "score": scores[real].astype("i8")})


def nearest(vectors: DataFrame, is_query: Column, top: int = TOP) -> DataFrame:
    """The ``top`` other rows with the highest inner product for each query row.

    ``vectors`` has columns ``id`` and ``vector``, an array of integers; rows with a null in
    either take no part. Vectors of unequal width meet over the components they share.
    Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``; ties go to the smaller id.
    Queries and candidates are cut into blocks, and each pair of blocks is one task of
    bounded size.
    """
    vectors = vectors.filter(F.col("id").isNotNull() & F.col("vector").isNotNull())
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x))
    vectors = saved(vectors.select("id", "vector", norm.alias("norm"), is_query.alias("asks")), "vectors")
    size = vectors.agg(F.count("*").alias("rows"), F.sum(F.col("asks").cast("bigint")).alias("queries"),
                       F.max(F.size("vector")).alias("width")).first()
    rotation = _rotation(vectors, max(1, size.width or 1))
    query_blocks = max(1, -(-(size.queries or 0) // QUERY_BLOCK))
    blocks = max(1, -(-size.rows // CANDIDATE_BLOCK))

    mix = F.xxhash64("id")
    pair = lambda q, c: F.struct(q.alias("q"), c.alias("c")).alias("pair")
    other = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("n")
    asked = vectors.filter("asks").select("id", "vector", F.pmod(mix, F.lit(query_blocks)).alias("own"), other(blocks))
    asked = asked.select("id", "vector", (F.col("own") * blocks + F.col("n")).alias("pair"))
    rows = vectors.select("id", "vector", "norm", F.pmod(mix, F.lit(blocks)).alias("own"), other(query_blocks))
    rows = rows.select("id", "vector", "norm", (F.col("n") * blocks + F.col("own")).alias("pair"))

    found = asked.groupBy("pair").cogroup(rows.groupBy("pair")).applyInPandas(
        lambda q, c: best(q, c, rotation, top), "query_id bigint, id bigint, score bigint")
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("low"), "id")))
    found = found.groupBy("query_id").agg(F.slice(ranked, 1, top).alias("best"))
    found = found.select("query_id", F.posexplode("best").alias("at", "row"))
    return found.select("query_id", (F.col("at") + 1).alias("rank"), F.col("row.id").alias("id"),
                        (-F.col("row.low")).alias("score"))


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest embeddings for every fiftieth one, by inner product of rounded components."""
    vectors = read_table(spark, base, "embeddings").select(
        F.col("vec_id").alias("id"), integers(F.col("embedding")).alias("vector"))
    return nearest(vectors, F.col("id") % 50 == 0).withColumnRenamed("id", "vec_id")
