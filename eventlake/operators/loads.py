"""What keyed, aggregate and distinct loads leave in their target tables.

Each load is a grouped aggregate over the target rows and the new rows
together, so the merge is a partial aggregation: a key with many updates costs
one row per partition before the shuffle, and replaying the same updates gives
the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _tag(df: DataFrame, cols: Sequence[str], src: int, order: Column | None, order_type: str) -> DataFrame:
    o = order if order is not None else F.lit(None).cast(order_type)
    return df.select(*cols, F.lit(src).alias("_src"), o.alias("_ord"))


def upsert_latest(target: DataFrame, updates: DataFrame, key: str, cols: Sequence[str],
                  order: Column) -> DataFrame:
    """Upsert: the whole row of a key's last update (by ``order``) replaces the stored row.

    Keys without updates keep their stored row; nulls in the winning update
    overwrite. ``order`` is a sortable expression over ``updates`` (e.g. a
    struct of arrival time and sequence).
    """
    cols = list(cols)
    u = updates.select(*cols, order.alias("_o"))
    otype = u.schema["_o"].dataType.simpleString()
    both = _tag(target, cols, 0, None, otype).unionByName(_tag(u, cols, 1, F.col("_o"), otype))
    best = F.max_by(F.struct(*cols), F.struct("_src", "_ord"))
    return both.groupBy(key).agg(best.alias("_r")).select(*[F.col(f"_r.{c}").alias(c) for c in cols])


def upsert_columns(target: DataFrame, updates: DataFrame, key: str, cols: Sequence[str],
                   update_cols: Sequence[str], order: Column) -> DataFrame:
    """Upsert that changes only ``update_cols`` on conflict.

    A stored key keeps its other columns (even when null) and takes
    ``update_cols`` from its last update. A new key takes its other columns
    from its first update and ``update_cols`` from its last.
    """
    cols, update_cols = list(cols), list(update_cols)
    u = updates.select(*cols, order.alias("_o"))
    otype = u.schema["_o"].dataType.simpleString()
    both = _tag(target, cols, 0, None, otype).unionByName(_tag(u, cols, 1, F.col("_o"), otype))
    is_t, is_u = F.col("_src") == 0, F.col("_src") == 1
    g = both.groupBy(key).agg(
        F.max(F.when(is_t, F.struct(*cols))).alias("_t"),
        F.min(F.when(is_u, F.struct(F.col("_ord").alias("o"), *cols))).alias("_first"),
        F.max(F.when(is_u, F.struct(F.col("_ord").alias("o"), *cols))).alias("_last"))
    out = []
    for c in cols:
        if c == key:
            out.append(F.col(key))
        elif c in update_cols:
            out.append(F.when(F.col("_last").isNotNull(), F.col(f"_last.{c}")).otherwise(F.col(f"_t.{c}")).alias(c))
        else:
            out.append(F.when(F.col("_t").isNotNull(), F.col(f"_t.{c}")).otherwise(F.col(f"_first.{c}")).alias(c))
    return g.select(*out)


def group_then_upsert(target: DataFrame, rows: DataFrame, key: str, group: Sequence[str],
                      aggs: dict[str, Column], order: Column, cols: Sequence[str]) -> DataFrame:
    """A grouped aggregate loaded into a table keyed by fewer columns than the grouping.

    Rows are aggregated per ``group``; for each ``key`` the group holding the
    key's latest row by ``order`` wins, and keys without rows keep their
    stored row. ``cols`` are the target's columns, produced from the group
    columns and ``aggs``.
    """
    g = rows.groupBy(*group).agg(*[e.alias(n) for n, e in aggs.items()], F.max(order).alias("_last"))
    upd = g.select(*cols, "_last")
    return upsert_latest(target, upd, key, cols, F.col("_last"))


def aggregate_load(target: DataFrame, rows: DataFrame, keys: Sequence[str], sums: Sequence[str]) -> DataFrame:
    """Aggregate-key table load: rows with equal keys merge and ``sums`` add up (null keys equal)."""
    both = target.select(*keys, *sums).unionByName(rows.select(*keys, *sums))
    return both.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])


def distinct_load(target: DataFrame, rows: DataFrame) -> DataFrame:
    """Table whose whole row is its key: the union with duplicates collapsed."""
    return target.unionByName(rows.select(*target.columns)).distinct()


def replace_keys(current: DataFrame, changed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Table content after replacing the rows of every key present in ``changed``.

    The merge for update-mode aggregates, whose micro-batches carry the full
    new value of each changed key.
    """
    keys = list(keys)
    kept = current.join(changed.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(changed.select(*current.columns))
