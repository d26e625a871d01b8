"""Ordered scans that stay parallel when one key holds a large share of rows.

Running values (running maxima, row numbers, the previous row, the last k rows)
are normally written as ``Window.partitionBy(key).orderBy(...)``. That puts every
row of a key into one task, which does not survive a key holding a third of the
data. The scans here cut each key into *chunks* (ranges of the ordering time)
and compute in two levels:

1. a local window within ``(key, chunk)``, over the full data;
2. a per-chunk summary (a plain aggregate, so each task sends one partial row
   per chunk and the full rows are shuffled only once), scanned with a window
   over ``key`` ordered by chunk to give each chunk its carry-in from earlier
   chunks;

then join the carry-in back on ``(key, chunk)``. The big side keeps the hash
partitioning of its window, so only the summary side moves; adaptive execution
broadcasts it when its measured size allows.

A chunk column must grow with the ordering: rows of a later chunk never come
before rows of an earlier chunk. ``time_chunk`` builds one from a time column.
For scans that run backwards, order by negated values and use ``reverse=True``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "_chunk"
DEFAULT_CHUNK_MS = 3_600_000


def time_chunk(ms: Column, width_ms: int = DEFAULT_CHUNK_MS, reverse: bool = False) -> Column:
    """Chunk number of an epoch-millisecond column.

    The width bounds the rows a chunk can hold for one key; pick it so that a
    chunk of the hottest key is a few million rows at most.
    """
    c = F.floor(ms / F.lit(width_ms)).cast("bigint")
    return -c if reverse else c


TARGET_CHUNK_ROWS = 2_000_000
#: Chunks that the busiest key has at least, and a scan over all rows, whatever the table's size.
KEY_MIN_CHUNKS = 8
GLOBAL_MIN_CHUNKS = 64
#: Row quantiles of the time column by which the density of a key's rows is judged.
_STEPS = 64
#: How many times finer than even slices of a key's time its densest part may make the chunks.
_FINEST = 64
_WIDTHS: dict[tuple, int] = {}


def _key_width(target_rows: int) -> Column:
    """Widest chunk that holds about ``target_rows`` rows of a key wherever it lies.

    Reads ``n``, the key's rows, and ``q``, its ``_STEPS + 1`` quantiles in time.
    Quantiles close together mark a busy time; a few rows far from the others
    move only the outermost ones, so they don't stretch the chunks.
    """
    steps = F.lit(float(target_rows * _STEPS)) / F.col("n")  # quantile steps that fill a chunk
    whole = F.greatest(F.lit(1), F.least(F.lit(_STEPS), F.floor(steps))).cast("int")
    spans = F.transform(F.sequence(F.lit(0), F.lit(_STEPS) - whole),
                        lambda i: F.get("q", i + whole) - F.get("q", i))
    even = (F.get("q", F.lit(_STEPS - 1)) - F.get("q", F.lit(1))) * steps / _STEPS
    return F.greatest(F.array_min(spans) * F.least(F.lit(1.0), steps), even / _FINEST, F.lit(1.0))


def chunk_width_ms(df: DataFrame, keys: Sequence[str], ms: Column, target_rows: int | None = None,
                   cache_key: tuple | None = None) -> int:
    """A chunk width (ms) that keeps every key's chunks near ``target_rows`` rows.

    One narrow aggregate finds the rows of each key and their quantiles in
    time, and the key with the densest rows decides. The busiest key gets at
    least ``KEY_MIN_CHUNKS`` chunks and a scan over all rows (no keys)
    ``GLOBAL_MIN_CHUNKS``, so small tables are scanned in the same way as
    large ones. With ``cache_key`` the width is remembered for the session,
    so jobs over the same table size their chunks once. The width only
    decides how work is split; results never depend on it.
    """
    target_rows = target_rows or TARGET_CHUNK_ROWS
    cache_key = (*cache_key, target_rows) if cache_key is not None else None
    if cache_key is not None and cache_key in _WIDTHS:
        return _WIDTHS[cache_key]
    per_key = df.select(*keys, ms.alias("_ms")).filter("_ms IS NOT NULL").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_ms", [i / _STEPS for i in range(_STEPS + 1)], 1000).alias("q")).filter("n > 0")
    least = KEY_MIN_CHUNKS if keys else GLOBAL_MIN_CHUNKS
    busiest = per_key.agg(F.max("n")).first()[0]
    if busiest:
        target_rows = max(1, min(target_rows, busiest // least))
        width = int(per_key.filter(F.col("n") > target_rows).agg(F.min(_key_width(target_rows))).first()[0]
                    or DEFAULT_CHUNK_MS)
    else:
        width = DEFAULT_CHUNK_MS
    if cache_key is not None:
        _WIDTHS[cache_key] = width
    return width


def order_key(order: Sequence[Column | str]) -> Column:
    return F.struct(*[F.col(o).alias(f"o{i}") if isinstance(o, str) else o.alias(f"o{i}")
                      for i, o in enumerate(order)])


def _cols(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    aggs: dict[str, tuple[str, Column]],
    chunk: str = CHUNK,
    exclusive: bool = False,
) -> DataFrame:
    """Add running aggregates over each key's rows in ``order``.

    ``aggs`` maps an output name to ``(kind, expr)``. Kinds:

    - ``sum``, ``max``, ``min``: over non-null values, null while there are none;
    - ``count``: number of non-null values (0 while there are none);
    - ``first``: ``expr`` of the key's first row (null values included);
    - ``last``: ``expr`` of the latest row in the frame (null values included);
    - ``last_nonnull``: the latest non-null ``expr`` in the frame.

    With ``exclusive`` the frame ends at the previous row, so ``last`` is the
    previous row's value and ``count`` the number of earlier rows.
    ``order`` holds ascending expressions; negate them for descending scans.
    """
    keys = list(keys)
    part = keys + [chunk]
    ordc = _cols(order)
    w = Window.partitionBy(*part).orderBy(*ordc)
    wf = w.rowsBetween(Window.unboundedPreceding, -1 if exclusive else Window.currentRow)

    # running value inside the chunk, and the chunk's total
    at = order_key(ordc)
    local_cols, total_cols = {}, {}
    for name, (kind, e) in aggs.items():
        if kind in ("sum", "count", "max", "min"):
            fn = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}[kind]
            local_cols[name], total_cols[name] = fn(e).over(wf), fn(e)
        elif kind in ("first", "last"):
            fn, pick = (F.first, F.min_by) if kind == "first" else (F.last, F.max_by)
            local_cols[name], total_cols[name] = fn(F.struct(e.alias("v"))).over(wf), pick(F.struct(e.alias("v")), at)
        elif kind == "last_nonnull":
            local_cols[name] = F.last(e, ignorenulls=True).over(wf)
            total_cols[name] = F.max_by(e, F.when(e.isNotNull(), at))
        else:
            raise ValueError(f"unknown running aggregate kind {kind!r}")

    local = df.select("*", *[c.alias(f"_l_{n}") for n, c in local_cols.items()])
    summary = df.groupBy(*part).agg(*[c.alias(f"_s_{n}") for n, c in total_cols.items()])
    wc = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy(chunk)
    wc = wc.rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = []
    for name, (kind, _) in aggs.items():
        s_ = F.col(f"_s_{name}")
        if kind in ("sum", "count"):
            c = F.sum(s_).over(wc)
        elif kind == "max":
            c = F.max(s_).over(wc)
        elif kind == "min":
            c = F.min(s_).over(wc)
        elif kind == "first":
            c = F.first(s_).over(wc)
        else:
            c = F.last(s_, ignorenulls=True).over(wc)
        carry_cols.append(c.alias(f"_c_{name}"))
    carry = summary.select(*part, *carry_cols)

    out = local.join(carry, on=part, how="left")
    finals = {}
    for name, (kind, _) in aggs.items():
        lc, cc = F.col(f"_l_{name}"), F.col(f"_c_{name}")
        if kind == "sum":
            finals[name] = F.when(lc.isNull(), cc).when(cc.isNull(), lc).otherwise(lc + cc)
        elif kind == "count":
            finals[name] = lc + F.coalesce(cc, F.lit(0))
        elif kind == "max":
            finals[name] = F.greatest(lc, cc)
        elif kind == "min":
            finals[name] = F.least(lc, cc)
        elif kind == "first":
            finals[name] = F.coalesce(cc, lc)["v"]
        elif kind == "last":
            finals[name] = F.coalesce(lc, cc)["v"]
        else:
            finals[name] = F.coalesce(lc, cc)
    drop = [f"_l_{n}" for n in aggs] + [f"_c_{n}" for n in aggs]
    return out.select(*[c for c in out.columns if c not in drop],
                      *[c.alias(n) for n, c in finals.items()])


def preceding_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    fields: dict[str, Column],
    out: str = "_prev",
    chunk: str = CHUNK,
    position: str | None = None,
) -> DataFrame:
    """Add ``out``: the up to ``k`` rows before each row of its key, oldest first.

    Each element is a struct of ``fields``. Rows from earlier chunks are found
    through the last ``k`` rows of each chunk, so no chunk is ever collected.
    With ``position``, also add the row's 1-based position within its key.
    """
    keys = list(keys)
    part = keys + [chunk]
    ordc = _cols(order)
    w = Window.partitionBy(*part).orderBy(*ordc)
    # the i-th previous row inside the chunk is a plain lag of each field; Spark would sort and
    # shuffle the rows with a copy of any larger expression for each lag
    local = df.select(
        "*",
        *[F.lag(e, i).over(w).alias(f"__lag{i}_{n}") for i in range(1, k + 1) for n, e in fields.items()],
        F.row_number().over(w).alias("__rn"),
    )
    # a limit on the row number is applied before the shuffle too, so only k rows per chunk and task move
    latest = Window.partitionBy(*part).orderBy(*[o.desc() for o in ordc])
    last = F.sort_array(F.collect_list(F.struct(order_key(ordc).alias("_o"), *[e.alias(n) for n, e in fields.items()])))
    tails = (df.withColumn("__from_end", F.row_number().over(latest)).filter(F.col("__from_end") <= k)
             .groupBy(*part).agg(F.transform(last, lambda r: F.struct(*[r[n].alias(n) for n in fields])).alias("__tail")))
    sizes = df.groupBy(*part).agg(F.count(F.lit(1)).alias("__size")) if position else None
    if sizes is not None:
        tails = sizes.join(tails, on=part, how="left")
    wc = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy(chunk)
    flat = F.flatten(F.collect_list("__tail").over(wc.rowsBetween(-k, -1)))
    before = F.coalesce(F.sum("__size").over(wc.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    carry = tails.select(*part, flat.alias("__ct"), *([before.alias("__before")] if position else []))
    j = local.join(carry, on=part, how="left")
    ct = F.col("__ct")
    rn = F.col("__rn")
    # i-th previous row: a lag inside the chunk, else counted back from the end of the carried tail
    prevs = []
    for i in range(k, 0, -1):
        from_tail = F.when(F.size(ct) - (F.lit(i) - rn + 1) >= 0,
                           F.get(ct, F.size(ct) - (F.lit(i) - rn + 1)))
        in_chunk = F.struct(*[F.col(f"__lag{i}_{n}").alias(n) for n in fields])
        prevs.append(F.when(rn > i, in_chunk).otherwise(from_tail))
    prev = F.filter(F.array(*prevs), lambda r: r.isNotNull())
    extra = [(F.col("__before") + F.col("__rn")).alias(position)] if position else []
    return j.select(*[c for c in df.columns], prev.alias(out), *extra)


def following_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_desc: Sequence[Column | str],
    k: int,
    fields: dict[str, Column],
    out: str = "_next",
    chunk: str = CHUNK,
) -> DataFrame:
    """Add ``out``: the up to ``k`` rows after each row, nearest first.

    ``order_desc`` is the *negated* ordering and ``chunk`` must be a reversed
    chunk (``time_chunk(..., reverse=True)``): this is ``preceding_rows`` run
    backwards.
    """
    r = preceding_rows(df, keys, order_desc, k, fields, out=out, chunk=chunk)
    return r.withColumn(out, F.reverse(F.col(out)))
