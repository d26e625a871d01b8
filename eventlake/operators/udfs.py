"""User-defined function samples and the surfaces users plug their own into.

Every sample is written twice: once with built-in expressions (the form jobs
use, which stays in generated code) and once as the Python extension point it
demonstrates (scalar ``pandas_udf``, table function, grouped aggregate, grouped
map). Tests check that both forms agree.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# ---------------------------------------------------------------- scalar function


def freshness_label(event_ms: Column, now: Column, max_age_ms: int = 10_000) -> Column:
    """``oldData`` when ``now`` is more than ``max_age_ms`` after the event, else ``newData``.

    ``now`` is a TIMESTAMP; the age is compared in microseconds, so nothing is
    rounded away.
    """
    age_us = F.unix_micros(now) - event_ms * 1000
    return F.when(age_us > max_age_ms * 1000, F.lit("oldData")).otherwise(F.lit("newData"))


@F.pandas_udf(T.StringType())
def freshness_label_udf(event_ms: pd.Series, now_us: pd.Series) -> pd.Series:
    """The same label as a vectorised Python function (``now`` in epoch microseconds)."""
    old = (now_us - event_ms * 1000) > 10_000_000
    return old.map({True: "oldData", False: "newData"})


def register_freshness_label(spark: SparkSession, name: str = "freshness_label") -> None:
    """Make the Python form callable from SQL as ``name(event_ms, now_us)``."""
    spark.udf.register(name, freshness_label_udf)


# ---------------------------------------------------------------- table function


def lateral_expand(df: DataFrame, keep: list[str], name: Column, event_ms: Column, now_ms: Column
                   ) -> DataFrame:
    """Two rows per input row: ``(kind=time, name, at_ms=event)`` and ``(kind=now, name, at_ms=now)``.

    A lateral table function written as ``inline`` over a two-element array,
    so it never leaves generated code.
    """
    rows = F.array(
        F.struct(F.lit("time").alias("kind"), name.alias("name"), event_ms.alias("at_ms")),
        F.struct(F.lit("now").alias("kind"), name.alias("name"), now_ms.alias("at_ms")),
    )
    return df.select(*keep, F.inline(rows))


@F.udtf(returnType="kind: string, name: string, at_ms: bigint")
class NameTimes:
    """The same expansion as a Python table function, for ``LATERAL`` use in SQL."""

    def eval(self, name: str | None, event_ms: int, now_ms: int):
        yield "time", name, event_ms
        yield "now", name, now_ms


# ---------------------------------------------------------------- aggregate function


def max_with_floor(value: Column, floor: float | None = 0.0) -> Column:
    """Maximum whose accumulator starts at ``floor``: all-negative groups give ``floor``.

    ``floor=None`` gives the plain maximum. Built-in, so it aggregates
    partially before the shuffle.
    """
    m = F.max(value)
    return m if floor is None else F.greatest(m, F.lit(float(floor)))


@F.pandas_udf(T.DoubleType())
def max_with_zero_floor_udf(v: pd.Series) -> float:
    """Grouped-aggregate Python form of ``max_with_floor(floor=0)`` (batch only)."""
    m = v.max(skipna=True)
    return 0.0 if pd.isna(m) else max(0.0, float(m))


# ---------------------------------------------------------------- table aggregate


def top_values(df: DataFrame, key: str, value: str, n: int = 2) -> DataFrame:
    """Up to ``n`` highest non-null values per key with their rank; equal values keep both ranks.

    ``row_number() <= n`` is planned as a window group limit that also runs
    before the shuffle, so a hot key sends at most ``n`` rows per partition.
    """
    w = Window.partitionBy(key).orderBy(F.col(value).desc())
    return (df.filter(F.col(value).isNotNull())
            .withColumn("rnk", F.row_number().over(w))
            .filter(F.col("rnk") <= n)
            .select(key, F.col("rnk").cast("int"), value))


def top_values_pandas(df: DataFrame, key: str, value: str, n: int = 2) -> DataFrame:
    """Grouped-map Python form of ``top_values`` (a table aggregate as ``applyInPandas``).

    Each group is pre-trimmed to its top ``n`` by the same window limit before
    Python sees it, so the function never holds a whole hot key.
    """
    pre = top_values(df, key, value, n).drop("rnk")

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        top = pdf.sort_values(value, ascending=False).head(n).reset_index(drop=True)
        return pd.DataFrame({key: top[key], "rnk": range(1, len(top) + 1), value: top[value]})

    return pre.groupBy(key).applyInPandas(fn, f"{key} bigint, rnk int, {value} double")
