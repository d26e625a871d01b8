"""Chunk widths for the ordered scans, sized from the tables the jobs scan.

A chunked scan keeps each (key, chunk) in one task, so the width must shrink
as the busiest key's rate grows; these helpers measure it once per table and
session (see ``operators.ordering.chunk_width_ms``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators.ordering import chunk_width_ms
from eventlake.sources.tables import READINGS, read_table


def arrival_ms() -> Column:
    return F.floor(F.unix_micros("ingest_time") / 1000)


def arrival_width(spark: SparkSession, base: str, key: str | None = "id", table: str = READINGS) -> int:
    """Width for scans in arrival order, per ``key`` (or over all rows with ``None``)."""
    df = read_table(spark, base, table)
    return chunk_width_ms(df, [key] if key else [], arrival_ms(), cache_key=(base, table, key, "arrival"))


def event_width(spark: SparkSession, base: str, key: str | None = "id", table: str = READINGS) -> int:
    """Width for scans in event-time order, per ``key`` (or over all rows with ``None``)."""
    df = read_table(spark, base, table)
    return chunk_width_ms(df, [key] if key else [], F.col("ts_ms"), cache_key=(base, table, key, "event"))


def derived_width(df: DataFrame, keys: list[str], ms: Column, cache_key: tuple) -> int:
    """Width for a scan over rows derived from a table (e.g. words of lines)."""
    return chunk_width_ms(df, keys, ms, cache_key=cache_key)
