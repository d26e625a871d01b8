"""Database tables: parallel range scans and plain appends over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table_in_ranges(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
                         partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Scan a table in ``partitions`` parallel ranges of a numeric key column.

    ``lower``/``upper`` only shape the ranges (rows outside them still land
    in the first and last range), so the result never depends on the split.
    Filters and projections on the result are pushed into each range query.
    """
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})


def append_rows(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_size: int = 1000) -> None:
    """Plain inserts into a table without a declared key (statements batched per partition)."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url, table, mode="append", properties=props)
