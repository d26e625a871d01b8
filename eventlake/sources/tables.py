"""Loading the stored Parquet tables a job reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.session import use_utc


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base>/<name>.parquet``.

    Column pruning and filter pushdown reach the Parquet scan because callers
    only ``select``/``filter`` on the returned DataFrame.
    """
    use_utc(spark)
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


READINGS = "readings"
SUB_READINGS = "sub_readings"
READING_LINES = "reading_lines"
TEXT_LINES = "text_lines"
MESSAGES = "messages"
CHANGES = "changes"
SENSOR_STATE = "sensor_state"
THRESHOLDS = "thresholds"
SITE_PV = "site_pv"
SCORE_BOARD = "score_board"
SPECIMENS = "specimens"
