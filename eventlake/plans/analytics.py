"""Approximate aggregates and clustering over readings and specimens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators import ml as M
from eventlake.sources.tables import READINGS, SPECIMENS, read_table

FEATURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]


def approx_distinct_sensors_per_hour(spark: SparkSession, base: str) -> DataFrame:
    """Approximate number of distinct sensors reporting in each hour of event time.

    HyperLogLog++ sketches merge map-side, so the shuffle carries one sketch
    per hour and partition; a relative error of 1% keeps every estimate well
    inside 5%.
    """
    r = read_table(spark, base, READINGS).select("id", "ts_ms")
    hour = F.col("ts_ms") - F.pmod(F.col("ts_ms"), F.lit(3_600_000))
    return (r.groupBy(hour.alias("_h")).agg(F.approx_count_distinct("id", 0.01).alias("approx_sensors"))
            .select(F.timestamp_millis("_h").alias("window_start"), "approx_sensors"))


def approx_value_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 90th percentile of each sensor's non-null values, with the exact count.

    Quantile sketches with accuracy 10,000 (rank error at most n/10,000) merge
    map-side, so a sensor with many readings never sends them all to one task.
    """
    r = read_table(spark, base, READINGS).select("id", "value").filter(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.5, 0.9], 10_000)
    return (r.groupBy("id").agg(F.count("value").alias("n"), q.alias("_q"))
            .select("id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def assemble_features(spark: SparkSession, base: str) -> DataFrame:
    """Pack the four measurements of each specimen into one feature vector."""
    s = read_table(spark, base, SPECIMENS)
    return M.assemble(s, FEATURES, "features").select("specimen_id", "features")


ASSEMBLE_FEATURES_SQL = """
SELECT specimen_id, [sepal_length, sepal_width, petal_length, petal_width] AS features FROM specimens
"""


def kmeans_clusters(spark: SparkSession, base: str, k: int = 3, max_iter: int = 100, seed: int = 1) -> DataFrame:
    """Fit k-means (k = 3) on the specimen measurements and label every specimen.

    Each specimen gets its cluster (numbered by ascending centre) and its
    distances to all centres; the cluster is the nearest centre.
    """
    s = read_table(spark, base, SPECIMENS).select("specimen_id", "category", *FEATURES)
    return M.kmeans_cluster(s, FEATURES, k=k, max_iter=max_iter, seed=seed, keep=["specimen_id", "category"])
