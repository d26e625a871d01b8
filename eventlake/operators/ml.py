"""Feature assembly and k-means clustering as Spark ML pipelines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def assemble(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Pack numeric columns into one feature column, exposed as ``ARRAY<DOUBLE>``."""
    v = VectorAssembler(inputCols=list(cols), outputCol="_vec").transform(df)
    return v.withColumn(out, vector_to_array("_vec")).drop("_vec")


def kmeans_cluster(df: DataFrame, cols: Sequence[str], k: int = 3, max_iter: int = 100, seed: int = 1,
                   keep: Sequence[str] = ()) -> DataFrame:
    """Fit a pipeline (assembler, k-means) and label the same rows.

    The fit runs to a fixed point (``tol=0`` stops only when no centre
    moves) within ``max_iter`` iterations. Clusters are then renumbered by
    ascending centre, compared feature by feature, so numbering does not
    depend on initialisation order. Every row gets ``distances`` to all
    centres (Euclidean, by new number) and ``cluster``, the nearest centre
    with ties to the lower number. Only the k centres reach the driver.
    """
    assembler = VectorAssembler(inputCols=list(cols), outputCol="_vec")
    km = KMeans(k=k, maxIter=max_iter, tol=0.0, seed=seed, featuresCol="_vec", predictionCol="_raw",
                distanceMeasure="euclidean")
    model = Pipeline(stages=[assembler, km]).fit(df)
    centres = sorted(tuple(float(x) for x in c) for c in model.stages[-1].clusterCenters())
    feats = F.array(*[F.col(c).cast("double") for c in cols])
    cent = F.array(*[F.array(*[F.lit(x) for x in c]) for c in centres])
    dist = F.transform(cent, lambda c: F.sqrt(F.aggregate(
        F.zip_with(feats, c, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x)))
    d = df.select(*keep, dist.alias("distances"))
    nearest = F.array_position(F.col("distances"), F.array_min("distances")) - 1
    return d.select(*keep, nearest.cast("int").alias("cluster"), "distances")
