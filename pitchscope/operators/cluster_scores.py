"""Clustering quality scores in Euclidean space.

* silhouette - over a seeded sample, with exact all-pairs distances inside
  the sample computed in block pairs;
* Davies-Bouldin and Calinski-Harabasz - exact, from two aggregate passes.
"""

from __future__ import annotations

from collections.abc import Sequence
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchscope.functions.hashing import seeded_uniform
from pitchscope.functions.vectors import squared_distance_to
from pitchscope.operators.blocks import block_pairs, matrix, plan_blocks

SILHOUETTE_SAMPLE = 10_000
_SUMS_SCHEMA = "id long, own int, cluster int, dist_sum double, members long"


def _distance_sums_kernel(k: int):
    def kernel(left, right):
        import numpy as np
        import pandas as pd

        lx = matrix(left, "features")
        rx = matrix(right, "features")
        rc = right["cluster_id"].to_numpy(dtype=np.int64)
        onehot = np.zeros((len(rc), k))
        onehot[np.arange(len(rc)), rc] = 1.0
        sums = np.zeros((len(lx), k))
        for s in range(0, len(lx), 64):
            diff = lx[s:s + 64, None, :] - rx[None, :, :]
            d = np.sqrt(np.einsum("ijk,ijk->ij", diff, diff))
            sums[s:s + 64] = d @ onehot
        counts = onehot.sum(axis=0)
        n = len(lx)
        return pd.DataFrame({
            "id": np.repeat(left["id"].to_numpy(dtype=np.int64), k),
            "own": np.repeat(left["cluster_id"].to_numpy(dtype=np.int32), k),
            "cluster": np.tile(np.arange(k, dtype=np.int32), n),
            "dist_sum": sums.reshape(-1),
            "members": np.tile(counts.astype(np.int64), n),
        })
    return kernel


def silhouette(spark: SparkSession, points: DataFrame, k: int, sample_size: int = SILHOUETTE_SAMPLE,
               seed: int = 42) -> float | None:
    """Mean silhouette over a seeded uniform sample of min(sample_size, n) points.

    ``points`` has ``id, cluster_id, features``.  A point alone in its
    cluster (within the sample) scores 0, and so does one at distance 0 from
    its own and another cluster.
    """
    u = seeded_uniform(seed, "silhouette-sample", F.col("id"))
    sample = (points.select("id", "cluster_id", "features", u.alias("_u"))
              .orderBy("_u", "id").limit(sample_size).drop("_u")).cache()
    n = sample.count()
    if n == 0:
        return None
    lb, rb = plan_blocks(spark, n, n)
    sums = block_pairs(sample, sample, "id", "id", lb, rb, _distance_sums_kernel(k), _SUMS_SCHEMA)
    per = sums.groupBy("id", "own", "cluster").agg(
        F.sum("dist_sum").alias("d"), F.sum("members").alias("m"))
    own = (per.filter(F.col("own") == F.col("cluster"))
           .select("id", F.col("m").alias("own_m"),
                   F.try_divide(F.col("d"), F.col("m") - 1).alias("a")))
    other = (per.filter((F.col("own") != F.col("cluster")) & (F.col("m") > 0))
             .groupBy("id").agg(F.min(F.col("d") / F.col("m")).alias("b")))
    score = (own.join(other, "id", "left")
             .select(F.when((F.col("own_m") <= 1) | F.col("b").isNull(), F.lit(0.0))
                     .otherwise(F.coalesce(F.try_divide(F.col("b") - F.col("a"), F.greatest("a", "b")),
                                           F.lit(0.0))).alias("s")))
    result = score.agg(F.avg("s")).first()[0]
    sample.unpersist()
    return result


def cluster_means(points: DataFrame, cols: Sequence[str]) -> dict[int, tuple[int, list[float]]]:
    """Member count and mean vector of each cluster (k rows reach the driver)."""
    rows = points.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n"),
                                            *[F.avg(c).alias(c) for c in cols]).collect()
    return {r["cluster_id"]: (r["n"], [float(r[c]) for c in cols]) for r in rows}


def dispersion(points: DataFrame, cols: Sequence[str], means: dict) -> dict[int, tuple[float, float]]:
    """Per cluster: mean distance and sum of squared distances to the cluster mean."""
    d2 = F.lit(0.0)
    for cid, (_, mean) in means.items():
        d2 = F.when(F.col("cluster_id") == cid, squared_distance_to([F.col(c) for c in cols], mean)
                    ).otherwise(d2)
    rows = (points.withColumn("_d2", d2).groupBy("cluster_id")
            .agg(F.avg(F.sqrt("_d2")).alias("s"), F.sum("_d2").alias("w")).collect())
    return {r["cluster_id"]: (float(r["s"]), float(r["w"])) for r in rows}


def davies_bouldin(means: dict, disp: dict) -> float | None:
    ids = sorted(means)
    if len(ids) < 2:
        return None
    total = 0.0
    for i in ids:
        worst = 0.0
        for j in ids:
            if i == j:
                continue
            d = math.dist(means[i][1], means[j][1])
            r = (disp[i][0] + disp[j][0]) / d if d > 0 else math.inf
            worst = max(worst, r)
        total += worst
    return total / len(ids)


def calinski_harabasz(means: dict, disp: dict) -> float | None:
    ids = sorted(means)
    k = len(ids)
    n = sum(means[i][0] for i in ids)
    if k < 2 or n <= k:
        return None
    dim = len(means[ids[0]][1])
    overall = [sum(means[i][0] * means[i][1][d] for i in ids) / n for d in range(dim)]
    between = sum(means[i][0] * math.dist(means[i][1], overall) ** 2 for i in ids)
    within = sum(disp[i][1] for i in ids)
    if within == 0:
        return 1.0
    return (between / (k - 1)) / (within / (n - k))
