"""Block-pair evaluation for all-pairs computations (the silhouette).

The silhouette score compares every left row with every right row. Both sides
are cut into hash blocks; each left block is replicated once per right block
and vice versa, and every (left block, right block) pair becomes one cogrouped
task that runs a vectorised NumPy kernel and emits only a small summary per
left row. Work spreads over ``left_blocks * right_blocks`` tasks; no task
holds more than one block of each side, and the all-pairs matrix is never
materialised as rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows of one side per block; a block pair holds two such blocks in memory.
DEFAULT_BLOCK_ROWS = 8192


def plan_blocks(spark: SparkSession, n_left: int, n_right: int,
                block_rows: int = DEFAULT_BLOCK_ROWS) -> tuple[int, int]:
    """Block counts for both sides.

    Each block holds at most ``block_rows`` rows, and there are at least as
    many block pairs as task slots so that small inputs still use the
    whole cluster.
    """
    lb = max(1, math.ceil(n_left / block_rows))
    rb = max(1, math.ceil(n_right / block_rows))
    slots = max(1, spark.sparkContext.defaultParallelism)
    while lb * rb < slots and (lb < n_left or rb < n_right):
        if n_left / lb >= n_right / rb and lb < n_left:
            lb += 1
        elif rb < n_right:
            rb += 1
        else:
            lb += 1
    return lb, rb


def block_pairs(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                left_blocks: int, right_blocks: int, kernel, schema: str) -> DataFrame:
    """Run ``kernel(left_pdf, right_pdf)`` on every (left block, right block) pair.

    Rows are assigned to blocks by a hash of their key, so the assignment
    does not depend on partitioning.
    """
    lb = F.pmod(F.xxhash64(F.col(left_key)), F.lit(left_blocks)).cast("int")
    rb = F.pmod(F.xxhash64(F.col(right_key)), F.lit(right_blocks)).cast("int")
    lrep = (left.withColumn("_lb", lb)
            .withColumn("_rb", F.explode(F.sequence(F.lit(0), F.lit(right_blocks - 1)))))
    rrep = (right.withColumn("_rb", rb)
            .withColumn("_lb", F.explode(F.sequence(F.lit(0), F.lit(left_blocks - 1)))))

    def run(lpdf, rpdf):
        if len(lpdf) == 0 or len(rpdf) == 0:
            import pandas as pd
            return pd.DataFrame(columns=[f.split()[0] for f in schema.split(",")])
        return kernel(lpdf, rpdf)

    return (lrep.groupBy("_lb", "_rb")
            .cogroup(rrep.groupBy("_lb", "_rb"))
            .applyInPandas(run, schema))


def matrix(pdf, col: str):
    """Stack an array column of a pandas frame into a 2-D float array."""
    import numpy as np

    values = pdf[col].to_numpy()
    if len(values) == 0:
        return np.zeros((0, 0))
    return np.vstack([np.asarray(v, dtype=np.float64) for v in values])
