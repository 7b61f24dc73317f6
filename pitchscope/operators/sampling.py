"""Seeded sampling and exact stratified splitting.

Randomness is a hash of (seed, purpose, id), so the chosen rows do not depend
on partitioning, and sizes are exact rather than the approximate sizes of
``randomSplit`` or ``sampleBy``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchscope.functions.hashing import seeded_hash

# Top bits of the row hash used as a bucket when ranking rows within a class.
_BUCKET_BITS = 15


def split_sizes(n: int, weights: Sequence[int] = (7, 2, 1)) -> tuple[int, int, int]:
    """(train, validation, test) sizes of a class of n rows.

    Train gets floor(7n/10); test gets a third of the rest rounded up; the
    remainder is validation.
    """
    total = sum(weights)
    train = (weights[0] * n) // total
    rest = n - train
    test = -(-rest * weights[2] // (weights[1] + weights[2]))
    return train, rest - test, test


def stratified_split(df: DataFrame, id_col: str, label_col: str, seed: int = 42,
                     weights: Sequence[int] = (7, 2, 1)) -> DataFrame:
    """Exact stratified train/validation/test split; adds a ``split`` column.

    Rows are ranked within their class by a seeded hash of the id.  The rank
    is computed without a window over a whole class (which would put every
    row of a class in one task): rows fall into 2^15 hash buckets, bucket
    sizes give broadcast cumulative offsets, and only a bucket is ranked by
    a window.  The first ``train`` ranks of a class go to train, the next
    ``test`` ranks to test, the rest to validation.
    """
    h = F.shiftrightunsigned(seeded_hash(seed, "stratified-split", F.col(id_col)), 1)
    keyed = df.withColumn("_h", h).withColumn(
        "_b", F.shiftright(F.col("_h"), 63 - _BUCKET_BITS).cast("int"))
    sizes = (keyed.groupBy(label_col, "_b").agg(F.count(F.lit(1)).alias("_n"))
             .withColumn("_off", F.sum("_n").over(
                 Window.partitionBy(label_col).orderBy("_b")
                 .rowsBetween(Window.unboundedPreceding, -1)))
             .withColumn("_class_n", F.sum("_n").over(Window.partitionBy(label_col)))
             .select(label_col, "_b", F.coalesce("_off", F.lit(0)).alias("_off"), "_class_n"))
    w = Window.partitionBy(label_col, "_b").orderBy("_h", id_col)
    ranked = (keyed.withColumn("_r", F.row_number().over(w) - 1)
              .join(F.broadcast(sizes), [label_col, "_b"], "inner")
              .withColumn("_rank", F.col("_off") + F.col("_r")))
    total = sum(weights)
    n = F.col("_class_n")
    train = F.floor(n * weights[0] / total)
    rest = n - train
    test = F.ceil(rest * weights[2] / (weights[1] + weights[2]))
    split = (F.when(F.col("_rank") < train, F.lit("train"))
             .when(F.col("_rank") < train + test, F.lit("test"))
             .otherwise(F.lit("validation")))
    return ranked.withColumn("split", split).drop("_h", "_b", "_r", "_off", "_class_n", "_rank")


def seeded_top_n(df: DataFrame, id_col: str, n: int, seed: int, tag: str) -> DataFrame:
    """A seeded uniform sample of min(n, rows) rows with distinct ids.

    Each row's rank is a hash of its id; the n smallest are kept with a
    per-partition top-n and a merge of n rows.
    """
    key: Column = seeded_hash(seed, tag, F.col(id_col))
    return df.withColumn("_k", key).orderBy("_k", id_col).limit(n).drop("_k")


def seeded_top_n_per_group(df: DataFrame, id_col: str, group_col: str, sizes: dict,
                           seed: int, tag: str) -> DataFrame:
    """A seeded uniform sample of min(sizes[g], rows of g) rows of each group g.

    Groups absent from ``sizes`` are dropped.  Spark plans the ranking as a
    group limit applied before the shuffle.
    """
    limit = F.lit(0)
    for g, n in sizes.items():
        limit = F.when(F.col(group_col) == F.lit(g), F.lit(int(n))).otherwise(limit)
    w = Window.partitionBy(group_col).orderBy("_k", id_col)
    top = max(sizes.values()) if sizes else 0
    return (df.withColumn("_k", seeded_hash(seed, tag, F.col(id_col)))
            .withColumn("_r", F.row_number().over(w))
            .filter(F.col("_r") <= top)
            .filter(F.col("_r") <= limit).drop("_k", "_r"))
