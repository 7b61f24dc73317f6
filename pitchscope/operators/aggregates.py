"""Grouped sums used by the feature tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sum_by(df: DataFrame, keys: Sequence[str], cols: Sequence[str],
           null_as_zero: bool = True, suffix: str = "") -> DataFrame:
    """Sum measures per key; an all-null group gives 0, or null when asked."""
    aggs = []
    for c in cols:
        s = F.sum(c)
        if null_as_zero:
            s = F.coalesce(s, F.lit(0))
        aggs.append(s.cast(df.schema[c].dataType if c in df.columns else "double")
                    .alias(f"{c}{suffix}"))
    return df.groupBy(*keys).agg(*aggs)


def conditional_sums(df: DataFrame, keys: Sequence[str], cols: Sequence[str],
                     blocks: Sequence[tuple[Column, str, str]]) -> DataFrame:
    """One grouped pass computing, for each (condition, prefix, suffix) block,
    the sum of every measure over the rows meeting the condition.

    Absent sums are 0.  Several trailing spans or per-season blocks therefore
    cost one aggregation instead of one aggregation and join per block.
    """
    aggs = []
    for cond, prefix, suffix in blocks:
        for c in cols:
            s = F.coalesce(F.sum(F.when(cond, F.col(c))), F.lit(0))
            aggs.append(s.cast(df.schema[c].dataType).alias(f"{prefix}{c}{suffix}"))
    return df.groupBy(*keys).agg(*aggs)


def value_shares(df: DataFrame, col: str, count_name: str = "rows",
                 share_name: str = "share") -> DataFrame:
    """Count and share of each value of a column; null is a value of its own."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(count_name)).cache()
    total = counts.agg(F.sum(count_name)).first()[0] or 0
    return counts.withColumn(
        share_name, F.col(count_name) / F.lit(float(total)) if total else F.lit(None).cast("double"))


def value_counts(df: DataFrame, cells: Sequence[Column]) -> DataFrame:
    """How often each value of each cell expression occurs: place of the expression (column), value and n.

    All expressions have one type; nulls count as a value.  Each task sums its own rows
    first, so only values that differ are shuffled, and each on its own instead of with its row.
    """
    return (df.select(F.posexplode(F.array(*cells)).alias("column", "value"))
            .groupBy("column", "value").agg(F.count("*").alias("n")))


def distinct_counts(df: DataFrame) -> list[int]:
    """Number of distinct non-null values of every column, in the order of the columns."""
    # Adding zero makes one value of both zeros.
    cells = [(F.col(f"`{name}`") + F.lit(0.0) if kind in ("double", "float") else F.col(f"`{name}`")).cast("string")
             for name, kind in df.dtypes]
    found = value_counts(df, cells).where("value IS NOT NULL").groupBy("column").count().collect()
    return [dict(map(tuple, found)).get(k, 0) for k in range(len(cells))]
