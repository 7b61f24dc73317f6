"""Gapless numbers within groups that may be far too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTS = 1024


def number_within(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each value of ``group``, in an order that reruns repeat.

    Each group is cut into PARTS parts by a hash of the ``order`` columns.  Rows are
    numbered inside their part, behind the rows of the parts before it, so a group
    that holds most of the table still spreads over the cluster.  ``rows`` is read
    twice and should be a stored table.  Rows equal in ``order`` may swap numbers.
    """
    rows = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(PARTS)).cast("int"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = (rows.groupBy(group, "_part").agg(F.count("*").alias("_rows"))
              .select(F.col(group).alias("_group"), F.col("_part").alias("_of"),
                      F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before")))
    inside = Window.partitionBy(group, "_part").orderBy(*order)
    return (rows.withColumn("_nth", F.row_number().over(inside))
            .join(counts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_of")))
            .withColumn(name, F.col("_before") + F.col("_nth") - 1)
            .drop("_part", "_group", "_of", "_before", "_nth"))
