"""Exploratory profiling jobs over the raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchscope.functions.text import coerce_numeric
from pitchscope.operators.profiling import (correlation_matrix, histogram, joint_bins, pearson,
                                            uniform_row_sample)
from pitchscope.plans.features import METRICS
from pitchscope.sources.tables import read_table

# Categorical columns whose value shares are reported: (table, column).
CATEGORY_COLUMNS = (("transfer_history", "transfer_type"), ("player_profiles", "position"),
                    ("player_profiles", "main_position"), ("player_profiles", "foot"))
# Keywords that mark a column name as date-like (such columns are not clipped).
DATE_KEYWORDS = ("date", "day", "dob", "from", "to", "since", "until", "start", "end")
PAIRPLOT_ROWS = 5000


def value_histogram(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    """Twenty equal-width bins of market value at transfer, empty bins included."""
    return histogram(read_table(spark, root, "transfer_history"), "value_at_transfer", bins)


def performance_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every ordered pair of the twelve metrics."""
    return correlation_matrix(read_table(spark, root, "player_performances"), METRICS)


def fee_value_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation between the scraped fee amount and the market value at transfer."""
    t = read_table(spark, root, "transfer_history").select(
        coerce_numeric("transfer_fee").alias("fee_amount"), "value_at_transfer")
    t = t.withColumn("value_at_transfer", F.when(~F.isnan("value_at_transfer"),
                                                 F.col("value_at_transfer")))
    n, r = pearson("fee_amount", "value_at_transfer")
    return t.agg(n.cast("bigint").alias("pairs"), r.alias("correlation"))


def bivariate_distribution(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    """Joint 10 x 10 binned counts of appearances and goals per performance row."""
    return joint_bins(read_table(spark, root, "player_performances"), "nb_on_pitch", "goals", bins)


def category_shares(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of each value of the main categorical columns; null is a value."""
    parts = []
    for table, col in CATEGORY_COLUMNS:
        df = read_table(spark, root, table)
        counts = df.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
        total = F.sum("rows").over(Window.partitionBy())
        parts.append(counts.select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                                   "value", "rows", (F.col("rows") / total).alias("share")))
    return reduce(DataFrame.unionByName, parts)


def _clip_candidates(df: DataFrame) -> list[str]:
    numeric = [f.name for f in df.schema.fields
               if f.dataType.simpleString() in ("bigint", "int", "double", "float", "smallint")]
    return [c for c in numeric if not c.lower().endswith("id")
            and not any(k in c.lower() for k in DATE_KEYWORDS)]


def approx_winsor_bounds(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 1st and 99th percentiles of the clippable performance columns.

    ``percentile_approx`` keeps a bounded sketch per column, so the cost does
    not grow with the number of distinct values; its rank error is at most
    n / accuracy.
    """
    df = read_table(spark, root, "player_performances")
    cols = _clip_candidates(df)
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"),
                 F.percentile_approx(x, F.array(F.lit(0.01), F.lit(0.99)), accuracy).alias(f"q{i}")]
    row = df.agg(*aggs)
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("n"),
                               F.col(f"q{i}")[0].alias("p01"), F.col(f"q{i}")[1].alias("p99"))
                      for i, c in enumerate(cols)])
    return row.select(F.explode(cells).alias("c")).select("c.*")


def approx_competition_players(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Exact rows and approximate distinct players per competition (HyperLogLog++)."""
    df = read_table(spark, root, "player_performances")
    return df.groupBy("competition_id").agg(
        F.min("competition_name").alias("competition_name"),
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("player_id", rsd).alias("players"))


def performance_pairplot_sample(spark: SparkSession, root: str, n: int = PAIRPLOT_ROWS,
                                seed: int = 42) -> DataFrame:
    """A seeded uniform sample of performance rows (player and the twelve metrics)."""
    df = read_table(spark, root, "player_performances").select("player_id", *METRICS)
    return uniform_row_sample(df, ["player_id", *METRICS], n, seed)
