"""Co-occurrence counting: pair counts, symmetric matrices and ranked axes.

Matrices are returned in long form ``(row_key, col_key, count)`` so that the
schema never depends on the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchscope.functions.text import split_distinct, unordered_pair
from pitchscope.operators.relational import BROADCAST_ROW_LIMIT, grid, top_k


def list_pairs(df: DataFrame, key: str, list_col: str) -> DataFrame:
    """Every unordered pair of distinct items of each row's list, as (a, b) with a < b.

    The list is per entity (a few citizenships), so the pairs per row are
    bounded by the list length.
    """
    a = df.select(key, F.explode(list_col).alias("country_a"), F.col(list_col))
    b = a.select(key, "country_a", F.explode(list_col).alias("country_b"))
    return b.filter(F.col("country_a") < F.col("country_b"))


def split_lists(df: DataFrame, key: str, text_col: str, out_col: str, sep: str = "  ") -> DataFrame:
    """Rows with a non-null delimited text, split into a distinct sorted list."""
    return (df.filter(F.col(text_col).isNotNull())
            .select(key, split_distinct(text_col, sep).alias(out_col)))


def mirrored(counts: DataFrame, a: str, b: str, value: str, row: str, col: str) -> DataFrame:
    """Both orders of each off-diagonal pair count, and each diagonal count once."""
    fwd = counts.select(F.col(a).alias(row), F.col(b).alias(col), F.col(value))
    back = (counts.filter(F.col(a) != F.col(b))
            .select(F.col(b).alias(row), F.col(a).alias(col), F.col(value)))
    return fwd.unionByName(back)


def fill_grid(axis_rows: DataFrame, axis_cols: DataFrame, cells: DataFrame,
              keys: tuple[str, str], value: str) -> DataFrame:
    """Place cell values onto the grid of two small axes; absent cells are 0.

    Cells outside the axes are ignored.  When the counted grid size is within
    the broadcast limit, the cells are first cut to it with a broadcast join.
    """
    g, size = grid(axis_rows, axis_cols)
    keys_only = g.select(*keys)
    if size <= BROADCAST_ROW_LIMIT:
        keys_only = F.broadcast(keys_only)
    hits = cells.join(keys_only, list(keys), "inner")
    return (g.join(hits, list(keys), "left")
            .withColumn(value, F.coalesce(F.col(value), F.lit(0)).cast("bigint")))


def sorted_axis(values: DataFrame, col: str, out: str) -> DataFrame:
    return values.select(F.col(col).alias(out)).distinct()


def pair_counts_ranked(counts: DataFrame, a: str, b: str, value: str, k: int) -> DataFrame:
    """The k pairs with the largest counts, ties by a then b ascending; rank 1..k."""
    return top_k(counts, [F.desc(value), F.asc(a), F.asc(b)], k)


def endpoint_counts(pairs: DataFrame, a: str, b: str, value: str, out_key: str) -> DataFrame:
    """Each pair contributes its count to both ends; a same-value pair counts twice."""
    return (pairs.select(F.explode(F.array(F.col(a), F.col(b))).alias(out_key), F.col(value))
            .groupBy(out_key).agg(F.sum(value).cast("bigint").alias("endpoints")))


def first_appearance_axis(ranked: DataFrame, col: str, rank_out: str) -> DataFrame:
    """Distinct values of a ranked list, numbered in order of first appearance."""
    first = ranked.groupBy(col).agg(F.min("rank").alias("_first"))
    return (first.withColumn(rank_out, F.row_number().over(Window.orderBy("_first")).cast("int"))
            .drop("_first"))


def unordered_counts(edges: DataFrame, a: str, b: str, weight: str | None = None) -> DataFrame:
    """Count rows by unordered pair (low, high, 'low | high')."""
    lo, hi, label = unordered_pair(a, b)
    w = F.col(weight) if weight else F.lit(1)
    return (edges.select(lo.alias("country_a"), hi.alias("country_b"), w.alias("_w"))
            .groupBy("country_a", "country_b")
            .agg(F.sum("_w").cast("bigint").alias("edges"))
            .withColumn("pair", F.concat_ws(" | ", "country_a", "country_b")))
