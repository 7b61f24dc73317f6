"""Generic relational building blocks: column selection, filters, joins, ranking."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchscope.functions.text import normalize_whitespace

# Row count up to which a derived axis or dimension is broadcast to every task.
BROADCAST_ROW_LIMIT = 200_000


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over the cluster's task slots when it has fewer partitions.

    A table stored as one large row group scans as one task; row-heavy work
    (text parsing, CSV writing) then runs serially.  Large inputs already
    come in many splits and are left as they are, so no shuffle is added at
    scale.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def resolve_column(df: DataFrame, candidates: Sequence[str], table: str) -> str:
    """The first of several candidate column names present in ``df``.

    Raises naming the table when none is present.
    """
    for name in candidates:
        if name in df.columns:
            return name
    raise ValueError(
        f"table '{table}' has none of the columns {', '.join(candidates)}")


def select_columns(df: DataFrame, spec: Sequence, table: str = "table") -> DataFrame:
    """Keep listed columns; an entry may be a list of candidate names."""
    cols = []
    for entry in spec:
        if isinstance(entry, str):
            cols.append(F.col(entry))
        else:
            name = resolve_column(df, entry, table)
            cols.append(F.col(name).alias(entry[0]))
    return df.select(*cols)


def drop_columns(df: DataFrame, keywords: Iterable[str] = (), names: Iterable[str] = ()) -> DataFrame:
    """Drop columns whose lower-cased name contains a keyword, plus listed names."""
    keywords = [k.lower() for k in keywords]
    names = set(names)
    doomed = [c for c in df.columns
              if c in names or any(k in c.lower() for k in keywords)]
    return df.drop(*doomed)


def affix_columns(df: DataFrame, keys: Sequence[str], prefix: str = "", suffix: str = "") -> DataFrame:
    """Rename every non-key column to ``prefix + name + suffix``."""
    return df.withColumnsRenamed(
        {c: f"{prefix}{c}{suffix}" for c in df.columns if c not in keys})


def drop_blank_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Normalize whitespace in text columns and drop rows where any is null or empty."""
    out = df.withColumns({c: normalize_whitespace(c) for c in cols})
    cond = reduce(lambda a, b: a & b,
                  [F.col(c).isNotNull() & (F.col(c) != "") for c in cols])
    return out.filter(cond)


def filter_seasons(df: DataFrame, col: str, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Keep rows whose season lies in the inclusive range."""
    cond = F.col(col).isNotNull()
    if lo is not None:
        cond = cond & (F.col(col) >= lo)
    if hi is not None:
        cond = cond & (F.col(col) <= hi)
    return df.filter(cond)


def null_as_zero_sum(cols: Sequence[str]) -> Column:
    return reduce(lambda a, b: a + b, [F.coalesce(F.col(c), F.lit(0)) for c in cols])


def filter_active(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows whose null-as-zero feature sum is positive."""
    return df.filter(null_as_zero_sum(cols) > 0)


def fill_zero(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace nulls by 0 in the listed measure columns, keeping their types."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType))
                           for c in cols})


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct non-null values of a column."""
    return df.select(col).filter(F.col(col).isNotNull()).distinct()


def join_dimension(fact: DataFrame, dim: DataFrame, left_on: str, right_on: str,
                   dedupe_dim: bool = False) -> DataFrame:
    """Inner join of facts to a dimension; duplicate dimension keys multiply rows
    unless ``dedupe_dim`` keeps one dimension row per key."""
    if dedupe_dim:
        dim = dim.dropDuplicates([right_on])
    return fact.join(dim, fact[left_on] == dim[right_on], "inner")


def attach(base: DataFrame, frames: Sequence[DataFrame], key: str) -> DataFrame:
    """Left-join several per-key frames onto an entity table."""
    return reduce(lambda acc, f: acc.join(f, on=key, how="left"), frames, base)


def merge_outer(frames: Sequence[DataFrame], key: str) -> DataFrame:
    """Full outer join of several per-key frames with one merged key column."""
    frames = [f for f in frames if f is not None]
    return reduce(lambda acc, f: acc.join(f, on=key, how="full"), frames)


def label_membership(df: DataFrame, events: DataFrame, key: str, label: str) -> DataFrame:
    """Add ``label`` = 1 when the entity has a row in ``events``, else 0."""
    marks = events.select(key).distinct().withColumn("_hit", F.lit(1))
    return (df.join(marks, on=key, how="left")
            .withColumn(label, F.coalesce(F.col("_hit"), F.lit(0)).cast("int"))
            .drop("_hit"))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows by a total order, numbered 1..k in that order.

    The limit runs as a per-partition top-k followed by a merge of k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first k rows of each group by a total order, numbered from 1.

    Spark plans this as a partial group limit before the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .filter(F.col(rank_col) <= k))


def dense_axis(df: DataFrame, value_col: str, order: Sequence[Column], rank_col: str) -> DataFrame:
    """Distinct values of a small axis frame numbered 1.. by ``order``."""
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def grid(rows: DataFrame, cols: DataFrame) -> tuple[DataFrame, int]:
    """Every combination of a row-axis frame and a column-axis frame, with its size.

    Both axes are small derived frames (distinct keys of a ranked list or
    of a country list); the product is the output grid itself.  Axis sizes
    are counted first, and the column axis is broadcast only when that count
    is within the broadcast limit.
    """
    n_rows, n_cols = rows.count(), cols.count()
    right = F.broadcast(cols) if n_cols <= BROADCAST_ROW_LIMIT else cols
    return rows.crossJoin(right), n_rows * n_cols
