"""Feature scaling fitted with one aggregate pass.

Only per-column statistics (two numbers per column) reach the driver; the
scaled values are computed by a projection with those numbers as literals.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Standardizer:
    """Per-column mean and population standard deviation."""

    columns: tuple[str, ...]
    means: tuple[float, ...]
    deviations: tuple[float, ...]

    def expressions(self, cols: Sequence[Column] | None = None) -> list[Column]:
        """Z-score expressions; a column with deviation 0 (or none) gives 0."""
        cols = cols if cols is not None else [F.col(c) for c in self.columns]
        out = []
        for c, m, s in zip(cols, self.means, self.deviations):
            if s is None or s == 0 or m is None:
                out.append(F.lit(0.0))
            else:
                out.append((c.cast("double") - F.lit(m)) / F.lit(s))
        return out


def fit_standardizer(df: DataFrame, cols: Sequence[str]) -> Standardizer:
    """Mean and population deviation (divisor n) of each column."""
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m{i}"),
                 F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    return Standardizer(tuple(cols), tuple(row[f"m{i}"] for i in range(len(cols))),
                        tuple(row[f"s{i}"] for i in range(len(cols))))


def fit_array_standardizer(df: DataFrame, vec: str, dim: int) -> Standardizer:
    """Standardizer over the positions of an array column."""
    aggs = []
    for i in range(dim):
        x = F.col(vec).getItem(i)
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    names = tuple(f"{vec}[{i}]" for i in range(dim))
    return Standardizer(names, tuple(row[f"m{i}"] for i in range(dim)),
                        tuple(row[f"s{i}"] for i in range(dim)))


def standardize(df: DataFrame, cols: Sequence[str], fit_on: DataFrame | None = None) -> DataFrame:
    """Z-score columns in place with statistics of ``fit_on`` (default: ``df``)."""
    st = fit_standardizer(fit_on if fit_on is not None else df, cols)
    return df.withColumns(dict(zip(cols, st.expressions())))


def minmax_scale(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Scale to [0, 1] by each column's range; a constant column becomes 0."""
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"lo_{c}"), F.max(c).alias(f"hi_{c}")]
    row = df.agg(*aggs).first()
    exprs = {}
    for c in cols:
        lo, hi = row[f"lo_{c}"], row[f"hi_{c}"]
        if lo is None or hi is None or hi == lo:
            exprs[c] = F.lit(0.0)
        else:
            exprs[c] = (F.col(c).cast("double") - F.lit(float(lo))) / F.lit(float(hi - lo))
    return df.withColumns(exprs)
