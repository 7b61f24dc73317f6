"""Principal-component projection.

The d x d population covariance matrix comes from one aggregate pass (d is
the feature count, ten here); its eigen-decomposition is a d x d problem
solved on the driver, and the projection is a projection of literals.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PCAModel:
    means: np.ndarray
    components: np.ndarray        # rows are components, by descending eigenvalue
    explained: np.ndarray         # eigenvalue / sum of eigenvalues


def fit_pca(df: DataFrame, cols: Sequence[str]) -> PCAModel:
    d = len(cols)
    aggs = [F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]
    for i in range(d):
        for j in range(i, d):
            aggs.append(F.covar_pop(cols[i], cols[j]).alias(f"c{i}_{j}"))
    row = df.agg(*aggs).first()
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            v = row[f"c{i}_{j}"] or 0.0
            cov[i, j] = cov[j, i] = v
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(-vals, kind="stable")
    vals, vecs = vals[order], vecs[:, order].T
    for r in range(d):
        top = int(np.argmax(np.abs(vecs[r])))   # first index among ties
        if vecs[r, top] < 0:
            vecs[r] = -vecs[r]
    vals = np.clip(vals, 0.0, None)
    total = vals.sum()
    explained = vals / total if total > 0 else np.zeros(d)
    means = np.array([row[f"m{i}"] or 0.0 for i in range(d)])
    return PCAModel(means, vecs, explained)


def project(df: DataFrame, cols: Sequence[str], model: PCAModel, n: int = 2,
            prefix: str = "pc") -> DataFrame:
    """Add ``pc1..pcn``: dot products of the centred vector with the components."""
    exprs = {}
    for r in range(n):
        e = F.lit(0.0)
        for c, m, w in zip(cols, model.means, model.components[r]):
            e = e + (F.col(c) - F.lit(float(m))) * F.lit(float(w))
        exprs[f"{prefix}{r + 1}"] = e
    return df.withColumns(exprs)
