"""Feature-vector expressions.

Hot distance computations are unrolled over a known dimension so that they
stay inside whole-stage code generation; array lambdas would not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def assemble(cols: Sequence[str]) -> Column:
    """Pack numeric columns, in order, into one ``array<double>``."""
    return F.array(*[F.col(c).cast("double") for c in cols])


def element(vec, i: int) -> Column:
    v = F.col(vec) if isinstance(vec, str) else vec
    return v.getItem(i)


def squared_distance_to(cols: Sequence[Column], point: Sequence[float]) -> Column:
    """Squared Euclidean distance from column values to a literal point."""
    terms = [(c - F.lit(float(p))) * (c - F.lit(float(p))) for c, p in zip(cols, point)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def squared_distance(a: Sequence[Column], b: Sequence[Column]) -> Column:
    """Squared Euclidean distance between two equally long column lists."""
    terms = [(x - y) * (x - y) for x, y in zip(a, b)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def euclidean(a: Sequence[Column], b: Sequence[Column]) -> Column:
    return F.sqrt(squared_distance(a, b))


def array_euclidean(a, b) -> Column:
    """L2 distance of two array columns of any length (lambda form)."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    sq = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(sq, F.lit(0.0), lambda acc, x: acc + x))
