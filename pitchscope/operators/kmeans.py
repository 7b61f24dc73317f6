"""k-means on a DataFrame of points: k-means++ seeding and Lloyd iterations.

Points are rows ``(id, x0, ..., x{d-1})``.  Centroids are k small literal
vectors, so assignment is a projection with unrolled distance expressions
(whole-stage code generation, no shuffle) and the update is one grouped
average with map-side partial aggregation.  Per iteration only k centroid
rows reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchscope.functions.hashing import seeded_uniform


@dataclass
class KMeansResult:
    """Fitted centroids with their history.

    ``history[i]`` holds the centroids after iteration i (0 = seeds) and
    ``shifts[i]`` the largest centroid move of iteration i (None for 0).
    """

    centroids: list[list[float]]
    history: list[list[list[float]]] = field(default_factory=list)
    shifts: list[float | None] = field(default_factory=list)
    seed_ids: list[int] = field(default_factory=list)

    @property
    def iterations(self) -> int:
        return len(self.history) - 1


def feature_columns(dim: int, prefix: str = "x") -> list[str]:
    return [f"{prefix}{i}" for i in range(dim)]


def _sql_double(v: float) -> str:
    return f"({float(v)!r}D)"


def squared_distance_sql(cols: Sequence[str], point: Sequence[float]) -> str:
    """SQL text of the squared distance from columns to a literal point.

    Built as one SQL expression so that a large unrolled sum costs a single
    call into the JVM to build; doubles are written in round-trip form.
    """
    terms = [f"({c} - {_sql_double(p)}) * ({c} - {_sql_double(p)})" for c, p in zip(cols, point)]
    return " + ".join(terms)


def with_nearest(df: DataFrame, cols: Sequence[str], centroids: Sequence[Sequence[float]],
                 out: str = "cluster_id", dist: str = "_d2") -> DataFrame:
    """Add the nearest centroid's id (ties to the lowest) and its squared distance.

    Distances to each centroid are projected once as columns and then
    compared, which keeps every expression tree small.
    """
    k = len(centroids)
    dcols = [f"_dist{j}" for j in range(k)]
    with_d = df.select("*", *[F.expr(squared_distance_sql(cols, centroids[j])).alias(dcols[j])
                              for j in range(k)])
    best = f"least({', '.join(dcols)})" if k > 1 else dcols[0]
    cases = " ".join(f"WHEN {dcols[j]} = {dist} THEN {j}" for j in range(k - 1))
    cid = f"CAST(CASE {cases} ELSE {k - 1} END AS INT)" if k > 1 else "CAST(0 AS INT)"
    return (with_d.select("*", F.expr(best).alias(dist))
            .select(*[c for c in df.columns], dist, F.expr(cid).alias(out)))


def assign(points: DataFrame, id_col: str, cols: Sequence[str],
           centroids: Sequence[Sequence[float]], out: str = "cluster_id") -> DataFrame:
    """Label each point with its nearest centroid."""
    return with_nearest(points, cols, centroids, out)


def kmeans_pp_seeds(points: DataFrame, id_col: str, cols: Sequence[str], k: int,
                    seed: int = 42) -> tuple[list[int], list[list[float]]]:
    """k-means++ seeds drawn with partition-independent randomness.

    The first seed is the point with the smallest seeded uniform; each next
    seed minimises ``-ln(u) / d2`` over points at positive squared distance
    d2 from the chosen seeds, which draws it with probability proportional
    to d2 (exponential race).  Each draw is one aggregate returning one row.
    """
    u0 = seeded_uniform(seed, "kmeans-seed-0", F.col(id_col))
    first = points.select(F.min(F.struct(u0.alias("k"), F.col(id_col).alias("id"),
                                         *[F.col(c) for c in cols])).alias("s")).first()["s"]
    if first is None:
        raise ValueError("k-means needs at least one point")
    ids = [first["id"]]
    seeds = [[float(first[c]) for c in cols]]
    for r in range(1, k):
        d2 = [f"({squared_distance_sql(cols, s)})" for s in seeds]
        nearest = F.expr(f"least({', '.join(d2)})" if len(d2) > 1 else d2[0])
        u = seeded_uniform(seed, f"kmeans-seed-{r}", F.col(id_col))
        key = -F.log(u) / F.col("_d2")
        row = (points.withColumn("_d2", nearest).filter(F.col("_d2") > 0)
               .select(F.min(F.struct(key.alias("k"), F.col(id_col).alias("id"),
                                      *[F.col(c) for c in cols])).alias("s"))
               .first()["s"])
        if row is None:
            raise ValueError(f"k-means needs {k} distinct points; only {len(seeds)} exist")
        ids.append(row["id"])
        seeds.append([float(row[c]) for c in cols])
    return ids, seeds


def update_centroids(points: DataFrame, id_col: str, cols: Sequence[str],
                     centroids: Sequence[Sequence[float]]) -> list[list[float]]:
    """One Lloyd step: mean of each cluster's points; an empty cluster keeps its centroid.

    A grouped average with map-side partial aggregation; k rows come back.
    """
    assigned = with_nearest(points.select(*cols), cols, centroids, out="_c")
    rows = assigned.groupBy("_c").agg(*[F.avg(c).alias(c) for c in cols]).collect()
    new = [list(c) for c in centroids]
    for r in rows:
        new[r["_c"]] = [float(r[c]) for c in cols]
    return new


def kmeans_fit(points: DataFrame, id_col: str, cols: Sequence[str], k: int = 5,
               max_iter: int = 20, tol: float = 1e-4, seed: int = 42,
               init: Sequence[Sequence[float]] | None = None) -> KMeansResult:
    """Lloyd's algorithm until the largest centroid shift is strictly below ``tol``.

    ``points`` should be persisted or checkpointed by the caller; each
    iteration rebuilds its plan from it, so the lineage stays flat.
    """
    if init is None:
        seed_ids, centroids = kmeans_pp_seeds(points, id_col, cols, k, seed)
    else:
        seed_ids, centroids = [], [list(map(float, c)) for c in init]
    result = KMeansResult(centroids=centroids, history=[centroids], shifts=[None],
                          seed_ids=seed_ids)
    for _ in range(max_iter):
        new = update_centroids(points, id_col, cols, centroids)
        shift = max(math.dist(a, b) for a, b in zip(centroids, new))
        centroids = new
        result.history.append(new)
        result.shifts.append(shift)
        if shift < tol:
            break
    result.centroids = centroids
    return result
