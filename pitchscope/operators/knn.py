"""Exact k-nearest-neighbour search around pivots, and majority voting.

Equal rows are searched once: of equal training rows only the k with the smallest ids can be
neighbours, and queries with equal features share their neighbours.  Some training rows, drawn
by a seeded hash, are the pivots; every training row is filed in the cell of its nearest pivot.
A query first searches the cell of its own nearest pivot.  The k-th distance found there bounds
how far its neighbours can be, and by the triangle inequality the query then visits only cells
that may hold a row within that bound.  Within a cell it is compared only with the rows of small
boxes within the bound.  Ties in distance go to the smaller training id, in the kernel and in the merge, so
the result is exact and independent of pivots and partitioning.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitchscope.operators.relational import top_k_per_group
from pitchscope.operators.sampling import seeded_top_n
from pitchscope.session import ensure_checkpoint_dir

NEIGHBOUR_SCHEMA = "id long, neighbour_id long, neighbour_label int, distance double"
# Queries, and training rows, that one task compares with each other.
BLOCK_ROWS = 100_000
# Queries of a block that are compared at once.
CHUNK_ROWS = 4096
# Rows of a part of a cell, parts that are judged together, and axes that tell most rows apart.
PART_ROWS, GROUP_PARTS, MAIN_AXES = 256, 8, 12
# Pivots are the root of the number of training rows, but only FEW_PIVOTS until cells have
# CELL_ROWS rows: each further cell costs a copy of the queries that visit it.  All pivots are
# copied to every task, so there is a limit to them.
FEW_PIVOTS, CELL_ROWS, MOST_PIVOTS = 64, 50_000, 4096
# Share of the squares by which rounding may misplace a distance.
ROUNDING = 1e-12


def _least_distance(far: np.ndarray, own: np.ndarray, between: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """How near each query can be at least to any row of each cell.

    A row of another cell lies beyond the plane halfway between the two pivots and within
    the cell's radius.
    """
    near = far[np.arange(len(own)), own][:, None]
    apart = np.where(between[own] > 0, between[own], np.inf)
    plane = (far ** 2 - near ** 2 - ROUNDING * (far ** 2 + radius ** 2)) / (2 * apart)
    return np.maximum(plane, far - radius - ROUNDING * (far + radius))


def _squared_gaps(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of every point to every box."""
    total = np.zeros((len(points), len(low)))
    for d in range(points.shape[1]):
        at = points[:, d, None]
        gap = np.clip(at, low[:, d], high[:, d])
        gap -= at
        gap *= gap
        total += gap
    return total


def _factors(rows: np.ndarray) -> np.ndarray:
    """A point (x, 1) times these gives its squared distances less its own square, exact but for rounding."""
    return np.vstack([-2 * rows.T, (rows ** 2).sum(1)])


class _Cell:
    """Training rows in small boxes, and these in larger ones.

    The boxes, and most distances, are those of outlines: a row's place along the main axes of
    the cell and its distance from their span.  Outlines are never farther apart than their rows.
    """

    def __init__(self, rows: np.ndarray):
        self.rows, self.centre = rows, rows.mean(0)
        near = rows - self.centre
        spread = near.T @ near
        self.axes = np.linalg.eigh(spread)[1][:, ::-1] if np.isfinite(spread).all() else np.eye(len(spread))
        self.longest = (near ** 2).sum(1).max()
        outlines = self._outlines(near)
        self.parts, left = [], [np.arange(len(rows))]
        while left:
            own = left.pop()
            if len(own) <= PART_ROWS:
                self.parts.append(own)
                continue
            middle, widest = len(own) // 2, outlines[own].var(0).argmax()
            left += np.split(own[np.argpartition(outlines[own, widest], middle)], [middle])
        self.low = np.array([outlines[own].min(0) for own in self.parts])
        self.high = np.array([outlines[own].max(0) for own in self.parts])
        self.factors = [_factors(outlines[own]) for own in self.parts]
        # Parts that follow each other lie side by side.
        self.groups = [slice(s, s + GROUP_PARTS) for s in range(0, len(self.parts), GROUP_PARTS)]
        self.group_low = np.array([self.low[group].min(0) for group in self.groups])
        self.group_high = np.array([self.high[group].max(0) for group in self.groups])

    def _outlines(self, near: np.ndarray) -> np.ndarray:
        turned = near @ self.axes
        return np.column_stack([turned[:, :MAIN_AXES], np.linalg.norm(turned[:, MAIN_AXES:], axis=1)])

    def _first_limit(self, near: np.ndarray, outlines: np.ndarray, least: np.ndarray, k: int) -> np.ndarray:
        """Squared distance of each query's k-th nearest row in a part close to it."""
        limit, closest = np.full(len(near), np.inf), least.argmin(1)
        for g in np.unique(closest):
            asked, group = np.flatnonzero(closest == g), self.groups[g]
            part = group.start + _squared_gaps(outlines[asked], self.low[group], self.high[group]).argmin(1)
            for p in np.unique(part):
                who, rows = asked[part == p], self.parts[p]
                if len(rows) >= k:
                    squares = np.column_stack([near[who], np.ones(len(who))]) @ _factors(self.rows[rows] - self.centre)
                    limit[who] = np.partition(squares, k - 1, axis=1)[:, k - 1] + (near[who] ** 2).sum(1)
        return limit

    def nearest(self, queries: np.ndarray, bound: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, row and squared distance of the k nearest rows of each query, without some beyond its bound."""
        near = queries - self.centre
        outlines = self._outlines(near)
        slack = 10 * ROUNDING * ((near ** 2).sum(1) + self.longest)
        limit = bound ** 2 * (1 + 10 * ROUNDING) + slack
        least = _squared_gaps(outlines, self.group_low, self.group_high)
        open_ = np.flatnonzero(np.isinf(bound))
        if len(open_):
            limit[open_] = self._first_limit(near[open_], outlines[open_], least[open_], k) + 2 * slack[open_]
        extended = np.column_stack([outlines, np.ones(len(queries))])
        within = limit + slack - (outlines ** 2).sum(1)
        found = [np.zeros((2, 0), np.int64)]
        for g, group in enumerate(self.groups):
            asked = np.flatnonzero(least[:, g] <= limit)
            reached = _squared_gaps(outlines[asked], self.low[group], self.high[group]) <= limit[asked, None]
            for p, reach in enumerate(reached.T, group.start):
                who, rows = asked[reach], self.parts[p]
                at, to = np.divmod(np.flatnonzero(extended[who] @ self.factors[p] <= within[who, None]), len(rows))
                found.append(np.stack([who[at], rows[to]]))
        query, row = np.concatenate(found, axis=1)
        squares = np.zeros(len(query))
        for s in range(0, len(query), CHUNK_ROWS):
            own = slice(s, s + CHUNK_ROWS)
            apart = queries[query[own]] - self.rows[row[own]]
            squares[own] = np.einsum("ij,ij->i", apart, apart)
        kept = squares <= limit[query] + slack[query]
        query, row, squares = query[kept], row[kept], squares[kept]
        order = np.lexsort((row, squares, query))
        query, row, squares = query[order], row[order], squares[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        return query[rank < k], row[rank < k], squares[rank < k]


def _vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The equally long lists of an Arrow column as a matrix, without a Python object per row."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def _bounds(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Distances of an Arrow column, infinite where null."""
    return column.cast(pa.float64()).fill_null(np.inf).to_numpy()


def _nearest_kernel(k: int):
    def kernel(q: pa.Table, t: pa.Table) -> pa.Table:
        found = [[np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0)]]
        if len(q) and len(t):
            t = t.sort_by("id")  # of equally near rows the first has the smallest id
            cell, queries, bound = _Cell(_vectors(t["features"])), _vectors(q["features"]), _bounds(q["bound"])
            asked, ids, labels = q["id"].to_numpy(), t["id"].to_numpy(), t["label"].to_numpy()
            for s in range(0, len(q), CHUNK_ROWS):
                own = slice(s, s + CHUNK_ROWS)
                query, row, squares = cell.nearest(queries[own], bound[own], k)
                found.append([asked[own][query], ids[row], labels[row].astype(np.int32), np.sqrt(squares)])
        return pa.table([np.concatenate(column) for column in zip(*found)],
                        names=["id", "neighbour_id", "neighbour_label", "distance"])
    return kernel


def _distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of every row to every pivot, one dimension at a time to bound memory."""
    total = np.zeros((len(rows), len(pivots)))
    for d in range(pivots.shape[1]):
        total += np.subtract.outer(rows[:, d], pivots[:, d]) ** 2
    return np.sqrt(total)


def _nearest_pivot(rows: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest pivot of every row, and its distance.

    A product of matrices tells the nearest pivot; only rows for which its rounding leaves a
    choice are compared with all pivots again.
    """
    near, around = rows - pivots.mean(0), pivots - pivots.mean(0)
    squares = near @ (-2 * around.T) + (around ** 2).sum(1)
    cell = squares.argmin(1)
    slack = ROUNDING * ((near ** 2).sum(1) + (around ** 2).sum(1).max())
    clear = (squares <= (squares.min(1) + slack)[:, None]).sum(1) == 1
    reach = np.sqrt(((rows - pivots[cell]) ** 2).sum(1))
    far = _distances(rows[~clear], pivots)
    cell[~clear], reach[~clear] = far.argmin(1), far.min(1)
    return cell, reach


def _chunks(batches, rows: int = 1024):
    for batch in batches:
        for s in range(0, len(batch), rows):
            yield batch.slice(s, rows)


def draw_pivots(train: DataFrame, rows: int) -> np.ndarray:
    """Distinct vectors of some of the ``rows`` training rows."""
    n = min(math.isqrt(rows - 1) + 1, max(FEW_PIVOTS, rows // CELL_ROWS), MOST_PIVOTS)
    drawn = seeded_top_n(train.select("id", "features"), "id", n, 0, "pivots").collect()
    return np.unique(np.array([r["features"] for r in drawn], dtype=np.float64), axis=0)


def file_by_pivot(rows: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``rows`` (with features) and the cell of the nearest pivot and its distance (reach)."""
    def assign(batches):
        for batch in _chunks(batches):
            cell, reach = _nearest_pivot(_vectors(batch["features"]), pivots)
            yield pa.RecordBatch.from_arrays([*batch.columns, cell.astype(np.int32), reach],
                                             names=[*batch.schema.names, "cell", "reach"])

    return rows.mapInArrow(assign, StructType(list(rows.schema)).add("cell", "integer").add("reach", "double"))


def cells_in_reach(queries: DataFrame, pivots: np.ndarray, radius: np.ndarray, k: int) -> DataFrame:
    """The further cells that each query (id, features, cell, bound) has to visit: id, features, cell, bound.

    ``radius`` is the distance of a cell's farthest row from its pivot, and ``bound`` the
    distance of the k-th row found in the query's own cell, or null.  Pivots are training
    rows, so the k-th nearest pivot bounds the search too.
    """
    between = _distances(pivots, pivots)

    def visit(batches):
        for batch in _chunks(batches):
            far, own, bound = _distances(_vectors(batch["features"]), pivots), batch["cell"].to_numpy(), _bounds(batch["bound"])
            if len(pivots) >= k:
                bound = np.minimum(bound, np.partition(far, k - 1, axis=1)[:, k - 1])
            least = _least_distance(far, own, between, radius)
            row, cell = np.nonzero((least <= bound[:, None] * (1 + 1e-12)) & (np.arange(len(pivots)) != own[:, None]))
            yield pa.RecordBatch.from_arrays([*batch.select(["id", "features"]).take(pa.array(row)).columns,
                                              cell.astype(np.int32), bound[row]], names=["id", "features", "cell", "bound"])

    return queries.mapInArrow(visit, StructType([queries.schema["id"], queries.schema["features"]])
                              .add("cell", "integer").add("bound", "double"))


def _keyed(rows: DataFrame) -> DataFrame:
    """``rows`` with a digest of their features, by which equal ones are sorted together faster than by the vectors."""
    return rows.withColumn("_key", F.xxhash64("features"))


def _search(visits: DataFrame, filed: DataFrame, k: int, block_rows: int) -> DataFrame:
    """The k nearest rows of each visited cell; crowded cells are cut into blocks on both sides."""
    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("cell").agg(F.ceil(F.count("*") / block_rows).cast("int").alias(name))

    def block(name: str):
        return F.pmod(F.xxhash64("id"), F.col(name)).cast("int")

    def every(name: str):
        return F.explode(F.sequence(F.lit(0), F.col(name) - 1))

    # One row per pivot.
    plan = F.broadcast(blocks(visits, "query_blocks").join(blocks(filed, "train_blocks"), "cell"))
    left = (visits.join(plan, "cell").withColumn("q", block("query_blocks")).withColumn("t", every("train_blocks"))
            .select("cell", "q", "t", "id", "features", "bound"))
    right = (filed.join(plan, "cell").withColumn("t", block("train_blocks")).withColumn("q", every("query_blocks"))
             .select("cell", "q", "t", "id", "label", "features"))
    return (left.groupBy("cell", "q", "t").cogroup(right.groupBy("cell", "q", "t"))
            .applyInArrow(_nearest_kernel(k), NEIGHBOUR_SCHEMA))


def knn_join(spark: SparkSession, queries: DataFrame, train: DataFrame, k: int = 3,
             block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The exact k nearest training rows of every query.

    ``queries`` has ``id, features``; ``train`` has ``id, label, features``.
    Returns ``id, rank, neighbour_id, neighbour_label, distance`` with rank
    1..k by (distance, neighbour id).  Fewer training rows give fewer
    neighbours; an empty training set gives no rows.
    """
    ensure_checkpoint_dir(spark)
    train = (top_k_per_group(_keyed(train.select("id", "label", "features")), ["_key", "features"], [F.col("id")], k)
             .drop("rank", "_key").checkpoint())
    rows = train.count()
    if rows == 0:
        return spark.createDataFrame([], NEIGHBOUR_SCHEMA + ", rank int")
    pivots = draw_pivots(train, rows)
    filed = file_by_pivot(train, pivots).checkpoint()
    radius = np.zeros(len(pivots))
    for cell, reach in filed.groupBy("cell").agg(F.max("reach")).collect():  # one row per pivot
        radius[cell] = reach
    # One query for all with equal features, under the smallest of their ids.
    asked = _keyed(queries).groupBy("_key", "features").agg(F.min("id").alias("id")).checkpoint()
    placed = file_by_pivot(asked.select("id", "features"), pivots).drop("reach").checkpoint()
    home = _search(placed.withColumn("bound", F.lit(None).cast("double")), filed, k, block_rows).checkpoint()
    w = Window.partitionBy("id").orderBy("distance", "neighbour_id")
    bounds = (home.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") == k)
              .select("id", F.col("distance").alias("bound")))
    # Kept, since the visits are counted per cell before they are made.
    visits = cells_in_reach(placed.join(bounds, "id", "left"), pivots, radius, k).checkpoint()
    found = (home.unionByName(_search(visits, filed, k, block_rows))
             .withColumn("rank", F.row_number().over(w).cast("int"))
             .filter(F.col("rank") <= k).withColumnRenamed("id", "_asked")
             .checkpoint())  # so that callers who read the neighbours twice search once
    equal = (_keyed(queries.select("id", "features"))
             .join(asked.withColumnRenamed("id", "_asked"), ["_key", "features"]).select("id", "_asked"))
    return equal.join(found, "_asked").drop("_asked")


def vote(neighbours: DataFrame, tie: str = "smallest") -> DataFrame:
    """Majority label per query.

    ``tie='smallest'`` gives a tied vote to the smallest label;
    ``tie='nearest'`` to the label of the nearest neighbour among the tied
    labels.  Returns ``id, predicted``.
    """
    per_label = neighbours.groupBy("id", "neighbour_label").agg(
        F.count(F.lit(1)).alias("votes"), F.min("rank").alias("best_rank"))
    if tie == "smallest":
        key = F.struct(F.col("votes"), -F.col("neighbour_label"))
    elif tie == "nearest":
        key = F.struct(F.col("votes"), -F.col("best_rank"))
    else:
        raise ValueError(f"unknown tie rule {tie!r}")
    return per_label.groupBy("id").agg(
        F.max_by("neighbour_label", key).cast("int").alias("predicted"))
