"""An approximate neighbour graph: for every row, its nearest other rows.

Several trees cut the rows into leaves, each time halving them across a random direction, and
rows are compared within their leaf only.  Near rows seldom fall apart in every tree, so the
best of all leaves are nearly always the true neighbours, while the work grows with the rows and
not with their square.  The top of a tree is fitted on a bounded sample and spreads the rows
over tasks; each task cuts its share further down to leaves.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchscope.operators.blocks import matrix
from pitchscope.operators.sampling import seeded_top_n
from pitchscope.session import ensure_checkpoint_dir

TREES = 12
#: Rows compared with each other at once, and rows that one task cuts into such leaves.
LEAF_ROWS, TASK_ROWS = 400, 20_000
#: Rows on which the tops of the trees are fitted, at most.
SAMPLE_ROWS = 100_000
#: Rows, and pairs of neighbours, that one task of a shuffle gets, about.
SHUFFLE_ROWS, SHUFFLE_PAIRS = 200_000, 2_000_000


def _scores(points: np.ndarray, ids: np.ndarray, seed: tuple[int, ...]) -> np.ndarray:
    """Places of points along a random direction; a shift by id, far below any real distance, parts equal points."""
    direction = np.random.default_rng(seed).standard_normal(points.shape[1])
    direction /= np.linalg.norm(direction)
    mixed = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(11)
    return points @ direction + mixed * (1e-9 / 2 ** 53)


def _fit_top(points: np.ndarray, ids: np.ndarray, tree: int, depth: int) -> list[np.ndarray]:
    """Per level, the cut of each node at the median of its sample; depth 0 has no cut."""
    node, cuts = np.zeros(len(ids), np.int64), []
    for level in range(depth):
        score, cut = _scores(points, ids, (tree, level)), np.zeros(1 << level)
        for k in range(1 << level):
            own = score[node == k]
            cut[k] = np.median(own) if len(own) else 0.0
        cuts.append(cut)
        node = 2 * node + (score > cut[node])
    return cuts


def _leaves(points: np.ndarray, ids: np.ndarray, rows: np.ndarray, seed: tuple[int, ...]):
    """Cut the rows in halves until each part is a leaf."""
    if len(rows) <= LEAF_ROWS:
        yield rows
        return
    order = rows[np.argsort(_scores(points[rows], ids[rows], seed), kind="stable")]
    half = len(order) // 2
    yield from _leaves(points, ids, order[:half], (*seed, 0))
    yield from _leaves(points, ids, order[half:], (*seed, 1))


def _nearest_in_leaves(k: int):
    def nearest(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("id", kind="stable")
        ids, points = pdf["id"].to_numpy(np.int64), matrix(pdf, "features")
        found = []
        for rows in _leaves(points, ids, np.arange(len(ids)), (int(pdf["tree"].iloc[0]), 1 << 20)):
            own = points[rows]
            squares = np.zeros((len(rows), len(rows)))
            for d in range(own.shape[1]):
                squares += np.subtract.outer(own[:, d], own[:, d]) ** 2
            np.fill_diagonal(squares, np.inf)
            most = min(k, len(rows) - 1)
            if most < 1:
                continue
            near = np.argpartition(squares, most - 1, axis=1)[:, :most]
            at = np.repeat(np.arange(len(rows)), most)
            found.append(pd.DataFrame({"id": ids[rows[at]], "neighbour_id": ids[rows[near.ravel()]],
                                       "distance": np.sqrt(squares[at, near.ravel()])}))
        return pd.concat(found) if found else pd.DataFrame({"id": [], "neighbour_id": [], "distance": []})
    return nearest


def neighbour_graph(rows: DataFrame, k: int, trees: int = TREES) -> DataFrame:
    """The ``k`` nearest other rows of every row, nearly always exact; all others if there are fewer.

    ``rows`` has distinct ``id`` (long) and ``features`` (doubles).  Returns ``id, rank,
    neighbour_id, distance`` with rank 1 to k by (distance, neighbour id).
    """
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.select("id", "features").checkpoint()
    total = rows.count()
    depth = max(0, math.ceil(math.log2(max(1, total) / TASK_ROWS)))
    drawn = seeded_top_n(rows, "id", SAMPLE_ROWS, 0, "trees").collect() if depth else []
    ids = np.array([r["id"] for r in drawn], np.int64)
    points = np.array([r["features"] for r in drawn], np.float64)
    tops = [_fit_top(points, ids, tree, depth) for tree in range(trees)]

    def place(batches):
        for pdf in batches:
            own, values = pdf["id"].to_numpy(np.int64), matrix(pdf, "features")
            for tree, cuts in enumerate(tops):
                node = np.zeros(len(own), np.int64)
                for level, cut in enumerate(cuts):
                    node = 2 * node + (_scores(values, own, (tree, level)) > cut[node])
                yield pdf.assign(tree=np.int32(tree), node=node)

    def tasks(count: int, each: int) -> int:
        return max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(count / each))

    found = (rows.mapInPandas(place, "id long, features array<double>, tree int, node long")
             .repartition(tasks(total * trees, SHUFFLE_ROWS), "tree", "node").groupBy("tree", "node")
             .applyInPandas(_nearest_in_leaves(k), "id long, neighbour_id long, distance double"))
    order = Window.partitionBy("id").orderBy("distance", "neighbour_id")
    return (found.repartition(tasks(total * trees * k, SHUFFLE_PAIRS), "id").groupBy("id", "neighbour_id").agg(F.min("distance").alias("distance"))
            .withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
            .select("id", "rank", "neighbour_id", "distance"))
