"""Communities of a weighted graph by modularity.

Nodes move to the neighbouring community that raises modularity most, then each community
becomes a node of a smaller graph, and so on until nothing gains.  A graph is cut into
blocks of nodes: a task moves the nodes of one block in turn while the others stand still.
Graphs shrink from level to level, so the last ones fit in a single block.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchscope.session import ensure_checkpoint_dir

#: Links that one task settles at once, about.
BLOCK_LINKS = 500_000
#: Blocks are settled again as long as modularity rises by this much.
LEAST_GAIN = 1e-4


def _settling(twice: float, blocks: int, upwards: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    return lambda links: _settle(links, twice, blocks, upwards)


def _settle(links: pd.DataFrame, twice: float, blocks: int, upwards: bool) -> pd.DataFrame:
    """Move the nodes of one block in turn until none gains; returns node and community.

    Nodes of two blocks could change places for ever.  A community named after a node of
    another block is therefore joined only if its name lies above (or below) the own one's.
    """
    links = links.sort_values(["node", "other"])
    names, code = np.unique(np.concatenate([links[c].to_numpy(str) for c in ("node", "other", "community", "other_community")]), return_inverse=True)
    node, other, own, others = np.split(code, 4)
    community, total, home = np.arange(len(names)), np.zeros(len(names)), np.full(len(names), blocks == 1)
    community[other], community[node] = others, own
    total[others], total[own] = links["other_total"], links["total"]
    home[node] = True
    moving, first = np.unique(node, return_index=True)
    degree = links["degree"].to_numpy()[first].tolist()
    ends, other, weight = [*first.tolist()[1:], len(node)], other.tolist(), links["weight"].tolist()
    community, total, home, first = community.tolist(), total.tolist(), home.tolist(), first.tolist()
    moved = True
    while moved:
        moved = False
        for k, v in enumerate(moving.tolist()):
            near: dict[int, float] = {}
            for at in range(first[k], ends[k]):
                if other[at] != v:
                    near[community[other[at]]] = near.get(community[other[at]], 0.0) + weight[at]
            old = best = community[v]
            total[old] -= degree[k]
            most = near.get(old, 0.0) - total[old] * degree[k] / twice + 1e-9
            for c, inside in near.items():
                gain = inside - total[c] * degree[k] / twice
                if gain > most and (home[c] or (c > old) == upwards):
                    best, most = c, gain
            total[best] += degree[k]
            community[v] = best
            moved |= best != old
    return pd.DataFrame({"node": names[moving], "community": names[np.array(community)[moving]]})


def _contracted(graph: DataFrame, placed: DataFrame) -> DataFrame:
    """The graph of communities; links inside one become a link to itself."""
    side = lambda name: placed.select(F.col("node").alias(name), F.col("community").alias(f"{name}_in"))
    return (graph.join(side("node"), "node").join(side("other"), "other")
            .groupBy(F.col("node_in").alias("node"), F.col("other_in").alias("other")).agg(F.sum("weight").alias("weight")))


def modularity(graph: DataFrame) -> float:
    """Modularity of a graph whose nodes are the communities; 0 without links."""
    inside = F.sum(F.when(F.col("node") == F.col("other"), F.col("weight")).otherwise(0.0))
    degrees = graph.groupBy("node").agg(F.sum("weight").alias("degree"), inside.alias("inside"))
    twice, within, squares = degrees.agg(F.sum("degree"), F.sum("inside"), F.sum(F.col("degree") * F.col("degree"))).first()
    return within / twice - squares / twice**2 if twice else 0.0


def _placed(graph: DataFrame, block_links: int) -> DataFrame:
    """A community for each node, named after one of its nodes."""
    degrees = graph.groupBy("node").agg(F.sum("weight").alias("degree")).checkpoint()
    twice, blocks = degrees.agg(F.sum("degree")).first()[0], -(-graph.count() // block_links)
    placed, reached, upwards = degrees.select("node", F.col("node").alias("community")), None, True
    while True:
        totals = degrees.join(placed, "node").withColumn("total", F.sum("degree").over(Window.partitionBy("community")))
        other = totals.select(F.col("node").alias("other"), F.col("community").alias("other_community"), F.col("total").alias("other_total"))
        moved = (graph.join(totals, "node").join(other, "other").withColumn("block", F.pmod(F.xxhash64("node"), F.lit(blocks)))
                 .groupBy("block").applyInPandas(_settling(twice, blocks, upwards), "node string, community string").checkpoint())
        if blocks == 1:
            return moved  # nothing else can move
        now = modularity(_contracted(graph, moved))
        if reached is not None and now < reached + LEAST_GAIN:
            return moved if now > reached else placed
        placed, reached, upwards = moved, now, not upwards


def find_communities(links: DataFrame, block_links: int = BLOCK_LINKS) -> tuple[DataFrame, float]:
    """Communities (node, community) of all linked nodes, and their modularity.

    ``links`` has each link in both directions: node and other (strings), weight above 0.
    """
    ensure_checkpoint_dir(links.sparkSession)
    graph = links.select("node", "other", F.col("weight").cast("double").alias("weight")).checkpoint()
    found = graph.select("node", F.col("node").alias("community")).distinct()
    nodes = found.count()
    while nodes:
        placed = _placed(graph, block_links)
        found = (found.withColumnRenamed("community", "_in").join(placed.withColumnRenamed("node", "_in"), "_in")
                 .select("node", "community").checkpoint())
        graph = _contracted(graph, placed).checkpoint()
        before, nodes = nodes, graph.select("node").distinct().count()
        if nodes == before:
            break
    return found, modularity(graph)
