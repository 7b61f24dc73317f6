"""Nearest neighbours by multi-index hashing of learned binary codes.

Rotations learnt on a sample turn vectors into bits whose differences follow the angle
between them.  A code is cut into substrings of 16 bits, and every substring has an index
of its own.  Codes within a Hamming distance of ``substrings * (radius + 1) - 1`` agree
with the query in some substring up to ``radius`` bits, so probing all values that near
finds every one of them, and many beyond.  All that are found are ranked by their vectors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchscope.session import ensure_checkpoint_dir

#: Vectors to learn the rotations from at most; the index itself holds every row.
SAMPLE_VECTORS = 10_000
#: Vectors per block of the index and queries per group: what one task holds at a time.
BLOCK_VECTORS, GROUP_QUERIES = 16_384, 1_024
ROTATIONS, RADIUS = 8, 3
#: The radius grows until a block yields so many rows per neighbour wanted, or all it has.
ROWS_PER_NEIGHBOUR = 50

_BITS = 16


def learn_rotations(sample: np.ndarray, count: int = ROTATIONS, steps: int = 15) -> tuple[np.ndarray, np.ndarray]:
    """The mean, and ``count`` rotations side by side that bring the sample near the corners of a cube.

    Vectors are first projected on their main directions, 64 at most.  Each rotation starts
    from another random one and is fitted in turns with the signs it gives.
    """
    mean = sample.mean(0)
    centred = sample - mean
    _, directions = np.linalg.eigh(centred.T @ centred)
    main = directions[:, ::-1][:, :64]
    flat = centred @ main
    random, found = np.random.default_rng(5), []
    for _ in range(count):
        turn = np.linalg.qr(random.normal(size=(flat.shape[1],) * 2))[0]
        for _ in range(steps):
            left, _, right = np.linalg.svd(flat.T @ np.where(flat @ turn > 0, 1.0, -1.0))
            turn = left @ right
        found.append(main @ turn)
    return mean, np.hstack(found)


def codes(vectors: np.ndarray, mean: np.ndarray, rotations: np.ndarray) -> np.ndarray:
    """Binary codes as columns of 16-bit substrings."""
    bits = np.packbits((vectors - mean) @ rotations > 0, axis=1)
    if bits.shape[1] % 2:
        bits = np.hstack([bits, np.zeros((len(bits), 1), np.uint8)])
    return bits.view(np.uint16)


class Block:
    """An index over some of the vectors: for each substring, the rows of each of its values."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, own_codes: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.rows = [np.argsort(column, kind="stable") for column in own_codes.T]
        self.ends = [np.concatenate([[0], np.cumsum(np.bincount(column, minlength=1 << _BITS))]) for column in own_codes.T]

    def within(self, code: np.ndarray, masks: np.ndarray) -> np.ndarray:
        """Rows that differ from ``code`` in some substring by one of ``masks``."""
        hit = np.zeros(len(self.ids), bool)
        for value, rows, ends in zip(code, self.rows, self.ends, strict=True):
            probes = value ^ masks
            begin, size = ends[probes], ends[probes + 1] - ends[probes]
            some = size > 0
            begin, size = begin[some], size[some]
            hit[rows[np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())]] = True
        return np.flatnonzero(hit)

    def nearest(self, query_id: int, query: np.ndarray, code: np.ndarray, k: int, near: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the k nearest rows found, other than the query's own.

        The radius grows until enough rows are found; the last step takes all rows.
        """
        for masks in near:
            rows = self.within(code, masks) if masks is not None else np.arange(len(self.ids))
            rows = rows[self.ids[rows] != query_id]
            if len(rows) >= k * ROWS_PER_NEIGHBOUR:
                break
        distance = np.sqrt(((self.vectors[rows] - query) ** 2).sum(1))
        if len(rows) > k:
            edge = np.partition(distance, k - 1)[k - 1]
            rows, distance = rows[distance <= edge], distance[distance <= edge]
        order = np.lexsort([self.ids[rows], distance])[:k]
        return self.ids[rows[order]], distance[order]


def usable(vector: str) -> str:
    """SQL condition: a vector without null or non-finite components that is not all zeros."""
    return (f"{vector} IS NOT NULL AND forall({vector}, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
            f" AND exists({vector}, x -> x != 0)")


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, radius: int = RADIUS) -> DataFrame:
    """The ``k`` nearest of ``vectors`` for each row of ``queries`` (both vec_id, embedding) by Euclidean distance.

    Rows: query_id, rank from 1, vec_id, score.  Ties go to the smaller id.  Rows without
    id, unusable vectors and vectors of another length than most take no part; repeated rows
    count once.  Every block of the index meets every group of queries once and returns k
    rows a query, so no list of candidates leaves a task.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    clean = lambda rows: rows.select(F.col("vec_id").cast("long"), "embedding").where("vec_id IS NOT NULL").where(usable("embedding"))
    vectors, queries = clean(vectors), clean(queries)
    result = "query_id long, vec_id long, score double"
    sizes = vectors.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").head(1)
    if not sizes:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    vectors, queries = (rows.where(F.size("embedding") == sizes[0]["size"]) for rows in (vectors, queries))
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS).select("embedding").toPandas()["embedding"]
    mean, rotations = learn_rotations(np.stack(sample.to_list()).astype(float))
    blocks = -(-sizes[0]["count"] // BLOCK_VECTORS)
    groups = max(1, -(-queries.count() // GROUP_QUERIES))
    pair = lambda own, count, every: (F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int").alias(own), F.explode(F.sequence(F.lit(0), F.lit(every - 1))))
    own, other = pair("block", blocks, groups)
    index = vectors.select("vec_id", "embedding", own, other.alias("part"))
    own, other = pair("part", groups, blocks)
    asked = queries.select("vec_id", "embedding", own, other.alias("block"))

    def search(rows: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(asking):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        once = lambda d: d.assign(raw=[v.tobytes() for v in d["embedding"]]).drop_duplicates(["vec_id", "raw"])
        rows, asking = once(rows), once(asking)
        stack = lambda d: np.stack(d["embedding"].to_list()).astype(np.float64)
        points, wanted = stack(rows), stack(asking)
        block = Block(rows["vec_id"].to_numpy(), points, codes(points, mean, rotations))
        values = np.arange(1 << _BITS)
        weight = sum(values >> b & 1 for b in range(_BITS))
        near = [*(values[weight <= r].astype(np.uint16) for r in (radius, radius + 2)), None]
        found = [(q, *block.nearest(q, v, c, k, near)) for q, v, c in zip(
            asking["vec_id"].to_list(), wanted, codes(wanted, mean, rotations), strict=True)]
        return pd.DataFrame({"query_id": np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]),
                             "vec_id": np.concatenate([i for _, i, _ in found]), "score": np.concatenate([s for _, _, s in found])})

    found = index.groupBy("block", "part").cogroup(asked.groupBy("block", "part")).applyInPandas(search, result)
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 10 nearest of all embeddings for every embedding whose id is divisible by 100."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))
